import random
import re
from collections import Counter, defaultdict

from salesmart.llm.line_rules import quality_rules
from tests.llm.conftest import WORDS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    seen = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
    twice = {k + j for k in range(len(words) - 4) if seen[tuple(words[k:k + 5])] > 1 for j in range(5)}
    failed = len(words) < 10 or 100 * len(twice) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice), failed


def normal_lines(text):
    return [tuple(w) for x in text.split("\n") if (w := WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), x)))]


def test_counts_and_verdicts_equal_a_plain_reading(documents):
    rows = documents.select("doc_id", "text", "source").collect()
    texts, holders = defaultdict(set), defaultdict(set)
    for r in rows:
        texts[r.source].add(r.text or "")
        for line in normal_lines(r.text or ""):
            holders[r.source, line].add(r.text)
    want = []
    for r in rows:
        found, lines = counts(r.text or ""), normal_lines(r.text or "")
        lost = sum(len(x) for x in lines if len(holders[r.source, x]) > 5 and len(holders[r.source, x]) > 0.01 * len(texts[r.source]))
        common = {x for x in lines if len(holders[r.source, x]) > 5 and len(holders[r.source, x]) > 0.01 * len(texts[r.source])}
        left = "".join(x for x in re.findall(r"[^\n]*\n|[^\n]+", r.text or "") if not common.intersection(normal_lines(x)))
        assert len(WORD.findall(left)) == found[0] - lost
        want.append((str(r.doc_id), *found, not found[-1] and found[0] - lost >= 0.7 * found[0], found[0] - lost, left))
    got = quality_rules(documents, max_documents=5, min_left=0.7).collect()
    assert sorted((str(r.doc_id), r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed, r.kept, r.n_left, r.text) for r in got) == sorted(want)
    assert any(not r.base_failed and not r.kept for r in got)


def test_documents_that_are_mostly_common_lines_are_rejected(spark, documents):
    draw = random.Random(8)
    menu = "\n".join(" ".join(draw.sample(WORDS, 12)) for _ in range(4))
    own = [" ".join(draw.sample(WORDS, 30 if k % 2 else 60)) for k in range(60)]
    rows = [(k, f"{menu}\n{x}", "en", "host", 0, None, None, None, None) for k, x in enumerate(own)]
    got = quality_rules(spark.createDataFrame(rows, documents.schema)).orderBy("doc_id").collect()
    assert [r.text for r in got] == own
    assert [r.kept for r in got] == [k % 2 == 0 for k in range(60)]


def test_no_documents(no_documents):
    assert quality_rules(no_documents).count() == 0
