import hashlib
import re
from collections import Counter
from itertools import cycle

from salesmart.llm import repeats, tables
from salesmart.llm.repeats import remove_repeats, unrepeated_documents
from tests.llm.conftest import rows_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(texts, size):
    split = [WORD.findall(x or "") for x in texts]
    seen = Counter(tuple(w[k:k + size]) for w in split for k in range(len(w) - size + 1))
    for w in split:
        gone = {k + j for k in range(len(w) - size + 1) if seen[tuple(w[k:k + size])] > 1 for j in range(size)}
        yield [x for k, x in enumerate(w) if k not in gone], len(w), len(gone)


def test_removed_words_equal_a_count_of_all_windows(spark, documents, tmp_path):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    stored = spark.read.parquet(str(tmp_path / "documents.parquet"))
    rows = stored.select("doc_id", "text").collect()
    want = sorted((str(r.doc_id), n, gone, hashlib.sha256(" ".join(kept).encode()).hexdigest())
                  for r, (kept, n, gone) in zip(rows, brute_force([r.text for r in rows], 35)))
    got = unrepeated_documents(spark, str(tmp_path)).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_sha256) for r in got) == want
    assert sum(r.n_removed for r in got) > 1000


def test_scans_that_are_split_anew_for_each_job(spark, documents, tmp_path, monkeypatch):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    want = sorted(map(str, unrepeated_documents(spark, str(tmp_path)).collect()))
    splits = cycle(["1", "64"])

    def written(frame, label):
        out = tables_written(frame, label)
        spark.conf.set("spark.sql.files.minPartitionNum", next(splits))
        return out

    tables_written = tables.written
    monkeypatch.setattr(tables, "written", written)
    monkeypatch.setattr(repeats, "written", written)
    try:
        assert sorted(map(str, unrepeated_documents(spark, str(tmp_path)).collect())) == want
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_short_windows_and_shared_edges(spark, documents):
    texts = ["a b c d e f g", "x a b c d y", "c d e f", "a a a a a a", None, "f g"]
    rows = spark.createDataFrame(rows_of(texts), documents.schema).coalesce(1)
    got = remove_repeats(rows, min_words=3).orderBy("doc_id").collect()
    assert [WORD.findall(r.text) for r in got] == [kept for kept, _, _ in brute_force(texts, 3)]
    assert [r["row"] for r in got] == ["r"] * len(texts)


def test_no_documents(no_documents):
    assert remove_repeats(no_documents).count() == 0
