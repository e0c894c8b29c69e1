import math
import re
from collections import Counter

from salesmart.llm import lexical_search
from salesmart.llm.lexical_search import search
from tests.llm.conftest import WORDS


def terms(text):
    lower = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute_force(docs, items, k=10):
    counts = [(d.doc_id, Counter(terms(d.text))) for d in docs]
    counts = [(d, c) for d, c in counts if c]
    n, length = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for t, df in holding.items()}
    asked = {}
    for item in items:
        if item.item_id is not None:
            asked.setdefault(item.item_id, set()).update(terms(item.text))
    out = []
    for item, words in asked.items():
        scores = []
        for d, c in counts:
            norm = 10 + 90 * sum(c.values()) * n // length
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * norm)) for t in words if t in c)
            if score > 0 and d is not None:
                scores.append((-score, d))
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def items_of(spark, documents):
    texts = [r.text for r in documents.filter("text is not null").limit(25).collect()]
    rows = [(k, " ".join(text.split()[:12])) for k, text in enumerate(texts)]
    rows += [(100, None), (101, ""), (102, "...!"), (103, "nowhere"), (104, WORDS[0]), (104, WORDS[1].upper()), (None, WORDS[2]), (105, "Ré-да zo'r")]
    return spark.createDataFrame([(*r, "d") for r in rows], "item_id long, text string, doc_id string")


def test_ranking_equals_that_of_all_scores(spark, documents, monkeypatch):
    items = items_of(spark, documents)
    want = brute_force(documents.collect(), items.collect())
    assert sorted(map(tuple, search(documents, items).collect())) == want
    assert sorted(map(tuple, search(documents, items, block_terms=60).collect())) == want
    monkeypatch.setattr(lexical_search, "FIRST_ROWS", 12)
    assert sorted(map(tuple, search(documents.coalesce(1), items, k=3).collect())) == brute_force(documents.collect(), items.collect(), 3)


def test_small_buckets_lose_nothing():
    """Buckets are read in order of falling length; here each holds a few vectors of one batch."""
    import numpy as np
    import pyarrow as pa
    draw = np.random.default_rng(4)
    rows = [sorted(draw.choice(40, draw.integers(1, 12), replace=False).tolist()) for _ in range(300)]
    impacts = [draw.integers(1, 60, len(x)).tolist() for x in rows]
    lengths = [math.sqrt(sum(v * v for v in x)) for x in impacts]
    order = np.argsort(-np.array(lengths))
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(order), "length": [lengths[k] for k in order], "terms": pa.array([rows[k] for k in order], pa.list_(pa.int32())),
                                        "impacts": pa.array([impacts[k] for k in order], pa.list_(pa.int64()))})
    queries = [np.unique(draw.integers(0, 40, 5)) for _ in range(20)]
    before, lexical_search.BUCKET_ROWS = lexical_search.BUCKET_ROWS, 7
    try:
        found = next(lexical_search._search(queries, np.ones(20, np.int64), 40, 5)(iter([batch.slice(0, 100), batch.slice(100)]))).to_pylist()
    finally:
        lexical_search.BUCKET_ROWS = before
    for q, asked in enumerate(queries):
        scores = sorted((-sum(v for t, v in zip(rows[d], impacts[d]) if t in asked), d) for d in range(300))
        assert [(-r["score"], r["doc_id"]) for r in found if r["query"] == q] == [x for x in scores[:5] if x[0] < 0]


def test_nothing_to_search(spark, documents, no_documents):
    items = items_of(spark, documents)
    assert search(no_documents, items).count() == 0
    assert search(documents, items.limit(0)).count() == 0
    assert search(documents.filter("text is null"), items).count() == 0
