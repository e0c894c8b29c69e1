import numpy as np
from pyspark.sql import functions as F

from salesmart.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, rank string"


def test_recall_and_exact_scores(spark):
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((20, 64))
    vectors = (centres[draw.integers(0, 20, 3000)] + 0.6 * draw.standard_normal((3000, 64))).astype(np.float32)
    vectors[50:60] = vectors[100]  # copies of a query
    rows = spark.createDataFrame([(k, x.tolist(), "r") for k, x in enumerate(vectors)], SCHEMA)
    got = nearest(rows, F.col("vec_id") % 100 == 0, block_rows=700, block_queries=10).collect()
    hits = 0
    for q in range(0, 3000, 100):
        distance = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(1))
        best = [k for k in np.lexsort((np.arange(3000), distance)) if k != q][:10]
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11)) and own == sorted(own, key=lambda r: (r.score, r.vec_id))
        assert all(r.score == distance[r.vec_id] for r in own)
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.97 * 300


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0], None), (1, [1.0, 3.0], None), (2, [0.0, 0.0], None), (3, None, None), (4, [nan, 1.0], None), (5, [inf, 1.0], None),
            (6, [None, 1.0], None), (7, [1.0, 3.0], None), (None, [1.0, 1.0], None), (100, [0.0, 0.0], None)]
    got = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 100 == 0).collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"])] == [(0, 1, 1, 1.0), (0, 2, 7, 1.0)]
    assert nearest(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
