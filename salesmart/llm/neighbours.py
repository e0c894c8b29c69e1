"""Nearest neighbours through one-bit codes of randomly rotated vectors.

Each vector is centred, rotated at random and kept as the signs of its
coordinates plus two scalars.  From these the distance to a query is estimated
with a known error bound; only vectors whose lower bound reaches the best exact
distances found so far are compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import table, written

#: Standard deviations that the error bound allows for.
BOUND = 2.4


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    flat = column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.float32, copy=False).reshape(-1, size)


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(11).standard_normal((size, size)))[0].astype(np.float32)


def encode(vectors: np.ndarray, centre: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, distance to the centre, and how well the signs match the direction (1: fully)."""
    turned = (vectors - centre) @ rotation
    norms = np.linalg.norm(turned, axis=1)
    match = np.abs(turned).sum(1) / np.maximum(norms, 1e-30) / np.sqrt(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), norms, np.where(norms > 0, match, 1).astype(np.float32)


def search(ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, norms: np.ndarray, match: np.ndarray, query_id: int,
           query: np.ndarray, turned: np.ndarray, estimates: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact distances of the k nearest to one query, ties to smaller ids; `estimates` are sign products."""
    size = vectors.shape[1]
    length = np.linalg.norm(turned)
    cosine = estimates / (np.sqrt(size) * match * max(length, 1e-30))
    slack = BOUND * np.sqrt(np.maximum(1 - match * match, 0) / (size - 1 or 1)) / match
    base = norms * norms + length * length
    near = base - 2 * norms * length * cosine
    near[ids == query_id] = np.inf
    exact = lambda at: np.sqrt(((vectors[at].astype(np.float64) - query.astype(np.float64)) ** 2).sum(1))
    first = np.argpartition(near, k)[:k] if len(near) > k else np.arange(len(near))
    reach = exact(first[ids[first] != query_id]).max(initial=0) if len(near) > k else np.inf
    chosen = np.flatnonzero((near - 2 * norms * length * slack <= reach * reach * (1 + 1e-5) + 1e-9) & (ids != query_id))
    distance = exact(chosen)
    best = np.lexsort((ids[chosen], distance))[:k]
    return ids[chosen][best], distance[best]


def _usable(vector: Column, size: int) -> Column:
    return ((F.size(vector) == size) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(vector, lambda x: x != 0))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding",
            block_rows: int = 32_768, block_queries: int = 4_096) -> DataFrame:
    """The k nearest rows of each query row: query_id, rank (from 1), vec_id, score (Euclidean distance).

    Every query is compared with all rows but itself.  Vectors that are null or
    zero, hold null or non-finite components, or differ in length from most
    others take no part; a query with fewer than k candidates gets them all.
    Keys must be different, non-null integers.
    """
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<float>").alias("vector"), is_query.alias("query")).filter("vec_id is not null")
    sizes = rows.groupBy(F.size("vector").alias("size")).count().filter("size > 0").orderBy(F.desc("count"), "size").first()
    size = sizes["size"] if sizes else 1
    rows = written(rows.filter(_usable(F.col("vector"), size)), "vectors")

    def sums(batches):
        total, n = np.zeros(size), 0
        for batch in batches:
            total, n = total + _matrix(batch.column("vector"), size).sum(0, dtype=np.float64), n + len(batch)
        yield pa.RecordBatch.from_pydict({"total": pa.array([total]), "n": [n]})

    held = rows.select("vector").mapInArrow(sums, "total array<double>, n long").agg(F.sum("n"), *[F.sum(F.col("total")[i]) for i in range(size)]).first()
    n, queries = held[0] or 0, rows.filter("query").count()
    centre = (np.array([x or 0 for x in held[1:]]) / max(n, 1)).astype(np.float32)
    rotation = _rotation(size)

    # Blocks of bounded size: every block of rows meets every block of queries.
    blocks, query_blocks = -(-n // block_rows) or 1, -(-queries // block_queries) or 1
    at = lambda seed, count: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(count)).cast("int")
    base = rows.select("vec_id", "vector", at(1, blocks).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))
    asked = rows.filter("query").select("vec_id", "vector", at(2, query_blocks).alias("query_block"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(left) and len(right):
            ids, data = left["vec_id"].to_numpy(), _matrix(left["vector"], size)
            codes, norms, match = encode(data, centre, rotation)
            signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
            query_ids, wanted = right["vec_id"].to_numpy(), _matrix(right["vector"], size)
            turned = (wanted - centre) @ rotation
            for a in range(0, len(wanted), 64):
                products = turned[a:a + 64] @ signs.T
                for j in range(len(products)):
                    found, distance = search(ids, data, codes, norms, match, query_ids[a + j], wanted[a + j], turned[a + j], products[j], k)
                    out.append((np.full(len(found), query_ids[a + j]), found, distance))
        columns = [np.concatenate(x) for x in zip(*out)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = base.groupBy("block", "query_block").cogroup(asked.groupBy("block", "query_block")).applyInArrow(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest rows for every hundredth row of the embeddings."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
