"""Whitening of embeddings from an exact covariance of their integer form.

Components are scaled to integers.  Each dimension's integers, shifted to start
at 0, are laid out as bit planes: one bit of 64 rows to a machine word.  The
bits that two planes share, counted and weighted by the planes' values, add up to
the exact cross-product of two dimensions, however the rows are split among
tasks.  The products are centred as integers, so that only the eigenvectors of
the finished covariance meet rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import table, written

#: Rows whose bit planes are compared at once, and rows after which a task hands over its sums.
BLOCK_ROWS, SUM_ROWS = 1 << 14, 1 << 20

#: Scaled components have to be smaller: with this, a task's sums fit 64 bits.
LIMIT = 1 << 39


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def scatter(rows: np.ndarray, bits: np.ndarray, span: int) -> np.ndarray:
    """Cross-products of the columns of `rows`, whose values are from 0 and below 2 ** `bits`.

    The result's first axis parts them by the left column's planes: the sums of
    planes k * `span` and up count 2 ** (k * `span`) times.
    """
    column = np.repeat(np.arange(len(bits)), bits)
    first = np.cumsum(bits) - bits
    level = np.arange(len(column)) - first[column]
    out = np.zeros((-(-int(bits.max()) // span), len(bits), len(bits)), np.int64)
    for a in range(0, len(rows), BLOCK_ROWS):
        block = rows[a:a + BLOCK_ROWS].T
        planes = np.zeros((len(column), -(-block.shape[1] // 64) * 64), bool)
        for k, (c, b) in enumerate(zip(column, level)):
            planes[k, :block.shape[1]] = (block[c] >> b) & 1
        words = np.packbits(planes, axis=1).view(np.uint64)
        for k, (c, b) in enumerate(zip(column, level)):
            shared = np.bitwise_count(words & words[k]).sum(1, dtype=np.int64)
            out[b // span, c] += np.add.reduceat(shared << level, first) << (b % span)
    return out


def covariance(n: int, sums: list[int], products: np.ndarray) -> np.ndarray:
    """The covariance with divisor n from whole numbers (Python's own, of any size), rounded once at the end."""
    total = np.array(sums, dtype=object)
    return ((n * products - np.outer(total, total)) / (n * n)).astype(np.float64)


def _integers(vector: Column, size: int, scale: int) -> Column:
    """The scaled vector; null where it has another length or a component that is missing or out of range."""
    whole = F.transform(vector.cast("array<double>"), lambda c: F.floor(c * scale))
    fine = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LIMIT / scale))
    return F.when((F.size(vector) == size) & fine, whole)


def whiten(vectors: DataFrame, components: int = 4, key: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """Each vector's first principal components at unit variance: key, component, n, deviation, whitened, explained, identity_error.

    Components are fitted on the different vectors of floor(`scale` * value), n
    in number, so copies weigh nothing.  `deviation` is the exact squared
    distance of a vector from the mean, both times n.  `identity_error` is how
    far the covariance of the whitened fitting rows is from the identity.

    Vectors that are null, hold null, non-finite or huge components (2 ** 39 /
    `scale` and more) or differ in length from most others take no part.  Rows
    with a null or repeated key are rows like any other.  Components without
    variance are left out, so a single different vector gives no rows.
    """
    sizes = vectors.groupBy(F.size(vector).alias("size")).count().filter("size > 0").orderBy(F.desc("count"), "size").first()
    size = sizes["size"] if sizes else 1
    rows = vectors.select(F.col(key).alias("key"), _integers(F.col(vector), size, scale).alias("x")).filter("x is not null")
    fitted = written(rows.select("x").distinct(), "different-vectors")

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), size)
            if len(x):
                yield pa.RecordBatch.from_pydict({"at": np.arange(size, dtype=np.int32), "n": np.full(size, len(x)), "low": x.min(0), "high": x.max(0), "total": x.sum(0)})

    found = (fitted.mapInArrow(ranges, "at int, n long, low long, high long, total long").groupBy("at")
             .agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("at").collect())
    kind = f"{key} {dict(vectors.dtypes)[key]}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not found:
        return vectors.sparkSession.createDataFrame([], kind)
    n, low, total = found[0]["n"], np.array([r["low"] for r in found]), [int(r["total"]) for r in found]
    widest = max(r["high"] - r["low"] for r in found)
    bits = np.array([max((r["high"] - r["low"]).bit_length(), 1) for r in found])
    span = 62 - SUM_ROWS.bit_length() - int(bits.max()) + 1

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def handed(sums: np.ndarray) -> pa.RecordBatch:
            part, left = np.divmod(np.arange(len(sums) * size, dtype=np.int32), size)
            return pa.RecordBatch.from_pydict({"part": part, "a": left, "sums": pa.ListArray.from_arrays(
                pa.array(np.arange(len(part) + 1, dtype=np.int32) * size), pa.array(sums.ravel()))})

        sums, seen = None, 0
        for batch in batches:
            x = _matrix(batch.column("x"), size) - low
            for a in range(0, len(x), BLOCK_ROWS):
                block = x[a:a + BLOCK_ROWS]
                if seen + len(block) > SUM_ROWS:
                    yield handed(sums)
                    sums, seen = None, 0
                more = scatter(block, bits, span)
                sums, seen = more if sums is None else sums + more, seen + len(block)
        if sums is not None:
            yield handed(sums)

    shared = fitted.mapInArrow(products, "part int, a int, sums array<long>").select("part", "a", F.posexplode("sums").alias("b", "sum"))
    cross = np.zeros((size, size), dtype=object)
    # One number for each pair of dimensions, however many rows there are.
    for r in shared.groupBy("part", "a", "b").agg(F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum")).collect():
        cross[r["a"], r["b"]] += int(r["sum"]) << (r["part"] * span)
    variance = covariance(n, [t - n * int(x) for t, x in zip(total, low)], cross)
    values, axes = np.linalg.eigh(variance)
    kept = [k for k in range(size - 1, max(size - 1 - components, -1), -1) if values[k] > 1e-12 * np.trace(variance)]
    explained, turn = values[kept] / np.trace(variance), axes[:, kept] / np.sqrt(values[kept])
    if not kept:
        return vectors.sparkSession.createDataFrame([], kind)
    small = n * widest < 1 << 31 and (n * widest) ** 2 * size < 1 << 63  # else 64 bits can't hold the squares
    sums = np.array(total, dtype=np.int64 if small else object)

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return _matrix(batch.column("x"), size).astype(sums.dtype) * n - sums

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            w = np.column_stack([(centred(batch) / n).astype(np.float64) @ turn, np.ones(len(batch))])
            yield pa.RecordBatch.from_pydict({"at": np.arange(w.shape[1] ** 2, dtype=np.int32), "sum": (w.T @ w).ravel()})

    held = fitted.mapInArrow(moments, "at int, sum double").groupBy("at").agg(F.sum("sum").alias("sum")).orderBy("at").collect()
    second = np.array([r["sum"] for r in held]).reshape(len(kept) + 1, -1) / n
    error = float(np.abs(second[:-1, :-1] - np.outer(second[-1, :-1], second[-1, :-1]) - np.eye(len(kept))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            off, k = centred(batch), len(kept)
            squares = (off * off).sum(1)
            deviation = pa.array(squares).cast(pa.decimal128(38, 0)) if small else pa.array([Decimal(int(x)) for x in squares], pa.decimal128(38, 0))
            row = pa.array(np.repeat(np.arange(len(off)), k))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(off))), pa.array(np.full(len(row), n)), deviation.take(row),
                 pa.array(((off / n).astype(np.float64) @ turn).ravel()), pa.array(np.tile(explained, len(off))), pa.array(np.full(len(row), error))],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, kind)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of all embeddings; a deviation beyond 64 bits is null."""
    return whiten(table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
