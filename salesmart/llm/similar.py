"""Similarity join of documents by the Jaccard index of their word shingles.

Texts with equal sets form one class.  Each class lists the shingles among its
rarest that a similar set must share with it; classes meet in tiles of one such
shingle and one band of set sizes.  Before all pairs of a tile are looked at, its
members are compared with its most typical one, which joins large groups of near
copies; after that only pairs from different groups are left.  Hashed bitmaps
bound the overlap of a pair from above, short ones within the tiles and then ones
as long as the sets; the sets of the remaining pairs are intersected exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.components import connected_components
from salesmart.llm.tables import table, written
from salesmart.llm.words import SpanHash, Words, mix, row_groups, row_sums, text_bytes

#: Shingle frequencies are counted in 2 ** SKETCH_BITS buckets, in slices of 2 ** SLICE_BITS.
SKETCH_BITS, SLICE_BITS = 18, 14
#: Bits of a set's short signature: the parity of its shingles in each bucket.
SIGNATURE_BITS = 512


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Different hashed shingles of each text in ascending order, and the offset of each text's first.

    A text with fewer words than a shingle has its whole sequence as the only one.
    """
    words = Words(data, offsets, lower=True)
    sums, at = SpanHash(words.hashes(), 2), words.windows(size)
    few = np.flatnonzero((words.counts > 0) & (words.counts < size))
    keys = np.concatenate([sums.spans(at, at + size), sums.spans(words.first[few], words.first[few + 1])])
    row = np.concatenate([words.rows()[at], few])
    order = np.lexsort((keys, row))
    keys, row = keys[order], row[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (row[1:] != row[:-1]))[:len(keys)]
    return keys[new], np.searchsorted(row[new], np.arange(len(offsets)))


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(batch.column("text"))
    for a, b in row_groups(offsets):
        yield a, b, *shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], size)


def _needed(n: Column, m: Column, percent: int) -> Column:
    """The least overlap at which sets of n and m shingles link."""
    return F.ceil(percent * (n + m) / F.lit(100.0 + percent) - 1e-9)


def _signatures(keys: np.ndarray, at: np.ndarray) -> pa.Array:
    """A hashed bitmap of each set."""
    sets = len(at) - 1
    bucket = (mix(keys) >> np.uint64(64 - SIGNATURE_BITS.bit_length() + 1)).astype(np.int64)
    odd = np.bincount(np.repeat(np.arange(sets), np.diff(at)) * SIGNATURE_BITS + bucket, minlength=sets * SIGNATURE_BITS) & 1
    bounds = np.arange(sets + 1, dtype=np.int32) * (SIGNATURE_BITS // 64)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.packbits(odd.astype(bool)).view(np.int64)))


def _long_signatures(keys: np.ndarray, at: np.ndarray) -> pa.Array:
    """A hashed bitmap of each set with a bit for each shingle or up to twice as many: 64 times a power of two."""
    n = np.diff(at)
    bits = 64 << np.ceil(np.log2(np.maximum(n, 64) / 64)).astype(np.int64)
    first = np.append(0, np.cumsum(bits))
    bucket = (mix(keys) & (np.repeat(bits, n) - 1).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(np.repeat(first[:-1], n) + bucket, minlength=first[-1]) & 1
    return pa.ListArray.from_arrays(pa.array((first // 64).astype(np.int32)), pa.array(np.packbits(odd.astype(bool), bitorder="little").view(np.int64)))


def _profiles(size: int):
    """A row for each document, then rows with slices of the partition's shingle counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for a, b, keys, at in _sets(batch, size):
                counts += np.bincount((keys >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=len(counts))
                sums = [np.append(np.uint64(0), np.cumsum(mix(keys + np.uint64(seed)))) for seed in (1, 2)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[a:b], "n": np.diff(at), **{f"set{k}": (x[at[1:]] - x[at[:-1]]).view(np.int64) for k, x in enumerate(sums)},
                    "signature": _signatures(keys, at), "bits": _long_signatures(keys, at),
                    "slice": pa.nulls(b - a, pa.int32()), "counts": pa.nulls(b - a, pa.binary())})
        used = [k for k in range(len(counts) >> SLICE_BITS) if counts[k << SLICE_BITS:(k + 1) << SLICE_BITS].any()]
        empty = pa.nulls(len(used), pa.int64())
        yield pa.RecordBatch.from_pydict({"doc_id": empty, "n": empty, "set0": empty, "set1": empty,
                                          "signature": pa.nulls(len(used), pa.list_(pa.int64())), "bits": pa.nulls(len(used), pa.list_(pa.int64())),
                                          "slice": pa.array(used, pa.int32()),
                                          "counts": pa.array([counts[k << SLICE_BITS:(k + 1) << SLICE_BITS].tobytes() for k in used], pa.binary())})
    return run


def _frequencies(profiles: DataFrame) -> np.ndarray:
    """Shingle counts of the whole corpus by bucket: a table of fixed size, summed in two steps."""
    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.int64) for x in group["counts"])
        return pa.table({"slice": group["slice"][:1], "part": group["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    parts = profiles.filter("slice is not null").select("slice", F.pmod(F.spark_partition_id(), F.lit(256)).alias("part"), "counts")
    kind = "slice int, part int, counts binary"
    whole = parts.groupBy("slice", "part").applyInArrow(add, kind).groupBy("slice").applyInArrow(add, kind)
    out = np.zeros(1 << SKETCH_BITS, np.int64)
    for row in whole.collect():
        out[row["slice"] << SLICE_BITS:(row["slice"] + 1) << SLICE_BITS] = np.frombuffer(row["counts"], np.int64)
    return out


def _prefixes(size: int, percent: int, frequencies: np.ndarray):
    """The rarest shingles of each set, of which every similar set shares one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, keys, at in _sets(batch, size):
                n = np.diff(at)
                row = np.repeat(np.arange(len(n)), n)
                often = frequencies[(keys >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
                typical = row_sums(often, at) // np.maximum(n, 1)
                order = np.lexsort((keys, often, row))
                place = np.arange(len(keys)) - at[row]
                chosen = np.flatnonzero(place <= n[row] - -(-percent * n[row] // 100))
                bounds = np.searchsorted(row[chosen], np.arange(len(n) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[a:b], "n": n.astype(np.int32), "typical": typical,
                    "keys": pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys[order[chosen]].view(np.int64)))})
    return run


def _full_sets(size: int):
    """Each document's shingles in ascending order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, keys, at in _sets(batch, size):
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")[a:b],
                                                  "shingles": pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(keys.view(np.int64)))})
    return run


@F.arrow_udf(T.IntegerType())
def _overlap(left: pa.Array, right: pa.Array) -> pa.Array:
    """Sizes of the intersections of sorted arrays."""
    out = []
    for a, b in zip(left, right):
        a, b = (x.values.to_numpy().view(np.uint64) for x in (a, b))
        at = np.searchsorted(a, b)
        out.append(int((a[np.minimum(at, len(a) - 1)] == b).sum()))
    return pa.array(out, pa.int32())


@F.arrow_udf(T.LongType())
def _bits_apart(left: pa.Array, right: pa.Array) -> pa.Array:
    """Differing bits of long signatures; halves of the longer one are first added up to the length of the other."""
    out = []
    for pair in zip(left, right):
        a, b = sorted((x.values.to_numpy() for x in pair), key=len)
        while len(b) > len(a):
            b = b[:len(b) // 2] ^ b[len(b) // 2:]
        out.append(int(np.bitwise_count((a ^ b).view(np.uint64)).sum()))
    return pa.array(out, pa.int64())


def _room(apart: Column, percent: int) -> Column:
    """Whether bit counts leave room for enough overlap: each differing bit takes a shingle that only one set has."""
    return F.floor((F.col("n_a") + F.col("n_b") - apart) / 2) >= _needed(F.col("n_a"), F.col("n_b"), percent)


def _may_link(percent: int) -> Column:
    """Whether the short signatures of a pair leave room for enough overlap."""
    apart = sum((F.bit_count(F.col("sign_a")[k].bitwiseXOR(F.col("sign_b")[k])) for k in range(SIGNATURE_BITS // 64)), F.lit(0))
    return _room(apart, percent)


def _links(pairs: DataFrame, bits: DataFrame, texts: DataFrame, percent: int, shingle: int) -> DataFrame:
    """Those of `pairs` (a, n_a, b, n_b) whose sets are similar, as (a, b); `bits` holds the long signatures."""
    pairs = written(pairs.select("a", "n_a", "b", "n_b").distinct(), "pairs")
    pairs = pairs.join(bits.toDF("a", "bits_a"), "a").join(bits.toDF("b", "bits_b"), "b")
    pairs = written(pairs.filter(_room(_bits_apart("bits_a", "bits_b"), percent)).select("a", "n_a", "b", "n_b"), "likely-pairs")
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = written(texts.join(ids, "doc_id").mapInArrow(_full_sets(shingle), "doc_id long, shingles array<long>"), "shingle-sets")
    return (pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .withColumn("shared", _overlap("set_a", "set_b"))
            .filter(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b"))


def similar_documents(docs: DataFrame, percent: int = 85, shingle: int = 4) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    Two documents link when their sets of `shingle`-word sequences (A-Z in lower
    case) have a Jaccard index of at least `percent` / 100.  Texts without words
    and null texts have empty sets and link with nothing.  Rows with one doc_id
    count as one document when links are followed; rows without an id stay
    outside all links and have no component_id.
    """
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = written(slim.mapInArrow(_profiles(shingle), "doc_id long, n long, set0 long, set1 long, signature array<long>, bits array<long>, slice int, counts binary"), "shingle-profiles")
    profiles = found.filter("slice is null").select("doc_id", "n", "set0", "set1")
    classes = written(profiles.filter("n > 0 and doc_id is not null").groupBy("set0", "set1", "n").agg(F.min("doc_id").alias("class_id")), "classes")

    # Copies leave after the texts have shrunk to their rarest shingles, so no text is shuffled.
    rare = slim.mapInArrow(_prefixes(shingle, percent, _frequencies(found)), "doc_id long, n int, typical long, keys array<long>")
    rare = written(rare.join(classes.select(F.col("class_id").alias("doc_id")).distinct(), "doc_id"), "rare-shingles")
    rare = rare.select("doc_id", "n", "typical", F.posexplode("keys").alias("place", "key"))
    # The smaller set of a similar pair has the shared shingle this early.
    early = F.col("place") <= F.col("n") - _needed(F.col("n"), F.col("n"), percent)
    shared = (rare.groupBy("key").agg(F.count("*").alias("sets"), F.max(early).alias("early"), F.max(F.struct("typical", (-F.col("doc_id")).alias("id"), "n")).alias("centre"))
              .filter("sets > 1 and early"))
    shared = written(shared.select("key", (-F.col("centre.id")).alias("b"), F.col("centre.n").alias("n_b")), "shared-shingles")
    tiles = written(rare.drop("typical").join(shared, "key"), "tiles")
    signs = written(found.select("doc_id", "signature").join(tiles.select("doc_id").distinct(), "doc_id"), "signatures")

    bits = found.filter("doc_id is not null and slice is null").select("doc_id", "bits")

    similar_size = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    star = tiles.filter("doc_id != b").select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), "b", "n_b").filter(similar_size).distinct()
    star = star.join(signs.toDF("a", "sign_a"), "a").join(signs.toDF("b", "sign_b"), "b").filter(_may_link(percent))
    groups = connected_components(_links(star, bits, slim, percent, shingle))

    # Pairs of one tile in different groups, the smaller set first.
    width = -math.log(percent / 100) * 1.01 if percent < 100 else 1.0
    members = (tiles.select("key", "doc_id", "n", "place").join(groups.toDF("doc_id", "component"), "doc_id", "left")
               .withColumn("component", F.coalesce("component", "doc_id")).withColumn("band", F.floor(F.log("n") / width)))
    members = written(members, "tile-members")
    open_ = members.groupBy("key").agg((F.min("component") != F.max("component")).alias("open")).filter("open").select("key")
    members = written(members.join(open_, "key").join(signs.withColumnRenamed("signature", "sign"), "doc_id"), "open-tiles")
    columns = ("doc_id", "n", "place", "component", "sign")
    small = members.select("key", "band", *[F.col(c).alias(f"{c}_a") for c in columns])
    large = members.select("key", F.explode(F.array("band", F.col("band") - 1)).alias("band"), *[F.col(c).alias(f"{c}_b") for c in columns])
    needed = _needed(F.col("n_a"), F.col("n_b"), percent)
    pairs = (small.join(large, ["key", "band"]).filter("component_a != component_b and (n_a < n_b or n_a = n_b and doc_id_a < doc_id_b)")
             .filter((F.col("place_a") <= F.col("n_a") - needed) & (F.col("place_b") <= F.col("n_b") - needed) & _may_link(percent))
             .select(F.col("doc_id_a").alias("a"), "n_a", F.col("doc_id_b").alias("b"), "n_b"))
    groups = connected_components(groups.toDF("a", "b").union(_links(pairs, bits, slim, percent, shingle)))

    # Rows of one document, or of one class, that differ are tied through their ids.
    classes = classes.join(groups.toDF("class_id", "component"), "class_id", "left").select("set0", "set1", "n", F.coalesce("component", "class_id").alias("component_id"))
    return (profiles.join(classes, ["set0", "set1", "n"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar documents among all documents."""
    return similar_documents(table(spark, folder, "documents"))
