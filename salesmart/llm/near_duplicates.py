"""Near-duplicate documents by MinHash with sequential Bayesian verification.

A signature holds the least value of each of many hash functions over a
document's word sequences; two documents agree in each place with a probability
equal to their Jaccard index.  Documents that agree in a whole band of places
meet.  Those that meet any other get a longer signature with one bit to a place.
Pairs are compared a batch of places at a time: after each one, the agreements
so far give a posterior for the pair's similarity, and pairs that are all but
surely below the threshold leave.  The full sets of the survivors decide.

Documents with equal sets count as one.  In each band's groups all members are
first compared with the most typical one, so that large groups of near copies
become one component without comparing all of their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.similar import shingle_sets
from salesmart.llm.tables import table, written
from salesmart.llm.words import mix, row_groups, text_bytes

#: With 24 bands of 6 places, a pair at a Jaccard index of 0.85 is missed once in 85,000.
BANDS, BAND_PLACES = 24, 6
#: 64-bit words of a long signature, and how many have been compared at each look at the posterior.
WORDS, LOOKS = 32, (8, 32)
#: Bits of the map of documents that need a long signature.
MAP_BITS = 1 << 26


def signatures(keys: np.ndarray, at: np.ndarray, places: int, seed: int) -> Iterator[np.ndarray]:
    """The least value of each of `places` hash functions over each non-empty set of hashed sequences."""
    draw = np.random.default_rng(seed)
    short = (mix(keys) >> np.uint64(32)).astype(np.uint32)
    for factor, shift in draw.integers(0, 1 << 32, (places, 2), np.uint32):
        yield np.minimum.reduceat(short * (factor | np.uint32(1)) + shift, at[:-1])


def least_agreements(percent: int, miss: float) -> list[tuple[int, int]]:
    """(bits compared, equal bits that a pair needs by then) after each batch.

    With fewer, the posterior probability of a similarity of `percent` / 100 or
    more is below `miss`; before any comparison all similarities are equally
    likely.  Bits of different values are equal every other time, so a similarity
    of s makes a share of (1 + s) / 2 equal.
    """
    def at_most(draws: int, share: float) -> np.ndarray:
        """The probabilities of at most 0, 1, ... hits."""
        return np.cumsum([math.exp(math.lgamma(draws + 1) - math.lgamma(k + 1) - math.lgamma(draws - k + 1) + k * math.log(share) + (draws - k) * math.log(1 - share))
                          for k in range(draws)])

    out = []
    for n in (64 * words for words in LOOKS):
        # After m equal bits of n, the weight of all shares above s is that of at most m hits in n + 1 draws at s.
        posterior = at_most(n + 1, min(1 + percent / 100, 2 - 1e-9) / 2) / np.maximum(at_most(n + 1, 0.5), 1e-300)
        out.append((n, int(np.argmax(posterior >= miss))))
    return out


def _plausible(percent: int, miss: float) -> Column:
    """Whether the long signatures in a0, a1, ... and b0, b1, ... pass all looks at the posterior."""
    apart = [F.bit_count(F.col(f"a{k}").bitwiseXOR(F.col(f"b{k}"))) for k in range(WORDS)]
    looks = [sum(apart[1:n // 64], apart[0]) <= n - least for n, least in least_agreements(percent, miss)]
    return reduce(Column.__and__, looks)


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, hashed sequences and offsets of groups of documents; documents without words have no sequences."""
    data, offsets = text_bytes(batch.column("text"))
    for a, b in row_groups(offsets):
        yield batch.column("doc_id")[a:b], *shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], size)


def _sketches(size: int):
    """Each document's set size, two sums that tell different sets apart, and the hash of each band."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, keys, at in _sets(batch, size):
                n = np.diff(at)
                full = np.flatnonzero(n)
                bands = mix(np.arange(BANDS, dtype=np.uint64) + np.zeros((len(full), 1), np.uint64))
                for k, place in enumerate(signatures(keys, np.append(at[:-1][full], len(keys)), BANDS * BAND_PLACES, 13)):
                    bands[:, k % BANDS] = mix(bands[:, k % BANDS] * np.uint64(31) + place)
                bounds = np.append(0, np.cumsum(n > 0)).astype(np.int32) * BANDS
                whole = [np.append(np.uint64(0), np.cumsum(mix(keys + np.uint64(seed)))) for seed in (1, 2)]
                yield pa.RecordBatch.from_pydict({"doc_id": ids, "n": n, **{f"set{k}": (x[at[1:]] - x[at[:-1]]).view(np.int64) for k, x in enumerate(whole)},
                                                  "bands": pa.ListArray.from_arrays(pa.array(bounds), pa.array(bands.view(np.int64).ravel()))})
    return run


def _details(size: int, wanted: np.ndarray):
    """Set and long signature of the documents whose `slot` is on the map `wanted`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column("slot").to_numpy()
            batch = batch.filter(pa.array((wanted[slot >> 3] >> (slot & 7) & 1).astype(bool)))
            for ids, keys, at in _sets(batch, size):
                full = np.flatnonzero(np.diff(at))
                bits = np.zeros((len(full), 64 * WORDS), bool)
                for k, place in enumerate(signatures(keys, np.append(at[:-1][full], len(keys)), 64 * WORDS, 17)):
                    bits[:, k] = place * np.uint32(0x9E3779B1) >> np.uint32(31)
                words = np.packbits(bits, axis=1).view(np.int64)
                sets = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(keys.view(np.int64)))
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(full)), sets.take(pa.array(full)), *(pa.array(words[:, k]) for k in range(WORDS))],
                                                 ["doc_id", "shingles", *(f"s{k}" for k in range(WORDS))])
    return run


def _map_of(ids: DataFrame) -> np.ndarray:
    """A map of fixed size with the slots of all `ids`; other ids may share their slots."""
    parts = ids.select((_slot() + 1).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    out = np.zeros(MAP_BITS // 8, np.uint8)
    for r in parts.collect():
        out[(r["part"] - 1) * len(r["bits"]):r["part"] * len(r["bits"])] = np.frombuffer(r["bits"], np.uint8)
    return out


def _slot() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(MAP_BITS))


def _marks(details: DataFrame, side: str) -> DataFrame:
    return details.select(F.col("doc_id").alias(side), *[F.col(f"s{k}").alias(f"{side}{k}") for k in range(WORDS)])


def _confirmed(pairs: DataFrame, details: DataFrame, percent: int) -> DataFrame:
    """Those of `pairs` (a, b) whose full sets are similar."""
    sets = details.select("doc_id", "shingles")
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b").withColumn("shared", F.size(F.array_intersect("left", "right")))
    return both.filter(100 * F.col("shared") >= percent * (F.size("left") + F.size("right") - F.col("shared"))).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = 85, shingle: int = 3, miss: float = 1e-5) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest doc_id that links lead to) and kept.

    Two documents link when their sets of `shingle`-word sequences (A-Z in lower
    case) have a Jaccard index of at least `percent` / 100, which is checked in
    full for every link.  `miss` is the posterior probability of similarity below
    which a pair is given up.  The smallest id of a component is kept.

    Texts without words and null texts have empty sets and link with nothing.
    Rows with one doc_id count as one document when links are followed; rows
    without an id stay outside all links, have no component_id and are kept.
    """
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = written(slim.mapInArrow(_sketches(shingle), "doc_id long, n long, set0 long, set1 long, bands array<long>"), "minhash-bands")
    profiles = found.select("doc_id", "n", "set0", "set1")
    classes = written(profiles.filter("n > 0 and doc_id is not null").groupBy("set0", "set1", "n").agg(F.min("doc_id").alias("class_id")), "equal-sets")

    # Groups of documents that agree in a band, each led by the member that meets most others over all bands.
    banded = found.join(classes.select(F.col("class_id").alias("doc_id")).distinct(), "doc_id").select("doc_id", "n", F.posexplode("bands").alias("band", "key"))
    banded = written(banded, "bands")
    groups = written(banded.groupBy("band", "key").agg(F.count("*").alias("members")).filter("members > 1"), "band-groups")
    members = written(banded.join(groups, ["band", "key"]), "band-members")
    typical = members.groupBy("doc_id").agg(F.sum("members").alias("met"))
    leaders = members.select("band", "key", "doc_id", "n").join(typical, "doc_id").groupBy("band", "key").agg(F.max(F.struct("met", (-F.col("doc_id")).alias("id"), "n")).alias("lead"))
    leaders = written(leaders.select("band", "key", (-F.col("lead.id")).alias("b"), F.col("lead.n").alias("m")), "band-leaders")

    # Texts are read again instead of shuffled; the map tells which of them matter.
    marks = ", ".join(f"s{k} long" for k in range(WORDS))
    details = slim.filter("doc_id is not null").withColumn("slot", _slot()).mapInArrow(_details(shingle, _map_of(members)), f"doc_id long, shingles array<long>, {marks}")
    details = written(details, "full-sets")
    close, plausible = (lambda n, m: 100 * F.least(n, m) >= percent * F.greatest(n, m)), _plausible(percent, miss)

    star = members.join(leaders, ["band", "key"]).filter(F.col("doc_id") != F.col("b")).filter(close("n", "m")).select(F.col("doc_id").alias("a"), "b")
    star = written(star.distinct(), "pairs-with-leaders").join(_marks(details, "a"), "a").join(_marks(details, "b"), "b").filter(plausible).select("a", "b")
    joined = connected_components(_confirmed(star, details, percent))

    # What is left: pairs of one group that the leaders have not joined.
    members = members.select("band", "key", "doc_id", "n").join(joined.toDF("doc_id", "component"), "doc_id", "left")
    members = written(members.withColumn("component", F.coalesce("component", "doc_id")), "joined-members")
    parted = members.groupBy("band", "key").agg((F.min("component") != F.max("component")).alias("parted")).filter("parted").select("band", "key")
    members = written(members.join(parted, ["band", "key"]), "parted-groups")
    left, right = (members.select("band", "key", F.col("doc_id").alias(side), F.col("n").alias(f"n_{side}"), F.col("component").alias(f"component_{side}"))
                   .join(_marks(details, side), side).join(found.select(F.col("doc_id").alias(side), F.col("bands").alias(f"bands_{side}")), side) for side in "ab")
    # A pair counts in the first band that it shares.  A lambda keeps Spark from compiling the whole join as one method, too long to run fast.
    new = F.forall(F.slice("bands_a", F.lit(1), F.col("band")), lambda key: ~F.array_contains("bands_b", key))
    pairs = left.join(right, ["band", "key"]).filter((F.col("component_a") != F.col("component_b")) & (F.col("a") < F.col("b")) & close("n_a", "n_b") & plausible & new)
    pairs = written(pairs.select("a", "b").distinct(), "plausible-pairs")
    joined = connected_components(joined.toDF("a", "b").union(_confirmed(pairs, details, percent)))

    classes = classes.join(joined.toDF("class_id", "component"), "class_id", "left").select("set0", "set1", "n", F.coalesce("component", "class_id").alias("component"))
    out = profiles.join(classes, ["set0", "set1", "n"], "left").withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")))
    return out.select("doc_id", F.col("n").alias("n_shingles"), "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all documents of a folder of tables."""
    return near_duplicates(table(spark, folder, "documents"))
