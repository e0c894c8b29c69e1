"""Ranked full-text search over buckets of impact vectors.

A document's vector has one whole number for each term that a query may ask for:
the term's weight times how strongly the document shows it.  A query's score is
the sum over its terms.  Every task orders its vectors by length and takes them
in buckets, longest first.  By the Cauchy-Schwarz inequality a bucket's longest
vector bounds all scores in it, so a query passes over buckets that can't reach
its tenth-best score so far.  Inside a bucket, the highest number of each term
tells which of the query's terms a document needs to have one of; only such
documents are scored, exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import table, written
from salesmart.llm.words import Words, different, row_groups, text_bytes

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII, A-Z in lower case; other bytes part them.
_TERM = np.full(256, 32, np.uint8)
_TERM[48:58], _TERM[97:123], _TERM[128:] = np.arange(48, 58), np.arange(97, 123), np.arange(128, 256)
_TERM[65:91] = np.arange(97, 123)

#: Vectors in a bucket, and the longest of all documents, from which the first thresholds come.
BUCKET_ROWS, FIRST_ROWS = 2048, 1024


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in order, and the offset of each text's first."""
    words = Words(_TERM[data], offsets)
    return words.hashes(), words.first


def weight(documents: int, holding: int) -> int:
    """How much a term counts that `holding` of all documents have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        found, first = terms(data, offsets)
        yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(np.repeat(np.arange(len(batch)), np.diff(first)))), pa.array(found.view(np.int64))], ["item_id", "term"])


def _counter(vocabulary: np.ndarray):
    """Each document's number of terms, and how often it holds each term of the vocabulary (by its place there)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in row_groups(offsets):
                found, first = terms(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                place = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
                known = vocabulary[place] == found
                keys = np.sort((np.repeat(np.arange(b - a), np.diff(first)) * len(vocabulary) + place)[known])
                start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
                row, term = np.divmod(keys[start], len(vocabulary))
                bounds = pa.array(np.searchsorted(row, np.arange(b - a + 1)).astype(np.int32))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[a:b], "n": np.diff(first), "terms": pa.ListArray.from_arrays(bounds, pa.array(term.astype(np.int32))),
                    "counts": pa.ListArray.from_arrays(bounds, pa.array(np.diff(start, append=len(keys)).astype(np.int32)))})
    return run


def _impacts(weights: np.ndarray, documents: int, length: int):
    """The impact vectors with their Euclidean lengths; terms without weight are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("terms").offsets.to_numpy())
            row = np.repeat(np.arange(len(batch)), sizes)
            term, count = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            norm = 10 + 90 * batch.column("n").to_numpy() * documents // length
            impact = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * norm[row]))
            row, term, impact = (x[impact > 0] for x in (row, term, impact))
            bounds = pa.array(np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "length": np.sqrt(np.bincount(row, impact.astype(float) ** 2, len(batch))),
                "terms": pa.ListArray.from_arrays(bounds, pa.array(term.astype(np.int32))), "impacts": pa.ListArray.from_arrays(bounds, pa.array(impact))})
    return run


class Bucket:
    """Some impact vectors, by document and by term."""

    def __init__(self, ids: np.ndarray, first: np.ndarray, terms: np.ndarray, impacts: np.ndarray, vocabulary: int):
        self.ids, self.first, self.terms, self.impacts = ids, first, terms, impacts
        order = np.argsort(terms, kind="stable")
        self.holders = np.repeat(np.arange(len(ids)), np.diff(first))[order]
        self.of_term = np.searchsorted(terms[order], np.arange(vocabulary + 1))
        self.highest = np.zeros(vocabulary, np.int64)
        np.maximum.at(self.highest, terms, impacts)

    def reaching(self, query: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of all documents that score at least `least` (above 0) for the query's terms."""
        highest = self.highest[query]
        order = np.argsort(-highest)
        # Documents with none of the terms up to here score less than `least`, whatever else they hold.
        rest = np.cumsum(highest[order][::-1])[::-1]
        needed = query[order[rest >= least]]
        found = different(np.concatenate([self.holders[self.of_term[t]:self.of_term[t + 1]] for t in needed] or [np.zeros(0, np.int64)]))
        if not len(found):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        sizes = self.first[found + 1] - self.first[found]
        ends = np.cumsum(sizes)
        at = np.repeat(self.first[found] - ends + sizes, sizes) + np.arange(ends[-1])
        asked = np.zeros(len(self.highest), bool)
        asked[query] = True
        scores = np.add.reduceat(np.where(asked[self.terms[at]], self.impacts[at], 0), ends - sizes)
        good = scores >= least
        return scores[good], self.ids[found[good]]


def _search(queries: list[np.ndarray], least: np.ndarray, vocabulary: int, k: int):
    """Each query's best documents of a partition: the place of the query, doc_id and score."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits = least.copy()
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        for batch in batches:  # in order of falling length
            ids, lengths, lists = batch.column("doc_id").to_numpy(), batch.column("length").to_numpy(), batch.column("terms")
            first = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            terms_, impacts = lists.flatten().to_numpy(), batch.column("impacts").flatten().to_numpy()
            for a in range(0, len(ids), BUCKET_ROWS):
                reach, b = lengths[a] * (1 + 1e-9), min(a + BUCKET_ROWS, len(ids))
                open_ = [q for q, asked in enumerate(queries) if math.sqrt(len(asked)) * reach >= limits[q]]
                if not open_:
                    break
                at = slice(first[a], first[b])
                bucket = Bucket(ids[a:b], first[a:b + 1] - first[a], terms_[at], impacts[at], vocabulary)
                for q in open_:
                    scores, found = bucket.reaching(queries[q], limits[q])
                    if len(found):
                        scores, found = np.append(best[q][0], scores), np.append(best[q][1], found)
                        top = np.lexsort((found, -scores))[:k]
                        best[q] = scores[top], found[top]
                        if len(top) == k:
                            limits[q] = max(limits[q], scores[top[-1]])
        yield pa.RecordBatch.from_pydict({"query": np.repeat(np.arange(len(best), dtype=np.int32), [len(x) for x, _ in best]),
                                          "doc_id": np.concatenate([x for _, x in best]), "score": np.concatenate([x for x, _ in best])})
    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _search_block(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The search for a bounded number of items and terms, which every task holds whole."""
    held = asked.groupBy("item_id").agg(F.collect_list("term").alias("terms")).orderBy("item_id").collect()
    vocabulary = different(np.array([t for r in held for t in r["terms"]], np.int64).view(np.uint64))
    queries = [np.searchsorted(vocabulary, np.array(r["terms"], np.int64).view(np.uint64)) for r in held]
    counted = written(docs.mapInArrow(_counter(vocabulary), "doc_id long, n long, terms array<int>, counts array<int>"), "term-counts")
    n, length = counted.filter("n > 0").agg(F.count("*"), F.sum("n")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[r["term"]] = weight(n, r["count"])
    vectors = written(counted.filter("n > 0 and doc_id is not null").mapInArrow(_impacts(weights, n, length or 1), "doc_id long, length double, terms array<int>, impacts array<long>"), "impact-vectors")

    kind, least = "query int, doc_id long, score long", np.ones(len(queries), np.int64)
    longest = vectors.orderBy(F.desc("length"), "doc_id").limit(FIRST_ROWS)
    for r in _best(longest.mapInArrow(_search(queries, least, len(vocabulary), k), kind), k).filter(F.col("rank") == k).collect():
        least[r["query"]] = r["score"]
    found = _best(vectors.sortWithinPartitions(F.desc("length")).mapInArrow(_search(queries, least, len(vocabulary), k), kind), k)
    names = docs.sparkSession.createDataFrame([(q, r["item_id"]) for q, r in enumerate(held)], "query int, item_id long")
    return found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10, block_terms: int = 1_000_000) -> DataFrame:
    """The k best documents for each item's text: item_id, rank (from 1), doc_id, score; only scores above 0.

    `docs` has doc_id and text, `items` item_id and text, with whole numbers as
    ids.  A term that an item repeats counts once; rows with one item_id are one
    item.  Equal scores go by ascending doc_id.  Null texts have no terms.  Rows
    of `docs` without an id count towards the terms' weights but are never
    found; repeated rows are documents of their own.  Items are searched in
    blocks of about `block_terms` terms, so any number of them will do.
    """
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("item_id is not null")
    asked = written(asked.mapInArrow(_query_terms, "item_id long, term long").distinct(), "query-terms")
    blocks = -(-asked.count() // block_terms)
    out = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        out = out.unionByName(_search_block(slim, asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), k))
    return out


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
