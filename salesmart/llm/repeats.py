"""Removal of passages that stand anywhere else in the corpus.

Every run of `min_words` consecutive words is a window, and each word of a
window that also starts somewhere else is removed.  To avoid comparing all
windows, each one is known by its anchor, the eight-word sequence in it with the
smallest hash: equal windows have equal anchors, and neighbouring windows mostly
share one.  Runs of windows with one anchor are counted first; single windows
are compared only where runs with equal anchors differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import numbered, settled, table, written
from salesmart.llm.words import SpanHash, Words, mix, row_groups, text_bytes

ANCHOR_WORDS = 8
#: Low bits that hold a position while anchors are chosen; the hash keeps the others.
_PLACE = np.uint64((1 << 28) - 1)
_NONE = np.uint64((1 << 64) - 1)


def anchored_runs(words: Words, size: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: row, first word in its text, number of windows, anchor, content."""
    n, span = len(words), min(ANCHOR_WORDS, size)
    starts = words.windows(size)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    sums = SpanHash(words.hashes(), 2)
    at = np.arange(n - span + 1)
    grams = sums.spans(at, at + span)
    # Smallest hash in a window, the last place among equals, by doubling the width.
    least = np.full(n, _NONE)
    least[:len(grams)] = (grams & ~_PLACE) | (_PLACE - at.astype(np.uint64))
    width, reach = size - span + 1, 1
    while reach * 2 <= width:
        least[:-reach] = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    place = (_PLACE - (np.minimum(least[starts], least[starts + width - reach]) & _PLACE)).astype(np.int64)
    new = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    first, last, place = starts[new], starts[np.append(new[1:], len(starts)) - 1], place[new]
    content = mix(sums.spans(first, last + size) + (place - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    row = np.searchsorted(words.first, first, "right") - 1
    return row, first - words.first[row], last - first + 1, grams[place], content


def _groups(batch: pa.RecordBatch) -> Iterator[tuple[int, int, Words]]:
    data, offsets = text_bytes(batch.column("text"))
    for a, b in row_groups(offsets):
        yield a, b, Words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])


def _spans(column: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray, pa.StructArray]:
    """First window (among all words of the group) and number of windows of each listed run."""
    column = column.fill_null([]) if column.null_count else column
    runs, sizes = column.flatten(), np.diff(column.offsets.to_numpy())
    return np.repeat(words.first[:-1], sizes) + runs.field("first").to_numpy(), runs.field("windows").to_numpy(), runs


def _cut(size: int):
    """Text without the words that the listed runs of windows cover, and its numbers of words."""
    kind = pa.struct([("text", pa.string()), ("words", pa.int64()), ("removed", pa.int64())])

    def run(texts: pa.Array, spans: pa.Array) -> pa.Array:
        parts = []
        for a, b, words in _groups(pa.RecordBatch.from_arrays([texts], ["text"])):
            first, windows, _ = _spans(spans[a:b], words)
            n = len(words)
            covered = np.cumsum(np.bincount(first, minlength=n + 1) - np.bincount(first + windows + size - 1, minlength=n + 1))[:n] > 0
            # A removed word goes with the white space up to the next word or the text's end.
            ends = np.append(words.starts[1:], len(words.data))
            last = words.first[1:][words.counts > 0] - 1
            ends[last] = words.offsets[1:][words.counts > 0]
            change = np.zeros(len(words.data) + 1, np.int64)
            change[words.starts[covered]] += 1
            change[ends[covered]] -= 1
            keep = np.cumsum(change)[:-1] == 0
            bounds = np.append(0, np.cumsum(keep))[words.offsets]
            text = pa.LargeStringArray.from_buffers(b - a, pa.py_buffer(bounds), pa.py_buffer(words.data[keep].tobytes())).cast(pa.string())
            removed = np.append(0, np.cumsum(covered))[words.first]
            parts.append(pa.StructArray.from_arrays([text, pa.array(words.counts, pa.int64()), pa.array(np.diff(removed), pa.int64())], fields=list(kind)))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return F.arrow_udf(run, "text string, words long, removed long")


def remove_repeats(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """`docs` with repeated passages cut out of `text`, and columns n_words and n_removed.

    All occurrences go, the first included; white space around kept words stays.
    Null texts become empty ones without words; repeated rows repeat each
    other.
    """
    whole = numbered(docs)
    texts = whole.select("row", "doc.text")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("row").to_numpy()
            for a, _, words in _groups(batch):
                row, first, windows, anchor, content = anchored_runs(words, min_words)
                yield pa.RecordBatch.from_pydict({"row": ids[row + a], "first": first.astype(np.int32), "windows": windows.astype(np.int32),
                                                  "anchor": anchor.view(np.int64), "content": content.view(np.int64)})

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("row").to_numpy()
            for a, b, words in _groups(batch):
                first, count, spans = _spans(batch.column("runs")[a:b], words)
                at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                row = np.searchsorted(words.first, at, "right") - 1
                keys = [SpanHash(words.hashes(seed), seed).spans(at, at + min_words).view(np.int64) for seed in (0, 4)]
                alone = np.repeat(spans.field("alone").to_numpy(zero_copy_only=False), count)
                yield pa.RecordBatch.from_pydict({"key": keys[0], "key2": keys[1], "row": ids[row + a], "first": (at - words.first[row]).astype(np.int32), "alone": alone})

    def repeated_spans() -> DataFrame:
        found = texts.mapInArrow(runs, "row long, first int, windows int, anchor long, content long")
        anchors = found.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("content") == F.max("content")).alias("same")).filter("n > 1")
        # Written first, so that the join below can split the rows of a frequent anchor.
        anchors = written(anchors.select("anchor", "same"), "anchors")
        found = written(found.join(anchors, "anchor"), "repeated-anchors")

        # Runs with equal contents are repeats as they stand; where an anchor has several contents, one run stands for each.
        contents = (found.groupBy("anchor", "content", "same")
                    .agg(F.count("*").alias("copies"), F.min(F.struct("row", "first", "windows")).alias("at")))
        chosen = contents.filter("not same").groupBy("at.row").agg(F.collect_list(F.struct("at.first", "at.windows", (F.col("copies") == 1).alias("alone"))).alias("runs"))
        single = written(texts.join(chosen, "row").mapInArrow(windows, "key long, key2 long, row long, first int, alone boolean"), "windows")
        twice = single.groupBy("key", "key2").agg(F.count("*").alias("n")).filter("n > 1")

        spans = (found.join(contents.filter("copies > 1"), ["anchor", "content"], "left_semi").select("row", "first", "windows")
                 .unionByName(single.filter("alone").join(twice, ["key", "key2"], "left_semi").select("row", "first", F.lit(1).alias("windows"))))
        return spans.groupBy("row").agg(F.collect_list(F.struct("first", "windows")).alias("runs"))

    spans = settled(repeated_spans, "repeated-spans")
    cut = whole.join(spans, "row", "left").select("doc", _cut(min_words)(F.col("doc.text"), F.col("runs")).alias("cut"))
    added = {"text": "cut.text", "n_words": "cut.words", "n_removed": "cut.removed"}
    kept = [F.col(added[c]).alias(c) if c in added else F.col("doc")[c].alias(c) for c in docs.columns]
    return cut.select(*kept, *[F.col(x).alias(c) for c, x in added.items() if c not in docs.columns])


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without repeated passages: counts and a digest of the kept words."""
    cut = remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace("text", r"[\x09-\x0D\x20]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))
