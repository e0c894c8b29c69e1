"""Quality rules: repetition inside a document and lines repeated across a host.

Lines are normalised (lower case A-Z, white space between words ignored) and
hashed; a line found in more than `max_documents` different texts of one host,
and in more than `max_share` of that host's texts, is boilerplate and removed.
Documents left with less than `min_left` of their words are depleted and rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.tables import table, written
from salesmart.llm.words import SpanHash, Words, mix, row_groups, row_sums, text_bytes

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_PROFILE = f"host string, text_hash long, {', '.join(f'{c} long' for c in _COUNTS)}, lines array<long>"


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Whether each key stands anywhere else in `keys`."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:]] |= same
    out[order[:-1]] |= same
    return out


def _lines(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Lines with a word: their row, first word, word after the last, exact hash, normalised hash, first byte and byte after the line break."""
    breaks = np.flatnonzero(words.data == 10)
    starts = np.unique(np.concatenate([words.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(words.data)]
    after = np.append(starts[1:], len(words.data))
    ends = after - (words.data[after - 1] == 10)
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    full = last > first
    starts, ends, after, first, last = starts[full], ends[full], after[full], first[full], last[full]
    row = np.searchsorted(words.offsets, starts, "right") - 1
    return row, first, last, words.bytes_hash().spans(starts, ends), SpanHash(hashes).spans(first, last), starts, after


def _profile(data: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    words = Words(data, offsets)
    plain = words.hashes()
    rows = words.rows()
    starts = words.windows(5)
    windows = SpanHash(plain).spans(starts, starts + 5)
    twice = starts[_repeats(mix(windows + rows[starts].astype(np.uint64)))] if len(starts) else starts
    opened = np.bincount(twice, minlength=len(words) + 1) - np.bincount(twice + 5, minlength=len(words) + 1)
    row, _, _, exact, normal, _, _ = _lines(words, Words(data, offsets, lower=True).hashes())
    again = np.ones(len(row), bool)
    again[np.unique(mix(exact + row.astype(np.uint64)), return_index=True)[1]] = False
    # One entry for each different line of a text.
    at = np.sort(np.unique(mix(normal + row.astype(np.uint64)), return_index=True)[1])
    n = len(offsets) - 1
    bounds = np.concatenate([[0], np.cumsum(np.bincount(row[at], minlength=n))]).astype(np.int32)
    return {
        "n_words": words.counts.astype(np.int64),
        "word_chars": row_sums(words.inside & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": row_sums(_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(row[again], minlength=n),
        "n_repeat_words": row_sums(np.cumsum(opened[:-1]) > 0, words.first),
        "lines": pa.ListArray.from_arrays(pa.array(bounds), pa.array(normal[at].view(np.int64))),
    }


def _profiles(batches):
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for a, b in row_groups(offsets):
            found = _profile(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            yield pa.RecordBatch.from_pydict(
                {"host": batch.column("host")[a:b], "text_hash": batch.column("text_hash")[a:b], **found})


@F.arrow_udf(T.StructType().add("text", "string").add("words", "long"))
def _without(texts: pa.Array, common: pa.Array) -> pa.Array:
    """Texts without the lines whose normalised hashes are listed, and the number of words left."""
    kind, parts = pa.struct([("text", pa.string()), ("words", pa.int64())]), []
    data, offsets = text_bytes(texts)
    for a, b in row_groups(offsets):
        part, at = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        words, listed = Words(part, at), common[a:b].fill_null([])
        row, first, last, _, normal, starts, after = _lines(words, Words(part, at, lower=True).hashes())
        rows = np.repeat(np.arange(b - a, dtype=np.uint64), np.diff(listed.offsets.to_numpy()))
        gone = np.isin(mix(normal + row.astype(np.uint64)), mix(listed.flatten().to_numpy().view(np.uint64) + rows))
        change = np.zeros(len(part) + 1, np.int64)
        change[starts[gone]] += 1
        np.subtract.at(change, after[gone], 1)
        keep = np.cumsum(change)[:-1] == 0
        bounds = np.append(0, np.cumsum(keep))[at]
        text = pa.LargeStringArray.from_buffers(b - a, pa.py_buffer(bounds), pa.py_buffer(part[keep].tobytes())).cast(pa.string())
        left = words.counts - np.bincount(row[gone], (last - first)[gone], b - a).astype(np.int64)
        parts.append(pa.StructArray.from_arrays([text, pa.array(left, pa.int64())], fields=list(kind)))
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def quality_rules(docs: DataFrame, host: str = "source", max_documents: int = 20, max_share: float = 0.01,
                  min_left: float = 0.5) -> DataFrame:
    """One row per document with its counts, the verdict `kept` and its text without boilerplate lines.

    Columns: doc_id, n_words, word_chars (code points in words), n_symbols,
    n_dup_lines, n_repeat_words (words in five-word windows found twice in the
    text), n_left (words of the text that is left), base_failed, kept, text.
    All counts but n_left are those of the whole text.
    Copies of a text count once when a line's documents are counted, so a
    document isn't rejected for having copies.  Null texts are empty; rows
    without a host are those of the host ""; repeated rows are judged alike.
    An empty or very short text fails the base rules.
    """
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), "text",
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    found = written(slim.select("host", "text_hash", "text").mapInArrow(_profiles, _PROFILE), "line-profiles")
    lines = found.select("host", "text_hash", F.explode("lines").alias("line")).distinct()
    texts = found.groupBy("host").agg(F.countDistinct("text_hash").alias("texts"))
    common = (lines.groupBy("host", "line").agg(F.count("*").alias("documents"))
              .filter(F.col("documents") > max_documents)
              .join(texts, "host").filter(F.col("documents") > F.col("texts") * max_share))
    common = lines.join(common.select("host", "line"), ["host", "line"], "left_semi").groupBy("host", "text_hash").agg(F.collect_list("line").alias("common"))
    # Equal texts of a host have equal counts and lose equal lines. Written first, so that the join below can split the rows of a frequent text.
    counts = found.groupBy("host", "text_hash").agg(*[F.first(c).alias(c) for c in _COUNTS])
    counts = written(counts.join(common, ["host", "text_hash"], "left"), "text-counts")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (slim.join(counts, ["host", "text_hash"], "left").withColumn("left", _without("text", "common"))
            .select("doc_id", *_COUNTS, F.col("left.words").alias("n_left"), failed.alias("base_failed"),
                    (~failed & (F.col("left.words") >= min_left * F.col("n_words"))).alias("kept"), F.col("left.text").alias("text")))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules over all documents of a folder of tables."""
    return quality_rules(table(spark, folder, "documents")).select("doc_id", *_COUNTS, "base_failed", "kept", "n_left")
