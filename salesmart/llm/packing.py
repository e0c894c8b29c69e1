"""Best-fit packing of documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and a shorter first
one.  The pieces are then matched with the gaps of open sequences, longest
first: a sweep over the sizes finds for all pieces of one size the smallest
gaps that hold them, conflicts over a gap are settled by the pieces' ranks, the
gaps are updated, and the sweep repeats until no piece of the size is left.

Equal sizes are interchangeable, so the sweeps run over counts by size: at most
one count for each length, however many documents there are.  Spark numbers the
pieces of each size and gives every piece its place by that number.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import table, written
from salesmart.llm.tokens import encoder
from salesmart.llm.words import release_memory, row_groups, text_bytes


def token_pieces(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """`docs` (doc_id, text) as pieces of at most `size` tokens, each text closed by `end_id`.

    Columns: doc_id, piece (from 0), start (ids of the document before it),
    length and token_ids (little-endian unsigned 32-bit).  Null texts are empty
    and consist of `end_id` alone; repeated rows give pieces of their own.
    """
    kind = dict(docs.dtypes)["doc_id"]
    closing = np.array([end_id], "<u4").tobytes()

    names = ["doc_id", "piece", "start", "length", "token_ids"]

    def pieces(batch: pa.RecordBatch, encode: Callable) -> Iterator[pa.RecordBatch]:
        data, offsets = text_bytes(batch.column("text"))
        for first, last in row_groups(offsets, 1 << 20):
            ids, at = encode(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
            ids, rows = ids.astype("<u4", copy=False).tobytes(), []
            for row, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist()), first):
                text, n = ids[4 * a:4 * b] + closing, b - a + 1
                bounds = [0, *range(n % size or size, n + 1, size)]
                rows += [(row, k, a, b - a, text[4 * a:4 * b]) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(columns[0])), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int64()),
                 pa.array(columns[3], pa.int32()), pa.array(columns[4], pa.binary())], names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        for batch in batches:
            yield from pieces(batch, coder.encode)
        coder.forget()  # the worker may wait for its next task for long
        release_memory()

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length int, token_ids binary")


def best_fit(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Places for `counts[length]` pieces of each length in sequences of `size`.

    Returns runs (length, first rank, last rank, first sequence, offset): the
    pieces of that length with these ranks go, in order, to consecutive
    sequences from the first on, all at the same offset.
    """
    gaps: list[int] = []  # sizes of gaps that exist, ascending
    held: dict[int, list[tuple[int, int]]] = {}  # gap -> runs of sequences (first, count) with it
    runs, opened = [], 0

    def put(gap: int, run: tuple[int, int]) -> None:
        if gap:
            if gap not in held:
                held[gap] = []
                insort(gaps, gap)
            held[gap].append(run)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):  # no gap holds them: open as many sequences as these pieces fill
                fresh = -(-left // (size // length))
                put(size, (opened, fresh))
                opened += fresh
                continue
            gap = gaps[at]
            first, count = held[gap].pop()
            # What a piece leaves of the smallest gap is smaller still, so the next piece goes there while it fits.
            each = min(gap // length, left)
            used = min(count, left // each)
            if used < count:
                held[gap].append((first + used, count - used))
            if not held[gap]:
                del held[gap], gaps[at]
            for k in range(each):
                runs.append((length, rank, rank + used - 1, first, size - gap + k * length))
                rank += used
            put(gap - each * length, (first, used))
            left -= each * used
    return runs


def pack(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """`pieces` with sequence_id and offset added; `length` (1 to `size`) is the only column that it reads.

    Sequences are filled without gaps from offset 0.  Rows with equal lengths
    are told apart by their position, so repeated rows each get a place.
    """
    rows = written(pieces.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()), "pieces")
    # Ranks: by position within (length, part), after the counts of the length's earlier parts.
    sizes = rows.groupBy("length", "_part").agg(F.count("*").alias("n"))
    before = sizes.select("length", "_part", (F.sum("n").over(Window.partitionBy("length").orderBy("_part")) - F.col("n")).alias("_before"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # `size` rows at most
    runs = pieces.sparkSession.createDataFrame(best_fit(counts, size) or [(0, 0, 0, 0, 0)], "length int, _from long, _to long, _first long, _offset long")
    ranked = rows.withColumn("_at", F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row")) - 1)
    ranked = ranked.join(before, ["length", "_part"]).withColumn("_rank", F.col("_at") + F.col("_before"))
    # The runs depend on the lengths that occur, not on how many rows have them.
    placed = ranked.join(F.broadcast(runs), (ranked["length"] == runs["length"]) & ranked["_rank"].between(runs["_from"], runs["_to"]))
    return placed.select(*[rows[c] for c in pieces.columns], (F.col("_first") + F.col("_rank") - F.col("_from")).alias("sequence_id"),
                         F.col("_offset").alias("offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, doc_ids and token_ids in order; needs token_ids in `packed`."""
    parts = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "doc_id", "token_ids"))).alias("parts"))
    return parts.select("sequence_id", F.col("parts.doc_id").alias("doc_ids"),
                        F.aggregate("parts", F.lit(b""), lambda a, x: F.concat(a, x["token_ids"])).alias("token_ids"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with a checksum of each piece's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = token_pieces(table(spark, folder, "documents"), tokenizer)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))).select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset")
