"""Sampled segmentations of text into the pieces of a SentencePiece model.

Every word has a lattice of the pieces that can spell it.  A forward pass sums
the weights of all ways to reach each character, and pieces are then drawn
backward from the word's end in proportion to them.  The draws depend only on a
seed, the row's key and the place in the text, so a row is always segmented
alike, however the table is partitioned.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import table
from salesmart.llm.tokens import ragged
from salesmart.llm.words import SpanHash, byte_values, mix, row_groups, row_sums, text_bytes


class PieceModel:
    """Samples pieces of texts and turns them back; blanks stand for the model's word-boundary sign.

    Characters without a piece, that sign itself among them, are spelt in byte
    pieces, so decoding gives back the text exactly.  Piece weights follow
    Zipf's law over the model's ranks, raised to `1 / temperature`.
    """

    def __init__(self, path: str, temperature: float = 1.0):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        self.spelt = [b""] * size
        self.byte_ids = np.zeros(256, np.int32)
        ids = []
        for k in range(size):
            if model.is_byte(k):
                value = int(model.id_to_piece(k)[3:5], 16)
                self.spelt[k], self.byte_ids[value] = bytes([value]), k
            elif not (model.is_control(k) or model.is_unknown(k) or model.is_unused(k)):
                self.spelt[k] = model.id_to_piece(k).replace("▁", " ").encode()
                ids.append(k)
        ranks = np.argsort(np.argsort([-model.get_score(k) for k in ids], kind="stable"))
        data = np.frombuffer(b"".join(self.spelt[k] for k in ids), np.uint8)
        ends = np.cumsum([len(self.spelt[k]) for k in ids])
        keys = SpanHash(byte_values(5)[data], 5).spans(np.append(0, ends[:-1]), ends)
        order = np.argsort(keys)
        self._keys, self._ids = keys[order], np.array(ids, np.int32)[order]
        self._logs = (-np.log(ranks + 10.0) / temperature)[order].astype(np.float32)
        self._maybe = np.zeros(1 << 22, bool)  # first bits of the pieces' hashes: rules out most of what is no piece
        self._maybe[(keys >> np.uint64(42)).astype(np.int64)] = True
        self._rare = -(np.log(size) + 5) / temperature
        self.longest = max(len(self.spelt[k].decode()) for k in ids)
        self.sizes = np.array([len(x) for x in self.spelt])
        self.bytes = np.frombuffer(b"".join(self.spelt), np.uint8)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def _lattice(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Of some words laid end to end: first character of each, byte of each character, and for each
        character after which a piece may end the cumulative shares and ids of the pieces by length."""
        text = data[ragged(starts, ends - starts)]
        chars = np.flatnonzero((text & 0xC0) != 0x80)
        first = np.searchsorted(chars, np.cumsum(ends - starts) - (ends - starts))
        sizes = np.diff(np.append(first, len(chars)))
        inside = np.arange(len(chars)) - np.repeat(first, sizes) + 1  # characters of the word up to here
        at = np.append(chars, len(text))
        sums = SpanHash(byte_values(5)[text], 5)
        logs = np.full((len(chars), self.longest), -np.inf, np.float32)
        ids = np.full((len(chars), self.longest), -1, np.int32)
        for n in range(1, self.longest + 1):
            last = np.flatnonzero(inside >= n)
            keys = sums.spans(at[last - n + 1], at[last + 1])
            maybe = self._maybe[(keys >> np.uint64(42)).astype(np.int64)]
            keys, last = keys[maybe], last[maybe]
            place = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            known = self._keys[place] == keys
            logs[last[known], n - 1], ids[last[known], n - 1] = self._logs[place[known]], self._ids[place[known]]
        logs[ids[:, 0] < 0, 0] = self._rare
        # Forward pass: reached[k] sums all ways to spell the word up to its k-th character.
        reached = np.zeros(len(chars), np.float32)
        order = np.argsort(-sizes, kind="stable")
        longer = np.searchsorted(-sizes[order], -np.arange(1, sizes.max(initial=0) + 1), "right")
        for k, count in enumerate(longer.tolist()):
            here = first[order[:count]] + k
            reach = min(k + 1, self.longest)
            ways = logs[here, :reach]
            for n in range(1, min(k, reach) + 1):
                ways[:, n - 1] += reached[here - n]
            most = ways.max(1)
            shares = np.cumsum(np.exp(ways - most[:, None]), 1)
            reached[here] = most + np.log(shares[:, -1])
            logs[here, :reach] = shares / shares[:, -1:]
            logs[here, reach:] = 2.0
        return first, sizes, at, logs, ids

    def sample(self, data: np.ndarray, offsets: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and the offset of each text's first; `keys` seed the draws."""
        full = np.flatnonzero(np.diff(offsets))
        data = np.insert(data, offsets[full], 32)  # every text opens with a blank, as in the model
        offsets = offsets + np.append(0, np.cumsum(np.diff(offsets) > 0))
        if not len(data):
            return np.zeros(0, np.int32), offsets
        cut = data == 32
        cut[1:] &= data[:-1] != 32
        cut[offsets[full]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        _, some, which = np.unique(SpanHash(byte_values(5)[data], 5).spans(starts, ends), return_index=True, return_inverse=True)
        first, sizes, at, shares, ids = self._lattice(data, starts[some], ends[some])
        row = np.searchsorted(offsets, starts, "right") - 1
        seed = keys[row] - offsets[row].astype(np.uint64)
        shift = starts - at[first[which]]  # from a byte of the lattice to the same byte of this word
        begin, here = first[which], first[which] + sizes[which] - 1
        out = np.full(len(data), -1, np.int32)
        while len(here):
            end = at[here + 1] + shift
            draw = (mix(seed + end.astype(np.uint64)) >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
            length = (shares[here] <= draw[:, None]).sum(1)  # pieces of one character more than this
            start = at[here - length] + shift
            chosen = ids[here, length]
            out[start] = chosen
            spelt = np.flatnonzero(chosen < 0)
            if len(spelt):
                raw = ragged(start[spelt], end[spelt] - start[spelt])
                out[raw] = self.byte_ids[data[raw]]
            here = here - length - 1
            left = here >= begin
            seed, shift, begin, here = seed[left], shift[left], begin[left], here[left]
        return out[out >= 0], np.append(0, np.cumsum(row_sums(out >= 0, offsets)))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts in a row, without their opening blanks, and the offset of each text."""
        data = self.bytes[ragged(self.starts[ids], self.sizes[ids])]
        at = np.append(0, np.cumsum(row_sums(self.sizes[ids], offsets)))
        opening = at[:-1][np.diff(at) > 0]
        return np.delete(data, opening), at - np.append(0, np.cumsum(np.diff(at) > 0))


@lru_cache(maxsize=2)
def piece_model(path: str, temperature: float) -> PieceModel:
    return PieceModel(path, temperature)


def sample_pieces(docs: DataFrame, model: str, seed: int = 0, temperature: float = 1.0, key: str = "doc_id") -> DataFrame:
    """One row per document: `key`, n_pieces, piece_ids, and whether decoding them gives the text back.

    Null and empty texts have no pieces.  Rows with equal keys and texts are
    segmented alike.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model, temperature)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            seeds = mix(batch.column("seed").to_numpy().view(np.uint64) + np.uint64(seed))
            for a, b in row_groups(offsets, 4 << 20):
                text, at = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                ids, bounds = pieces.sample(text, at, seeds[a:b])
                back, ends = pieces.decode(ids, bounds)
                same = np.zeros(b - a, bool)
                if np.array_equal(ends, at):
                    same = row_sums(back != text, at) == 0
                yield pa.RecordBatch.from_pydict({
                    "key": batch.column("key")[a:b], "n_pieces": np.diff(bounds),
                    "piece_ids": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)), "lossless": same})

    slim = docs.select(F.col(key).alias("key"), F.xxhash64(key).alias("seed"), "text")
    found = slim.mapInArrow(run, f"key {dict(slim.dtypes)['key']}, n_pieces long, piece_ids array<int>, lossless boolean")
    return found.withColumnRenamed("key", key)


def decode_pieces(encoded: DataFrame, model: str, column: str = "piece_ids", key: str = "doc_id") -> DataFrame:
    """The texts (`key`, text) that arrays of piece ids stand for; null arrays give empty texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model, 1.0)
        for batch in batches:
            texts = [b"".join(pieces.spelt[k] for k in x or [])[1:].decode() for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_pydict({"key": batch.column("key"), "text": texts})

    slim = encoded.select(F.col(key).alias("key"), F.col(column).alias("ids"))
    return slim.mapInArrow(run, f"key {dict(slim.dtypes)['key']}, text string").withColumnRenamed("key", key)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled segmentations of all documents."""
    return sample_pieces(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
