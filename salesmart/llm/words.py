"""Words and word hashes of whole Arrow batches, computed with NumPy.

A word is a run of bytes other than the six ASCII white-space characters
(blank and ``\\x09`` to ``\\x0D``).  Spans of bytes or words are hashed with
a polynomial over 64-bit integers, so any span costs the same once the
running sums of its batch are known.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in groups of rows of about this many bytes.
GROUP_BYTES = 1 << 19

_BITS = 16
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (the usual xor-multiply finish)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@cache
def byte_values(seed: int) -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed * 7919))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & _MASK, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


@cache
def _low_powers(seed: int) -> tuple[int, np.ndarray, int, np.ndarray]:
    base = (0x5851F42D4C957F2D + 16 * seed) | 5
    inverse = pow(base, -1, 1 << 64)
    return base, _powers(base, 1 << _BITS), inverse, _powers(inverse, 1 << _BITS)


def different(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order (a sort: faster here than NumPy's hashing)."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


class SpanHash:
    """Hashes of any spans of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray, seed: int = 0):
        base, low, inverse, self._low_inverse = _low_powers(seed)
        blocks = (len(values) >> _BITS) + 1
        high = _powers(pow(base, 1 << _BITS, 1 << 64), blocks)
        self._high_inverse = _powers(pow(inverse, 1 << _BITS, 1 << 64), blocks)
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        for k in range(blocks):
            part = values[k << _BITS:(k + 1) << _BITS]
            np.multiply(part, low[:len(part)] * high[k], out=self._sums[1 + (k << _BITS):1 + (k << _BITS) + len(part)])
        np.cumsum(self._sums, out=self._sums)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        out = self._sums[ends] - self._sums[starts]
        out *= self._low_inverse[starts & ((1 << _BITS) - 1)]
        out *= self._high_inverse[starts >> _BITS]
        out += (ends - starts).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return mix(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, null as empty, and its row offsets."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def row_groups(offsets: np.ndarray, limit: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about `limit` bytes; a longer row stands alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, min(last, rows)
        first = last
    release_memory()


def release_memory() -> None:
    """Give memory that is free but still held back to the system: workers stay alive between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc's; other C libraries hold little
    if trim:
        trim(0)


_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
#: A-Z to a-z, every other byte unchanged.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words:
    """The words of some texts: `starts` and `ends` in bytes, `first` word of each row."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~_GAP[data]
        self.inside = inside[1:-1]
        change = inside[1:] != inside[:-1]
        starts = np.flatnonzero(change & inside[1:])
        ends = np.flatnonzero(change & inside[:-1])
        # A text may end and the next begin inside one run of word bytes.
        cuts = np.unique(offsets[1:-1])
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        self.starts = np.sort(np.concatenate([starts, cuts])) if len(cuts) else starts
        self.ends = np.sort(np.concatenate([ends, cuts])) if len(cuts) else ends
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def bytes_hash(self, seed: int = 0) -> SpanHash:
        return SpanHash(byte_values(seed)[self.data], seed)

    def hashes(self, seed: int = 0) -> np.ndarray:
        return self.bytes_hash(seed).spans(self.starts, self.ends)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, size: int) -> np.ndarray:
        """First words of all runs of `size` words that lie in one text."""
        ok = np.ones(len(self), bool)
        for back in range(1, size):
            at = self.first[1:] - back
            ok[at[at >= self.first[:-1]]] = False
        return np.flatnonzero(ok)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of `values` between consecutive offsets; an empty row sums to 0."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]
