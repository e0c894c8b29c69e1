"""Token ids of whole texts, with a memory of the words between blanks."""

from __future__ import annotations

import base64
import json
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken

from salesmart.llm.words import SpanHash, byte_values

#: How byte-level BPE parts a text into words before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Different words that one Python worker remembers, at about 30 bytes each.
MEMORY = 1_500_000

#: Bytes after which a blank surely starts a token: white space and the lead bytes of characters that may be white space don't count.
_CLOSED = np.ones(256, bool)
_CLOSED[[*range(9, 14), *range(28, 33)]] = False
_WIDE_SPACE = np.zeros(256, bool)
_WIDE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all elements of the runs that begin at `starts`."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class Encoder:
    """Ids of texts under a byte-level BPE vocabulary in a `.tiktoken` rank file.

    Tokens that the `.json` file beside it adds, such as an end-of-text mark,
    have ids of their own wherever a text spells them out.

    A token never joins a character with white space after it, so a text's ids
    are those of its blank-led words, one after another.  Each different word is
    encoded once and then known by a 64-bit hash.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        added = json.loads(Path(path).with_suffix(".json").read_text("utf-8"))["added_tokens"]
        # Texts are encoded word by word, so an added token must lie within a word and not depend on what is around it.
        if any(x["lstrip"] or x["rstrip"] or x["single_word"] or x["content"].split() != [x["content"]] for x in added):
            raise ValueError(f"added tokens that depend on white space: {added}")
        special = {x["content"]: x["id"] for x in added}
        self._bpe = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        sizes = ranks | {token.encode(): rank for token, rank in special.items()}
        self._token_bytes = np.zeros(max(sizes.values()) + 1, np.int64)
        for token, rank in sizes.items():
            self._token_bytes[rank] = len(token)
        self.forget()

    def forget(self) -> None:
        """Drop the words learnt so far."""
        self._keys, self._at, self._sizes, self._ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _whole(self, text: bytes) -> np.ndarray:
        return self._bpe.encode_to_numpy(text.decode(), allowed_special="all") if text else np.zeros(0, np.uint32)

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> None:
        """Encode new words together and part the ids by the tokens' sizes in bytes."""
        if len(self._keys) + len(keys) > MEMORY:
            self.forget()
        ids = self._whole(data[ragged(starts, ends - starts)].tobytes())
        cuts = np.searchsorted(np.cumsum(self._token_bytes[ids]), np.cumsum(ends - starts)) + 1
        sizes = np.diff(cuts, prepend=0)
        place = np.searchsorted(self._keys, keys)
        self._at = np.insert(self._at, place, len(self._ids) + cuts - sizes)
        self._sizes = np.insert(self._sizes, place, sizes)
        self._keys = np.insert(self._keys, place, keys)
        self._ids = np.concatenate([self._ids, ids])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offset of each text's first id."""
        blank = np.flatnonzero(data == 32)
        blank = blank[blank > 0]
        before = data[blank - 1]
        ok = _CLOSED[before] & ~((before >= 128) & (_WIDE_SPACE[data[np.maximum(blank - 2, 0)]] | _WIDE_SPACE[data[np.maximum(blank - 3, 0)]]))
        cut, edges = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
        edges[offsets] = cut[offsets] = True
        cut[blank[ok]] = True
        starts = np.flatnonzero(cut[:-1])
        ends = np.append(starts[1:], len(data))
        edge = edges[starts] | edges[ends]  # a text's first word has no blank, its last may end in white space
        keys = SpanHash(byte_values(3)[data], 3).spans(starts, ends)
        inner, first, which = np.unique(keys[~edge], return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self._keys, inner), max(len(self._keys) - 1, 0))
        new = self._keys[at] != inner if len(self._keys) else np.ones(len(inner), bool)
        if new.any():
            if len(self._keys) + new.sum() > MEMORY:
                self.forget()
                new[:] = True
            chosen = np.flatnonzero(~edge)[first[new]]
            self._learn(data, starts[chosen], ends[chosen], inner[new])
            at = np.searchsorted(self._keys, inner)
        alone = [self._whole(data[a:b].tobytes()) for a, b in zip(starts[edge].tolist(), ends[edge].tolist())]
        pool = np.concatenate([self._ids, *alone])
        sizes, where = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        sizes[~edge], where[~edge] = self._sizes[at][which], self._at[at][which]
        sizes[edge] = [len(x) for x in alone]
        where[edge] = len(self._ids) + np.cumsum(sizes[edge]) - sizes[edge]
        sums = np.concatenate([[0], np.cumsum(sizes)])
        return pool[ragged(where, sizes)], sums[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's own encoder of a file, kept between tasks."""
    return Encoder(path)
