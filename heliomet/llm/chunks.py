"""Token values of recurring chunks of text, computed once per worker.

Tokenizers treat most words independently of their neighbours.  Texts are cut
where no token can span the cut, each distinct chunk is handled once, and texts
are put together from the stored results by array operations.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np

from heliomet.llm import spans


def chunks(texts: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of the chunks; ``cuts`` marks the bytes where one may begin."""
    cuts[texts[:-1]] = cuts[texts[1:] - 1] = True
    starts = np.flatnonzero(cuts)
    ends = np.append(starts[1:], texts[-1])
    inside = np.ones(len(cuts), bool)
    inside[texts[1:] - 1] = False
    keep = inside[starts]
    starts = starts[keep]
    return starts, ends[keep], np.searchsorted(texts, starts, "right") - 1


class ChunkTable:
    """Arrays of numbers by chunk, looked up by 64-bit hash.

    ``compute`` gets a list of distinct chunks (bytes) and returns a list of
    numbers for each.  The table starts afresh beyond ``limit`` chunks, so memory is bounded.
    Among a million stored chunks, a new one meets an equal hash with a
    probability of 5e-14.
    """

    def __init__(self, compute: Callable[[list[bytes]], list[list[int]]], dtype, limit: int = 1_500_000):
        self.compute, self.dtype, self.limit = compute, dtype, limit
        self._clear()

    def _clear(self) -> None:
        self.keys, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.values, self.bounds = np.zeros(0, self.dtype), np.zeros(1, np.int64)

    def lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The slot of every chunk, valid until the next lookup."""
        if len(self.keys) > self.limit:
            self._clear()
        keys, first, inverse = np.unique(spans.hashes(data, starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        new = np.append(self.keys, np.uint64(0))[at] != keys
        new |= at == len(self.keys)
        if new.any():
            raw = data.tobytes()
            found = self.compute([raw[starts[i] : ends[i]] for i in first[new]])
            n = len(self.bounds) - 1
            self.values = np.concatenate([self.values, np.fromiter(itertools.chain.from_iterable(found), self.dtype)])
            self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum(list(map(len, found))))
            self.slots = np.insert(self.slots, at[new], np.arange(n, n + len(found), dtype=np.int32))
            self.keys = np.insert(self.keys, at[new], keys[new])
            at = np.searchsorted(self.keys, keys)
        return self.slots[at][inverse]

    def gather(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of the slots one after another, and how many each has."""
        lengths = self.bounds[slots + 1] - self.bounds[slots]
        begins = np.cumsum(lengths) - lengths
        return self.values[np.arange(lengths.sum()) + np.repeat(self.bounds[slots] - begins, lengths)], lengths


_LETTERS = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_MARKS = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])


def word_ends(data: np.ndarray, special: list[str]) -> np.ndarray:
    """Where an ASCII letter meets an ASCII mark: split patterns end a word there.

    Places that occur inside one of the ``special`` strings are left out, so that
    these stay in one chunk.
    """
    marks = _MARKS.copy()
    marks[[ord(b) for s in special for a, b in zip(s, s[1:]) if a.isalpha() and ord(b) < 128]] = False
    cuts = np.zeros(len(data), bool)
    cuts[1:] = _LETTERS[data[:-1]] & marks[data[1:]]
    return cuts
