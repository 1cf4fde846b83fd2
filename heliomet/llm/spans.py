"""Vectorised handling of words in batches of UTF-8 texts.

The texts of an Arrow batch are laid out in one byte array, each followed by a
space, in slices of a few megabytes, so that memory follows the slice and not
the batch.  Words and other spans are pairs of positions in that array, and a
span's 64-bit hash comes from one running sum over the bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_random = np.random.default_rng(20240401)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C17
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def portions(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in smaller ones, so that what a step makes of a batch stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, text starts) of runs of rows of about ``limit`` bytes.

    A null counts as an empty text.  Text ``k`` of a slice is
    ``bytes[starts[k] : starts[k + 1] - 1]``; the byte after it is a space.
    """
    values = column.cast(pa.large_binary()).to_pylist()
    first, size = 0, 0
    for row, value in enumerate(values):
        size += len(value or b"") + 1
        if size >= limit or row == len(values) - 1:
            texts = [v or b"" for v in values[first : row + 1]]
            starts = np.zeros(len(texts) + 1, np.int64)
            np.cumsum([len(t) + 1 for t in texts], out=starts[1:])
            yield first, row + 1, np.frombuffer(b" ".join([*texts, b""]), np.uint8), starts
            first, size = row + 1, 0


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes other than ASCII white space."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~SPACES[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of a multiply-and-shift hash)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2**64, up to ``n``."""
    if len(_POWERS["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            table[0] = 1
            _POWERS[name] = np.multiply.accumulate(table)
    return _POWERS["up"], _POWERS["down"]


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans; equal bytes give equal hashes in every batch and process."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def windows(hashed: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words; those that span two texts are included."""
    total = np.zeros(max(len(hashed) - size + 1, 0), np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashed[k : k + len(total)]
    return mix(total)


def within(owners: np.ndarray, size: int) -> np.ndarray:
    """Whether the ``size`` consecutive words that begin at each place belong to one text."""
    n = max(len(owners) - size + 1, 0)
    return owners[:n] == owners[size - 1 : size - 1 + n]
