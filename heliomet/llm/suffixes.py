"""Sorted suffixes of many short strings by induced sorting, on whole arrays at a time.

The strings lie in one array of codes: each byte plus one, and a 0 after each
string.  A suffix ends with its string.  A suffix is *smaller* when it sorts
before the one that follows it, and *leftmost smaller* when the one before it
does not.  Sorting the leftmost smaller ones decides the place of all others,
which are induced bucket by bucket: all suffixes that a bucket brings about are
placed in one array operation.
"""

from __future__ import annotations

import numpy as np

CODES = 257


def join(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The codes of the strings, and where each starts (with the total length last)."""
    starts = np.zeros(len(strings) + 1, np.int64)
    np.cumsum([len(s) + 1 for s in strings], out=starts[1:])
    codes = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.uint16) + np.uint16(1)
    codes[starts[1:] - 1] = 0
    return codes, starts


def _smaller(codes: np.ndarray) -> np.ndarray:
    """Which suffixes sort before the one that follows them; a string's end does."""
    step = np.sign(np.diff(codes.astype(np.int16), append=np.int16(CODES)))
    places = np.where(step != 0, np.arange(len(codes), dtype=np.int32), np.int32(len(codes) - 1))
    return step[np.minimum.accumulate(places[::-1])[::-1]] > 0


def _induce(codes: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost smaller ones in order; the strings' ends come first."""
    sizes = np.bincount(codes, minlength=CODES)
    ends = np.cumsum(sizes)
    heads = ends - sizes
    larger = np.bincount(codes[~smaller], minlength=CODES)
    order = np.zeros(len(codes), np.int32)
    bounds = np.searchsorted(codes[leftmost], np.arange(CODES + 1))

    # The code before each place, if the suffix there is larger or smaller than its next; else 0.
    previous, kind = np.append(np.uint16(0), codes[:-1]), np.append(False, smaller[:-1])
    if_larger, if_smaller = previous * ~kind, previous * kind

    def place(found: np.ndarray, before: np.ndarray, free: np.ndarray, way: int) -> None:
        letters = before[found]
        counts = np.bincount(letters, minlength=CODES)
        by_letter = np.argsort(letters, kind="stable")[counts[0] :]
        counts[0] = 0
        if len(by_letter):
            ranks = np.arange(0, way * len(by_letter), way)
            order[np.repeat(free - way * (np.cumsum(counts) - counts), counts) + ranks] = found[by_letter] - 1
            free += way * counts

    free = heads.copy()
    for code in range(CODES):
        done = heads[code]
        while done < free[code]:
            done, found = free[code], order[done : free[code]]
            place(found, if_larger, free, 1)
        place(leftmost[bounds[code] : bounds[code + 1]], if_larger, free, 1)
    free = ends - 1
    for code in range(CODES - 1, 0, -1):
        done = ends[code] - 1
        while done > free[code]:
            done, found = free[code], order[free[code] + 1 : done + 1][::-1]
            place(found, if_smaller, free, -1)
        place(order[heads[code] : heads[code] + larger[code]][::-1], if_smaller, free, -1)
    order[: sizes[0]] = np.flatnonzero(codes == 0)
    return order


def _names(codes: np.ndarray, places: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For the piece from each place to the next, how many pieces sort before it; equal ones share a number."""
    index = np.zeros(len(codes), np.int32)
    index[places] = np.arange(len(places))
    sorted_ = index[order].astype(np.int64)
    lengths = np.append(np.diff(places), 0)
    lengths[codes[places] == 0] = 0
    # Most pieces fit four codes, the next place's included, so one number settles them.
    padded = np.append(codes, np.zeros(3, np.uint16)).astype(np.uint64)
    fours = padded[:-3] << np.uint64(48) | padded[1:-2] << np.uint64(32) | padded[2:-1] << np.uint64(16) | padded[3:]
    heads = (fours[places] >> (16 * np.maximum(3 - lengths, 0)).astype(np.uint64))[sorted_]
    lengths = lengths[sorted_]
    same = (heads[1:] == heads[:-1]) & (lengths[1:] == lengths[:-1])
    open_, depth = np.flatnonzero(same & (lengths[1:] > 3)), 4
    while len(open_):
        first, second = places[sorted_[open_]], places[sorted_[open_ + 1]]
        equal = codes[first + depth] == codes[second + depth]
        same[open_[~equal]] = False
        open_, depth = open_[equal], depth + 1
        open_ = open_[lengths[open_] >= depth]
    names = np.zeros(len(places), np.int64)
    names[sorted_[1:]] = _group_starts(~same)
    return names


def _group_starts(new: np.ndarray) -> np.ndarray:
    """For the second and later of some sorted things, where its group of equals starts."""
    return np.maximum.accumulate(np.where(new, np.arange(1, len(new) + 1), 0))


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in sorted order; equal ones come in any order."""
    smaller = _smaller(codes)
    is_place = smaller & ~np.append(False, smaller[:-1]) | (codes == 0)
    places = np.flatnonzero(is_place).astype(np.int32)
    order = _induce(codes, smaller, places[np.argsort(codes[places], kind="stable")])
    names = _names(codes, places, order[is_place[order]])
    # Pairs of names are named, then pairs of those, until none that differ share a name.
    ends = np.flatnonzero(codes[places] == 0)
    last = np.repeat(ends, np.diff(ends, prepend=-1))
    longest, span = int(np.diff(ends, prepend=-1).max()), 1
    tied = np.flatnonzero((np.bincount(names, minlength=len(names))[names] > 1) & (codes[places] > 0))
    while span < longest and len(tied):
        pairs = names[tied] << 32 | names[np.minimum(tied + span, last[tied])]
        by_pair = np.argsort(pairs)
        pairs, tied = pairs[by_pair], tied[by_pair]
        new = np.diff(pairs) != 0
        names[tied[1:]] += _group_starts(new) - _group_starts(np.diff(pairs >> 32) != 0)
        tied = tied[~(np.append(True, new) & np.append(new, True))]
        span *= 2
    return _induce(codes, smaller, places[np.argsort(names, kind="stable")])


def common_prefixes(codes: np.ndarray, starts: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each place in the text, how much its suffix shares with the one sorted before it, up to ``limit``.

    Only suffixes of at least ``limit`` bytes get a value; others have 0.  The
    next suffix of a string shares at most one byte less than the last, so each
    byte of a string is compared about once.
    """
    before = np.full(len(codes), -1, np.int32)
    before[order[1:]] = order[:-1]
    shared = np.zeros(len(codes), np.int16)
    counts = np.diff(starts) - limit
    strings = np.argsort(-counts, kind="stable")
    counts = counts[strings]
    known = np.zeros(len(strings), np.int64)
    for offset in range(int(counts.max(initial=0))):
        n = np.searchsorted(-counts, -offset)
        at = starts[strings[:n]] + offset
        other = before[at].astype(np.int64)
        known = np.maximum(known[:n] - 1, 0)
        known[other < 0] = 0
        open_ = np.flatnonzero((other >= 0) & (known < limit))
        while len(open_):
            code = codes[at[open_] + known[open_]]
            open_ = open_[(code == codes[other[open_] + known[open_]]) & (code > 0)]
            known[open_] += 1
            open_ = open_[known[open_] < limit]
        shared[at] = known
    return shared
