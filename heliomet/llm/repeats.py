"""Removal of passages that another document has already, found by sorted suffixes.

A byte goes when it lies in a string of ``length`` bytes that also starts in a
document with a smaller id.  Texts are worked on in blocks of a few megabytes:

1. Every string of ``length`` bytes is filed under the smallest hash of the
   16-byte strings in it, so equal strings have equal keys.  Neighbours mostly
   share their key, which makes one piece of text of them.
2. Each block sends its distinct keys to shards, which answer with one bit per
   key: whether two documents have it.
3. For those keys, the block sends each distinct piece once, with the smallest id
   that has it.  The shards sort the suffixes of their pieces; neighbours that
   share ``length`` bytes form the groups of equal strings, and the shards answer
   with the smallest id of each.
4. The block applies the answers to all its documents.

However often a passage occurs, a block sends it once, so no shard gets a row per
copy.  The texts are shuffled once; the three steps on blocks read the same shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliomet.llm.spans import SLICE_BYTES, mix
from heliomet.llm.suffixes import common_prefixes, join, suffix_order

GRAM = 16
BLOCK_BYTES = 8_000_000
LEAST_SHARDS = 512
SHARD_BYTES = 2_000_000
NO_ID = np.iinfo(np.int64).max
MOST_STRINGS = 64

KEYS = "block long, shard long, keys binary, shared binary"
PIECES = "block long, shard long, shared binary, text binary, lengths binary, ids binary"
REPEATS = "block long, shard long, shared binary, repeats binary"
RESULT = "id long, n_bytes long, spans array<struct<start: long, end: long>>, kept_text binary"


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Per row of ``docs``: id, n_bytes, the removed spans (start, end) in bytes, and kept_text, the bytes left.

    A null text counts as empty.  Rows with the same id count as one document and
    don't affect each other.  A row without an id comes after all others: it loses
    what they have, and they lose nothing to it.  Texts shorter than ``length``
    stay whole.  Other columns of ``docs`` are not read.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    shards = max(LEAST_SHARDS, blocks)
    texts = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks))).repartition(blocks, "block")

    keys = texts.groupBy("block").applyInArrow(lambda table: _send_keys(shards, length, table), KEYS)
    shared = keys.repartition(blocks, "shard").sortWithinPartitions("shard").mapInArrow(_find_shared_keys, "block long, shard long, shared binary")
    pieces = _with_answers(texts, shared, lambda table, answers: _send_pieces(shards, length, table, answers), PIECES)
    repeats = pieces.repartition(blocks, "shard").sortWithinPartitions("shard").mapInArrow(lambda batches: _find_repeats(length, batches), REPEATS)
    return _with_answers(texts, repeats, lambda table, answers: _apply_repeats(shards, length, table, answers), RESULT)


def _with_answers(texts: DataFrame, answers: DataFrame, step, schema: str) -> DataFrame:
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(step, schema)


class _Block:
    """The texts of a block by ascending id, and the pieces that their strings of ``length`` bytes form.

    Piece ``i`` is ``data[first[i] : last[i] + length]`` and belongs to text
    ``owner[i]``.  Its key is ``keys[key_of[i]]``; the keys are distinct and sorted
    by shard.
    """

    def __init__(self, table: pa.Table, shards: int, length: int):
        ids, texts = table["id"].to_pylist(), [t or b"" for t in table["text"].to_pylist()]
        order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0, texts[i]))
        self.ids = [ids[i] for i in order]
        self.starts = np.zeros(len(ids) + 1, np.int64)
        np.cumsum([len(texts[i]) for i in order], out=self.starts[1:])
        self.data, self.length = b"".join([texts[i] for i in order]), length
        found = [self._pieces(at) for at in range(0, len(self.data) - length + 1, SLICE_BYTES)]
        found.append((np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)))
        self.first, self.last, keys = map(np.concatenate, zip(*found))
        self.owner = np.searchsorted(self.starts, self.first, "right") - 1
        self.number = np.array([NO_ID if i is None else i for i in self.ids], np.int64)[self.owner]
        keys, key_of = np.unique(keys, return_inverse=True)
        by_shard = np.argsort(keys % np.uint64(shards), kind="stable")
        place = np.empty(len(keys), np.int64)
        place[by_shard] = np.arange(len(keys))
        self.keys, self.key_of = keys[by_shard], place[key_of]
        self.key_shards = (self.keys % np.uint64(shards)).astype(np.int64)

    def _pieces(self, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last string start and key of each piece whose strings start in the slice at ``at``."""
        size = min(SLICE_BYTES, len(self.data) - self.length + 1 - at)
        hashed = np.frombuffer(self.data, np.uint8, size + self.length - 1, at).astype(np.uint64) + np.uint64(1)
        span = 1
        while span < GRAM:
            hashed = hashed[:-span] * np.uint64(0x9E3779B97F4A7C15) + hashed[span:]
            hashed ^= hashed >> np.uint64(29)
            span *= 2
        hashed *= np.uint64(0xD6E8FEB86659FD93)
        width, span = self.length - GRAM + 1, 1
        while span * 2 <= width:
            hashed = np.minimum(hashed[:-span], hashed[span:])
            span *= 2
        if span < width:
            hashed = np.minimum(hashed[: span - width], hashed[width - span :])
        inside = np.diff(np.clip(self.starts - at, 0, size))
        fits = np.arange(at + self.length, at + self.length + size) <= np.repeat(self.starts[1:], inside)
        new = np.append(True, hashed[1:] != hashed[:-1])
        begins = np.cumsum(inside) - inside
        new[begins[inside > 0]] = True
        first = np.flatnonzero(new & fits)
        stops = np.append(np.flatnonzero(new | ~fits), size)
        last = stops[np.searchsorted(stops, first, "right")] - 1
        # A long run of one key, as in a row of dashes, becomes several pieces.
        parts = (last - first) // MOST_STRINGS + 1
        again = np.repeat(np.arange(len(first)), parts)
        begin = first[again] + MOST_STRINGS * (np.arange(len(again)) - np.repeat(np.cumsum(parts) - parts, parts))
        return begin + at, np.minimum(begin + MOST_STRINGS - 1, last[again]) + at, mix(hashed[begin]) >> np.uint64(16)

    def select(self, answers: pa.Table) -> None:
        """Find the distinct pieces whose keys are shared.

        ``chosen`` are the pieces with such keys and ``text_of`` the distinct text of
        each; ``example`` is the first piece with a text, and texts are sorted by shard.
        """
        shared = np.zeros(len(self.keys), bool)
        for shard, bits in zip(answers["shard"].to_pylist(), answers["shared"].to_pylist()):
            low, high = np.searchsorted(self.key_shards, (shard, shard + 1))
            shared[low:high] = _unpack(bits, high - low)
        self.chosen = np.flatnonzero(shared[self.key_of])
        self.chosen = self.chosen[np.argsort(self.key_shards[self.key_of[self.chosen]], kind="stable")]
        seen: dict[bytes, int] = {}
        bounds = zip(self.first[self.chosen].tolist(), (self.last[self.chosen] + self.length).tolist())
        self.text_of = np.array([seen.setdefault(self.data[a:b], len(seen)) for a, b in bounds], np.int64)
        self.example = self.chosen[np.unique(self.text_of, return_index=True)[1]]
        self.text_shards = self.key_shards[self.key_of[self.example]]
        self.texts = list(seen)


def _unpack(bits: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=count).astype(bool)


def _runs(values: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(value, start, end) of each run of equal values."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else values
    return zip(values[starts].tolist(), starts.tolist(), np.append(starts[1:], len(values)).tolist())


def _table(rows: list[tuple], **columns: pa.DataType) -> pa.Table:
    values = zip(*rows) if rows else [()] * len(columns)
    return pa.table({name: pa.array(v, kind) for (name, kind), v in zip(columns.items(), values)})


_ANSWER = {"block": pa.int64(), "shard": pa.int64(), "shared": pa.binary()}


def _send_keys(shards: int, length: int, table: pa.Table) -> pa.Table:
    """The block's distinct keys by shard, each with a bit: whether two documents of the block have it."""
    block = _Block(table, shards, length)
    least, most = np.zeros((2, len(block.keys)), np.int64)
    most[block.key_of] = block.number
    least[block.key_of[::-1]] = block.number[::-1]
    # The six bytes of a key are stored apart: the leading ones of sorted keys repeat and compress well.
    digits = block.keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
    number = table["block"][0].as_py()
    return _table([(number, shard, digits[a:b].T.tobytes(), np.packbits(least[a:b] != most[a:b]).tobytes())
                   for shard, a, b in _runs(block.key_shards)],
                  block=pa.int64(), shard=pa.int64(), keys=pa.binary(), shared=pa.binary())


def _whole_shards(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[list[dict]]:
    """Rows sorted by shard, in lists that hold whole shards and about ``SHARD_BYTES`` of a column."""
    rows, size = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            if size >= SHARD_BYTES and row["shard"] != rows[-1]["shard"]:
                yield rows
                rows, size = [], 0
            rows.append(row)
            size += len(row[column])
    if rows:
        yield rows


def _find_shared_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row of keys, which of them two documents have."""
    for rows in _whole_shards(batches, "keys"):
        sizes = [len(row["keys"]) // 6 for row in rows]
        digits = np.zeros((sum(sizes), 8), np.uint8)
        ends = np.cumsum(sizes).tolist()
        for row, size, end in zip(rows, sizes, ends):
            digits[end - size : end, :6] = np.frombuffer(row["keys"], np.uint8).reshape(6, size).T
        _, key_of, counts = np.unique(digits.view("<u8")[:, 0], return_inverse=True, return_counts=True)
        shared = counts > 1
        shared[key_of[np.concatenate([_unpack(row["shared"], size) for row, size in zip(rows, sizes)])]] = True
        shared = shared[key_of]
        yield from _table([(row["block"], row["shard"], np.packbits(shared[end - size : end]).tobytes())
                           for row, size, end in zip(rows, sizes, ends)], **_ANSWER).to_batches()


def _send_pieces(shards: int, length: int, table: pa.Table, answers: pa.Table) -> pa.Table:
    """The block's distinct pieces with shared keys, by shard, each with the smallest id that has it."""
    rows = []
    if table.num_rows and answers.num_rows:
        block = _Block(table, shards, length)
        block.select(answers)
        shared = dict(zip(answers["shard"].to_pylist(), answers["shared"].to_pylist()))
        ids = block.number[block.example]
        rows = [(table["block"][0].as_py(), shard, shared[shard], b"".join(block.texts[a:b]),
                 np.array([len(t) for t in block.texts[a:b]], np.int32).tobytes(), ids[a:b].tobytes())
                for shard, a, b in _runs(block.text_shards)]
    return _table(rows, **_ANSWER, text=pa.binary(), lengths=pa.binary(), ids=pa.binary())


def _find_repeats(length: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row of pieces, the runs (piece, first, last) of strings that a smaller id has too."""
    for rows in _whole_shards(batches, "text"):
        seen: dict[bytes, int] = {}
        text_of, ids, row_of, piece_of = [], [], [], []
        for number, row in enumerate(rows):
            ends = np.cumsum(np.frombuffer(row["lengths"], np.int32)).tolist()
            text_of += [seen.setdefault(row["text"][a:b], len(seen)) for a, b in zip([0, *ends], ends)]
            ids.append(np.frombuffer(row["ids"], np.int64))
            row_of.append(np.full(len(ends), number))
            piece_of.append(np.arange(len(ends)))
        text_of, ids, row_of, piece_of = np.array(text_of), *map(np.concatenate, (ids, row_of, piece_of))
        codes, starts = join(list(seen))
        least = np.full(len(seen), NO_ID)
        np.minimum.at(least, text_of, ids)
        smallest = _smallest_ids(codes, starts, least, length)

        strings = np.diff(starts)[text_of] - length
        piece = np.repeat(np.arange(len(text_of)), strings)
        offset = np.arange(len(piece)) - np.repeat(np.cumsum(strings) - strings, strings)
        repeated = np.flatnonzero(smallest[starts[text_of[piece]] + offset] < ids[piece])
        piece, offset = piece[repeated], offset[repeated]
        new = np.append(True, (np.diff(piece) != 0) | (np.diff(offset) != 1))[: len(piece)]
        begin, end = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True)[: len(new)])
        runs = np.stack([piece_of[piece[begin]], offset[begin], offset[end]], axis=1).astype(np.int32)
        bounds = np.searchsorted(row_of[piece[begin]], np.arange(len(rows) + 1))
        yield from _table([(row["block"], row["shard"], row["shared"], runs[a:b].tobytes())
                           for row, a, b in zip(rows, bounds, bounds[1:])], **_ANSWER, repeats=pa.binary()).to_batches()


def _smallest_ids(codes: np.ndarray, starts: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """For each place where a string of ``length`` bytes starts, the smallest id of a text that has it."""
    order = suffix_order(codes)
    shared = common_prefixes(codes, starts, order, length)
    text_of = np.repeat(np.arange(len(ids), dtype=np.int32), np.diff(starts))
    order = order[order + length < starts[1:][text_of[order]]]
    groups = np.flatnonzero(shared[order] < length)
    smallest = np.full(len(codes), NO_ID)
    smallest[order] = np.repeat(np.minimum.reduceat(ids[text_of[order]], groups), np.diff(groups, append=len(order)))
    return smallest


def _apply_repeats(shards: int, length: int, table: pa.Table, answers: pa.Table) -> pa.Table:
    """The result rows of a block's texts."""
    if not table.num_rows:
        return _table([], **_RESULT)
    block = _Block(table, shards, length)
    block.select(answers)
    pieces, example = block.chosen, block.example[block.text_of]
    later = block.number[pieces] > block.number[example]
    first, end = [block.first[pieces[later]]], [block.last[pieces[later]] + length]
    # The answers hold for the smallest id of the block that has a text; later documents lose all of it.
    runs = []
    for shard, found in zip(answers["shard"].to_pylist(), answers["repeats"].to_pylist()):
        found = np.frombuffer(found, np.int32).reshape(-1, 3).astype(np.int64)
        runs.append(found + [np.searchsorted(block.text_shards, shard), 0, 0])
    runs = np.concatenate([np.zeros((0, 3), np.int64), *runs])
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    low, high = (np.searchsorted(runs[:, 0], block.text_of[~later], side) for side in ("left", "right"))
    run = np.arange((high - low).sum()) + np.repeat(low - np.cumsum(high - low) + (high - low), high - low)
    at = np.repeat(block.first[pieces[~later]], high - low)
    first.append(at + runs[run, 1])
    end.append(at + runs[run, 2] + length)

    size = len(block.data) + 1
    depth = np.bincount(np.concatenate(first), minlength=size) - np.bincount(np.concatenate(end), minlength=size)
    removed = np.cumsum(depth) > 0
    rows = []
    for i, (a, b) in enumerate(zip(block.starts.tolist(), block.starts[1:].tolist())):
        edges = np.flatnonzero(np.diff(removed[a:b], prepend=False, append=False)).tolist()
        kept = b"".join(block.data[a + x : a + y] for x, y in zip([0, *edges[1::2]], [*edges[::2], b - a]))
        rows.append((block.ids[i], b - a, [{"start": x, "end": y} for x, y in zip(edges[::2], edges[1::2])], kept))
    return _table(rows, **_RESULT)


_RESULT = {
    "id": pa.int64(),
    "n_bytes": pa.int64(),
    "spans": pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
    "kept_text": pa.binary(),
}
