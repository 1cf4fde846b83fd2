"""Rearrange documents so that a model learns to fill in a missing middle part.

Texts are cut at two places that are counted in units: runs of ASCII letters, and
single other characters.  A rolling hash over the bytes cuts every text into
chunks whose borders follow from the content alone, so a passage that many
documents share falls into the same chunks in each.  What is known of a chunk is
kept under its whole content: how many units begin in it, how many characters it
has, and whether a run of letters is open at its two borders.  These numbers add
up over the chunks of a text; only the chunk that holds a cut is looked at in detail.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliomet.llm import spans

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
_LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_WINDOW, _MEAN_CHUNK, _LONGEST_CHUNK = 24, 1024, 65_536


class Chunk(NamedTuple):
    """Units that begin in a chunk taken by itself, its characters, and whether letters stand at its borders."""

    units: int
    chars: int
    opens: bool
    closes: bool


def _begins(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where units begin, and where characters begin."""
    chars, letters = (data & 0xC0) != 0x80, _LETTERS[data]
    inside = np.zeros(len(data), bool)
    inside[1:] = letters[1:] & letters[:-1]
    return chars & ~inside, chars


def borders(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where chunks begin and end; the borders of texts are among them.

    A chunk ends where the hash of the bytes before has a certain value, and at
    the latest after some 65,000 bytes.  No character is cut.
    """
    cuts = np.zeros(len(data) + 1, bool)
    at = np.arange(_WINDOW, len(data))
    cuts[at] = (spans.hashes(data, at - _WINDOW, at) % np.uint64(_MEAN_CHUNK) == 0) & ((data[at] & 0xC0) != 0x80)
    first = (texts[:-1, None] + np.arange(_WINDOW)).ravel()  # the hash would reach into the text before
    cuts[first[first < len(cuts)]] = False
    cuts[texts] = True
    found = np.flatnonzero(cuts)
    for i in np.flatnonzero(np.diff(found) > _LONGEST_CHUNK):
        for cut in range(found[i] + _LONGEST_CHUNK, found[i + 1], _LONGEST_CHUNK):
            while data[cut] & 0xC0 == 0x80:
                cut -= 1
            cuts[cut] = True
    return np.flatnonzero(cuts)


class ChunkMemory:
    """What is known of chunks, found by their whole content; it starts afresh beyond ``limit`` bytes."""

    def __init__(self, limit: int = 64_000_000):
        self.limit, self.size, self.known = limit, 0, {}

    def __call__(self, chunk: bytes) -> Chunk:
        found = self.known.get(chunk)
        if found is None:
            data = np.frombuffer(chunk, np.uint8)
            units, chars = _begins(data)
            found = Chunk(int(units.sum()), int(chars.sum()), bool(_LETTERS[data[0]]), bool(_LETTERS[data[-1]]))
            if self.size > self.limit:
                self.known.clear()
                self.size = 0
            self.known[chunk] = found
            self.size += len(chunk) + 200
        return found


class CutText:
    """A text as chunks: how many units it has, and where each of them begins."""

    def __init__(self, text: bytes, cuts: np.ndarray, memory: ChunkMemory):
        self.text, self.cuts = text, cuts
        chunks = [memory(text[a:b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
        # A run of letters that goes on in the next chunk is one unit, which begins in the first.
        self.joined = [False, *(a.closes and b.opens for a, b in zip(chunks, chunks[1:]))]
        self.units = np.cumsum([0, *(c.units - j for c, j in zip(chunks, self.joined))])
        self.chars = np.cumsum([0, *(c.chars for c in chunks)])

    def place(self, unit: int) -> tuple[int, int]:
        """Bytes and characters before the unit of that number, or of the whole text if there are no more."""
        if unit >= self.units[-1]:
            return len(self.text), int(self.chars[-1])
        k = int(np.searchsorted(self.units, unit, "right")) - 1
        begins, chars = _begins(np.frombuffer(self.text[self.cuts[k] : self.cuts[k + 1]], np.uint8))
        at = int(np.flatnonzero(begins)[unit - self.units[k] + self.joined[k]])
        return int(self.cuts[k]) + at, int(self.chars[k] + chars[:at].sum())


@functools.cache
def _memory() -> ChunkMemory:
    """The memory of this Python worker."""
    return ChunkMemory()


def _rearranged(text: bytes, cuts: np.ndarray, draws: list[int], rate: int, suffix_first: int) -> tuple:
    """Units, form, characters of prefix and middle, and the new text."""
    whole = CutText(text, cuts, _memory())
    n = int(whole.units[-1])
    if not text or draws[2] % 100 >= rate or any(mark.encode() in text for mark in MARKS):
        return n, "plain", None, None, text
    (a, before), (b, upto) = (whole.place(unit) for unit in sorted(draw % (n + 1) for draw in draws[:2]))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    form = "spm" if draws[3] % 100 < suffix_first else "psm"
    parts = [b"<S>", suffix, b"<P>", prefix] if form == "spm" else [b"<P>", prefix, b"<S>", suffix]
    return n, form, before, upto - before, b"".join([*parts, b"<M>", middle])


def fill_in_middle(documents: DataFrame, id: str = "doc_id", text: str = "text", keep: list[str] | None = None,
                   seed: int = 1, rate: int = 90, suffix_first: int = 20) -> DataFrame:
    """Every document with its text in the order prefix, suffix, middle, or suffix, prefix, middle.

    Returns ``document`` (a struct of the columns named by ``keep``, by default
    ``id`` alone), ``n`` (units of the text), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.  ``rate`` per cent of the texts are rearranged
    (``psm``, or ``spm`` for ``suffix_first`` per cent of these); the others stay
    ``plain``, as do empty texts and those that contain a mark.  All draws come from
    ``seed`` and the id (null: empty), so runs agree and repeated rows get the same
    result.  Null texts count as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_pylist()
            for first, last, data, texts in spans.slices(batch["text"]):
                cuts, raw, found = borders(data, texts), data.tobytes(), []
                for row, (a, b) in enumerate(zip(texts[:-1], texts[1:] - 1), first):
                    inner = cuts[np.searchsorted(cuts, a) : np.searchsorted(cuts, b)]
                    digest = hashlib.sha256(f"{seed}:{ids[row] or ''}".encode()).hexdigest()
                    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
                    inner = np.append(inner, b) - a if b > a else np.zeros(1, np.int64)
                    found.append(_rearranged(raw[a:b], inner, draws, rate, suffix_first))
                n, form, prefix, middle, output = zip(*found)
                yield pa.record_batch(
                    [batch["document"].slice(first, last - first), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                     pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                    ["document", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in keep or [id]]).alias("document"),
                            F.col(f"`{id}`").cast("string").alias("id"), F.col(f"`{text}`").alias("text"))
    kind = rows.select("document").schema
    for name, of in (("n", "long"), ("form", "string"), ("prefix_chars", "long"), ("middle_chars", "long"), ("output", "string")):
        kind = kind.add(name, of)
    return rows.mapInArrow(run, kind)


def restored(form: Column, output: Column) -> Column:
    """The text as it was before :func:`fill_in_middle`."""
    part = F.split(output, "|".join(MARKS), 4)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))
