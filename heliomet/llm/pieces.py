"""Encode texts to the pieces of a SentencePiece model, and decode them.

An Aho-Corasick automaton over the pieces reports, at each position of a text,
all pieces that end there.  One pass over these matches keeps the best way to
reach each position.  For a model of merges, a piece may follow another only if
the merge rules leave the two apart; exactly one way is then left, the one that
applying all merges in order would give.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliomet.llm import spans
from heliomet.llm.chunks import ChunkTable, chunks

SPACE = "▁"
_START = -1


class PieceCodec:
    """The pieces of a model file.  ``merges`` tells a model of merges from one of independent scores."""

    def __init__(self, model_file: str, merges: bool = True):
        self.model, self.merges = sentencepiece.SentencePieceProcessor(model_file=model_file), merges
        self.text, self.score, self.bytes, self.ids, self.raw = {}, {}, {}, {}, [b""] * len(self.model)
        self.inside, self.links, self.length = np.zeros((256, 256), bool), {}, [0] * len(self.model)
        self.automaton = ahocorasick.Automaton()
        for i in range(len(self.model)):
            piece = self.model.id_to_piece(i)
            if self.model.is_byte(i):
                self.bytes[int(piece[3:5], 16)], self.raw[i] = i, bytes([int(piece[3:5], 16)])
            elif not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i)):
                piece = piece.replace(SPACE, " ")
                self.text[i], self.ids[piece], self.score[i], self.raw[i] = piece, i, self.model.get_score(i), piece.encode()
                self.length[i] = len(piece)
                self.automaton.add_word(piece, i)
                pairs = np.frombuffer(self.raw[i], np.uint8)
                self.inside[pairs[:-1], pairs[1:]] = True
        self.automaton.make_automaton()
        self.raw_bytes = np.frombuffer(b"".join(self.raw), np.uint8)
        self.raw_ends = np.cumsum([len(r) for r in self.raw])
        self.table = ChunkTable(lambda new: [self.encode_chunk(c.decode()) for c in new], np.int32)

    def _merged(self, text: str) -> list[int]:
        """The pieces of a short text after all merges, best score first."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [self.score.get(self.ids.get(a + b), -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(pairs)
            if best == -np.inf:
                break
            at = pairs.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ids[p] for p in parts]

    def _may_follow(self, before: int, piece: int) -> bool:
        """Whether the merge rules keep two pieces apart, or give a first piece as such."""
        if len(self.links) > 1_000_000:
            self.links.clear()
        pair = [piece] if before == _START else [before, piece]
        found = self.links[before, piece] = not self.merges or self._merged("".join(self.text[p] for p in pair)) == pair
        return found

    def _best_way(self, text: str) -> list[int]:
        """The pieces of a text whose characters are all pieces."""
        last, best, allowed = [None] * (len(text) + 1), [0.0] * (len(text) + 1), self.links.get
        last[0] = _START
        for end, piece in self.automaton.iter(text):
            end += 1
            begin = end - self.length[piece]
            before = last[begin]
            if before is None or last[end] is not None and (self.merges or best[begin] + self.score[piece] <= best[end]):
                continue
            may = allowed((before, piece))
            if may or may is None and self._may_follow(before, piece):
                last[end], best[end] = piece, best[begin] + self.score[piece]
        found, at = [], len(text)
        while at:
            found.append(last[at])
            at -= self.length[last[at]]
        return found[::-1]

    def encode_chunk(self, text: str) -> list[int]:
        """The ids of a chunk; a character that is no piece becomes its bytes."""
        found, begin = [], 0
        for at, char in enumerate(text):
            if char not in self.ids:
                found += self._best_way(text[begin:at]) + [self.bytes.get(b, self.model.unk_id()) for b in char.encode()]
                begin = at + 1
        return found + self._best_way(text[begin:])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Lists of ids; null and empty texts have none."""
        plain = pa.array([self.model.normalize(t or "").replace(SPACE, " ") for t in texts.to_pylist()], pa.string())
        flat, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for _, _, data, bounds in spans.slices(plain):
            cuts = np.zeros(len(data), bool)
            cuts[1:] = ~self.inside[data[:-1], data[1:]] & ((data[1:] & 0xC0) != 0x80)
            starts, ends, owners = chunks(bounds, cuts)
            ids, lengths = self.table.gather(self.table.lookup(data, starts, ends))
            flat.append(ids)
            sizes.append(np.bincount(owners, lengths, len(bounds) - 1).astype(np.int64))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(flat)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of the texts, without the space that encoding puts first."""
        flat, bounds = ids.flatten().to_numpy(), ids.offsets.to_numpy() - ids.offsets[0].as_py()
        ends = self.raw_ends[flat]
        lengths = np.diff(self.raw_ends, prepend=0)[flat]
        sums = np.concatenate([[0], np.cumsum(lengths)])
        data = self.raw_bytes[np.arange(sums[-1]) + np.repeat(ends - sums[1:], lengths)].tobytes()
        return pa.array([data[a + 1 : b] for a, b in zip(sums[bounds[:-1]], sums[bounds[1:]])], pa.binary())


@functools.lru_cache(maxsize=2)
def codec(model_file: str, merges: bool = True) -> PieceCodec:
    """The codec of a file, kept by each Python worker."""
    return PieceCodec(model_file, merges)


def encode_pieces(documents: DataFrame, model_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``document`` (a struct of the columns named by ``keep``), ``token_ids`` and ``restored``.

    ``restored`` tells whether decoding the ids gives the text back.  A null text
    counts as empty and has no ids.  ``model_file`` must be readable on every executor.
    """
    keep = keep or documents.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model_file)
        for batch in spans.portions(batches):
            ids = pieces.encode(batch["text"])
            same = pc.equal(pieces.decode(ids), pc.fill_null(batch["text"].cast(pa.binary()), b""))
            yield pa.record_batch([batch["document"], ids, same], ["document", "token_ids", "restored"])

    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(run, rows.select("document").schema.add("token_ids", T.ArrayType(T.IntegerType())).add("restored", "boolean"))
