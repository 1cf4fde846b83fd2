"""Token ids of a corpus in Arrow files of equal-length sequences.

The ids of all documents, each with an end id, form one stream in the order of
the document ids.  Every file holds a part of the stream as rows of ``length``
ids with a mask that tells ids from padding; all record batches but the last have
the same number of rows, so any sequence is found by division and read without a
copy.  Beside each file lies an index of its documents.
"""

from __future__ import annotations

import functools
import itertools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heliomet.llm import spans
from heliomet.llm.chunks import ChunkTable, chunks, word_ends
from heliomet.llm.files import opened, written

BATCH_ROWS = 256
# Bytes that surely begin something other than white space, and visible ASCII.
_SOLID = np.array([b > 0x20 and b not in (0x7F, 0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)])
_VISIBLE = np.array([0x20 < b < 0x7F for b in range(256)])


class ByteEncoder:
    """Ids of a byte-level tokenizer file whose words may start with one space."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.table = ChunkTable(self._encode, np.uint32)

    def _encode(self, new: list[bytes]) -> list[list[int]]:
        batch = self.tokenizer.encode_batch_fast([c.decode() for c in new], add_special_tokens=False)
        return [e.ids for e in batch]

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids one after another and how many each text has, for runs of texts."""
        for _, _, data, bounds in spans.slices(texts):
            cuts = word_ends(data, self.special)
            cuts[:-1] |= (data[:-1] == 0x20) & _SOLID[data[1:]]
            cuts[1:] |= (data[1:] == 0x0A) & _VISIBLE[data[:-1]]
            starts, ends, owners = chunks(bounds, cuts)
            ids, lengths = self.table.gather(self.table.lookup(data, starts, ends))
            yield ids, np.bincount(owners, lengths, len(bounds) - 1).astype(np.int64)


@functools.lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> ByteEncoder:
    """The encoder of a file, kept by each Python worker."""
    return ByteEncoder(tokenizer_file)


def _sequences(ids: np.ndarray, length: int) -> pa.RecordBatch:
    """Rows of ``length`` ids; the last one is padded with zeros."""
    rows = -(-len(ids) // length)
    padded = np.zeros(rows * length, ids.dtype)
    padded[: len(ids)] = ids
    arrays = [pa.FixedSizeListArray.from_arrays(pa.array(a), length) for a in (padded, np.arange(len(padded)) < len(ids))]
    return pa.record_batch(arrays, ["input_ids", "mask"])


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int, length: int = 2048,
                      id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the stream below ``folder``; returns ``file``, ``n_documents``, ``n_tokens`` and ``start`` of each file.

    Documents are ordered by ``id``, nulls first, and by a hash of the text where
    ids are equal.  A null text counts as empty and has the end id alone.  Ids take
    two bytes each if the vocabulary allows it.
    """
    columns = [F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text")]
    rows = documents.select(*columns, F.xxhash64(F.col(f"`{text}`")).alias("tie"))
    rows = rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie")
    size = max(Tokenizer.from_file(tokenizer_file).get_vocab_size(), end_id + 1)
    kind = np.uint16 if size <= 2**16 else np.uint32

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        name = f"{folder}/part-{TaskContext.get().partitionId():06d}"
        schema = _sequences(np.zeros(0, kind), length).schema
        full, rest, keys, counts = BATCH_ROWS * length, np.zeros(0, kind), [], []
        with written(f"{name}.arrow") as out, pa.ipc.new_file(out, schema) as writer:
            for batch in itertools.chain([first], batches):
                keys.append(batch["id"])
                for ids, sizes in encoder(tokenizer_file).encode(batch["text"]):
                    stream = np.insert(ids.astype(kind), np.cumsum(sizes), end_id)
                    rest = np.concatenate([rest, stream])
                    counts.append(sizes + 1)
                    whole = len(rest) // full * full
                    for at in range(0, whole, full):
                        writer.write_batch(_sequences(rest[at : at + full], length))
                    rest = rest[whole:]
            if len(rest):
                writer.write_batch(_sequences(rest, length))
        sizes = np.concatenate(counts)
        index = pa.table([pa.chunked_array(keys), pa.array(np.cumsum(sizes) - sizes), pa.array(sizes)], ["id", "start", "n_tokens"])
        with written(f"{name}.documents.arrow") as out, pa.ipc.new_file(out, index.schema) as writer:
            writer.write_table(index)
        yield pa.record_batch([[name], [len(sizes)], [int(sizes.sum())]], ["file", "n_documents", "n_tokens"])

    parts = sorted(rows.mapInArrow(run, "file string, n_documents long, n_tokens long").collect())
    starts = itertools.accumulate((p["n_tokens"] for p in parts), initial=0)
    return documents.sparkSession.createDataFrame(
        [(*p, start) for p, start in zip(parts, starts)], "file string, n_documents long, n_tokens long, start long")


class TokenFile:
    """Random access to one file of the stream."""

    def __init__(self, name: str):
        self.reader = pa.ipc.open_file(opened(f"{name}.arrow"))
        self.length = self.reader.schema.field("input_ids").type.list_size
        self.documents = pa.ipc.open_file(opened(f"{name}.documents.arrow")).read_all()

    def sequence(self, row: int) -> tuple[np.ndarray, pa.Array]:
        """The ids of a row, as a view of the file, and its mask."""
        batch = self.reader.get_batch(row // BATCH_ROWS)
        return batch["input_ids"][row % BATCH_ROWS].values.to_numpy(), batch["mask"][row % BATCH_ROWS].values

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from place ``start`` of the file's part of the stream."""
        full, parts = BATCH_ROWS * self.length, []
        while count > 0:
            values = self._values(start // full)[start % full :][:count]
            parts.append(values)
            start, count = start + len(values), count - len(values)
        return np.concatenate(parts) if len(parts) != 1 else parts[0]

    @functools.lru_cache(maxsize=2)
    def _values(self, batch: int) -> np.ndarray:
        return self.reader.get_batch(batch)["input_ids"].flatten().to_numpy()


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in itertools.chain.from_iterable(b.to_pylist() for b in batches):
        tokens = TokenFile(row["file"])
        for index in tokens.documents.to_batches(max_chunksize=10_000):
            places = zip(index["start"].to_numpy(), index["n_tokens"].to_numpy())
            sums = [zlib.crc32(tokens.ids(int(a), int(n)).astype("<u4").tobytes()) for a, n in places]
            start = pa.array(index["start"].to_numpy() + row["start"])
            yield pa.record_batch([index["id"], start, index["n_tokens"], pa.array(sums, pa.int64())],
                                  ["id", "start", "n_tokens", "ids_crc32"])


def read_documents(parts: DataFrame) -> DataFrame:
    """``id``, place in the stream, number of ids and their checksum, of every document in the files."""
    n = parts.count()
    return parts.repartition(max(n, 1)).mapInArrow(_checksums, "id long, start long, n_tokens long, ids_crc32 long")
