"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its word shingles.  One hash per shingle fills a fixed
number of bins with their smallest value; an empty bin copies the first filled
one in an order of its own.  Bins are grouped in bands, documents with an equal
band share a bucket, and every bucket proposes links from its first document to
the others: as many pairs as members, not as many as pairs of members.  Proposed
links count only if the full sets confirm them.  Where a bucket still has members
of several groups after that, all its pairs across groups are compared by short
sketches, which rule out most of them for certain, and the full sets decide on the
others.  Documents with equal sets are one class throughout, so exact copies add
no pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliomet.llm import spans
from heliomet.llm.components import connected_components, with_rows
from heliomet.session import materialize

BANDS, ROWS = 32, 4
_BINS = BANDS * ROWS
_BIN_SHIFT = np.uint64(64 - (_BINS - 1).bit_length())


def _donors() -> np.ndarray:
    """Row ``i``: the order in which bin ``i`` looks for a filled bin, itself first."""
    order = np.random.default_rng(7).permuted(np.tile(np.arange(_BINS), (_BINS, 1)), axis=1)
    return np.stack([np.concatenate([[i], row[row != i]]) for i, row in enumerate(order)])


_DONORS = _donors()
_ROW_FACTORS = np.random.default_rng(8).integers(1, 2**63, _BINS, dtype=np.uint64) | np.uint64(1)
# Bits of the parity sketch of a text, and the members of a bucket that one block holds.
_PARITY_BITS, _BLOCK = 1024, 1000
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def signature(shingles: np.ndarray) -> np.ndarray:
    """Bucket keys, one for each band, of a sorted set of shingle hashes."""
    bins = (shingles >> _BIN_SHIFT).astype(np.int64)
    least = np.flatnonzero(np.diff(bins, prepend=-1))
    values, filled = np.zeros(_BINS, np.uint64), np.zeros(_BINS, bool)
    values[bins[least]], filled[bins[least]] = shingles[least], True
    if len(least) < _BINS:
        values = values[_DONORS[np.arange(_BINS), filled[_DONORS].argmax(axis=1)]]
    return spans.mix((spans.mix(values) * _ROW_FACTORS).reshape(BANDS, ROWS).sum(axis=1))


def parities(shingles: np.ndarray) -> bytes:
    """For each bit, whether an odd number of shingles falls on it.

    Two sets differ in at least as many shingles as their sketches differ in bits.
    """
    places = (spans.mix(shingles) % np.uint64(_PARITY_BITS)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=_PARITY_BITS) & 1).tobytes()


def shingle_sets(column, size: int):
    """The sorted set of shingle hashes of every text of an Arrow column."""
    for _, _, data, texts in spans.slices(column):
        data = LOWER[data]
        starts, ends = spans.words(data)
        hashed = spans.hashes(data, starts, ends)
        first = np.searchsorted(starts, texts)
        grams = spans.windows(hashed, size)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= size:
                yield np.unique(grams[a : b - size + 1])
            elif b > a:
                yield spans.windows(hashed[a:b], b - a)
            else:
                yield np.zeros(0, np.uint64)


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spans.portions(batches):
            sizes, digests, bands, bits = [], [], [], []
            for grams in shingle_sets(batch["text"], size):
                sizes.append(len(grams))
                digests.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest() if len(grams) else None)
                bands.append(signature(grams).view(np.int64) if len(grams) else np.zeros(0, np.int64))
                bits.append(parities(grams))
            yield pa.record_batch(
                [batch["row"], batch["id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                ["row", "id", "n_shingles", "digest", "bands", "parities"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spans.portions(batches):
            grams = [g.view(np.int64) for g in shingle_sets(batch["text"], size)]
            yield pa.record_batch([batch["row"], pa.array(grams, pa.list_(pa.int64()))], ["row", "shingles"])
    return run


def _candidates(classes: DataFrame) -> DataFrame:
    """``a, b``: the first class of each bucket, by id, with every other one."""
    members = classes.select("row", "id", F.explode("bands").alias("bucket"))
    last = F.coalesce("id", F.lit(2**63 - 1))
    hubs = members.groupBy("bucket").agg(F.min_by("row", last).alias("a"), F.count(F.lit(1)).alias("n"))
    pairs = members.join(hubs.where(F.col("n") > 1), "bucket").where(F.col("row") != F.col("a"))
    return pairs.select("a", F.col("row").alias("b")).distinct()


def _across(percent: int):
    """Pairs of a cell's members that are of different groups and may be ``percent`` per cent alike."""
    def run(cell: pa.Table) -> pa.Table:
        rows, roots, sizes, blocks = (cell[c].to_numpy() for c in ("row", "root", "n_shingles", "block"))
        bits = np.frombuffer(b"".join(cell["parities"].to_pylist()), np.uint64).reshape(len(rows), -1)
        one_block, found = cell["low"][0] == cell["high"][0], [np.zeros((2, 0), np.int64)]
        for i in range(len(rows) - 1):
            rest = i + 1 + np.flatnonzero((roots[i + 1 :] != roots[i]) & (one_block | (blocks[i + 1 :] != blocks[i])))
            differing = np.bitwise_count(bits[rest] ^ bits[i]).sum(axis=1, dtype=np.int64)
            differing = np.maximum(differing, np.abs(sizes[rest] - sizes[i]))
            near = rows[rest[(100 + percent) * differing <= (100 - percent) * (sizes[rest] + sizes[i])]]
            found.append(np.stack([np.minimum(near, rows[i]), np.maximum(near, rows[i])]))
        return pa.table(dict(zip("ab", np.concatenate(found, axis=1))))
    return run


def _left_over(classes: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """``a, b``: pairs that share a bucket but no group and that their sketches don't rule out.

    Buckets are dealt into blocks, and each two blocks are compared in a cell of
    their own, so no task needs a whole bucket.
    """
    grouped = classes.join(roots.withColumnRenamed("node", "row"), "row", "left").select(
        "row", F.coalesce("root", "row").alias("root"), F.explode("bands").alias("bucket"))
    mixed = grouped.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("root").alias("x"), F.max("root").alias("y"))
    mixed = mixed.where(F.col("x") != F.col("y")).select("bucket", F.ceil(F.col("n") / _BLOCK).alias("blocks"))
    members = grouped.join(mixed, "bucket").withColumn("block", F.pmod(F.xxhash64("row"), "blocks"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cells = members.join(classes.select("row", "n_shingles", "parities"), "row").select(
        "row", "root", "n_shingles", "parities", "block", "bucket",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return cells.groupBy("bucket", "low", "high").applyInArrow(_across(percent), "a long, b long").distinct()


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are at least ``percent`` per cent alike."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
    found = texts.join(wanted.hint("merge"), "row", "left_semi").select("row", "text")
    sets = materialize(found.mapInArrow(_sets(size), "row long, shingles array<long>"), "shingle-sets")
    both = pairs.join(sets.select(F.col("row").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("row").alias("b"), F.col("shingles").alias("y")), "b")
    shared = both.select("a", "b", F.size(F.array_intersect("x", "y")).alias("shared"),
                         (F.size("x") + F.size("y")).alias("total"))
    return shared.where(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("a", "b")


def near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text", keep: list[str] | None = None,
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others, by near-equal texts.

    Two texts are linked if their shingle sets share at least ``percent`` per cent
    of their union.  Words are runs of anything but ASCII white space, A to Z in
    lower case; a text with fewer words than a shingle has one shingle of them all.

    Returns one row per input row: ``document`` (a struct of the columns named by
    ``keep``, by default ``id`` alone), ``n_shingles``, ``component_id`` (the
    smallest id of the group) and ``kept``, true for exactly one row of a group.
    Texts that are null or without words are alone.  Null ids come last.
    """
    staged = with_rows(documents, "documents", *dict.fromkeys([id, text, *(keep or [])]))
    texts = staged.select("row", F.col("document")[id].cast("long").alias("id"), F.col("document")[text].alias("text"))
    sketches = materialize(texts.mapInArrow(
        _sketches(shingle_words), "row long, id long, n_shingles long, digest binary, bands array<long>, parities binary"), "sketches")
    last = F.coalesce("id", F.lit(2**63 - 1))
    filled = sketches.where(F.col("n_shingles") > 0)
    classes = materialize(filled.groupBy("digest").agg(
        F.min_by("row", last).alias("row"), F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("bands", "n_shingles", "parities")]), "classes")
    links = _confirmed(materialize(_candidates(classes), "pairs"), texts, shingle_words, percent)
    roots = materialize(connected_components(links), "roots")
    links = _confirmed(materialize(_left_over(classes, roots, percent), "pairs"), texts, shingle_words, percent)
    roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(links))
    root = classes.select("digest", "row").join(roots.withColumnRenamed("node", "row"), "row", "left").select(
        "digest", F.coalesce("root", "row").alias("root"))
    grouped = sketches.select("row", "id", "n_shingles", "digest").join(root, "digest", "left").select(
        "row", "id", "n_shingles", F.coalesce("root", "row").alias("root"))
    first = grouped.groupBy("root").agg(F.min("id").alias("component_id"), F.min_by("row", last).alias("first"))
    found = grouped.join(first, "root").select("row", "n_shingles", "component_id", (F.col("row") == F.col("first")).alias("kept"))
    document = F.struct(*[F.col("document")[c].alias(c) for c in keep or [id]]).alias("document")
    return staged.select("row", document).join(found, "row").drop("row")


def drop_near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one left of each group of near-duplicates; all columns stay."""
    return near_duplicates(documents, id, text, keep=documents.columns).where("kept").select("document.*")
