"""Exact de-duplication by deterministic block naming.

Each text, with runs of white space made one space, is cut into blocks of fixed
size.  All distinct blocks are sorted and numbered, then adjacent pairs of
numbers are numbered in the same way, until every text has a single number.
Two texts get the same number exactly if they are equal: numbers stand for the
blocks and pairs themselves, not for hashes that might collide.

Blocks travel in full only once, to the step that numbers them.  The rows of the
documents find their numbers by a 128-bit key, which that step proves to be
different for different blocks; should two blocks ever share a key, the keys are
drawn again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliomet.session import materialize

BLOCK_CHARS = 8192
# White space that isn't already a single space.
_LOOSE_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _LOOSE_SPACE, " ")


def _blocks(text: Column, size: int) -> Column:
    return F.when(text == "", F.array(F.lit(""))).otherwise(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), 0))


def _key(block: Column, salt: int) -> list[Column]:
    return [F.xxhash64(F.lit(salt), block).alias("a"), F.xxhash64(F.lit(~salt), block).alias("b")]


def _numbered(distinct: DataFrame, *order: str) -> DataFrame:
    """Give each row an integer ``name``: its position after a sort of its partition."""
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def _block_names(texts: DataFrame, size: int) -> tuple[DataFrame, int]:
    """``name`` of every distinct block of ``clean`` by its key ``a, b``, and the salt of the keys."""
    blocks = texts.select(F.explode(_blocks(F.col("clean"), size)).alias("block"))
    salt = 1
    while True:
        names = _numbered(blocks.select(*_key(F.col("block"), salt), "block").distinct(), "block")
        names = materialize(names.select("a", "b", "name"), "block-names")
        if names.groupBy("a", "b").count().where(F.col("count") > 1).isEmpty():
            return names, salt
        salt += 1


def _identities(keyed: DataFrame, names: DataFrame) -> DataFrame:
    """``row, level, name`` of each text: pairs of numbers are numbered until one is left.

    A text is done at the level that its number of blocks sets, so equal texts
    end at the same level.
    """
    parts = keyed.select("row", F.size("blocks").alias("n"), F.posexplode("blocks").alias("at", "key"))
    parts = parts.select("row", "n", "at", "key.a", "key.b").join(names, ["a", "b"]).select("row", "n", "at", "name")
    most = keyed.agg(F.max(F.size("blocks"))).first()[0] or 1
    done = []
    for level in range((most - 1).bit_length() + 1):
        parts = materialize(parts, "text-parts")
        done.append(parts.where(F.col("n") == 1).select("row", F.lit(level).alias("level"), "name"))
        odd = F.col("at") % 2 == 1
        pairs = parts.where(F.col("n") > 1).groupBy("row", F.floor(F.col("at") / 2).alias("at")).agg(
            F.ceil(F.first("n") / 2).alias("n"),
            F.max(F.when(~odd, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(odd, F.col("name"))), F.lit(-1)).alias("right"),
        )
        numbers = _numbered(pairs.select("left", "right").distinct(), "left", "right")
        parts = pairs.join(numbers, ["left", "right"]).select("row", "n", "at", "name")
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found


def exact_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text", keep: list[str] | None = None,
                     block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Mark, for every document, the one of its equal texts that stays.

    Returns one row per input row: ``document`` (a struct of the columns named by
    ``keep``, by default ``id`` alone), ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text.

    The row with the smallest id stays.  Null ids come last; of rows that repeat
    the id as well, exactly one stays.  Null texts equal empty ones.
    """
    documents = documents.select(
        F.col(f"`{id}`").alias("id"), F.struct(*[F.col(f"`{c}`") for c in keep or [id]]).alias("document"),
        normalised(F.col(f"`{text}`")).alias("clean"))
    names, salt = _block_names(documents, block_chars)
    keyed = materialize(documents.select(
        F.monotonically_increasing_id().alias("row"), "id", "document", F.sha2("clean", 256).alias("text_sha256"),
        F.transform(_blocks(F.col("clean"), block_chars), lambda b: F.struct(*_key(b, salt))).alias("blocks"),
    ), "keyed-texts")
    named = keyed.select("row", "id").join(_identities(keyed, names), "row")
    stays = named.groupBy("level", "name").agg(
        F.min(F.struct(F.col("id").isNull().alias("last"), "id", "row")).alias("stays"),
        F.count(F.lit(1)).alias("group_size"))
    found = named.join(stays, ["level", "name"]).select(
        "row", F.col("stays.id").alias("keep_id"), "group_size", (F.col("row") == F.col("stays.row")).alias("kept"))
    return keyed.join(found, "row").select("document", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that repeat another one's text; all columns stay."""
    return exact_duplicates(documents, id, text, keep=documents.columns).where("kept").select("document.*")
