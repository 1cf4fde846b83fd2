"""Mix sources to target weights by Pareto order sampling.

Every source has a target number of words.  Documents first get the whole copies
that the ratio of target to size makes certain.  The rest of the target is filled
by a sample: each document draws a fixed random number ``u`` and is ranked by the
odds of ``u`` over the odds of its inclusion, and documents are taken in that
order until the words add up.  The odds of inclusion grow with a document's length
against the mean of its source, since longer texts give a model more context.

The order is never held in one place.  Ranks fall into many bins per source; the
sums of the bins say where each bin begins, and running sums are taken within bins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliomet.session import materialize

BINS = 4096
# How much more or less than a document of mean length others are favoured at most.
MOST_FAVOUR = 8.0


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    blanks = F.regexp_replace(F.trim(F.translate(text, "\t\n\x0b\f\r", "     ")), " +", " ")
    return F.coalesce(F.when(blanks == "", 0).otherwise(F.length(blanks) - F.length(F.replace(blanks, F.lit(" "))) + 1), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Add ``target`` to one row per ``source`` with ``source_size``.

    Sources in code point order, null last, weigh ``weights`` in turn and share the
    sum of all sizes.  A target stops at ``most`` times the source's size; what is
    over goes to the others by weight.  In the order of size over weight, the
    sources that stop come first, so one pass over running sums finds them.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
    fullness = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before, rest = fullness.rowsBetween(Window.unboundedPreceding, -1), fullness.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    share = weighed.withColumn("share", left / F.sum("weight").over(rest))
    stops = F.col("share") * F.col("weight") > most * F.col("source_size")
    level = F.min(F.when(~stops, F.struct(F.col("source_size") / F.col("weight"), "share"))).over(Window.partitionBy())
    return share.select(*sizes.columns, F.least(
        most * F.col("source_size"), F.coalesce(level["share"] * F.col("weight"), most * F.col("source_size"))).alias("target"))


def mix_sources(documents: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
                keep: list[str] | None = None, weights: tuple[float, ...] = (5.0, 2.0, 1.0), most: float = 3.0,
                seed: int = 1) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns ``document`` (a struct of the columns named by ``keep``, by default ``id``
    alone), ``size`` in words, ``source_size``, ``target`` and ``copies``, one row per
    input row.  A document's random number depends on its id and ``seed`` alone, so
    runs agree.  Null texts have size 0 and a null source is a source of its own.
    """
    carried = F.struct(*[F.col(f"`{c}`") for c in keep or [id]]).alias("document")
    sized = materialize(documents.select(
        carried, F.col(f"`{id}`").alias("id"), F.col(f"`{source}`").alias("source"), word_count(F.col(f"`{text}`")).alias("size"),
    ), "sized-documents")
    goals = materialize(targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n")), weights, most), "mix-targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    chance = F.col("ratio") - F.floor("ratio")
    u = (F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(2**52)) + 0.5) / F.lit(float(2**52))
    ranked = sized.join(goals.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    ranked = ranked.withColumn("ratio", ratio).withColumn("u", u)
    favour = F.greatest(F.lit(1 / MOST_FAVOUR), F.least(F.lit(MOST_FAVOUR), F.col("size") * F.col("n") / F.greatest("source_size", F.lit(1))))
    ranked = ranked.withColumn("drawn", F.col("u") / (1 - F.col("u")) / favour).drop("u")
    ranked = ranked.withColumn("rank", F.when(chance > 0, F.col("drawn") / (chance / (1 - chance))))
    # Within a source, the odds drawn are in the order of the ranks.
    ranked = ranked.withColumn("bin", F.floor(BINS * F.col("drawn") / (1 + F.col("drawn")))).drop("drawn")
    bins = ranked.groupBy("source", "bin").agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.select(F.col("source").alias("of"), F.col("bin").alias("at"), F.coalesce(F.sum("words").over(upto), F.lit(0)).alias("before"))
    placed = ranked.join(bins, F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("at")))
    inside = Window.partitionBy("source", "bin").orderBy("rank", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.sum("size").over(inside) - F.col("size") / 2
    extra = F.coalesce(F.col("rank").isNotNull() & (middle <= chance * F.col("source_size")), F.lit(False))
    return placed.select("document", "size", "source_size", "target", (F.floor("ratio") + extra.cast("long")).alias("copies"))


def mixed(documents: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The documents of the mix, each as often as the mix takes it; all columns stay."""
    taken = mix_sources(documents, id, text, source, documents.columns).where(F.col("copies") > 0)
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("document.*")
