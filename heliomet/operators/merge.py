"""Keyed merges of batch files into a consolidated table keyed by (acronym, timestamp).

Two policies, both applying files in ``file_path`` order:

* insert-missing: a batch row goes in only when its key is in neither the
  table nor an earlier file.  One pass is exact: a key is inserted by the first
  file holding it, and only if the table lacks it.
* replace-range: a file with any colliding key first deletes the table rows of
  its station inside the file's time range, then inserts all its rows.  Which files
  collide is decided on keys and file bounds alone; a row then stays if no later
  colliding file covers its time, so full rows are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliomet.session import materialize

KEY = ["acronym", "timestamp"]


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates, filling missing columns with nulls."""
    if not frames:
        raise ValueError("union_batches needs at least one input")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one (nulls equal nulls, NaN equals NaN)."""
    return df.distinct()


def count_key_overlap(base: DataFrame, batch: DataFrame) -> DataFrame:
    """Per batch file: its rows and the base rows sharing a key with at least one of them."""
    files = batch.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"))
    keys = batch.select("file_path", *KEY).distinct()
    base_keys = base.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n"))
    matched = keys.join(base_keys, KEY, "inner").groupBy("file_path").agg(F.sum("_n").alias("base_matched"))
    return files.join(matched, "file_path", "left").select(
        "file_path", "rows", F.coalesce("base_matched", F.lit(0)).cast("long").alias("base_matched")
    )


def insert_missing_rows(base: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows inserted under insert-missing: first file of their key, key not in base."""
    first_file = batch.groupBy(*KEY).agg(F.min("file_path").alias("_first"))
    firsts = batch.join(first_file, KEY, "inner").where(F.col("file_path") == F.col("_first")).drop("_first")
    return firsts.join(base.select(*KEY).distinct(), KEY, "left_anti")


def upsert_insert_missing(base: DataFrame, batch: DataFrame, columns: list[str]) -> DataFrame:
    """Base rows unchanged (``source`` null) plus inserted batch rows (``source`` = file)."""
    inserted = insert_missing_rows(base, batch).select(*columns, F.col("file_path").alias("source"))
    kept = base.select(*columns, F.lit(None).cast("string").alias("source"))
    return kept.unionByName(inserted)


def file_bounds(batch: DataFrame) -> DataFrame:
    """Per (file, acronym): rows and inclusive time bounds."""
    return batch.groupBy("file_path", "acronym").agg(
        F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")
    )


def _slices(bounds: DataFrame) -> DataFrame:
    """Time slices that no file begins or ends in: ``acronym, day, begin, until`` and ``files``, all files that cover it.

    Slices are cut per station and day, so a station with many files spreads over its days.
    """
    next_day = F.date_add("day", 1).cast("timestamp_ntz")
    pieces = bounds.withColumn("day", F.explode(F.sequence(F.to_date("lo"), F.to_date("hi")))).select(
        "acronym", "day", "file_path", F.greatest("lo", F.col("day").cast("timestamp_ntz")).alias("first"),
        F.least(F.timestamp_add("MICROSECOND", F.lit(1), F.col("hi")), next_day).alias("end"))
    cuts = pieces.select("acronym", "day", F.explode(F.array("first", "end")).alias("begin")).distinct()
    following = F.lead("begin").over(Window.partitionBy("acronym", "day").orderBy("begin"))
    covered = cuts.withColumn("until", following).join(pieces, ["acronym", "day"]).where(
        (F.col("first") <= F.col("begin")) & (F.col("until") <= F.col("end")))
    return covered.groupBy("acronym", "day", "begin", "until").agg(F.collect_set("file_path").alias("files"))


def _in_slice(rows: DataFrame, slices: DataFrame, how: str) -> DataFrame:
    """Join rows to the one slice that holds their time, if any."""
    s = slices.select(F.col("acronym").alias("_acronym"), F.col("day").alias("_day"),
                      *[c for c in slices.columns if c not in ("acronym", "day")])
    same_day = (rows["acronym"] == s["_acronym"]) & (F.to_date(rows["timestamp"]) == s["_day"])
    return rows.join(s, same_day & (rows["timestamp"] >= s["begin"]) & (rows["timestamp"] < s["until"]), how)


def _held_keys(base: DataFrame, batch: DataFrame, slices: DataFrame) -> DataFrame:
    """Per slice and holder of keys in it, the holder before it in file order and the rows concerned.

    Holders are files, and the empty text for the table as it was.
    """
    keys = base.select(*KEY, F.lit("").alias("holder")).union(batch.select(*KEY, "file_path"))
    keys = keys.groupBy(*KEY, "holder").agg(F.count(F.lit(1)).alias("n"))
    keys = keys.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("holder", "n"))).alias("holders"))
    each = _in_slice(keys, slices, "inner").select("acronym", "_day", "begin", "files", "holders", F.posexplode("holders").alias("at", "one"))
    before = F.get("holders", F.col("at") - 1)["holder"]
    return each.groupBy("acronym", F.col("_day").alias("day"), "begin", "files", F.col("one.holder").alias("holder"), before.alias("before")).agg(
        F.sum("one.n").alias("n"))


def _collisions(bounds: DataFrame, held: DataFrame) -> DataFrame:
    """Whether each file meets a row with one of its keys when its turn comes: ``file_path, acronym, collided``.

    The last earlier holder of a key still has it unless a colliding file in between
    covers its time.  Most files are decided at once; the others wait for the files in
    between, and every pass over these few rows per file decides at least the first that waits.
    """
    file = ["acronym", "file_path"]
    between = F.filter("files", lambda f: (f > F.col("before")) & (f < F.col("holder")))
    meetings = materialize(held.where(F.col("before").isNotNull()).select(
        "acronym", F.col("holder").alias("file_path"), F.array_sort(between).alias("between")).distinct(), "meetings")
    fewest = meetings.groupBy(*file).agg(F.min(F.size("between")).alias("fewest"))
    state = materialize(bounds.select(*file).join(fewest, file, "left").select(
        *file, F.when(F.col("fewest").isNull(), False).when(F.col("fewest") == 0, True).alias("collided")), "collisions")
    while not state.where(F.col("collided").isNull()).isEmpty():
        waiting = meetings.join(state.where(F.col("collided").isNull()).select(*file), file, "left_semi")
        known = state.select("acronym", F.col("file_path").alias("other"), "collided")
        each = waiting.withColumn("other", F.explode("between")).join(known, ["acronym", "other"])
        all_known = F.count("collided") == F.count(F.lit(1))
        met = each.groupBy(*file, "between").agg(
            F.when(F.bool_or("collided"), False).when(all_known, True).alias("collided"))
        found = met.groupBy(*file).agg(F.when(F.bool_or("collided"), True).when(all_known, False).alias("found"))
        state = materialize(state.join(found, file, "left").select(*file, F.coalesce("collided", "found").alias("collided")), "collisions")
    return state


def upsert_replace_range(base: DataFrame, batch: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Apply batch files with replace-range semantics.

    Returns ``(table, per_file)`` where ``table`` has ``columns`` plus ``source`` and
    ``per_file`` has ``file_path, acronym, collided, deleted`` per (file, acronym).
    Rows without a station or time are never replaced.
    """
    bounds = materialize(file_bounds(batch).where(F.col("lo").isNotNull()), "file-bounds")
    slices = materialize(_slices(bounds), "slices")
    held = materialize(_held_keys(base, batch, slices), "held-keys")
    state = _collisions(bounds, held)
    colliding = state.where("collided").select("acronym", "file_path")

    last = slices.withColumn("file_path", F.explode("files")).join(colliding, ["acronym", "file_path"]).groupBy(
        "acronym", "day", "begin", "until").agg(F.max("file_path").alias("last"))
    rows = base.select(*columns, F.lit(None).cast("string").alias("source")).unionByName(
        batch.select(*columns, F.col("file_path").alias("source")))
    stays = F.col("last").isNull() | (F.coalesce("source", F.lit("")) >= F.col("last"))
    table = _in_slice(rows, last, "left").where(stays).select(*columns, "source")

    later = F.explode(F.filter("files", lambda f: f > F.col("holder"))).alias("file_path")
    groups = held.groupBy("acronym", "day", "begin", "holder", "files").agg(F.sum("n").alias("n"))
    deleted = groups.select("acronym", "day", "begin", "holder", "n", later).join(colliding, ["acronym", "file_path"]).groupBy(
        "acronym", "day", "begin", "holder", "n").agg(F.min("file_path").alias("file_path"))
    deleted = deleted.groupBy("acronym", "file_path").agg(F.sum("n").alias("deleted"))
    per_file = state.join(deleted, ["acronym", "file_path"], "left").select(
        "file_path", "acronym", "collided", F.coalesce("deleted", F.lit(0)).cast("long").alias("deleted"))
    return table, per_file


def upsert_report(base: DataFrame, batch: DataFrame, columns: list[str], overwrite: bool = False) -> DataFrame:
    """Per batch file in application order: station, rows, time bounds, rows ignored,
    deleted and inserted, and the table's row count after the file."""
    per_file = batch.groupBy("file_path").agg(
        F.min_by("acronym", "line_no").alias("acronym"),
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    if overwrite:
        _, stats = upsert_replace_range(base, batch, columns)
        moves = stats.groupBy("file_path").agg(F.sum("deleted").alias("deleted"))
        report = per_file.join(moves, "file_path", "left").select(
            "file_path", "acronym", "rows", "first_ts", "last_ts", F.lit(0).cast("long").alias("ignored"),
            F.coalesce("deleted", F.lit(0)).cast("long").alias("deleted"), F.col("rows").alias("inserted"),
        )
    else:
        ins = insert_missing_rows(base, batch).groupBy("file_path").agg(F.count(F.lit(1)).alias("inserted"))
        report = per_file.join(ins, "file_path", "left").select(
            "file_path", "acronym", "rows", "first_ts", "last_ts",
            (F.col("rows") - F.coalesce("inserted", F.lit(0))).cast("long").alias("ignored"),
            F.lit(0).cast("long").alias("deleted"),
            F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
        )
    base_rows = base.count()
    # One row per batch file: a running total over this small table is cheap.
    running = Window.orderBy("file_path").rowsBetween(Window.unboundedPreceding, 0)
    return report.withColumn(
        "total_after", (F.lit(base_rows) + F.sum(F.col("inserted") - F.col("deleted")).over(running)).cast("long")
    )


def dedup_keep_last(df: DataFrame) -> DataFrame:
    """One row per (acronym, timestamp): the one with the greatest file_path, then line_no."""
    cols = [c for c in df.columns if c not in KEY]
    agg = df.groupBy(*KEY).agg(F.max_by(F.struct(*cols), F.struct("file_path", "line_no")).alias("r"))
    return agg.select(*KEY, *[F.col(f"r.{c}").alias(c) for c in cols])
