"""Day-by-day completeness checks of archive logger files.

Positional day blocks: every record row at exactly midnight anchors a block
made of itself and the next N-1 record rows of its file (N = rows per day of
the type).  Blocks may overlap and rows may belong to no block.

Membership is found with a bucketed range join instead of exploding every
anchor into N rows: ranks are cut into buckets of N, so an anchor's block
spans at most its own bucket and the next.  Each anchor is duplicated into
those two buckets and equi-joined on ``(file, bucket)`` with the rows, with
the rank range as a residual condition.  The join key is fine-grained, so a
large file or a busy station spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliomet.operators.archive import archive_records, type_constants
from heliomet.operators.ordering import rank_in_file
from heliomet.session import materialize

VERDICTS = ("ok", "too_few", "too_many", "bad_last_time", "bad_interval")


def seconds_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def is_midnight(ts: Column) -> Column:
    return ts.isNotNull() & (seconds_of_day(ts) == 0) & (F.date_trunc("second", ts) == ts)


def time_text(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def ranked_records(records: DataFrame, stage: bool = True) -> DataFrame:
    """Archive record rows with file rank, previous row's time and type constants.

    The parsed rows (a few narrow columns) are staged once in the shared work
    folder: ranking and block building read them several times, and parsing
    is the costly step.  Pass ``stage=False`` when ``records`` is already staged.
    """
    base = records.select("data_type", "station", "acronym", "file_path", "line_no", "ts")
    if stage:
        base = materialize(base, "records")
    ranked = rank_in_file(base, prev_of="ts")
    n, cadence, last = type_constants(F.col("data_type"))
    return ranked.withColumn("n_per_day", n).withColumn("cadence", cadence).withColumn("last_sod", last)


def block_members(ranked: DataFrame) -> DataFrame:
    """One row per (block, member), plus one row per row that is in no block.

    Columns: ``data_type, acronym, file_path, anchor_line_no, anchor_ts, line_no,
    position, timestamp, gap_seconds, n_per_day, cadence, last_sod``.
    ``gap_seconds`` is the distance from the previous member (null at position 1).
    """
    anchors = ranked.where(is_midnight(F.col("ts"))).select(
        F.col("file_path").alias("a_file"),
        F.col("rn").alias("a_rn"),
        F.col("line_no").alias("anchor_line_no"),
        F.col("ts").alias("anchor_ts"),
        F.explode(
            F.array(F.floor(F.col("rn") / F.col("n_per_day")), F.floor(F.col("rn") / F.col("n_per_day")) + 1)
        ).alias("a_bucket"),
    )
    rows = ranked.withColumn("bucket", F.floor(F.col("rn") / F.col("n_per_day")))
    cond = (
        (rows["file_path"] == anchors["a_file"])
        & (rows["bucket"] == anchors["a_bucket"])
        & (rows["rn"] >= anchors["a_rn"])
        & (rows["rn"] <= anchors["a_rn"] + rows["n_per_day"] - 1)
    )
    joined = rows.join(anchors, cond, "left")
    position = (F.col("rn") - F.col("a_rn") + 1).cast("int")
    gap = F.when(position > 1, F.timestamp_diff("SECOND", F.col("prev_ts"), F.col("ts")))
    return joined.select(
        "data_type",
        "acronym",
        "file_path",
        "anchor_line_no",
        "anchor_ts",
        "line_no",
        position.alias("position"),
        F.col("ts").alias("timestamp"),
        gap.alias("gap_seconds"),
        "n_per_day",
        "cadence",
        "last_sod",
    )


def segment_days(members: DataFrame) -> DataFrame:
    return members.select("file_path", "anchor_line_no", "line_no", "position", "timestamp")


def violation_flag(members: DataFrame) -> Column:
    return F.col("gap_seconds").isNotNull() & (F.col("gap_seconds") != F.col("cadence"))


def interval_violations(members: DataFrame) -> DataFrame:
    return members.where(F.col("anchor_line_no").isNotNull() & violation_flag(members)).select(
        "file_path", "anchor_line_no", "line_no", "timestamp", "gap_seconds"
    )


def judge(n_rows: Column, n_per_day: Column, last_ts: Column, last_sod: Column, any_bad: Column) -> Column:
    """First failing rule wins: too_few, too_many, bad_last_time, bad_interval, else ok."""
    return (
        F.when(n_rows < n_per_day, F.lit("too_few"))
        .when(n_rows > n_per_day, F.lit("too_many"))
        .when(last_ts.isNull() | (seconds_of_day(last_ts) != last_sod), F.lit("bad_last_time"))
        .when(any_bad, F.lit("bad_interval"))
        .otherwise(F.lit("ok"))
    )


def temporal_check(members: DataFrame) -> DataFrame:
    """One verdict per positional block."""
    in_block = members.where(F.col("anchor_line_no").isNotNull())
    bad = violation_flag(in_block)
    blocks = in_block.groupBy("file_path", "anchor_line_no").agg(
        F.first("data_type").alias("data_type"),
        F.first("acronym").alias("acronym"),
        F.first("anchor_ts").alias("anchor_ts"),
        F.count(F.lit(1)).cast("int").alias("n_rows"),
        F.max_by("timestamp", "position").alias("last_ts"),
        F.max(bad).alias("any_bad"),
        F.sort_array(F.collect_list(F.when(bad, F.struct("position", time_text(F.col("timestamp")).alias("t"))))).alias(
            "bad_list"
        ),
        F.first("n_per_day").alias("n_per_day"),
        F.first("last_sod").alias("last_sod"),
    )
    verdict = judge(F.col("n_rows"), F.col("n_per_day"), F.col("last_ts"), F.col("last_sod"), F.col("any_bad"))
    return blocks.select(
        "data_type",
        "acronym",
        "file_path",
        "anchor_line_no",
        F.to_date("anchor_ts").alias("day"),
        "n_rows",
        verdict.alias("verdict"),
        F.array_join(F.transform("bad_list", lambda s: s["t"]), ",").alias("bad_times"),
    )


def qualify_days(members: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Route members of passing blocks to ``good`` and of failing ones to ``quarantine``."""
    in_block = members.where(F.col("anchor_line_no").isNotNull())
    v = verdicts.select("file_path", "anchor_line_no", "verdict")
    routed = in_block.join(v, ["file_path", "anchor_line_no"], "inner")
    return routed.select(
        "file_path",
        "anchor_line_no",
        "line_no",
        "timestamp",
        F.when(F.col("verdict") == "ok", F.lit("good")).otherwise(F.lit("quarantine")).alias("route"),
        "verdict",
        "position",
        "data_type",
        "acronym",
    )


def row_outcomes(members: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per record row: good, quarantined, both, or unassigned."""
    v = verdicts.select("file_path", "anchor_line_no", "verdict")
    joined = members.join(v, ["file_path", "anchor_line_no"], "left")
    per_row = joined.groupBy("file_path", "line_no").agg(
        F.first("data_type").alias("data_type"),
        F.first("acronym").alias("acronym"),
        F.first("timestamp").alias("timestamp"),
        F.max(F.col("verdict") == "ok").alias("in_good"),
        F.max(F.col("verdict") != "ok").alias("in_bad"),
    )
    outcome = (
        F.when(F.col("in_good") & F.col("in_bad"), F.lit("both"))
        .when(F.col("in_good"), F.lit("good"))
        .when(F.col("in_bad"), F.lit("quarantined"))
        .otherwise(F.lit("unassigned"))
    )
    return per_row.select("data_type", "acronym", "file_path", "line_no", "timestamp", outcome.alias("outcome"))


def calendar_day_check(records: DataFrame) -> DataFrame:
    """Judge each (file, calendar date) group of timed record rows, ordered by line."""
    timed = materialize(records.where(F.col("ts").isNotNull()).select(
        "data_type", "acronym", "file_path", "line_no", "ts", F.to_date("ts").alias("day")
    ), "timed-records")
    # Order within a day: rank by line inside (file, day) groups, which hold at
    # most a day's rows plus faults, so no whole file goes to one task.
    ranked = rank_in_file(timed.withColumn("_grp", F.concat_ws("\u0000", "file_path", F.col("day").cast("string"))),
                          part="_grp", prev_of="ts")
    n, cadence, last = type_constants(F.col("data_type"))
    gap = F.when(F.col("rn") > 1, F.timestamp_diff("SECOND", F.col("prev_ts"), F.col("ts")))
    flagged = ranked.withColumn("bad", gap.isNotNull() & (gap != cadence))
    days = flagged.groupBy("file_path", "day").agg(
        F.first("data_type").alias("data_type"),
        F.first("acronym").alias("acronym"),
        F.count(F.lit(1)).cast("int").alias("n_rows"),
        F.max_by("ts", "rn").alias("last_ts"),
        F.max("bad").alias("any_bad"),
    )
    n, cadence, last = type_constants(F.col("data_type"))
    return days.select(
        "data_type",
        "acronym",
        "file_path",
        "day",
        "n_rows",
        judge(F.col("n_rows"), n, F.col("last_ts"), last, F.col("any_bad")).alias("verdict"),
    )


def monthly_day_quality(verdicts: DataFrame) -> DataFrame:
    """Blocks per station, type and anchor month, by verdict, and days with an ok block."""
    month = F.date_format("day", "yyyy-MM")
    counts = [F.count_if(F.col("verdict") == v).alias(v) for v in VERDICTS]
    return (
        verdicts.withColumn("year_month", month)
        .groupBy("acronym", "data_type", "year_month")
        .agg(
            F.count(F.lit(1)).alias("blocks"),
            *counts,
            F.count_distinct(F.when(F.col("verdict") == "ok", F.col("day"))).alias("days_ok"),
        )
        .select("acronym", "data_type", "year_month", "blocks", *VERDICTS, "days_ok")
    )


def coverage_span(records: DataFrame) -> DataFrame:
    """First and last date of each station-month of readings, and the days between."""
    timed = records.where(F.col("ts").isNotNull())
    spans = timed.groupBy("acronym", "data_type", F.date_format("ts", "yyyy-MM").alias("year_month")).agg(
        F.to_date(F.min("ts")).alias("first_date"), F.to_date(F.max("ts")).alias("last_date")
    )
    return spans.withColumn("span_days", F.datediff("last_date", "first_date").cast("int"))


def day_check(lines: DataFrame, types=("SD", "MD", "WD")) -> tuple[DataFrame, DataFrame]:
    """Members and block verdicts of archive files of ``types``."""
    members = block_members(ranked_records(archive_records(lines, types)))
    return members, temporal_check(members)
