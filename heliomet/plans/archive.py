"""Archive translation jobs: day blocks, verdicts, routing, quarantine and outcomes.

Each function takes a session and a folder of input tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliomet.operators import conform, daycheck, quarantine
from heliomet.operators.archive import archive_records
from heliomet.plans.common import admit_batch as _admit_batch
from heliomet.plans.common import ArchiveRun, as_of, md_canonical, md_layout, tables


def _day_check(spark: SparkSession, folder: str, types=("SD", "MD", "WD")):
    t = tables(spark, folder)
    return daycheck.day_check(t.logger_lines, types)


def segment_days(spark: SparkSession, folder: str) -> DataFrame:
    """Positional day blocks of archive files: one row per (block, member), plus
    rows in no block with null anchor and position."""
    members, _ = _day_check(spark, folder)
    return daycheck.segment_days(members)


def interval_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Block members whose distance from the previous member differs from the cadence."""
    members, _ = _day_check(spark, folder)
    return daycheck.interval_violations(members)


def temporal_check(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of every positional day block: too_few, too_many, bad_last_time, bad_interval or ok."""
    _, verdicts = _day_check(spark, folder)
    return verdicts


def qualify_days(spark: SparkSession, folder: str, types=("SD", "MD", "WD")) -> DataFrame:
    """Members of passing blocks routed to good, of failing blocks to quarantine."""
    members, verdicts = _day_check(spark, folder, types)
    return daycheck.qualify_days(members, verdicts).select(
        "file_path", "anchor_line_no", "line_no", "timestamp", "route", "verdict"
    )


def calendar_day_check(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict per (file, calendar date) instead of per positional block."""
    t = tables(spark, folder)
    return daycheck.calendar_day_check(archive_records(t.logger_lines))


def monthly_day_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks per station, type and month by verdict, with days that had an ok block."""
    _, verdicts = _day_check(spark, folder)
    return daycheck.monthly_day_quality(verdicts)


def coverage_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last date per station-month of archive readings and the days between."""
    t = tables(spark, folder)
    records = archive_records(t.logger_lines, rows="data")
    return daycheck.coverage_span(records).select(
        "acronym", "data_type", "year_month", "first_date", "last_date", "span_days"
    )


def quarantine_entries(spark: SparkSession, folder: str) -> DataFrame:
    """One pending ledger entry per failing (station, type, dates)."""
    members, verdicts = _day_check(spark, folder)
    return quarantine.quarantine_entries(members, verdicts, as_of(spark))


def append_quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of failing blocks gathered into their quarantine sets, one per timestamp."""
    members, verdicts = _day_check(spark, folder)
    routed = daycheck.qualify_days(members, verdicts)
    return quarantine.append_quarantine_rows(routed, quarantine.block_qids(members, verdicts))


def dominant_month(spark: SparkSession, folder: str) -> DataFrame:
    """Modal year and month of each quarantine set and how many rows have both."""
    return quarantine.dominant_month(append_quarantine_rows(spark, folder))


def recheck_quarantine(spark: SparkSession, folder: str, force: bool = False) -> DataFrame:
    """Day check of each set's dominant-month rows and whether repair may proceed."""
    rows, entries, _ = ArchiveRun(spark, folder).quarantine_sets()
    months = quarantine.dominant_month(rows)
    types = entries.select("qid", F.col("tipo").alias("data_type"))
    return quarantine.recheck_quarantine(rows, months, types, force)


def archive_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every archive record row: good, quarantined, both or unassigned."""
    members, verdicts = _day_check(spark, folder)
    return daycheck.row_outcomes(members, verdicts)


def canonicalize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Named MD archive cells renamed to the canonical meteorological layout (text)."""
    t = tables(spark, folder)
    recs = _named_records(t, "MD")
    return md_canonical(t, recs)


def _named_records(t, data_type: str) -> DataFrame:
    """Record rows of every logger file of ``data_type`` with a station."""
    from heliomet.operators.lines import parse_lines, with_delivery_type

    lines = with_delivery_type(t.logger_lines.select("station", "file_path", "line_no", "line"))
    parsed = parse_lines(lines.where(F.col("data_type") == data_type))
    return parsed.where(F.col("record") & F.col("station").isNotNull())


def clean_numeric_text(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired numeric value of every MD measure cell."""
    t = tables(spark, folder)
    _, measures = md_layout(t)
    return conform.clean_numeric_text(canonicalize_columns(spark, folder), measures)


def admit_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Acceptance of each MD archive file as a consolidation batch."""
    return _admit_batch(tables(spark, folder))
