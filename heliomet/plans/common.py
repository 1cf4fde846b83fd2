"""Shared pieces of the end-to-end jobs: reporting time and common derivations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliomet.operators import conform
from heliomet.operators.archive import QUALIFIED_TYPES, archive_file_filter, archive_records
from heliomet.session import materialize
from heliomet.sources.tables import Tables

AS_OF_CONF = "heliomet.as_of"
# Reporting time where the session does not set one, for tables that end in the past.  Naive and UTC; None is now.
default_as_of: dt.datetime | None = None


def as_of(spark: SparkSession) -> dt.datetime:
    """The reporting time: ``heliomet.as_of`` of the session (ISO text, UTC), else the default, which is now."""
    text = spark.conf.get(AS_OF_CONF, None)
    if text:
        return dt.datetime.fromisoformat(text)
    return default_as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def md_layout(t: Tables) -> tuple[list[str], list[str]]:
    """Canonical MD columns and measures from the alias dictionary."""
    cols = conform.canonical_columns(t.column_aliases, "MD")
    return cols, [c for c in cols if c not in conform.KEY_COLUMNS]


def md_canonical(t: Tables, records: DataFrame | None = None) -> DataFrame:
    """Canonical MD text rows of archive MD record rows (registry entry required)."""
    recs = records if records is not None else archive_records(t.logger_lines, ("MD",))
    return conform.canonicalize(recs, t.header_registry, t.column_aliases, "MD")


def md_archive_files(t: Tables) -> DataFrame:
    """Every MD archive file of the landing listing (files without lines included)."""
    from heliomet.functions.paths import classify_file_type, file_name

    landed = t.landed_files.select(F.col("path").alias("file_path"))
    return landed.where(archive_file_filter(F.col("file_path"))).where(
        classify_file_type(file_name(F.col("file_path"))) == "MD"
    )


def admit_batch(t: Tables, canon: DataFrame | None = None) -> DataFrame:
    """Accept or reject each MD archive file as a consolidation batch."""
    canon = md_canonical(t) if canon is None else canon
    per_file = canon.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("acronym").alias("with_station"),
        F.count(conform.parse_timestamp(F.col("timestamp"))).alias("timed"),
    )
    files = md_archive_files(t).join(per_file, "file_path", "left")
    reason = (
        F.when(F.coalesce("n", F.lit(0)) == 0, F.lit("empty"))
        .when(F.col("with_station") == 0, F.lit("no_station"))
        .when(F.col("timed") == 0, F.lit("no_timestamp"))
    )
    return files.select(
        "file_path",
        reason.isNull().alias("admitted"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.col("timed")).otherwise(F.lit(0)).cast("long").alias("kept_rows"),
    )


def md_batch(t: Tables, with_lineage: bool = True, records: DataFrame | None = None) -> DataFrame:
    """The MD consolidation batch: admitted files' rows, canonical, cleaned and typed,
    rows without a valid timestamp dropped.  Keeps ``file_path`` and ``line_no``.

    The canonical rows feed both the per-file admission and the typed rows, so
    they are staged once in the work folder.
    """
    _, measures = md_layout(t)
    recs = None if records is None else records.where(F.col("data_type") == "MD")
    canon = materialize(md_canonical(t, recs), "md-canonical")
    typed = conform.typed_canonical(canon, measures, clean=True).where(F.col("timestamp").isNotNull())
    admitted = admit_batch(t, canon).where(F.col("admitted")).select("file_path")
    batch = typed.join(admitted, "file_path", "left_semi")
    return batch if with_lineage else batch.drop("file_path", "line_no")


class ArchiveRun:
    """Intermediate results of one pass over the archive files, each computed once.

    Properties are materialized on first use, so a job that needs the day check
    in several places runs it a single time.  ``types`` and ``lines`` restrict the run to
    some data types and logger lines.
    """

    def __init__(self, spark: SparkSession, folder: str, types: tuple[str, ...] = QUALIFIED_TYPES, lines: DataFrame | None = None):
        from heliomet.operators import daycheck

        self.spark = spark
        self.folder = folder
        self.t = tables(spark, folder)
        self.types = types
        self.lines = self.t.logger_lines if lines is None else lines
        self._daycheck = daycheck
        self._done: dict[str, DataFrame] = {}

    def _once(self, name: str, build) -> DataFrame:
        if name not in self._done:
            self._done[name] = materialize(build(), name)
        return self._done[name]

    @property
    def records(self) -> DataFrame:
        """Place, station, type and time of every archive record row.

        Cells are left out: they take most of the room, and few steps need them.
        """
        return self._once("records", lambda: archive_records(self.lines, self.types).drop("cells", "n_cells"))

    @property
    def members(self) -> DataFrame:
        from heliomet.operators.daycheck import block_members, ranked_records

        return self._once("members", lambda: block_members(ranked_records(self.records, stage=False)))

    @property
    def verdicts(self) -> DataFrame:
        return self._once("verdicts", lambda: self._daycheck.temporal_check(self.members))

    @property
    def outcomes(self) -> DataFrame:
        return self._once("outcomes", lambda: self._daycheck.row_outcomes(self.members, self.verdicts))

    @property
    def md_batch(self) -> DataFrame:
        return self._once("md-batch", lambda: md_batch(self.t, records=archive_records(self.lines, ("MD",))))

    @property
    def entries(self) -> DataFrame:
        """Ledger entries of the failing blocks."""
        from heliomet.operators import quarantine

        return self._once("entries", lambda: quarantine.quarantine_entries(self.members, self.verdicts, as_of(self.spark)))

    def quarantine_sets(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """(set rows, ledger entries, block ids) of the failing blocks."""
        from heliomet.operators import quarantine

        members, verdicts = self.members, self.verdicts
        qids = self._once("block-qids", lambda: quarantine.block_qids(members, verdicts))
        rows = self._once(
            "set-rows",
            lambda: quarantine.append_quarantine_rows(self._daycheck.qualify_days(members, verdicts), qids),
        )
        return rows, self.entries, qids
