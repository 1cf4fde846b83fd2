"""Selecting archive logger files and their record rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliomet.functions.paths import (
    CADENCE_SECONDS,
    ROWS_PER_DAY,
    classify_file_type,
    file_name,
    in_station_folder,
    is_dat,
    is_live,
    station_segment,
)
from heliomet.operators.lines import parse_lines

QUALIFIED_TYPES = tuple(ROWS_PER_DAY)


def archive_file_filter(path: Column) -> Column:
    """``.dat`` files under ``coleta/<st>/`` outside ``live/`` folders."""
    return is_dat(path) & in_station_folder(path) & ~is_live(path)


def type_constants(data_type: Column) -> tuple[Column, Column, Column]:
    """Rows per day, cadence in seconds and last time of day (seconds) for a type column."""
    n = None
    cadence = None
    for t, rows in ROWS_PER_DAY.items():
        n = F.when(data_type == t, F.lit(rows)) if n is None else n.when(data_type == t, F.lit(rows))
        c = CADENCE_SECONDS[t]
        cadence = F.when(data_type == t, F.lit(c)) if cadence is None else cadence.when(data_type == t, F.lit(c))
    last = F.lit(86400) - cadence
    return n, cadence, last


def archive_records(lines: DataFrame, types: tuple[str, ...] = QUALIFIED_TYPES, rows: str = "record",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Record rows (``rows="record"``) or data rows (``rows="data"``) of archive files of the given types.

    Output: ``data_type, station, acronym, file_path, line_no, cells, n_cells, ts``, and the columns ``keep`` of ``lines``.
    Types without a cadence (TD, INDEFINIDO) are not qualified: asking for them is an error.
    """
    bad = [t for t in types if t not in ROWS_PER_DAY]
    if bad:
        raise ValueError(f"data types without a cadence cannot be checked by day: {bad}")
    path = F.col("file_path")
    selected = lines.select("file_path", "line_no", "line", *keep).where(archive_file_filter(path))
    selected = selected.withColumn("data_type", classify_file_type(file_name(path))).where(
        F.col("data_type").isin(*types)
    )
    parsed = parse_lines(selected)
    wanted = F.col("is_data") if rows == "data" else F.col("record")
    station = F.lower(station_segment(path))
    return parsed.where(wanted).select(
        "data_type",
        station.alias("station"),
        F.upper(station).alias("acronym"),
        "file_path",
        "line_no",
        "cells",
        "n_cells",
        "ts",
        *keep,
    )
