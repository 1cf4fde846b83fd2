"""Configuration tables: download manifest, header registry and alias dictionary.

These tables grow with the number of stations, not with readings.  Joins of
readings against them are left to Spark's size-checked broadcast (the planner
knows their Parquet size; adaptive execution re-checks the measured size).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliomet.functions.paths import type_token

HEADER_SUFFIX = "_RAW_HEADER"


def read_station_manifest(manifest: DataFrame) -> DataFrame:
    """One row per (station, file name) of the download manifest.

    ``enabled`` defaults to true; ``data_type`` is the upper-cased token between the
    last ``_`` and ``.DAT``; ``remote_path`` is ``coleta/<station>/data/<file name>``.
    """
    exploded = manifest.select(
        "station", "name", F.explode_outer(F.array_distinct("files")).alias("file_name"), "enabled"
    ).where(F.col("file_name").isNotNull())
    return exploded.select(
        "station",
        "name",
        "file_name",
        type_token(F.col("file_name")).alias("data_type"),
        F.coalesce(F.col("enabled"), F.lit(True)).alias("enabled"),
        F.concat(F.lit("coleta/"), F.col("station"), F.lit("/data/"), F.col("file_name")).alias("remote_path"),
    )


def strip_preamble(columns: Column) -> Column:
    """Drop logger preamble tokens: when the first token is ``TOA5``, drop those
    before the first ``TIMESTAMP``."""
    pos = F.array_position(columns, "TIMESTAMP").cast("int")
    return F.when(
        (F.get(columns, 0) == "TOA5") & (pos > 0),
        F.slice(columns, pos, F.size(columns) - pos + 1),
    ).otherwise(columns)


def registry_names(registry: DataFrame) -> DataFrame:
    """Registry entries with cleaned name lists: ``station, header_key, data_type, names``.

    Empty lists are kept here (``names`` empty) so callers can tell "absent" from "empty".
    """
    return registry.select(
        "station",
        "header_key",
        F.regexp_replace("header_key", HEADER_SUFFIX + "$", "").alias("data_type"),
        strip_preamble(F.col("columns")).alias("names"),
    )


def read_schema_registry(registry: DataFrame) -> DataFrame:
    """One row per registered name: ``station, data_type, position (from 0), name``."""
    return registry_names(registry).select(
        "station", "data_type", F.posexplode("names").alias("position", "name")
    ).select("station", "data_type", F.col("position").cast("int"), "name")


def spelling_key(name: Column) -> Column:
    """What two spellings of a column name have in common: no white space around it, lower case."""
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def single_entries(registry: DataFrame) -> DataFrame:
    """The registry with one row per station and header key; of repeated keys, the least list stays."""
    return registry.groupBy("station", "header_key").agg(F.min("columns").alias("columns"))


def alias_table(aliases: DataFrame) -> DataFrame:
    """Accepted spellings per canonical column: ``data_type, position, canonical, key``.

    ``key`` is the trimmed, lower-cased spelling; the canonical name itself is accepted too.
    """
    spellings = F.array_union(F.array(F.col("canonical")), F.coalesce(F.col("aliases"), F.array()))
    return aliases.select(
        "data_type", "position", "canonical", F.explode(spellings).alias("spelling")
    ).select(
        "data_type", "position", "canonical", spelling_key(F.col("spelling")).alias("key")
    ).distinct()
