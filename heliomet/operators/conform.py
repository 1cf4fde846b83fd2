"""Conforming named logger rows to the canonical layout of their data type.

The alias dictionary maps accepted spellings onto a fixed, ordered list of
canonical columns per type.  Matching is done once per registry entry (on the
driver, the registry being configuration), giving for every canonical column
the position of its cell; rows then pick cells by position.  Raw and canonical
orders differ, so positions are never taken from the canonical list itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliomet.functions.parse import clean_number, null_sentinel, parse_int, parse_timestamp
from heliomet.functions.paths import LONG_TYPE_NAMES
from heliomet.sources.config import alias_table, read_schema_registry, registry_names, single_entries, spelling_key

# Canonical columns shared by every layout, in order.
KEY_COLUMNS = ("acronym", "timestamp", "year", "day", "min")


def canonical_columns(aliases: DataFrame, data_type: str) -> list[str]:
    """Canonical column names of a type in position order.

    The alias dictionary is a fixed configuration table of a few dozen rows, so
    it is read to the driver to build the column list of the plan.
    """
    rows = aliases.where(F.col("data_type") == data_type).select("position", "canonical").distinct().collect()
    return [r.canonical for r in sorted(rows, key=lambda r: r.position)]


def measure_columns(aliases: DataFrame, data_type: str) -> list[str]:
    return [c for c in canonical_columns(aliases, data_type) if c not in KEY_COLUMNS]


def canonical_positions(registry: DataFrame, aliases: DataFrame, data_type: str) -> DataFrame:
    """Per non-empty registry entry of ``data_type``: ``canon_pos`` map from canonical
    name to the 1-based position of the first registered name that matches it
    (trimmed, case-blind, against the canonical name or an alias).
    """
    registry = single_entries(registry)
    names = read_schema_registry(registry).where(F.col("data_type") == data_type)
    spellings = alias_table(aliases).where(F.col("data_type") == data_type).select("canonical", "key")
    matches = (
        names.join(spellings, spelling_key(names["name"]) == spellings["key"], "inner")
        .groupBy("station", "data_type", "canonical")
        .agg((F.min("position") + 1).alias("pos"))
    )
    entries = (
        registry_names(registry)
        .where((F.col("data_type") == data_type) & (F.size("names") > 0))
        .select("station", "data_type")
        .distinct()
    )
    pos_maps = matches.groupBy("station", "data_type").agg(
        F.map_from_entries(F.collect_list(F.struct("canonical", "pos"))).alias("canon_pos")
    )
    return entries.join(pos_maps, ["station", "data_type"], "left").select(
        "station", "data_type", F.coalesce("canon_pos", F.create_map().cast("map<string,int>")).alias("canon_pos")
    )


def canonicalize(rows: DataFrame, registry: DataFrame, aliases: DataFrame, data_type: str) -> DataFrame:
    """Rename cells of ``data_type`` rows to the canonical layout; values stay text.

    ``rows`` need ``station``, ``data_type`` and ``cells``.  Rows without a
    non-empty registry entry are dropped.  Output: lineage columns of ``rows``
    (``file_path``, ``line_no`` when present), ``tipo_completo``, ``acronym`` and
    every canonical column as text.
    """
    cols = canonical_columns(aliases, data_type)
    positions = canonical_positions(registry, aliases, data_type)
    joined = rows.where(F.col("data_type") == data_type).join(positions, ["station", "data_type"], "inner")
    lineage = [c for c in ("file_path", "line_no") if c in rows.columns]
    picked = []
    for c in cols:
        if c == "acronym":
            continue
        pos = F.try_element_at(F.col("canon_pos"), F.lit(c))
        picked.append(F.get(F.col("cells"), pos - 1).alias(c))
    return joined.select(
        *lineage,
        F.lit(LONG_TYPE_NAMES.get(data_type)).alias("tipo_completo"),
        F.upper(F.col("station")).alias("acronym"),
        *picked,
    )


def typed_canonical(canon: DataFrame, measures: list[str], clean: bool = True) -> DataFrame:
    """Type canonical text: timestamp parsed, year/day/min as int, measures as double.

    With ``clean`` the measures are repaired first (decimal commas, overflow marks).
    """
    to_num = clean_number if clean else (lambda c: c.try_cast("double"))
    lineage = [c for c in ("file_path", "line_no") if c in canon.columns]
    return canon.select(
        *lineage,
        "acronym",
        parse_timestamp(F.col("timestamp")).alias("timestamp"),
        parse_int(F.col("year")).alias("year"),
        parse_int(F.col("day")).alias("day"),
        parse_int(F.col("min")).alias("min"),
        *[to_num(F.col(m)).alias(m) for m in measures],
    )


def null_sentinels(df: DataFrame, measures: list[str]) -> DataFrame:
    """Turn NaN, 3333 and -5555 into null in the measure columns (keys exempt by name)."""
    return df.select(
        *[null_sentinel(F.col(c).cast("double")).alias(c) if c in measures else F.col(c) for c in df.columns]
    )


def clean_numeric_text(canon: DataFrame, measures: list[str]) -> DataFrame:
    """One row per (row, measure): the canonical text and its repaired numeric value."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(m).alias("variable"), F.col(m).alias("text")) for m in measures])
    )
    return canon.select("file_path", "line_no", stacked.alias("kv")).select(
        "file_path", "line_no", "kv.variable", "kv.text", clean_number(F.col("kv.text")).alias("value")
    )
