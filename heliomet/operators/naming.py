"""Naming cells of logger rows from the per-station header registry.

Names come from the registry by position, not from the files, so one plan
handles every station and type.  The registry is prepared once (it has one row
per station and type) and joined to the rows by ``(station, header_key)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliomet.functions.parse import parse_number, parse_numbers, parse_timestamp
from heliomet.sources.config import HEADER_SUFFIX, registry_names, single_entries

TIMESTAMP_NAME = "TIMESTAMP"
# Names that precede the measures in every raw layout.
KEY_NAME_COUNT = 6


def prepared_registry(registry: DataFrame) -> DataFrame:
    """Non-empty registry entries with the lookups the naming steps need.

    ``names``: cleaned list; ``uniq_names``/``uniq_idx``: distinct names with the
    1-based position of their first occurrence; ``measure_names``/``measure_idx``:
    the same restricted to names after the first six.
    """
    reg = registry_names(single_entries(registry)).where(F.size("names") > 0)
    reg = reg.withColumn("uniq_names", F.array_distinct("names"))
    reg = reg.withColumn(
        "uniq_idx", F.transform("uniq_names", lambda n: F.array_position(F.col("names"), n).cast("int"))
    )
    reg = reg.withColumn("measure_names", F.filter("uniq_names", lambda n, j: F.col("uniq_idx")[j] > KEY_NAME_COUNT))
    reg = reg.withColumn("measure_idx", F.filter("uniq_idx", lambda i: i > KEY_NAME_COUNT))
    return reg.select(
        "station", "header_key", "names", "uniq_names", "uniq_idx", "measure_names", "measure_idx"
    )


def cells_map(cells: Column, keys: Column, idx: Column) -> Column:
    """Map ``keys[j] -> cells[idx[j]]`` (1-based ``idx``); missing cells are null."""
    return F.map_from_arrays(keys, F.transform(idx, lambda i: F.get(cells, i - 1)))


def join_registry(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Left-join rows (with ``station``, ``data_type``) to their prepared registry entry."""
    keyed = rows.withColumn("header_key", F.concat(F.col("data_type"), F.lit(HEADER_SUFFIX)))
    return keyed.join(prepared_registry(registry), ["station", "header_key"], "left")


def apply_header(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Name each row's cells by position: surplus cells dropped, missing ones null.

    Rows without station, registry entry or names get ``named`` null.
    Adds ``named`` and keeps the registry lookup columns for later steps.
    """
    joined = join_registry(rows, registry)
    return joined.withColumn(
        "named",
        F.when(F.col("names").isNotNull(), cells_map(F.col("cells"), F.col("uniq_names"), F.col("uniq_idx"))),
    )


def reconcile_header(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """As :func:`apply_header`, but surplus cells are kept as ``extra_col_1..k``."""
    named = apply_header(rows, registry)
    n_extra = F.when(
        F.col("names").isNotNull(), F.greatest(F.col("n_cells") - F.size("names"), F.lit(0))
    ).otherwise(F.lit(0))
    named = named.withColumn("n_extra", n_extra.cast("int"))
    extra_pos = F.sequence(F.lit(1), F.col("n_extra"))
    extras = F.map_from_arrays(
        F.transform(extra_pos, lambda k: F.concat(F.lit("extra_col_"), k.cast("string"))),
        F.transform(extra_pos, lambda k: F.get(F.col("cells"), F.size("names") + k - 1)),
    )
    return named.withColumn(
        "named",
        F.when(F.col("n_extra") > 0, F.map_concat("named", extras)).otherwise(F.col("named")),
    )


def coerce_types(named_rows: DataFrame) -> DataFrame:
    """Parse the ``TIMESTAMP`` cell and cast every other named cell to double.

    Adds ``timestamp`` and ``values``; failures become null.
    """
    return named_rows.withColumn("timestamp", parse_timestamp(F.col("named")[TIMESTAMP_NAME])).withColumn(
        "values",
        F.transform_values(
            F.map_filter("named", lambda k, v: k != TIMESTAMP_NAME), lambda k, v: parse_number(v)
        ),
    )


def measure_values(named_rows: DataFrame) -> Column:
    """Map of each name after the first six to its cell as a number."""
    numbers = parse_numbers(F.col("cells"), F.col("measure_idx"))
    return F.map_from_arrays(F.col("measure_names"), F.transform(numbers, lambda n: F.when(~F.isnan(n), n)))
