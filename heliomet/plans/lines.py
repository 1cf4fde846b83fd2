"""Jobs over raw logger lines: parsing, tails, previews, thinning and lenient reads.

Each function takes a session and a folder of input tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliomet.functions.parse import parse_number, parse_timestamp
from heliomet.operators import lines as line_ops
from heliomet.operators import monitor
from heliomet.operators.archive import QUALIFIED_TYPES
from heliomet.operators.naming import apply_header, prepared_registry
from heliomet.plans.common import tables
from heliomet.session import materialize
from heliomet.sources.config import HEADER_SUFFIX


# SQL (DuckDB, tables as views) stating what the line queries return; the tests compare the jobs with it.
TAIL_LINES_SQL = """
SELECT file_path, line_no, line
FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_no DESC) AS rn FROM logger_lines)
WHERE rn <= 4320
"""

PREVIEW_ROWS_SQL = """
SELECT file_path, line_no, line FROM logger_lines ORDER BY file_path, line_no LIMIT 20 OFFSET 3
"""


def read_logger_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank logger line as string cells, with data-row and record-row flags."""
    return line_ops.read_logger_files(tables(spark, folder).logger_lines)


def tail_lines(spark: SparkSession, folder: str, days: int = 3) -> DataFrame:
    """The last ``1440 * days`` lines of every logger file."""
    return line_ops.tail_lines(tables(spark, folder).logger_lines, days)


def preview_rows(spark: SparkSession, folder: str, skip: int = 3, n: int = 20) -> DataFrame:
    """The first ``n`` raw lines after skipping ``skip``, in file and line order."""
    return line_ops.preview_rows(tables(spark, folder).logger_lines, skip, n)


def decimate(spark: SparkSession, folder: str, target: int = 1000) -> DataFrame:
    """Each live delivery's data rows thinned to about ``target`` points."""
    rows = monitor.live_data_rows(tables(spark, folder).logger_lines).select(
        "file_path", "line_no", F.col("ts").alias("timestamp")
    )
    return line_ops.decimate(rows, target).select("file_path", "line_no", "timestamp")


def _wellformed_rows(t, types: tuple[str, ...]) -> DataFrame:
    """Rows of the types with a valid time and as many cells as registered names."""
    lines = line_ops.with_delivery_type(t.logger_lines.select("station", "file_path", "line_no", "line"))
    records = line_ops.parse_lines(lines.where(F.col("data_type").isin(*types))).where("record and is_data")
    named = apply_header(records, t.header_registry).where(F.col("n_cells") == F.size("names"))
    return named.select("station", "header_key", "data_type", "file_path", "line_no", "named")


def _typed(cell: Column, kind: str) -> Column:
    filled = F.when(cell != "", cell)
    if kind in ("int", "bigint"):
        return filled.try_cast(kind)
    return {"double": parse_number, "timestamp": parse_timestamp}.get(kind, lambda _: cell)(filled)


def read_csv_lenient(spark: SparkSession, folder: str, data_type: str | None = None) -> DataFrame:
    """Logger rows read with inferred column types; rows without a valid time or of another width than
    their header's are dropped.

    A column is an integer, number or timestamp if all its filled cells are, else text.  With ``data_type``, the
    rows of that type have a column for each name.  Without it, solar, weather and wind rows come together, and
    ``integers``, ``numbers``, ``times`` and ``texts`` map the names of each kind to their values.
    """
    t = tables(spark, folder)
    rows = materialize(_wellformed_rows(t, (data_type,) if data_type else QUALIFIED_TYPES), "named-rows")
    kinds = line_ops.infer_kinds(rows)
    if data_type:
        # One row per column name of the type comes to the driver.
        columns = sorted((r["name"], r["kind"]) for r in kinds.collect())
        return rows.select("file_path", "line_no", *[_typed(F.try_element_at("named", F.lit(name)), kind).alias(name) for name, kind in columns])
    # Which names of each registry entry are of which kind is looked up once per entry, not once per row.
    groups = {"integers": ("int", "bigint"), "numbers": ("double",), "times": ("timestamp",), "texts": ("text",)}
    names = prepared_registry(t.header_registry).select("station", "header_key", F.posexplode("uniq_names").alias("place", "name"))
    columns = names.join(kinds.withColumn("header_key", F.concat("data_type", F.lit(HEADER_SUFFIX))), ["header_key", "name"]).groupBy("station", "header_key").agg(
        *[F.sort_array(F.collect_list(F.when(F.col("kind").isin(*wanted), F.struct("place", "name")))).alias(group) for group, wanted in groups.items()])

    def of_kind(group: str) -> Column:
        kind = groups[group][-1]
        values = F.transform(F.col(f"{group}.place"), lambda place: _typed(F.get(F.map_values("named"), place), kind))
        return F.map_from_arrays(F.col(f"{group}.name"), values).alias(group)

    return rows.join(F.broadcast(columns), ["station", "header_key"]).select("data_type", "file_path", "line_no", *map(of_kind, groups))
