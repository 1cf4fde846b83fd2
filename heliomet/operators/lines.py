"""Raw logger lines: parsing into cells, record and data rows, tails and previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliomet.functions.cells import first_cell, split_cells, without_quotes
from heliomet.functions.parse import parse_number, parse_timestamp
from heliomet.functions.paths import classify_file_type, file_name, is_live, type_token
from heliomet.operators.ordering import rank_in_file

# First cells that mark preamble lines of the TOA5 layout rather than records.
PREAMBLE_FIRST_CELLS = ("TOA5", "TIMESTAMP", "TS", "")

# Lines per day of the busiest cadence; tails keep this many lines per day.
LINES_PER_DAY = 1440


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split every non-blank line into cells and classify it.

    Adds ``cells``, ``n_cells``, ``ts`` (first cell as a timestamp), ``is_data``
    (``ts`` is not null) and ``record`` (at least six cells and a first cell
    that is not a preamble marker).  Other input columns are kept.

    The cells come out of an ``explode`` of one element, so each line is split once: Spark would
    repeat a plain column's expression in every filter on the cells.
    """
    unquoted = lines.where(~F.col("line").rlike(r"^\s*$")).withColumn("_unquoted", without_quotes(F.col("line")))
    cells = F.explode(F.array(split_cells(F.col("line"), F.col("_unquoted"))))
    parsed = unquoted.select(*[c for c in lines.columns if c != "cells"], cells.alias("cells"))
    first = F.col("cells")[0]
    return (
        parsed.withColumn("n_cells", F.size("cells"))
        .withColumn("ts", parse_timestamp(first))
        .withColumn("is_data", F.col("ts").isNotNull())
        .withColumn("record", (F.col("n_cells") >= 6) & ~first.isin(*PREAMBLE_FIRST_CELLS))
    )


def row_time(line: Column) -> Column:
    """The time ``ts`` that :func:`parse_lines` gives a line, read without splitting it; null unless it is a data row."""
    return parse_timestamp(first_cell(line))


def read_logger_files(lines: DataFrame) -> DataFrame:
    """Logger lines as rows of string cells in file and line order."""
    return parse_lines(lines.select("file_path", "line_no", "line")).select(
        "file_path", "line_no", "cells", "n_cells", "ts", "is_data", "record"
    )


def delivery_type(path: Column) -> Column:
    """Data type of a file: the name's type token for live deliveries, else the suffix rules."""
    name = file_name(path)
    return F.when(is_live(path), type_token(name)).otherwise(classify_file_type(name))


def with_delivery_type(df: DataFrame) -> DataFrame:
    """Add ``data_type`` (see :func:`delivery_type`)."""
    return df.withColumn("data_type", delivery_type(F.col("file_path")))


def tail_of_files(lines: DataFrame, days: int) -> DataFrame:
    """The last ``1440 * days`` lines of each file by line number; all columns stay.

    Only line numbers are ranked.  They give one cut-off per file, and the lines are filtered by it.
    """
    ranked = rank_in_file(lines.select("file_path", "line_no"))
    first = ranked.where(F.col("rn") > F.col("n_in_file") - LINES_PER_DAY * days).groupBy("file_path").agg(F.min("line_no").alias("first_kept"))
    return lines.join(first, "file_path").where(F.col("line_no") >= F.col("first_kept")).drop("first_kept")


def tail_lines(lines: DataFrame, days: int = 3) -> DataFrame:
    """Keep the last ``1440 * days`` lines of each file by line number.

    Every line counts, blank and preamble lines included; shorter files are kept whole.
    """
    return tail_of_files(lines.select("file_path", "line_no", "line"), days)


def preview_rows(lines: DataFrame, skip: int = 3, n: int = 20) -> DataFrame:
    """The first ``n`` lines after skipping ``skip``, ordered by file path then line number.

    A top-k: Spark keeps only ``skip + n`` rows per partition before the final merge.
    """
    return (
        lines.select("file_path", "line_no", "line")
        .orderBy(F.col("file_path").cast("binary"), "line_no")
        .offset(skip)
        .limit(n)
    )


def decimate(series_rows: DataFrame, target: int = 1000, part: str = "file_path") -> DataFrame:
    """Thin each series to about ``target`` points for display.

    A series of n rows (null timestamps dropped) keeps rows 1, 1+k, 1+2k, ... with
    k = floor(n / target) when n exceeds ``target``; otherwise all rows.
    """
    rows = series_rows.where(F.col("timestamp").isNotNull())
    ranked = rank_in_file(rows, part=part)
    stride = F.floor(F.col("n_in_file") / F.lit(target))
    keep = (F.col("n_in_file") <= target) | (((F.col("rn") - 1) % stride) == 0)
    return ranked.where(keep).drop("rn", "n_in_file")


def discover_header(lines: DataFrame, max_line: int = 10) -> DataFrame:
    """Find each file's header line among its first ``max_line`` lines.

    The header is the first line (by line number) with more than five cells, one
    of which contains ``TIMESTAMP`` (case matters).  Files without one give no row.
    """
    head = lines.where(F.col("line_no").between(1, max_line)).select("file_path", "line_no", "line")
    parsed = head.withColumn("cells", split_cells(F.col("line")))
    candidates = parsed.where(
        (F.size("cells") > 5) & F.exists("cells", lambda c: c.contains("TIMESTAMP"))
    )
    return candidates.groupBy("file_path").agg(
        F.min("line_no").alias("line_no"),
        F.min_by("cells", "line_no").alias("headers"),
    )


def infer_kinds(named: DataFrame) -> DataFrame:
    """The narrowest kind that all filled cells of each column have: ``data_type``, ``name`` and ``kind``.

    ``named`` has ``data_type`` and ``named`` (name to cell text).  Kinds are ``int``, ``bigint``, ``double``,
    ``timestamp`` and ``text``; a column without a filled cell is ``text``.  One aggregation covers all types and columns.
    """
    cells = named.select("data_type", F.explode("named").alias("name", "cell"))
    whole = F.when(F.length(F.regexp_replace("cell", "^[+-]", "")) <= 9, 0).otherwise(1)
    kind = (F.when(F.col("cell") == "", None).when(F.col("cell").rlike(r"^[+-]?\d{1,18}$"), whole)
            .when(parse_number(F.col("cell")).isNotNull(), 2).when(parse_timestamp(F.col("cell")).isNotNull(), 3).otherwise(4))
    found = cells.select("data_type", "name", kind.alias("kind")).groupBy("data_type", "name").agg(F.min("kind").alias("least"), F.max("kind").alias("most"))
    most = F.when((F.col("most") == 3) & (F.col("least") < 3), 4).otherwise(F.col("most"))
    return found.select("data_type", "name", F.coalesce(F.get(F.array(*map(F.lit, KINDS)), most), F.lit("text")).alias("kind"))


KINDS = ("int", "bigint", "double", "timestamp", "text")
