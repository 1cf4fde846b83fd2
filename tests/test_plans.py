"""Physical-plan checks: no Python UDFs, no cartesian products, pruned and filtered scans."""

from __future__ import annotations

import re

import pytest

from heliomet.operators.archive import archive_records
from heliomet.plans import archive, lines
from tests.conftest import folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cell_parsing_is_code_generated(spark):
    df = lines.read_logger_files(spark, folder("sf0.001"))
    plan = _plan(df)
    projections = [line for line in plan.splitlines() if "cells" in line and "Project" in line]
    assert projections and all(line.lstrip(" :+-").startswith("*(") for line in projections)


def test_lines_are_split_once(spark):
    # Rows are chosen by their cells, which must not split the line again.
    one = spark.createDataFrame([("coleta/abc/data/ABC_SD.DAT", 1, "2024-01-01 00:00:00,1,2,3,4,5")], "file_path string, line_no long, line string")
    rows = archive_records(one, rows="data").where("n_cells > 2")
    assert rows.count() == 1 and _plan(rows).count('[^",]*+|"[^",]*+")(?:,') == 1


def test_typed_rows_are_not_gathered_by_type(spark):
    plan = _plan(lines.read_csv_lenient(spark, folder("sf0.001")))
    assert not re.search(r"hashpartitioning\(data_type#\d+, \d+\)", plan)
