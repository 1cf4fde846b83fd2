"""Parsing of logger lines, checked against a character-by-character model."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from heliomet.functions.cells import first_cell, split_cells
from heliomet.operators import lines as line_ops
from heliomet.plans import lines as line_plans
from tests import brute
from tests.conftest import bag, duck, folder

EDGE_LINES = [
    '"2024-03-13 00:00:00",16368,9376,2024,73,0,22,"24,1"',
    ",a",
    '"a""b",c',
    '"unclosed,x',
    '  "x" , y\t,',
    '""""',
    '"a""""b"',
    '"""a"',
    'ab"c,d"e,f',
    '"2024-02-30 00:00:00",1,2,3,4,5',
    "2024-02-03T01:02:03,1,2,3,4,5",
    '"TOA5","X","CR1000","1","os","prog","0","X_MD"',
    '"",1,2,3,4,5',
    "Ж ☃ ç,ã",
    '\ue001,"a,\ue002\ue002\ue001" , \u0000\ue002,"x""y\ue001",,\ue002',
    '"\ue002\ue001\ue002,",\ue001\ue002\ue001\u0000, "',
]


def _parse(spark, texts):
    df = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(texts)], "file_path string, line_no long, line string")
    return {r.line_no: r for r in line_ops.parse_lines(df).collect()}


def test_edge_lines_match_model(spark):
    got = _parse(spark, EDGE_LINES)
    for i, text in enumerate(EDGE_LINES):
        r = got[i + 1]
        cells = brute.split_cells(text)
        assert list(r.cells) == cells, text
        assert r.n_cells == len(cells)
        assert r.ts == brute.parse_ts(cells[0])
        assert r.record == brute.is_record(cells)


def test_blank_lines_dropped(spark):
    got = _parse(spark, ["", "   ", "\t", "a"])
    assert sorted(got) == [4]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet='ab ,"\t1-:', max_size=30), min_size=200, max_size=200))
def test_random_lines_match_model(spark, texts):
    texts = [t for t in texts if t.strip()]
    got = _parse(spark, texts)
    for i, text in enumerate(texts):
        assert list(got[i + 1].cells) == brute.split_cells(text), repr(text)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_every_table_line_matches_model(spark, data):
    lines = pq.read_table(f"{folder(data)}/logger_lines.parquet", columns=["file_path", "line_no", "line"]).to_pylist()
    got = {(r.file_path, r.line_no): r for r in line_plans.read_logger_files(spark, folder(data)).collect()}
    expected = [r for r in lines if r["line"].strip()]
    assert len(got) == len(expected)
    for r in expected:
        g = got[(r["file_path"], r["line_no"])]
        cells = brute.split_cells(r["line"])
        assert list(g.cells) == cells
        assert g.ts == brute.parse_ts(cells[0])
        assert g.record == brute.is_record(cells)
        assert g.is_data == (g.ts is not None)


def test_tail_and_preview_match_sql(spark):
    con = duck("odd")
    assert bag(line_plans.tail_lines(spark, folder("odd")).collect()) == bag(con.sql(line_plans.TAIL_LINES_SQL).fetchall())
    assert bag(line_plans.preview_rows(spark, folder("odd")).collect()) == bag(con.sql(line_plans.PREVIEW_ROWS_SQL).fetchall())


def test_tail_of_a_split_file(spark):
    # Tiny chunks force the chunked ordering to stitch several chunks together.
    from heliomet.operators.ordering import rank_in_file

    df = spark.createDataFrame([("f", i, str(i)) for i in range(1, 101)] + [("g", 5, "x")],
                               "file_path string, line_no long, line string")
    ranked = rank_in_file(df, prev_of="line", chunk_lines=7).collect()
    by = {(r.file_path, r.line_no): r for r in ranked}
    assert all(by[("f", i)].rn == i and by[("f", i)].n_in_file == 100 for i in range(1, 101))
    assert all(by[("f", i)].prev_line == str(i - 1) for i in range(2, 101))
    assert by[("f", 1)].prev_line is None and by[("g", 5)].rn == 1


def test_decimate_counts(spark):
    rows = []
    for n in (1000, 1999, 2000, 4320):
        rows += [(f"s{n}", i, "2024-01-01 00:00:00") for i in range(1, n + 1)]
    df = spark.createDataFrame(rows, "file_path string, line_no long, ts string").select(
        "file_path", "line_no", F.col("ts").cast("timestamp_ntz").alias("timestamp"))
    counts = {r.file_path: r["count"] for r in line_ops.decimate(df).groupBy("file_path").count().collect()}
    assert counts == {"s1000": 1000, "s1999": 1999, "s2000": 1000, "s4320": 1080}


def test_discover_header_first_ten_lines(spark):
    header = '"TIMESTAMP","RECORD","Id","Year","Jday","Min"'
    rows = [("a", 1, "x"), ("a", 2, header), ("b", 11, header), ("c", 1, '"TIMESTAMP","b","c","d","e"')]
    df = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    got = {r.file_path: r for r in line_ops.discover_header(df).collect()}
    assert set(got) == {"a"} and got["a"].line_no == 2 and got["a"].headers[0] == "TIMESTAMP"


def test_first_cell_is_that_of_the_whole_split(spark):
    # Made up for this test: logger lines with odd quotes and blanks.
    texts = ['"2024-01-01 00:00:00",1,2', '2024-01-01 00:00:00,1', ' "2024-01-01 00:00:00" ,1', '"2024-01-01 00:00:00', '"2024-01-01 00:00:00,1,2',
             '"a,b",c', '"2024"-01-01 00:00:00,5', '"say ""x""",2', '""', '', ',1', '"",1', 'a"b,c"d,e', '"a"b"c",d', '\t2024-01-01 00:00:00\t,1', '"a""b,c",d']
    rows = spark.createDataFrame([(t,) for t in texts], "line string").select("line", first_cell(F.col("line")).alias("first"), split_cells(F.col("line"))[0].alias("cell"))
    assert all(r["first"] == r["cell"] for r in rows.collect()), rows.collect()
