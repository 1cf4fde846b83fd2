"""Freshness labels, clear-sky physics, residuals and conforming rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from heliomet.functions.parse import clean_number, null_sentinel, parse_number
from heliomet.functions.timeutil import age_hours, age_label, freshness_status, round1_text
from heliomet.operators import monitor

AS_OF = dt.datetime(2024, 4, 1)


def test_one_decimal_rounding_matches_python(spark):
    values = [1.15, 1.25, 2.35, 2.25, 0.05, 1.0, 23.95, 3.75, 10.449999, 12.0 / 7]
    df = spark.createDataFrame([(v,) for v in values], "x double").select("x", round1_text(F.col("x")).alias("t"))
    assert {r.x: r.t for r in df.collect()} == {v: f"{v:.1f}" for v in values}


def test_age_labels_and_status(spark):
    times = [AS_OF - dt.timedelta(minutes=30), AS_OF - dt.timedelta(minutes=60), AS_OF - dt.timedelta(hours=72),
             AS_OF - dt.timedelta(hours=72, minutes=30), AS_OF + dt.timedelta(hours=2), AS_OF,
             AS_OF - dt.timedelta(hours=1, minutes=9), AS_OF - dt.timedelta(days=3, hours=12), None]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    h = age_hours(F.col("ts"), AS_OF)
    got = [(r.s, r.l) for r in df.select(freshness_status(h).alias("s"), age_label(h).alias("l")).collect()]
    assert got == [("green", "30min"), ("yellow", "1.0h"), ("yellow", "3.0d"), ("red", "3.0d"), ("green", "-120min"),
                   ("green", "0min"), ("yellow", "1.1h"), ("red", "3.5d"), ("red", "no data")]


def test_number_rules(spark):
    texts = ["1,5", "12-", "12-3", "1e-05", "1,234,5", "NAN", "", None, "-5555", " 7 ", "inf", "0x10", "1.5d"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.c, r.p) for r in df.select(clean_number(F.col("t")).alias("c"), parse_number(F.col("t")).alias("p")).collect()]
    assert [c for c, _ in got] == [1.5, 0.0, 3.0, 0.00001, None, None, None, None, -5555.0, 7.0, None, None, None]
    assert [p for _, p in got] == [None, None, None, 0.00001, None, None, None, None, -5555.0, 7.0, None, None, None]


def test_sentinels(spark):
    df = spark.createDataFrame([(v,) for v in (3333.0, -5555.0, 3333.1, 5555.0, float("nan"), None)], "v double")
    assert [r.x for r in df.select(null_sentinel(F.col("v")).alias("x")).collect()] == [None, None, 3333.1, 5555.0, None, None]


def test_shortwave_residual_example(spark):
    rows = [("f", 1, ["2024-01-01 12:00:00", "800", "100", "650"], dt.datetime(2024, 1, 1, 12), 2, 3, 4)]
    df = spark.createDataFrame(rows, "file_path string, line_no long, cells array<string>, timestamp timestamp_ntz, "
                                     "glo_pos int, dif_pos int, dir_pos int")
    r = monitor.sw_residual(df).first()
    assert (r.sw_res, r.low, r.high) == (50.0, 0.95, 1.05)


def test_variable_stats_single_value(spark):
    df = spark.createDataFrame([("AAA", 5.0), ("BBB", None)], "acronym string, tp_sfc double")
    got = {r.acronym: r for r in monitor.variable_stats(df, ["tp_sfc"]).collect()}
    assert got["AAA"].n == 1 and got["AAA"].stddev is None and got["AAA"].mean == 5.0
    assert got["BBB"].n == 0 and got["BBB"].mean is None


def test_daily_irradiation(spark):
    t0 = dt.datetime(2024, 1, 1, 12, 0)
    rows = [("AAA", t0 + dt.timedelta(minutes=i), 600.0, 100.0, 500.0, "f1", i) for i in range(3)]
    rows.append(("AAA", t0, 900.0, 150.0, 750.0, "f2", 1))  # the same minute delivered again later
    rows.append(("AAA", t0 + dt.timedelta(minutes=5), None, 10.0, None, "f1", 9))
    df = spark.createDataFrame(rows, "acronym string, timestamp timestamp_ntz, glo_avg double, dif_avg double, "
                                     "dir_avg double, file_path string, line_no long")
    r = monitor.daily_irradiation(df).first()
    assert r.global_wh_m2 == pytest.approx((900 + 600 + 600) / 60)
    assert r.diffuse_wh_m2 == pytest.approx((150 + 100 + 100 + 10) / 60)
    assert r.minutes == 3 and r.coverage == pytest.approx(3 / 1440)
