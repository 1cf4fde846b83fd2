"""Sinks and sources: refusals, append-only snapshots, monthly stores, formatted CSV, catalog JSON."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from heliomet.sources import writers
from tests.conftest import bag

ROWS = [("AAA", dt.datetime(2024, 1, 31, 23, 50), 2024, 31, 1430, 1.5, None),
        ("AAA", dt.datetime(2024, 2, 1, 0, 0), 2024, 32, 0, float("nan"), 2.0),
        ("AAA", dt.datetime(2024, 2, 1, 0, 0), 2024, 32, 0, float("nan"), 2.0),
        ("BBB", dt.datetime(2024, 2, 1, 0, 10), 2024, 32, 10, -5555.0, 3.0)]
SCHEMA = "acronym string, timestamp timestamp_ntz, year int, day int, min int, tp_sfc double, press double"


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="heliomet-test-")


def test_table_round_trip_and_refusals(spark, out):
    df = spark.createDataFrame(ROWS, SCHEMA)
    writers.write_table(df, f"{out}/t", "parquet", compression="snappy")
    assert bag(spark.read.parquet(f"{out}/t").collect()) == bag(df.collect())
    with pytest.raises(ValueError):
        writers.write_table(df, f"{out}/x", "json")
    with pytest.raises(ValueError):
        writers.write_table(df.limit(0), f"{out}/y", "csv")
    assert not os.path.exists(f"{out}/x") and not os.path.exists(f"{out}/y")


def test_monthly_store_skips_and_overwrites(spark, out):
    df = spark.createDataFrame(ROWS, SCHEMA)
    target = f"{out}/months"
    writers.write_monthly_partitions(df, target)
    first = spark.read.parquet(target)
    assert first.count() == 3
    writers.write_monthly_partitions(df, target)
    assert spark.read.parquet(target).count() == 3
    changed = df.where(F.col("acronym") == "BBB").withColumn("press", F.lit(9.0))
    writers.write_monthly_partitions(changed, target, overwrite=True)
    back = spark.read.parquet(target)
    assert back.count() == 3
    assert back.where("acronym = 'BBB'").first().press == 9.0
    assert back.where("acronym = 'AAA'").count() == 2


def test_formatted_csv_round_trip(spark, out):
    df = spark.createDataFrame(ROWS, SCHEMA)
    cols = df.columns
    writers.write_formatted_csv(df, f"{out}/fmt", "MD")
    writers.write_formatted_csv(df.withColumn("acronym", F.lit("MDS")), f"{out}/fmt", "SD")
    back = writers.read_formatted_csv(spark, f"{out}/fmt", "MD", cols)
    assert bag(back.collect()) == bag(df.collect())
    files = spark.read.text(f"{out}/fmt").select(F.col("_metadata.file_path").alias("f"), "value")
    firsts = {r.f for r in files.collect()}
    assert len([f for f in firsts if "data_type=MD" in f]) == 3


def test_snapshots_append_and_skip_bad_files(spark, out):
    rows = spark.createDataFrame(
        [("aaa", "MD", "coleta/aaa/data/live/x/AAA_MD.DAT", 1, dt.datetime(2024, 3, 31, 23, 0), {"t": 1.0}, None, True),
         ("aaa", "SD", "coleta/aaa/data/live/y/AAA_SD.DAT", 2, dt.datetime(2024, 3, 31, 23, 0), None, ["a"], False)],
        "station string, data_type string, file_path string, line_no long, timestamp timestamp_ntz, "
        "values map<string,double>, cells array<string>, named boolean")
    target = f"{out}/snap"
    writers.write_snapshot(rows, target, dt.datetime(2024, 3, 31, 23, 0))
    writers.write_snapshot(rows, target, dt.datetime(2024, 4, 1, 0, 0))
    station_dir = next(os.path.join(r, d) for r, ds, _ in os.walk(target) for d in ds if d.startswith("station="))
    open(os.path.join(station_dir, "processed_data_AAA_WD_20240401_000000.parquet"), "wb").close()
    with open(os.path.join(station_dir, "processed_data_AAA_TD_20240401_000000.parquet"), "wb") as fh:
        fh.write(b"made up for this test: not parquet")
    back = writers.read_snapshots(spark, target).collect()
    assert len(back) == 4
    assert {r.data_type for r in back} == {"MD", "SD"}
    assert len({r.run_ts for r in back}) == 2


def test_catalog_json_round_trip(spark, out):
    cat = spark.createDataFrame([("coleta/a/x.dat", 5, "a", True, "SD", 2024)],
                                "path string, id long, estacao string, is_historico boolean, tipo string, date int")
    writers.write_catalog(cat, f"{out}/cat")
    r = writers.read_catalog(spark, f"{out}/cat", "/dados/").first()
    assert (r.id, r.caminho, r.estacao, r.is_historico, r.tipo, r.ano) == (5, "/dados/coleta/a/x.dat", "a", True, "SD", 2024)


def test_snapshots_of_a_busy_station(spark, out):
    paths = [f"coleta/aaa/data/live/{i}/AAA_{t}.DAT" for i in range(30) for t in ("MD", "SD")]
    rows = spark.createDataFrame([("aaa", p[-6:-4], p, 1, dt.datetime(2024, 3, 31, 23, 0), {"t": 1.0}, None, True) for p in paths],
                                 "station string, data_type string, file_path string, line_no long, timestamp timestamp_ntz, "
                                 "values map<string,double>, cells array<string>, named boolean")
    # The adaptive planner would put so few rows into one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        first = writers.write_snapshot(rows, f"{out}/busy", dt.datetime(2024, 4, 1))
        again = writers.write_snapshot(rows.limit(3), f"{out}/busy", dt.datetime(2024, 4, 1))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(first) > 2 and not set(first) & set(again)
    back = writers.read_snapshots(spark, f"{out}/busy").collect()
    assert len(back) == 63 and all(r.data_type == r.file_path[-6:-4] for r in back)


def test_snapshot_files_do_not_multiply_with_tasks(spark, out):
    paths = [(f"s{s:02}", f"coleta/s{s:02}/data/live/{i}/S{s:02}_MD.DAT") for s in range(12) for i in range(20)]
    rows = spark.createDataFrame([(s, "MD", p, 1, dt.datetime(2024, 3, 31, 23, 0), {"t": 1.0}, None, True) for s, p in paths],
                                 "station string, data_type string, file_path string, line_no long, timestamp timestamp_ntz, "
                                 "values map<string,double>, cells array<string>, named boolean")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        written = writers.write_snapshot(rows, f"{out}/many", dt.datetime(2024, 4, 1))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(written) <= 12 + int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(r.file_path for r in writers.read_snapshots(spark, f"{out}/many").collect()) == sorted(p for _, p in paths)
