"""Streams over landed deliveries agree with the batch result, across restarts and replays."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from heliomet.sources.store import Store
from heliomet.streaming import live
from tests.conftest import bag

HEADER = '"TIMESTAMP","RECORD","Id","Year","Jday","Min","tp_sfc","humid"'


def _delivery(station, stamp, start, n, received, value):
    # Made-up logger rows for this test.
    path = f"coleta/{station}/data/live/{stamp}/{station.upper()}_MD.DAT"
    lines = [(station, path, 1, HEADER, received)]
    for i in range(n):
        t = start + dt.timedelta(minutes=10 * i)
        lines.append((station, path, i + 2, f'"{t:%Y-%m-%d %H:%M:%S}",{i},1,2024,1,{i * 10},{value + i},"NAN"', received))
    return lines


def _tables(spark):
    manifest = spark.createDataFrame([("aaa", "A", ["AAA_MD.DAT"], None), ("bbb", "B", ["BBB_MD.DAT"], False),
                                      ("ccc", "C", ["CCC_MD.DAT"], True)],
                                     "station string, name string, files array<string>, enabled boolean")
    registry = spark.createDataFrame([("aaa", "MD_RAW_HEADER", ["TIMESTAMP", "RECORD", "Id", "Year", "Jday", "Min",
                                                                 "tp_sfc", "humid"]),
                                      ("bbb", "MD_RAW_HEADER", ["TIMESTAMP", "RECORD", "Id", "Year", "Jday", "Min",
                                                                 "tp_sfc", "humid"])],
                                     "station string, header_key string, columns array<string>")
    return manifest, registry


def test_ingest_and_freshness_match_batch(spark):
    t0 = dt.datetime(2024, 3, 31, 0, 0)
    batches = [
        _delivery("aaa", "a1", t0, 6, dt.datetime(2024, 3, 31, 1, 0), 1.0),
        _delivery("aaa", "a2", t0 + dt.timedelta(minutes=30), 6, dt.datetime(2024, 3, 31, 2, 0), 100.0)
        + _delivery("bbb", "b1", t0, 3, dt.datetime(2024, 3, 31, 2, 0), 5.0),
        _delivery("ccc", "c1", t0, 3, dt.datetime(2024, 3, 31, 3, 0), 7.0)
        + _delivery("aaa", "a0", t0 - dt.timedelta(minutes=20), 4, dt.datetime(2024, 3, 31, 0, 30), 50.0),
    ]
    manifest, registry = _tables(spark)
    landing, target, checkpoint = (tempfile.mkdtemp(prefix="heliomet-test-") for _ in range(3))
    state, state_ckpt = tempfile.mkdtemp(prefix="heliomet-test-") + "/state", tempfile.mkdtemp(prefix="heliomet-test-")
    schema = live.LINES_SCHEMA
    for batch in batches + [batches[0]]:
        spark.createDataFrame(batch, schema).write.mode("append").parquet(landing)
        live.start_ingest(spark, landing, manifest, registry, target, checkpoint).awaitTermination()
        live.start_freshness(spark, landing, state, state_ckpt).awaitTermination()

    everything = spark.createDataFrame([row for b in batches for row in b], schema)
    expected = live.first_arrivals(live.conform_deliveries(everything, manifest, registry)).drop("received_at")
    got = live.ingested(spark, target)
    assert bag(got.select(*expected.columns).collect()) == bag(expected.collect())
    # The earliest arrival wins: the late-landing backlog of a0 keeps its values.
    first = got.where((F.col("station") == "aaa") & (F.col("timestamp") == t0)).first()
    assert first.file_path.endswith("a0/AAA_MD.DAT") and first["values"]["tp_sfc"] == 52.0
    assert got.where(F.col("station") == "bbb").count() == 0

    board = {r.station: r for r in live.freshness_board(spark, manifest, state, dt.datetime(2024, 4, 1)).collect()}
    assert board["aaa"].latest_ts == t0 + dt.timedelta(minutes=80)
    assert board["bbb"].latest_ts == t0 + dt.timedelta(minutes=20)
    assert all(r.status == "yellow" for r in board.values())


def test_a_stop_before_the_commit_loses_nothing(spark, tmp_path, monkeypatch):
    t0, (manifest, registry) = dt.datetime(2024, 3, 30, 22, 0), _tables(spark)
    landing, target, checkpoint = (f"{tmp_path}/{name}" for name in ("landing", "target", "checkpoint"))
    first = _delivery("aaa", "a1", t0, 18, dt.datetime(2024, 3, 31, 1, 0), 1.0)
    second = _delivery("aaa", "a2", t0 + dt.timedelta(hours=2), 12, dt.datetime(2024, 3, 31, 2, 0), 100.0)

    def ingest():
        live.start_ingest(spark, landing, manifest, registry, target, checkpoint).awaitTermination()
        return bag(live.ingested(spark, target).collect())

    spark.createDataFrame(first, live.LINES_SCHEMA).write.parquet(landing)
    before = ingest()
    versions = {r.day.day: r._version for r in spark.read.parquet(Store(spark, target).head()["tables"]["readings"]["partitions"]).collect()}
    spark.createDataFrame(second, live.LINES_SCHEMA).write.mode("append").parquet(landing)
    with monkeypatch.context() as stopped:
        stopped.setattr(Store, "_publish", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(StreamingQueryException):
            ingest()
    assert bag(live.ingested(spark, target).collect()) == before
    everything = spark.createDataFrame(first + second, live.LINES_SCHEMA)
    expected = live.first_arrivals(live.conform_deliveries(everything, manifest, registry))
    assert ingest() == bag(expected.select("station", "data_type", "file_path", "line_no", "timestamp", "values").collect())
    after = {r.day.day: r._version for r in spark.read.parquet(Store(spark, target).head()["tables"]["readings"]["partitions"]).collect()}
    assert after[30] == versions[30] and after[31] != versions[31]
