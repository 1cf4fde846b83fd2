"""Commits replace whole partitions, all tables together, and a stopped one changes nothing."""

from __future__ import annotations

import pytest

from heliomet.sources.store import Change, Store

SCHEMA = "station string, day date, value array<double>"


def rows(spark, *values):
    return spark.createDataFrame(values, "station string, day string, value array<double>").selectExpr("station", "cast(day as date) day", "value")


def content(store, name="readings"):
    return sorted((r.station, str(r.day), r.value) for r in store.read(name, SCHEMA).collect())


def test_commits(spark, tmp_path, monkeypatch):
    store, by = Store(spark, f"file:{tmp_path}/store"), ["station", "day"]
    assert content(store) == [] and store.head()["number"] == 0
    a, b, c = ("12e4", "2024-03-01", [1.0]), ("b c/é", "2024-03-01", [2.0, None]), ("12e4", "2024-03-02", None)
    store.commit({"readings": Change(rows(spark, a, b, c), by)}, {"layout": ["x"]})
    assert content(store) == sorted([a, b, c])

    new = ("12e4", "2024-03-01", [5.0])
    both = {"readings": Change(rows(spark, new), by, gone=rows(spark, c)), "moved": Change(rows(spark, c), by)}
    with monkeypatch.context() as stopped:
        stopped.setattr(Store, "_publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            store.commit(both)
    assert content(store) == sorted([a, b, c]) and content(store, "moved") == []
    assert store.commit(both) == 2
    assert content(store) == sorted([new, b]) and content(store, "moved") == [c]
    assert store.head()["notes"] == {"layout": ["x"]}

    with pytest.raises(ValueError):
        store.commit({"readings": Change(rows(spark, new).withColumnRenamed("value", "other"), by)})
    store.commit({"readings": Change(rows(spark, new).limit(0), by, gone=rows(spark, new, b))})
    assert content(store) == []


def test_a_second_writer_is_refused(spark, tmp_path):
    one, two = (Store(spark, f"{tmp_path}/store") for _ in range(2))
    before = two.head()
    one.commit({"t": Change(rows(spark, ("a", "2024-03-01", [1.0])), ["station"])})
    two.head = lambda: before
    with pytest.raises(RuntimeError):
        two.commit({"t": Change(rows(spark, ("a", "2024-03-01", [2.0])), ["station"])})
    assert one.read("t").first().value == [1.0]


def test_a_large_partition_is_written_by_several_tasks(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        store = Store(spark, f"{tmp_path}/store")
        store.commit({"t": Change(spark.range(0, 100_000, 1, 8).selectExpr("id", "'a' AS k"), ["k"])})
    finally:
        spark.conf.set(size, before)
    assert len(list(tmp_path.glob("store/t/data/*/k=a/*.parquet"))) > 1
    assert store.read("t").count() == 100_000


def test_arranged_rows_are_written_where_they_are(spark, tmp_path):
    store, rows = Store(spark, str(tmp_path)), spark.range(0, 900, 1, 3).selectExpr("id", "'a' AS k")
    store.commit({"t": Change(rows, ["k"], arranged=True)})
    # Without a shuffle, each of the three tasks that have the rows writes a file of its own.
    assert store.read("t").count() == 900 and len([f for f in store.read("t").inputFiles() if "/t/data/" in f]) == 3
