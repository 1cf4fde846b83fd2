"""File catalog rules on hand-made paths."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from heliomet.functions.paths import classify_file_type, file_year
from heliomet.operators import catalog

AS_OF = dt.datetime(2024, 4, 1)


def _paths(spark, paths):
    return spark.createDataFrame([(p, 10, dt.datetime(2024, 3, 31, 23, 58)) for p in paths],
                                 "path string, size_bytes long, modified_at timestamp")


def test_file_types(spark):
    names = ["a_rad_01.dat", "A_25.DAT", "A_TD.DAT", "A_WD.DAT", "X_AMB.dat", "y_cd.dat"]
    df = spark.createDataFrame([(n,) for n in names], "n string").select("n", classify_file_type(F.col("n")).alias("t"))
    assert {r.n: r.t for r in df.collect()} == {
        "a_rad_01.dat": "SD", "A_25.DAT": "WD", "A_TD.DAT": "TD", "A_WD.DAT": "INDEFINIDO", "X_AMB.dat": "MD",
        "y_cd.dat": "INDEFINIDO"}


def test_file_years(spark):
    paths = ["/x/2020/a.dat", "/x/0042/A_2031_1.dat", "A2403.dat", "A9812.dat", "A.dat", "/x/2031/A_2022_2.dat"]
    df = spark.createDataFrame([(p,) for p in paths], "p string").select("p", file_year(F.col("p"), 2024).alias("y"))
    assert {r.p: r.y for r in df.collect()} == {
        "/x/2020/a.dat": 2020, "/x/0042/A_2031_1.dat": 2031, "A2403.dat": 2024, "A9812.dat": 1998, "A.dat": 1900,
        "/x/2031/A_2022_2.dat": 2022}


def test_path_metadata(spark):
    got = {r.path: (r.estacao, r.is_historico) for r in catalog.parse_path_metadata(
        _paths(spark, ["/x/coleta/brb/Historico/a.dat", "/x/a.dat", "coleta/x/coleta_manual/b.DAT"])).collect()}
    assert got == {"/x/coleta/brb/Historico/a.dat": ("brb", True), "/x/a.dat": ("desconhecido", False),
                   "coleta/x/coleta_manual/b.DAT": ("x", True)}


def test_live_file_names(spark):
    got = {r.path: (r.station, r.data_type) for r in catalog.parse_file_name(
        _paths(spark, ["d/XQV_SD.DAT", "d/abc_sd.dat", "d/ABC_RAD_01.DAT", "d/ABC_25.DAT"])).collect()}
    assert got == {"d/XQV_SD.DAT": ("xqv", "SD"), "d/abc_sd.dat": (None, None), "d/ABC_RAD_01.DAT": (None, None),
                   "d/ABC_25.DAT": (None, None)}


def test_ids_are_stable_and_distinct(spark):
    paths = [f"coleta/s{i % 7}/data/f{i}.dat" for i in range(500)]
    a = {r.path: r.id for r in catalog.assign_file_ids(_paths(spark, paths)).collect()}
    b = {r.path: r.id for r in catalog.assign_file_ids(_paths(spark, list(reversed(paths))).repartition(5)).collect()}
    assert a == b and len(set(a.values())) == len(paths)


def test_filters_and_stats(spark):
    paths = ["coleta/xqv/data/historico/2024/XQV_2024_001_a_001_SD.dat", "coleta/xqv/data/XQV_MD.DAT",
             "coleta/abc/data/ABC2401_RAD_01.dat"]
    cat = catalog.build_catalog(_paths(spark, paths), AS_OF)
    assert catalog.filter_catalog(cat, stations=["XQV"], data_type="SD").count() == 1
    assert catalog.filter_catalog(cat, stations=[]).count() == 0
    assert catalog.filter_catalog(cat).count() == 3
    stats = {(r.dimension, r.value): (r.files, r.rank) for r in catalog.catalog_stats(cat).collect()}
    assert stats[("total", None)] == (3, 1)
    assert stats[("estacao", "xqv")] == (2, 1) and stats[("estacao", "abc")] == (1, 2)
    assert stats[("historico", "false")][1] == 1 and stats[("historico", "true")][1] == 2
    assert stats[("ano", "1900")][1] == 1


def test_arrivals(spark):
    rows = [("coleta/a/data/A_SD.DAT", 500, dt.datetime(2024, 3, 31, 23, 55)),
            ("coleta/b/data/B_SD.DAT", 50, dt.datetime(2024, 3, 31, 23, 57)),
            ("coleta/c/data/C_SD.DAT", 500, dt.datetime(2024, 3, 31, 20, 0))]
    df = spark.createDataFrame(rows, "path string, size_bytes long, modified_at timestamp")
    got = {r.station: (r.newly_delivered, r.changed_5min)
           for r in catalog.arrival_summary(catalog.scan_file_catalog(df), AS_OF).collect()}
    assert got == {"a": (True, False), "b": (False, True), "c": (False, False)}
