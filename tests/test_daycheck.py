"""Positional day blocks and verdicts, checked against a brute-force model."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from heliomet.functions.paths import ROWS_PER_DAY
from heliomet.operators import daycheck
from heliomet.operators.archive import archive_records
from heliomet.plans import archive
from tests import brute
from tests.conftest import folder


def _archive_model(data):
    """Brute-force blocks and verdicts for the archive files of a folder."""
    lines = pq.read_table(f"{folder(data)}/logger_lines.parquet").to_pylist()
    by_file = defaultdict(list)
    for r in lines:
        by_file[r["file_path"]].append(r)
    blocks, verdicts = {}, {}
    for path, rows in by_file.items():
        segs = path.split("/")
        name = segs[-1].upper()
        if not name.endswith(".DAT") or "coleta" not in segs or "live" in segs[:-1]:
            continue
        i = segs.index("coleta")
        if i + 1 >= len(segs) - 1:
            continue
        kind = next((t for t, sfx in (("MD", ("_AMB.DAT", "_MD.DAT")), ("SD", ("_RAD_01.DAT", "_SD.DAT")),
                                      ("TD", ("_TD.DAT",)), ("WD", ("_ANE.DAT", "_10.DAT", "_25.DAT", "_50.DAT")))
                     if any(s in name for s in sfx)), None)
        if kind not in ROWS_PER_DAY:
            continue
        recs = []
        for r in sorted(rows, key=lambda r: r["line_no"]):
            if not r["line"].strip():
                continue
            cells = brute.split_cells(r["line"])
            if brute.is_record(cells):
                recs.append((r["line_no"], brute.parse_ts(cells[0])))
        for anchor, members in brute.blocks(recs, kind):
            blocks[(path, anchor)] = members
            verdicts[(path, anchor)] = brute.verdict(members, kind)
    return blocks, verdicts


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_blocks_and_verdicts_match_model(spark, data):
    blocks, verdicts = _archive_model(data)
    got = {(r.file_path, r.anchor_line_no): r for r in archive.temporal_check(spark, folder(data)).collect()}
    assert set(got) == set(verdicts)
    for key, (verdict, bad) in verdicts.items():
        assert got[key].verdict == verdict, key
        assert got[key].bad_times == bad, key
        assert got[key].n_rows == len(blocks[key])
    members = archive.segment_days(spark, folder(data)).where(F.col("anchor_line_no").isNotNull()).collect()
    got_members = defaultdict(list)
    for m in members:
        got_members[(m.file_path, m.anchor_line_no)].append((m.line_no, m.position))
    for key, ms in blocks.items():
        assert sorted(got_members[key]) == sorted((ln, p) for ln, p, _ in ms)


def _day(spark, times, data_type="MD", path="coleta/aaa/data/historico/AAA_2024_001_a_001_MD.dat"):
    rows = [(path, i + 1, f'"{t}",{i},1,2024,1,0') for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    members, verdicts = daycheck.day_check(df, (data_type,))
    return members, verdicts


def _grid(n, start=dt.datetime(2024, 1, 1), step=600):
    return [(start + dt.timedelta(seconds=step * i)).strftime("%Y-%m-%d %H:%M:%S") for i in range(n)]


def test_short_block_is_too_few(spark):
    _, v = _day(spark, _grid(143))
    assert [r.verdict for r in v.collect()] == ["too_few"]


def test_swapped_rows_give_three_bad_intervals(spark):
    times = _grid(144)
    times[50], times[51] = times[51], times[50]
    members, v = _day(spark, times)
    assert [r.verdict for r in v.collect()] == ["bad_interval"]
    assert daycheck.interval_violations(members).count() == 3


def test_calendar_check_counts_extra_rows(spark):
    times = _grid(144) + ["2024-01-01 23:55:00"]
    rows = [("coleta/aaa/data/historico/AAA_MD.dat", i + 1, f'"{t}",{i},1,2024,1,0') for i, t in enumerate(sorted(times))]
    df = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    got = daycheck.calendar_day_check(archive_records(df, ("MD",))).collect()
    assert [r.verdict for r in got] == ["too_many"]


def test_untimed_types_are_refused(spark):
    df = spark.createDataFrame([], "file_path string, line_no long, line string")
    with pytest.raises(ValueError):
        archive_records(df, ("TD",))


def test_row_outcomes_cover_every_record_row(spark):
    members, verdicts = daycheck.day_check(spark.read.parquet(f"{folder('odd')}/logger_lines.parquet"))
    outcomes = daycheck.row_outcomes(members, verdicts)
    records = archive_records(spark.read.parquet(f"{folder('odd')}/logger_lines.parquet"))
    assert outcomes.count() == records.count()
    assert outcomes.select("file_path", "line_no").distinct().count() == outcomes.count()


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_calendar_days_match_model(spark, data):
    lines = pq.read_table(f"{folder(data)}/logger_lines.parquet").to_pylist()
    by_file = defaultdict(list)
    for r in lines:
        by_file[r["file_path"]].append(r)
    expected = {}
    for path, rows in by_file.items():
        segs = path.split("/")
        name = segs[-1].upper()
        if not name.endswith(".DAT") or "coleta" not in segs or "live" in segs[:-1]:
            continue
        i = segs.index("coleta")
        if i + 1 >= len(segs) - 1:
            continue
        kind = next((t for t, sfx in (("MD", ("_AMB.DAT", "_MD.DAT")), ("SD", ("_RAD_01.DAT", "_SD.DAT")),
                                      ("TD", ("_TD.DAT",)), ("WD", ("_ANE.DAT", "_10.DAT", "_25.DAT", "_50.DAT")))
                     if any(s in name for s in sfx)), None)
        if kind not in ROWS_PER_DAY:
            continue
        days = defaultdict(list)
        for r in sorted(rows, key=lambda r: r["line_no"]):
            if not r["line"].strip():
                continue
            cells = brute.split_cells(r["line"])
            ts = brute.parse_ts(cells[0])
            if brute.is_record(cells) and ts is not None:
                days[ts.date()].append((r["line_no"], 0, ts))
        for day, members in days.items():
            expected[(path, day)] = brute.verdict(members, kind)[0]
    got = {(r.file_path, r.day): r.verdict for r in archive.calendar_day_check(spark, folder(data)).collect()}
    assert got == expected


def test_results_do_not_depend_on_chunking_or_partitioning(spark, monkeypatch):
    from heliomet.operators import ordering

    lines = spark.read.parquet(f"{folder('odd')}/logger_lines.parquet")
    _, base = daycheck.day_check(lines)
    expected = sorted(tuple(r) for r in base.collect())
    # Files cut into chunks of 37 lines and the input spread over 7 partitions.
    monkeypatch.setattr(ordering, "CHUNK_LINES", 37)
    _, chunked = daycheck.day_check(lines.repartition(7))
    assert sorted(tuple(r) for r in chunked.collect()) == expected


def test_quarantine_entries_match_model(spark):
    blocks, verdicts = _archive_model("sf0.01")
    long_names = {"SD": "Solarimetricos", "MD": "Meteorologicos", "WD": "Anemometricos"}
    expected = {}
    for (path, anchor) in sorted(verdicts):
        verdict = verdicts[(path, anchor)][0]
        if verdict == "ok":
            continue
        dates = []
        for _, _, ts in blocks[(path, anchor)]:
            if ts is not None and ts.strftime("%Y-%m-%d") not in dates:
                dates.append(ts.strftime("%Y-%m-%d"))
        acronym = path.split("/")[path.split("/").index("coleta") + 1].upper()
        name = path.split("/")[-1].upper()
        kind = next(t for t, sfx in (("MD", ("_AMB.DAT", "_MD.DAT")), ("SD", ("_RAD_01.DAT", "_SD.DAT")),
                                     ("WD", ("_ANE.DAT", "_10.DAT", "_25.DAT", "_50.DAT"))) if any(s in name for s in sfx))
        key = f"{acronym}/{long_names[kind]}/{acronym}_{kind}_{'_'.join(dates)}_problemas.csv"
        expected.setdefault(key, verdict)
    got = {r.path: r.problema for r in archive.quarantine_entries(spark, folder("sf0.01")).collect()}
    assert got == expected


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_outcomes_match_model(spark, data):
    blocks, verdicts = _archive_model(data)
    flags = defaultdict(set)
    for key, members in blocks.items():
        for line_no, _, _ in members:
            flags[(key[0], line_no)].add(verdicts[key][0] == "ok")
    got = {(r.file_path, r.line_no): r.outcome for r in archive.archive_outcomes(spark, folder(data)).collect()}
    for key, outcome in got.items():
        f = flags.get(key, set())
        want = "both" if f == {True, False} else "good" if f == {True} else "quarantined" if f == {False} else "unassigned"
        assert outcome == want, key
    assert set(flags) <= set(got)
