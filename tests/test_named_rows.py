"""Named rows, day quality and station tables against plain-Python models on whole tables."""

from __future__ import annotations

import datetime as dt
import functools
import re
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

from heliomet.plans import archive, monitor
from tests import brute, network
from tests.conftest import folder

DATA = "sf0.01"


@functools.cache
def records():
    """Record rows of every file: (file, line) to the station column, the type and the cells."""
    found = {}
    for r in network.read(DATA, "logger_lines"):
        if r["line"].strip() and brute.is_record(cells := brute.split_cells(r["line"])):
            *parents, name = r["file_path"].split("/")
            found[r["file_path"], r["line_no"]] = (r["station"], network.data_type(name, "live" in parents), cells)
    return found


def names(station, kind):
    listed = network.registry(DATA).get((station, kind)) or []
    return listed[listed.index("TIMESTAMP"):] if listed[:1] == ["TOA5"] and "TIMESTAMP" in listed else listed


def named(station, kind, cells):
    found = {}
    for i, name in enumerate(names(station, kind)):
        found.setdefault(name, cells[i] if i < len(cells) else None)
    return found or None


def test_weather_files_are_admitted(spark):
    rows = defaultdict(list)
    for r in network.archive(DATA, "MD"):
        if brute.is_record(r.cells) and network.registry(DATA).get((r.station, "MD")):
            rows[r.file_path].append(network.canonical(DATA, r) is not None)
    got = {r.file_path: tuple(r[1:]) for r in archive.admit_batch(spark, folder(DATA)).collect()}
    for path in {r.file_path for r in network.archive(DATA, "MD")} | got.keys():
        reason = "empty" if not rows[path] else None if any(rows[path]) else "no_timestamp"
        assert got[path] == (reason is None, reason, sum(rows[path])), path


def test_days_are_routed_and_counted(spark):
    files, routed, months, good_days = defaultdict(list), {}, defaultdict(Counter), defaultdict(set)
    for r in network.archive(DATA, "SD", "MD", "WD"):
        if brute.is_record(r.cells):
            files[r.file_path, r.station.upper(), r.data_type].append((r.line_no, r.ts))
    for (path, station, kind), timed in files.items():
        for anchor, members in brute.blocks(timed, kind):
            verdict, day = brute.verdict(members, kind)[0], members[0][2]
            group = (station, kind, f"{day:%Y-%m}")
            months[group][verdict] += 1
            good_days[group] |= {day.date()} if verdict == "ok" else set()
            for line, _, time in members:
                routed[path, anchor, line] = (time, "good" if verdict == "ok" else "quarantine", verdict)
    assert {tuple(r[:3]): tuple(r[3:]) for r in archive.qualify_days(spark, folder(DATA)).collect()} == routed
    want = {g: (c.total(), *[c[v] for v in ("ok", "too_few", "too_many", "bad_last_time", "bad_interval")], len(good_days[g])) for g, c in months.items()}
    assert {tuple(r[:3]): tuple(r[3:]) for r in archive.monthly_day_quality(spark, folder(DATA)).collect()} == want


def _sites():
    found = {}
    for r in sorted(network.read(DATA, "station_sites"), key=lambda r: r["line_no"]):
        found.setdefault(r["station"].strip(" ").lower(), (r["latitude"], r["longitude"], r["altitude"]))
    return found


def test_live_readings_have_places_and_local_times(spark):
    live = {(r.file_path, r.line_no): r for r in network.rows(DATA) if r.live and r.ts}
    got = {tuple(r[:2]): tuple(r[2:]) for r in monitor.attach_coordinates(spark, folder(DATA)).collect()}
    assert got == {k: (r.station, r.ts, *_sites().get(r.station, (None,) * 3)) for k, r in live.items()}
    zone, utc = ZoneInfo("America/Sao_Paulo"), dt.timezone.utc
    got = {tuple(r[:2]): tuple(r[2:]) for r in monitor.localize_timestamps(spark, folder(DATA)).collect()}
    assert got == {k: (r.ts, r.ts.replace(tzinfo=utc).astimezone(zone).replace(tzinfo=None)) for k, r in live.items()}


def test_latest_deliveries_are_described(spark):
    files = defaultdict(list)
    for r in network.rows(DATA):
        if r.live:
            files[r.station, r.data_type, r.received_at, r.file_path].append(r.cells)
    want = {}
    for (station, kind, _, _), rows in sorted(files.items()):
        if listed := names(station, kind):
            kept = [c for c in rows if brute.is_record(c)]
            at = listed.index("TIMESTAMP") if "TIMESTAMP" in listed else None
            times = [t for c in kept if at is not None and at < len(c) and (t := brute.parse_ts(c[at]))]
            want[station, kind] = (len(kept), len(listed), min(times, default=None), max(times, default=None))
    assert {tuple(r[:2]): tuple(r[2:]) for r in monitor.dataset_overview(spark, folder(DATA)).collect()} == want


def test_statuses_are_counted_and_mapped(spark):
    board = Counter(r.status for r in monitor.station_status_board(spark, folder(DATA)).collect())
    assert dict(map(tuple, monitor.freshness_summary(spark, folder(DATA)).collect())) == {s: board[s] for s in ("green", "yellow", "red")}
    fresh = {r.station: (r.status, r.latest_ts, *_sites().get(r.station, (None, None))[:2]) for r in monitor.station_freshness(spark, folder(DATA)).collect()}
    assert {r.station: tuple(r[1:]) for r in monitor.station_map(spark, folder(DATA)).collect()} == fresh
