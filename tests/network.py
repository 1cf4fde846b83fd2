"""A plain-Python reading of the tables of a station network, for tests to compare jobs with."""

from __future__ import annotations

import functools
import math
import re
from collections import defaultdict
from typing import NamedTuple

import pyarrow.parquet as pq

from tests import brute
from tests.conftest import folder

SUFFIXES = [("SD", ("_RAD_01", "_SD")), ("MD", ("_AMB", "_MD")), ("WD", ("_ANE", "_10", "_25", "_WD")), ("TD", ("_TD",))]
NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


class Row(NamedTuple):
    file_path: str
    line_no: int
    received_at: object
    station: str | None
    data_type: str
    live: bool
    cells: list
    ts: object


def read(data, name):
    return pq.read_table(f"{folder(data)}/{name}.parquet").to_pylist()


def data_type(name, live):
    upper = name.upper()
    if live:
        return re.search(r"_([^_]*)\.DAT$", upper).group(1)
    return next((t for t, ends in SUFFIXES if any(f"{e}.DAT" in upper for e in ends)), "INDEFINIDO")


@functools.cache
def rows(data) -> tuple[Row, ...]:
    """Non-blank lines of files under ``coleta/<station>/``, in file and line order."""
    found = []
    for r in sorted(read(data, "logger_lines"), key=lambda r: (r["file_path"], r["line_no"])):
        parts = r["file_path"].split("/")
        if not r["line"].strip() or "coleta" not in parts or parts.index("coleta") + 1 >= len(parts) - 1:
            continue
        live, cells = "live" in parts[:-1], brute.split_cells(r["line"])
        station = parts[parts.index("coleta") + 1].lower()
        found.append(Row(r["file_path"], r["line_no"], r["received_at"], station, data_type(parts[-1], live), live, cells, brute.parse_ts(cells[0])))
    return tuple(found)


@functools.cache
def registry(data) -> dict:
    return {(r["station"], r["header_key"].removesuffix("_RAW_HEADER")): r["columns"] for r in read(data, "header_registry")}


@functools.cache
def layouts(data) -> dict:
    """Per type, canonical names with their accepted spellings, in order."""
    found = defaultdict(dict)
    for a in sorted(read(data, "column_aliases"), key=lambda a: a["position"]):
        found[a["data_type"]][a["canonical"]] = {w.strip().lower() for w in [a["canonical"], *(a["aliases"] or [])]}
    return dict(found)


def number(text):
    text = re.sub(r"\d+-", "0", (text or "").strip(" \t").replace(",", "."))
    value = float(text) if NUMBER.match(text) else None
    return None if value is None or math.isnan(value) or value in (3333.0, -5555.0) else value


def whole(text):
    text = (text or "").strip(" \t")
    return int(text) if re.fullmatch(r"[+-]?\d{1,9}", text) else None


def canonical(data, row, names=None):
    """(timestamp, year, day, min, measures) of a row, or None without names or time."""
    names = registry(data).get((row.station, row.data_type)) if names is None else names
    if not names:
        return None
    if names[0] == "TOA5" and "TIMESTAMP" in names:
        names = names[names.index("TIMESTAMP"):]
    cell = {}
    for column, spellings in layouts(data)[row.data_type].items():
        at = next((i for i, n in enumerate(names) if n.strip().lower() in spellings), None)
        cell[column] = row.cells[at] if at is not None and at < len(row.cells) else None
    time = brute.parse_ts(cell["timestamp"] or "")
    measures = {c: number(cell[c]) for c in list(layouts(data)[row.data_type])[5:]}
    return time and (time, whole(cell["year"]), whole(cell["day"]), whole(cell["min"]), measures)


def archive(data, *types):
    return [r for r in rows(data) if not r.live and r.data_type in types and r.file_path.upper().endswith(".DAT")]


@functools.cache
def passing(data) -> set:
    """(file, line) of archive rows in at least one passing day block."""
    files = defaultdict(list)
    for r in archive(data, "SD", "MD", "WD"):
        if brute.is_record(r.cells):
            files[r.file_path, r.data_type].append((r.line_no, r.ts))
    return {(path, line) for (path, kind), timed in files.items() for _, members in brute.blocks(timed, kind)
            if brute.verdict(members, kind)[0] == "ok" for line, _, _ in members}
