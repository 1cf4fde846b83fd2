"""Plain-Python models of the parsing and day-block rules, used as brute-force
models for the Spark operators on small inputs."""

from __future__ import annotations

import datetime as dt
import re

TS_RE = re.compile(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$")
ROWS = {"SD": 1440, "MD": 144, "WD": 144}
CADENCE = {"SD": 60, "MD": 600, "WD": 600}


def split_cells(line: str) -> list[str]:
    """Character-by-character CSV state machine."""
    cells, cur, inq, i = [], [], False, 0
    while i < len(line):
        ch = line[i]
        if inq:
            if ch == '"':
                if i + 1 < len(line) and line[i + 1] == '"':
                    cur.append('"')
                    i += 2
                    continue
                inq = False
            else:
                cur.append(ch)
        else:
            if ch == '"':
                inq = True
            elif ch == ",":
                cells.append("".join(cur))
                cur = []
            else:
                cur.append(ch)
        i += 1
    cells.append("".join(cur))
    return [c.strip(" \t") for c in cells]


def parse_ts(text: str):
    if not TS_RE.match(text):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("T", " "))
    except ValueError:
        return None


def is_record(cells: list[str]) -> bool:
    return len(cells) >= 6 and cells[0] not in ("TOA5", "TIMESTAMP", "TS", "")


def blocks(rows: list[tuple[int, dt.datetime | None]], data_type: str):
    """rows: (line_no, ts) of one file's record rows in line order.
    Yields (anchor_line_no, [(line_no, position, ts)])."""
    n = ROWS[data_type]
    for i, (ln, ts) in enumerate(rows):
        if ts is not None and ts.hour == 0 and ts.minute == 0 and ts.second == 0 and ts.microsecond == 0:
            members = [(rows[j][0], j - i + 1, rows[j][1]) for j in range(i, min(i + n, len(rows)))]
            yield ln, members


def verdict(members, data_type: str):
    n, cad = ROWS[data_type], CADENCE[data_type]
    last = 86400 - cad
    bad = []
    for k in range(1, len(members)):
        a, b = members[k - 1][2], members[k][2]
        if a is not None and b is not None and int((b - a).total_seconds()) != cad:
            bad.append(members[k])
    lt = members[-1][2]
    if len(members) < n:
        v = "too_few"
    elif len(members) > n:
        v = "too_many"
    elif lt is None or lt.hour * 3600 + lt.minute * 60 + lt.second != last:
        v = "bad_last_time"
    elif bad:
        v = "bad_interval"
    else:
        v = "ok"
    return v, ",".join(m[2].strftime("%Y-%m-%d %H:%M:%S") for m in bad)


def apply_replace_range(base: list[dict], files: list[tuple[str, list[dict]]]) -> list[dict]:
    """Sequential replace-range merge: files applied in path order to the table so far."""
    table = [dict(r, source=None) for r in base]
    for path, rows in sorted(files, key=lambda f: f[0]):
        for ac in sorted({r["acronym"] for r in rows}):
            mine = [r for r in rows if r["acronym"] == ac]
            keys = {(r["acronym"], r["timestamp"]) for r in mine}
            lo, hi = min(r["timestamp"] for r in mine), max(r["timestamp"] for r in mine)
            if any((r["acronym"], r["timestamp"]) in keys for r in table):
                table = [r for r in table if not (r["acronym"] == ac and lo <= r["timestamp"] <= hi)]
            table += [dict(r, source=path) for r in mine]
    return table


def apply_insert_missing(base: list[dict], files: list[tuple[str, list[dict]]]) -> list[dict]:
    table = [dict(r, source=None) for r in base]
    for path, rows in sorted(files, key=lambda f: f[0]):
        present = {(r["acronym"], r["timestamp"]) for r in table}
        table += [dict(r, source=path) for r in rows if (r["acronym"], r["timestamp"]) not in present]
    return table
