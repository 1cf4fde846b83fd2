"""Stored months, quarantine and ledger after translation and repair, against plain-Python models on whole tables."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from heliomet.plans.common import ArchiveRun
from tests import brute, network
from tests.conftest import folder


def key(values):
    return tuple(sorted(values.items()))


def quarantined(data, types):
    """Per quarantine set, its rows by time: the first of the failing blocks in file, block and line order."""
    files = defaultdict(list)
    for r in network.archive(data, *types):
        if brute.is_record(r.cells):
            files[r.file_path, r.data_type, r.station.upper()].append(r)
    sets = defaultdict(dict)
    for (_, kind, acronym), records in sorted(files.items()):
        by_line = {r.line_no: r for r in records}
        for _, members in brute.blocks([(r.line_no, r.ts) for r in records], kind):
            if brute.verdict(members, kind)[0] != "ok":
                dates = tuple(dict.fromkeys(ts.date() for _, _, ts in members if ts))
                for line, _, ts in members:
                    sets[acronym, kind, dates].setdefault(ts, by_line[line])
    return sets


def test_rows_with_cells_are_not_staged(spark):
    assert "cells" not in ArchiveRun(spark, folder("sf0.001")).records.columns
