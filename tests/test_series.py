"""Jobs over the readings of all types against plain-Python models on whole tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from heliomet.functions.periods import period_bounds
from tests.conftest import folder

SETS = ["sf0.01", "odd"]
SECONDS = {"SD": 60, "MD": 600, "WD": 600}


def key(values):
    return tuple(sorted(values.items()))


def test_periods():
    assert period_bounds("2024") == (dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1))
    assert period_bounds("2023-12") == (dt.datetime(2023, 12, 1), dt.datetime(2024, 1, 1))
    assert period_bounds("2024-02-29") == (dt.datetime(2024, 2, 29), dt.datetime(2024, 3, 1))
    for wrong in ("24", "2024-3", "2024-13", "2023-02-29", "2024-01-01 ", "", "2024/01"):
        with pytest.raises(ValueError):
            period_bounds(wrong)
