"""Years, months and days written as text."""

from __future__ import annotations

import datetime as dt
import re


def period_bounds(period: str) -> tuple[dt.datetime, dt.datetime]:
    """Start of a ``YYYY``, ``YYYY-MM`` or ``YYYY-MM-DD`` period and of the one after it; other text is an error."""
    if not re.fullmatch(r"\d{4}(-\d{2}(-\d{2})?)?", period, re.ASCII):
        raise ValueError(f"not a year, month or day: {period!r}")
    year, month, day = [*map(int, period.split("-")), None, None][:3]
    start = dt.datetime(year, month or 1, day or 1)
    if day:
        return start, start + dt.timedelta(days=1)
    return start, dt.datetime(year + (month or 12) // 12, (month or 12) % 12 + 1, 1)
