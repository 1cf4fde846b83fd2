"""Time literals, ages and freshness labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Freshness thresholds in hours: green below the first, yellow up to the second.
GREEN_BELOW_HOURS = 1.0
YELLOW_UP_TO_HOURS = 72.0


def wall_lit(when: dt.datetime) -> Column:
    """A naive wall-clock time as a ``timestamp_ntz`` literal."""
    return F.lit(when.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def instant_lit(when: dt.datetime) -> Column:
    """A naive UTC time as a ``timestamp`` (instant) literal, whatever the session zone."""
    return F.lit(when.strftime("%Y-%m-%dT%H:%M:%S") + "+00:00").cast("timestamp")


def age_hours(ts: Column, as_of: dt.datetime) -> Column:
    """Hours from ``ts`` (naive, UTC) to ``as_of``; negative for future readings."""
    micros = F.timestamp_diff("MICROSECOND", ts, wall_lit(as_of))
    return (micros / F.lit(1e6)) / F.lit(3600.0)


def round1_text(x: Column) -> Column:
    """Format a non-negative double with one decimal, rounding its exact binary value
    to nearest with ties to even (the usual ``%.1f`` of C and Python).

    The tie test ``(2k+1) - 16x - 4x`` is computed without rounding error near a tie
    (each subtraction is exact by Sterbenz' lemma), so values such as 1.15, stored
    just below 1.15, round down as they should.
    """
    k = F.floor(x * 10)
    r = (F.lit(2.0) * k + 1 - F.lit(16.0) * x) - F.lit(4.0) * x
    up = F.when(r < 0, 1).when(r > 0, 0).otherwise(F.when(k % 2 == 0, 0).otherwise(1))
    tenths = (k + up).cast("long")
    return F.concat((tenths / 10).cast("long").cast("string"), F.lit("."), (tenths % 10).cast("string"))


def age_label(hours: Column) -> Column:
    """Whole minutes below one hour, hours with one decimal up to a day, then days."""
    minutes = (hours * 60).cast("long")
    return (
        F.when(hours.isNull(), F.lit("no data"))
        .when(hours < 1, F.concat(minutes.cast("string"), F.lit("min")))
        .when(hours <= 24, F.concat(round1_text(hours), F.lit("h")))
        .otherwise(F.concat(round1_text(hours / 24), F.lit("d")))
    )


def freshness_status(hours: Column) -> Column:
    """green below one hour (future readings included), yellow up to 72 hours, else red."""
    return (
        F.when(hours.isNull(), F.lit("red"))
        .when(hours < GREEN_BELOW_HOURS, F.lit("green"))
        .when(hours <= YELLOW_UP_TO_HOURS, F.lit("yellow"))
        .otherwise(F.lit("red"))
    )
