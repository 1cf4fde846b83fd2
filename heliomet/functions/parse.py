"""Strict parsing of logger text: timestamps, numbers and repaired measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Logger timestamps: "yyyy-MM-dd HH:mm:ss" or ISO 8601 with a "T", optional fraction.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"

# Plain decimal or exponent notation; no NaN, infinities, hex or type suffixes.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Stands before each cell where the cells of a row are handled as one text.
_MARK = "\x1f"

# A mark and its cell, unless that is a number, perhaps with a line end or blanks after it.
_NO_NUMBER = (_MARK + r"(?![ \t]*+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?+(?:\r?\n|\r)?+[ \t]*+(?:" + _MARK + r"|\z))[^" + _MARK + "]*+")

# Logger codes for "no reading".
SENTINELS = (3333.0, -5555.0)


def parse_timestamp(text: Column) -> Column:
    """Parse a logger timestamp cell to ``timestamp_ntz``; anything else is null.

    Impossible dates such as 2024-02-30 are null as well.
    """
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_number(text: Column) -> Column:
    """Cast trimmed text in plain decimal or exponent form to double, else null."""
    t = F.trim(text, F.lit(" \t"))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def repair_number_text(text: Column) -> Column:
    """Repair measure text: decimal commas become points and a digit run followed
    by a minus (a logger's overflow mark) becomes zero."""
    t = F.replace(F.trim(text, F.lit(" \t")), F.lit(","), F.lit("."))
    # Few cells hold a minus, and only these need the costly replacement.
    return F.when(text.contains("-"), F.regexp_replace(t, r"\d+-", "0")).otherwise(t)


def clean_number(text: Column) -> Column:
    """Repair then parse a measure cell; unparseable, empty or NaN text is null."""
    return parse_number(repair_number_text(text))


def parse_numbers(cells: Column, places: Column, repair: bool = False) -> Column:
    """The numbers at the 1-based ``places`` of a row's cells, NaN where :func:`parse_number` gives null.

    With ``repair`` the cells are repaired first, as by :func:`clean_number`.  Cells are checked and cast
    as one text per row: on wide rows this takes a fraction of the time of one cell after the other.
    """
    picked = F.transform(places, lambda place: F.replace(F.get(cells, place - 1), F.lit(_MARK), F.lit("?")))
    text = F.concat(F.lit(_MARK), F.array_join(picked, _MARK, ""))
    if repair:
        text = F.regexp_replace(F.replace(text, F.lit(","), F.lit(".")), r"\d++-", "0")
    numbers = F.split(F.substring(F.regexp_replace(text, _NO_NUMBER, _MARK + "NaN"), 2, 1 << 30), _MARK).cast("array<double>")
    # Without places the text is still split into one cell.
    return F.slice(numbers, F.lit(1), F.size(places))


def null_sentinel(value: Column) -> Column:
    """Null out NaN and the logger sentinels 3333 and -5555."""
    return F.when(~F.isnan(value) & ~value.isin(*SENTINELS), value)


def parse_int(text: Column) -> Column:
    """Cast trimmed text to int; text that does not cast is null."""
    return F.trim(text, F.lit(" \t")).try_cast("int")
