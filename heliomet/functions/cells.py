"""Splitting logger lines into cells, entirely with JVM regular expressions.

Logger lines are comma-separated with optional double quotes.  A comma inside
quotes is part of the cell, a doubled quote inside quotes stands for one
quote, and an unclosed quote runs to the end of the line.

Almost every logger row is *simple* (each cell unquoted, or wholly quoted with
no comma or quote inside); for those a plain split after dropping the quotes
is exact.  Other lines are tokenized by one linear regular expression: a cell
is a run of unquoted characters and quoted sections, where a quoted section
consumes doubled quotes and may run unclosed to the end of the line.  Each
cell boundary is marked with a private-use separator, quoted sections are
unquoted on the whole line, and spaces and tabs around separators are removed
before the final split.  No step uses a lambda, so parsing stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text of one cell: unquoted characters and quoted sections.
_CELL_TEXT = '((?:[^,"]++|"(?:[^"]++|"")*+"?)*+)'

# One cell of a general line with the comma before it (one is put in front of
# the line); every match is non-empty.
_CELL = "," + _CELL_TEXT

# A quoted section, with its content as group 1.
_SECTION = '"((?:[^"]++|"")*+)"?'

# Characters that mark cell boundaries of general lines: the first alone, or, in a
# line that contains it (logger text practically never does), a longer mark of both.
_SEPARATORS = ("\ue001", "\ue002")

# A simple line: every cell is unquoted text without quotes, or wholly quoted
# text without commas or quotes inside.  Almost every logger row is simple,
# and for those a plain split after dropping the quotes is exact.
_SIMPLE_LINE = r'^(?:[^",]*+|"[^",]*+")(?:,(?:[^",]*+|"[^",]*+"))*+$'


def _trim_around(text: Column, sep: str) -> Column:
    """Remove spaces and tabs at both ends and around every separator."""
    return F.regexp_replace(F.trim(text, F.lit(" \t")), f"[ \\t]*{sep}[ \\t]*", sep)


def split_cells(line: Column, unquoted: Column | None = None) -> Column:
    """Split a logger line into an ``array<string>`` of unquoted, trimmed cells.

    An empty line yields one empty cell; callers drop blank lines first.
    No cell is null.  ``unquoted`` is the line without quotes; passing it as an
    existing column saves recomputing it in every branch.
    """
    if unquoted is None:
        unquoted = without_quotes(line)
    needs_trim = (
        unquoted.contains(" ,") | unquoted.contains(", ") | unquoted.contains("\t")
        | unquoted.startswith(" ") | unquoted.endswith(" ")
    )
    simple = F.when(needs_trim, F.split(_trim_around(unquoted, ","), ",")).otherwise(F.split(unquoted, ","))
    general = F.when(~line.contains(_SEPARATORS[0]), quoted_split(line)).otherwise(quoted_split(line, _long_mark(line)))
    return F.when(line.rlike(_SIMPLE_LINE), simple).otherwise(general)


def first_cell(line: Column) -> Column:
    """The first of the cells that :func:`split_cells` gives, read without looking at the others."""
    start = F.substring_index(line, ",", 1)
    general = F.replace(F.regexp_replace(F.regexp_extract(line, "^" + _CELL_TEXT, 1), _SECTION, "$1"), F.lit('""'), F.lit('"'))
    return F.trim(F.when(start.rlike('^(?:[^"]*+|"[^"]*+")$'), without_quotes(start)).otherwise(general), F.lit(" \t"))


def without_quotes(line: Column) -> Column:
    return F.replace(line, F.lit('"'), F.lit(""))


def _long_mark(line: Column) -> Column:
    """A mark that no line text can be part of: a run of the second character that is longer than all of them together."""
    first, second = _SEPARATORS
    held = F.length(line) - F.length(F.replace(line, F.lit(second), F.lit("")))
    return F.concat(F.lit(first), F.repeat(F.lit(second), held + 1), F.lit(first))


def quoted_split(line: Column, sep: str | Column = _SEPARATORS[0]) -> Column:
    """The general quote-aware split of a line that does not contain ``sep``."""
    if isinstance(sep, str):
        cell, around, start = sep + "$1", f"[ \\t]*{sep}[ \\t]*", F.lit(len(sep) + 1)
    else:
        blanks = F.lit("[ \\t]*")
        cell, around, start = F.concat(sep, F.lit("$1")), F.concat(blanks, sep, blanks), F.length(sep) + 1
    marked = F.regexp_replace(F.concat(F.lit(","), line), _CELL, cell)
    unquoted = F.replace(F.regexp_replace(marked, _SECTION, "$1"), F.lit('""'), F.lit('"'))
    cleaned = F.regexp_replace(unquoted, around, sep)
    return F.split(F.trim(F.substring(cleaned, start, F.lit(1 << 30)), F.lit(" \t")), sep)


def trim_cell(cell: Column) -> Column:
    """Trim spaces and tabs from both ends of a cell."""
    return F.trim(cell, F.lit(" \t"))
