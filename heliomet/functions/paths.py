"""Rules that read meaning out of landed file paths and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name-suffix rules for the data type of a logger file, tried in this order on
# the upper-cased file name (substring tests).  Names matching none are
# "INDEFINIDO" (unknown).
FILE_TYPE_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("MD", ("_AMB.DAT", "_MD.DAT")),
    ("SD", ("_RAD_01.DAT", "_SD.DAT")),
    ("TD", ("_TD.DAT",)),
    ("WD", ("_ANE.DAT", "_10.DAT", "_25.DAT", "_50.DAT")),
)
UNKNOWN_TYPE = "INDEFINIDO"
UNKNOWN_STATION = "desconhecido"

# Long names of the data types, used in folder names and ledgers.
LONG_TYPE_NAMES = {"SD": "Solarimetricos", "MD": "Meteorologicos", "WD": "Anemometricos"}

# Expected rows per day and cadence in seconds for the types with a fixed cadence.
ROWS_PER_DAY = {"SD": 1440, "MD": 144, "WD": 144}
CADENCE_SECONDS = {"SD": 60, "MD": 600, "WD": 600}


def file_name(path: Column) -> Column:
    """Last segment of a ``/``-separated path."""
    return F.substring_index(path, "/", -1)


def is_dat(path: Column) -> Column:
    """True when the file name ends in ``.dat`` in any case."""
    return F.lower(file_name(path)).endswith(".dat")


def segments(path: Column) -> Column:
    return F.split(path, "/")


def station_segment(path: Column) -> Column:
    """The segment right after the first segment equal to ``coleta``, or null."""
    segs = segments(path)
    idx = F.array_position(segs, "coleta")
    return F.when(idx > 0, F.get(segs, idx.cast("int")))


def in_station_folder(path: Column) -> Column:
    """True when the path has a ``coleta`` segment followed by at least one folder."""
    return path.rlike(r"(^|/)coleta/[^/]*/")


def is_live(path: Column) -> Column:
    """True for files under a ``live/`` folder (live deliveries)."""
    return path.rlike(r"(^|/)live/")


def classify_file_type(name: Column, rules=FILE_TYPE_RULES) -> Column:
    """Data type of a logger file from the suffix of its name (first rule wins)."""
    up = F.upper(name)
    expr = None
    for data_type, suffixes in rules:
        cond = None
        for suffix in suffixes:
            c = up.contains(suffix)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(data_type)) if expr is None else expr.when(cond, F.lit(data_type))
    return expr.otherwise(F.lit(UNKNOWN_TYPE))


def type_token(name: Column) -> Column:
    """Upper-cased token between the last ``_`` and ``.DAT`` of a file name, or null."""
    tok = F.regexp_extract(name, r"_([^_]*)\.[dD][aA][tT]$", 1)
    return F.when(tok != "", F.upper(tok))


def is_historical(path: Column) -> Column:
    lower = F.lower(path)
    return lower.contains("historico") | lower.contains("coleta_manual")


def file_year(path: Column, as_of_year: int) -> Column:
    """Year of a logger file by the catalog's ordered rules.

    1. the first path segment of exactly four digits, when within 1900..as_of_year;
    2. ``_YYYY_`` in the file name, any value;
    3. the first four adjacent digits of the file name, read as ``YYMM``:
       20YY when YY is at most as_of_year's two-digit year, else 19YY;
    4. 1900.
    """
    segs = segments(path)
    folder_year = F.get(F.filter(segs, lambda s: s.rlike(r"^\d{4}$")), 0).cast("int")
    name = file_name(path)
    underscored = F.regexp_extract(name, r"_(\d{4})_", 1)
    four = F.regexp_extract(name, r"(\d{4})", 1)
    yy = F.substring(four, 1, 2).cast("int")
    short_year = F.when(yy <= as_of_year % 100, yy + 2000).otherwise(yy + 1900)
    return (
        F.when(folder_year.between(1900, as_of_year), folder_year)
        .when(underscored != "", underscored.cast("int"))
        .when(four != "", short_year)
        .otherwise(F.lit(1900))
    )


def live_name_parts(name: Column) -> tuple[Column, Column]:
    """Station (lower-cased) and data type of a live file named ``STATION_TYPE.DAT``.

    Only upper-case letters are accepted; other names give nulls.
    """
    pattern = r"^([A-Z]+)_([A-Z]+)\.DAT$"
    ok = name.rlike(pattern)
    return (
        F.when(ok, F.lower(F.regexp_extract(name, pattern, 1))),
        F.when(ok, F.regexp_extract(name, pattern, 2)),
    )
