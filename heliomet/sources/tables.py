"""Access to the input tables of a station network, stored as Parquet.

A *folder* holds one ``<name>.parquet`` per table:

* ``logger_lines``      one row per line of a landed logger file (the large table)
* ``landed_files``      one row per file found under the landing area
* ``station_sites``     station coordinates as listed (row order matters)
* ``station_manifest``  the download configuration, one row per station
* ``header_registry``   raw column names per station and type
* ``column_aliases``    canonical layouts and accepted spellings
* ``met_base``          the consolidated meteorological table from earlier runs
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "logger_lines",
    "landed_files",
    "station_sites",
    "station_manifest",
    "header_registry",
    "column_aliases",
    "met_base",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
