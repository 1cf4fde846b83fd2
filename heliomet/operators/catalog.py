"""The raw-file catalog: which logger files landed, where, of what type and year.

All of it is per-file column logic on the landing listing plus small
aggregations, so every step is a narrow projection or a partial aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliomet.functions.paths import (
    UNKNOWN_STATION,
    classify_file_type,
    file_name,
    file_year,
    in_station_folder,
    is_dat,
    is_historical,
    is_live,
    live_name_parts,
    station_segment,
)
from heliomet.functions.timeutil import instant_lit

# Size below which a landed logger file is treated as a placeholder, not data.
RAW_MIN_BYTES = 100


def dat_files(landed: DataFrame) -> DataFrame:
    """Landed files whose name ends in ``.dat`` in any case."""
    return landed.where(is_dat(F.col("path")))


def scan_file_catalog(landed: DataFrame) -> DataFrame:
    """Every ``.dat`` file under a station folder, with station, name, size and time.

    Hidden names and empty files are kept, unlike a plain directory listing.
    """
    path = F.col("path")
    return dat_files(landed).where(in_station_folder(path)).select(
        "path",
        F.lower(station_segment(path)).alias("station"),
        file_name(path).alias("file_name"),
        "size_bytes",
        "modified_at",
    )


def classify_files(landed: DataFrame) -> DataFrame:
    return dat_files(landed).select("path", classify_file_type(file_name(F.col("path"))).alias("file_type"))


def extract_file_year(landed: DataFrame, as_of: dt.datetime) -> DataFrame:
    return dat_files(landed).select("path", file_year(F.col("path"), as_of.year).alias("year"))


def parse_path_metadata(landed: DataFrame) -> DataFrame:
    path = F.col("path")
    return dat_files(landed).select(
        "path",
        F.coalesce(station_segment(path), F.lit(UNKNOWN_STATION)).alias("estacao"),
        is_historical(path).alias("is_historico"),
    )


def parse_file_name(landed: DataFrame) -> DataFrame:
    station, data_type = live_name_parts(file_name(F.col("path")))
    return landed.select("path", station.alias("station"), data_type.alias("data_type"))


def file_id(path: Column) -> Column:
    """Deterministic 64-bit id of a path: its xxHash64, independent of listing order."""
    return F.xxhash64(path)


def assign_file_ids(catalog: DataFrame) -> DataFrame:
    return catalog.select("path", file_id(F.col("path")).alias("id"))


def build_catalog(landed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The translator's file catalog: ``path, id, estacao, is_historico, tipo, date``."""
    path = F.col("path")
    return scan_file_catalog(landed).select(
        "path",
        file_id(path).alias("id"),
        F.coalesce(station_segment(path), F.lit(UNKNOWN_STATION)).alias("estacao"),
        is_historical(path).alias("is_historico"),
        classify_file_type(file_name(path)).alias("tipo"),
        file_year(path, as_of.year).alias("date"),
    )


def filter_catalog(
    catalog: DataFrame,
    stations: list[str] | None = None,
    historical: bool | None = None,
    data_type: str | None = None,
    year: int | None = None,
    ids: list[int] | None = None,
) -> DataFrame:
    """AND of optional filters; an unset filter keeps all rows, an empty list keeps none."""
    cond = F.lit(True)
    if stations is not None:
        wanted = sorted({s.lower() for s in stations})
        cond = cond & (F.lower("estacao").isin(*wanted) if wanted else F.lit(False))
    if historical is not None:
        cond = cond & (F.col("is_historico") == F.lit(historical))
    if data_type is not None:
        cond = cond & (F.col("tipo") == data_type)
    if year is not None:
        cond = cond & (F.col("date") == year)
    if ids is not None:
        cond = cond & (F.col("id").isin(*ids) if ids else F.lit(False))
    return catalog.where(cond)


def catalog_stats(catalog: DataFrame) -> DataFrame:
    """File counts in total and by station, type, year and historical flag, ranked.

    One grouping-sets aggregation; ranks follow the catalog report's order.
    """
    grouped = (
        catalog.groupingSets(
            [[], ["estacao"], ["tipo"], ["date"], ["is_historico"]],
            "estacao",
            "tipo",
            "date",
            "is_historico",
        )
        .agg(F.count(F.lit(1)).alias("files"), F.grouping_id().alias("gid"))
    )
    # grouping_id bits, first column highest: estacao 8, tipo 4, date 2, is_historico 1.
    dimension = (
        F.when(F.col("gid") == 15, F.lit("total"))
        .when(F.col("gid") == 7, F.lit("estacao"))
        .when(F.col("gid") == 11, F.lit("tipo"))
        .when(F.col("gid") == 13, F.lit("ano"))
        .otherwise(F.lit("historico"))
    )
    value = (
        F.when(F.col("gid") == 7, F.col("estacao"))
        .when(F.col("gid") == 11, F.col("tipo"))
        .when(F.col("gid") == 13, F.col("date").cast("string"))
        .when(F.col("gid") == 14, F.lower(F.col("is_historico").cast("string")))
    )
    stats = grouped.select(dimension.alias("dimension"), value.alias("value"), "files", "date", "is_historico")
    w = Window.partitionBy("dimension").orderBy(
        F.when(F.col("dimension").isin("estacao", "tipo"), -F.col("files")),
        F.when(F.col("dimension") == "ano", F.col("date")),
        F.when(F.col("dimension") == "historico", F.col("is_historico").cast("int")),
        F.col("value"),
    )
    return stats.select("dimension", "value", "files", F.row_number().over(w).cast("int").alias("rank"))


def arrival_summary(catalog: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per station: newly delivered (a file over 100 bytes changed in the last 10
    minutes) and changed in the last 5 minutes (any file)."""
    ts = F.col("modified_at")
    cut10 = instant_lit(as_of - dt.timedelta(minutes=10))
    cut5 = instant_lit(as_of - dt.timedelta(minutes=5))
    return catalog.groupBy("station").agg(
        F.coalesce(F.max((F.col("size_bytes") > RAW_MIN_BYTES) & (ts > cut10)), F.lit(False)).alias("newly_delivered"),
        F.coalesce(F.max(ts > cut5), F.lit(False)).alias("changed_5min"),
    )


def latest_snapshot(landed: DataFrame) -> DataFrame:
    """Newest live file per station and type by modification time (ties: greatest path)."""
    path = F.col("path")
    station, data_type = live_name_parts(file_name(path))
    live = (
        landed.where(path.rlike(r"(^|/)coleta/[^/]+/data/live/"))
        .select("path", station.alias("station"), data_type.alias("data_type"), "modified_at", "size_bytes")
        .where(F.col("station").isNotNull())
    )
    return live.groupBy("station", "data_type").agg(
        F.max_by(F.struct("path", "modified_at", "size_bytes"), F.struct("modified_at", "path")).alias("m")
    ).select("station", "data_type", "m.path", "m.modified_at", "m.size_bytes")


def raw_data_stations(landed: DataFrame) -> DataFrame:
    """Stations with a raw ``.DAT`` file (upper-case extension) over 100 bytes under ``coleta/<station>/``."""
    path = F.col("path")
    raw = landed.where(
        file_name(path).endswith(".DAT") & in_station_folder(path) & (F.col("size_bytes") > RAW_MIN_BYTES)
    )
    return raw.select(station_segment(path).alias("station")).distinct()


def stations_needing_backfill(manifest_files: DataFrame, landed: DataFrame) -> DataFrame:
    """Files of enabled stations that have no raw logger file over 100 bytes."""
    enabled = manifest_files.where(F.col("enabled"))
    return enabled.join(raw_data_stations(landed), "station", "left_anti").select("station", "file_name").distinct()


def live_file_filter(path: Column) -> Column:
    return is_live(path)
