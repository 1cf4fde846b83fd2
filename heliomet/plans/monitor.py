"""Monitoring jobs over live deliveries and the station list.

Each function takes a session and a folder of input tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliomet.operators import lines as line_ops
from heliomet.operators import monitor
from heliomet.operators.naming import prepared_registry
from heliomet.plans.common import as_of, tables


# SQL (DuckDB, tables as views) stating what the station queries return; the tests compare the jobs with it.
LIST_STATIONS_SQL = """
SELECT station, CAST(row_number() OVER (ORDER BY station) AS INTEGER) AS rank
FROM (SELECT DISTINCT lower(station) AS station FROM logger_lines WHERE station IS NOT NULL)
"""

STATION_DIMENSION_SQL = """
WITH s AS (SELECT lower(trim(station)) AS st, latitude, longitude, altitude, line_no FROM station_sites),
l AS (SELECT DISTINCT lower(station) AS st FROM logger_lines WHERE station IS NOT NULL),
f AS (SELECT st, arg_min(struct_pack(latitude, longitude, altitude), line_no) AS c
      FROM s WHERE st IN (SELECT st FROM l) GROUP BY st)
SELECT st AS station, c.latitude AS latitude, c.longitude AS longitude, c.altitude AS altitude,
       CAST(row_number() OVER (ORDER BY st) AS INTEGER) AS rank
FROM f
"""


def station_status_board(spark: SparkSession, folder: str) -> DataFrame:
    """Freshness of every manifest station: newest reading, age, status and label."""
    t = tables(spark, folder)
    return monitor.station_status_board(t.station_manifest, t.logger_lines, as_of(spark))


def station_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Freshness of every station with a live delivery."""
    return monitor.station_freshness(tables(spark, folder).logger_lines, as_of(spark))


def freshness_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest stations per freshness status, zeros included."""
    return monitor.freshness_summary(station_status_board(spark, folder))


def dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns and time span of each station's latest delivery per type."""
    t = tables(spark, folder)
    return monitor.dataset_overview(t.logger_lines, t.header_registry)


def recent_station_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of each measure over the last 72 hours of the latest deliveries."""
    t = tables(spark, folder)
    return monitor.recent_station_stats(t.logger_lines, t.header_registry, as_of(spark))


def filter_recent(spark: SparkSession, folder: str) -> DataFrame:
    """Live readings of the last 72 hours per series, stale series kept whole."""
    return monitor.filter_recent(tables(spark, folder).logger_lines, as_of(spark))


def list_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Stations that have landed data, lower-cased and ranked."""
    return monitor.list_stations(tables(spark, folder).logger_lines)


def station_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned station coordinates of stations with data."""
    t = tables(spark, folder)
    return monitor.station_dimension(t.station_sites, monitor.list_stations(t.logger_lines))


def _live_rows(t) -> DataFrame:
    return monitor.live_data_rows(t.logger_lines).withColumnRenamed("ts", "timestamp")


def attach_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Live data rows with their station's coordinates (nulls when unknown)."""
    t = tables(spark, folder)
    dim = monitor.station_dimension(t.station_sites, monitor.list_stations(t.logger_lines))
    rows = _live_rows(t).select("file_path", "line_no", "station", "timestamp")
    return monitor.attach_coordinates(rows, dim).select(
        "file_path", "line_no", "station", "timestamp", "latitude", "longitude", "altitude"
    )


def localize_timestamps(spark: SparkSession, folder: str, zone: str = "America/Sao_Paulo") -> DataFrame:
    """Live data rows with their local wall-clock time in ``zone``."""
    rows = _live_rows(tables(spark, folder)).select("file_path", "line_no", "timestamp")
    return monitor.localize_timestamps(rows, zone)


def clear_sky(spark: SparkSession, folder: str) -> DataFrame:
    """Clear-sky global, direct and diffuse irradiance for every live solar reading."""
    t = tables(spark, folder)
    dim = monitor.station_dimension(t.station_sites, monitor.list_stations(t.logger_lines))
    rows = _live_rows(t).where(F.col("data_type") == "SD").select("file_path", "line_no", "station", "timestamp")
    with_pos = monitor.attach_coordinates(rows, dim)
    return monitor.add_clear_sky(with_pos).select(
        "file_path", "line_no", "timestamp", "clearsky_ghi", "clearsky_dni", "clearsky_dhi"
    )


def sw_residual(spark: SparkSession, folder: str) -> DataFrame:
    """Shortwave closure residual of every live solar reading."""
    t = tables(spark, folder)
    rows = _live_rows(t).where(F.col("data_type") == "SD").withColumn(
        "header_key", F.concat(F.col("data_type"), F.lit("_RAW_HEADER"))
    )
    reg = prepared_registry(t.header_registry)
    positions = monitor.shortwave_positions(reg).join(
        reg.select("station", "header_key", F.array_position("names", "TIMESTAMP").alias("ts_pos")),
        ["station", "header_key"],
    )
    named = rows.join(positions, ["station", "header_key"], "inner")
    named = named.withColumn(
        "timestamp", line_ops.parse_timestamp(F.get(F.col("cells"), F.col("ts_pos").cast("int") - 1))
    )
    return monitor.sw_residual(named)


def station_map(spark: SparkSession, folder: str) -> DataFrame:
    """Stations with live data, their coordinates and freshness status."""
    t = tables(spark, folder)
    fresh = monitor.station_freshness(t.logger_lines, as_of(spark))
    dim = monitor.station_dimension(t.station_sites, monitor.list_stations(t.logger_lines))
    return fresh.join(dim.select("station", "latitude", "longitude"), "station", "left").select(
        "station", "status", "latest_ts", "latitude", "longitude"
    )


# Robust z-score above which a reading is an outlier, and the scale that makes
# the median absolute deviation consistent with a normal standard deviation.
MAD_THRESHOLD = 3.5
MAD_SCALE = 1.4826
# Relative tolerance of the interval between consecutive readings.
INTERVAL_TOLERANCE = 0.10
# Accuracy of the approximate medians (a bounded-memory sketch per series).
MEDIAN_ACCURACY = 10000


def mad_outlier_screen(spark: SparkSession, folder: str, cadence_seconds: int = 600) -> DataFrame:
    """Screen the consolidated meteorological table for outliers and irregular intervals.

    A reading is an outlier when its distance from its series' median (per station
    and measure) exceeds 3.5 scaled median absolute deviations.  A reading's
    interval is regular when it lies within 10% of the cadence after the station's
    previous distinct time.  Medians come from bounded-memory percentile sketches,
    so a huge series is still aggregated in parallel.
    """
    from heliomet.functions.parse import null_sentinel
    from heliomet.operators.ordering import rank_in_file
    from heliomet.plans.common import md_layout

    t = tables(spark, folder)
    _, measures = md_layout(t)
    base = t.met_base
    long = base.select(
        "acronym", "timestamp",
        F.explode(F.array(*[F.struct(F.lit(m).alias("variable"), null_sentinel(F.col(m).cast("double")).alias("value"))
                            for m in measures])).alias("kv"),
    ).select("acronym", "timestamp", "kv.variable", "kv.value").where(F.col("value").isNotNull())
    med = long.groupBy("acronym", "variable").agg(
        F.percentile_approx("value", 0.5, MEDIAN_ACCURACY).alias("median"))
    dev = long.join(med, ["acronym", "variable"]).withColumn("absdev", F.abs(F.col("value") - F.col("median")))
    mad = dev.groupBy("acronym", "variable").agg(F.percentile_approx("absdev", 0.5, MEDIAN_ACCURACY).alias("mad"))
    scored = dev.join(mad, ["acronym", "variable"]).withColumn(
        "robust_z", F.when(F.col("mad") > 0, F.col("absdev") / (F.col("mad") * MAD_SCALE))
    ).withColumn("outlier", F.coalesce(F.col("robust_z") > MAD_THRESHOLD, F.lit(False)))

    times = base.select("acronym", "timestamp").where(F.col("timestamp").isNotNull()).distinct().withColumn(
        "epoch", F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("timestamp")))
    # Station series are ordered in month-sized chunks so one station never lands in one task.
    ranked = rank_in_file(times, part="acronym", order="epoch", prev_of="epoch", chunk_lines=30 * 86400)
    gaps = ranked.select("acronym", "timestamp", (F.col("epoch") - F.col("prev_epoch")).alias("gap_seconds"))
    tolerance = cadence_seconds * INTERVAL_TOLERANCE
    gaps = gaps.withColumn(
        "interval_ok", F.col("gap_seconds").isNull() | (F.abs(F.col("gap_seconds") - cadence_seconds) <= tolerance))
    return scored.join(gaps, ["acronym", "timestamp"], "left").select(
        "acronym", "timestamp", "variable", "value", "median", "mad", "robust_z", "outlier", "gap_seconds",
        "interval_ok",
    )


def daily_irradiation(spark: SparkSession, folder: str) -> DataFrame:
    """Daily irradiation per station from the archive's solar readings, with day coverage."""
    from heliomet.operators import conform
    from heliomet.operators.archive import archive_records
    from heliomet.session import materialize

    t = tables(spark, folder)
    measures = conform.measure_columns(t.column_aliases, "SD")
    canon = conform.canonicalize(archive_records(t.logger_lines, ("SD",)), t.header_registry, t.column_aliases, "SD")
    typed = conform.typed_canonical(canon.select("file_path", "line_no", "acronym", "timestamp", "year", "day", "min",
                                                 "glo_avg", "dif_avg", "dir_avg"),
                                    [m for m in measures if m in ("glo_avg", "dif_avg", "dir_avg")])
    clean = conform.null_sentinels(typed, ["glo_avg", "dif_avg", "dir_avg"]).where(F.col("timestamp").isNotNull())
    return monitor.daily_irradiation(materialize(clean, "solar-readings")).select(
        "acronym", "day", "global_wh_m2", "diffuse_wh_m2", "direct_wh_m2", "minutes", "coverage"
    )


# Clear-sky global irradiance below which the index is not defined (W/m2):
# near sunrise and sunset the ratio of two small numbers is meaningless.
MIN_CLEAR_SKY_GHI = 50.0


def clear_sky_index(spark: SparkSession, folder: str, min_clear_sky: float = MIN_CLEAR_SKY_GHI) -> DataFrame:
    """Measured global irradiance over clear-sky global irradiance for every live solar reading.

    The measured value is the first registered name containing ``glo`` and ``avg``;
    the index is null without coordinates, without a measurement, or when the
    clear-sky value is below ``min_clear_sky``.
    """
    from heliomet.functions.parse import parse_number

    t = tables(spark, folder)
    rows = _live_rows(t).where(F.col("data_type") == "SD").withColumn(
        "header_key", F.concat(F.col("data_type"), F.lit("_RAW_HEADER"))
    )
    positions = monitor.shortwave_positions(prepared_registry(t.header_registry)).select(
        "station", "header_key", "glo_pos")
    measured = rows.join(positions, ["station", "header_key"], "inner").withColumn(
        "ghi", parse_number(F.get(F.col("cells"), F.col("glo_pos") - 1)))
    dim = monitor.station_dimension(t.station_sites, monitor.list_stations(t.logger_lines))
    with_sky = monitor.add_clear_sky(monitor.attach_coordinates(measured, dim))
    index = F.when(F.col("clearsky_ghi") >= min_clear_sky, F.col("ghi") / F.col("clearsky_ghi"))
    return with_sky.select("station", "file_path", "line_no", "timestamp", "ghi", "clearsky_ghi",
                           index.alias("clear_sky_index"))
