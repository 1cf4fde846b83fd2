"""Monitoring live deliveries: freshness, recent statistics, coordinates, clear sky.

Live deliveries are logger files under ``live/`` folders.  Most views use each
station's latest delivery per type: a small per-file table picks the latest
file, and only that file's lines are parsed (a semi join the scan can prune).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliomet.functions.parse import null_sentinel, parse_number, parse_timestamp
from heliomet.functions.paths import file_name, is_live, type_token
from heliomet.functions.solar import DEFAULT_TURBIDITY, clear_sky
from heliomet.functions.timeutil import age_hours, age_label, freshness_status, wall_lit
from heliomet.operators.lines import parse_lines
from heliomet.operators.naming import KEY_NAME_COUNT, TIMESTAMP_NAME, prepared_registry
from heliomet.session import materialize
from heliomet.sources.config import HEADER_SUFFIX

STATUSES = ("green", "yellow", "red")
RECENT_HOURS = 72


def live_lines(lines: DataFrame) -> DataFrame:
    """Lines of live deliveries with ``data_type`` from the file name."""
    return lines.where(is_live(F.col("file_path"))).withColumn(
        "data_type", type_token(file_name(F.col("file_path")))
    )


def deliveries(lines: DataFrame) -> DataFrame:
    """One row per live delivery: ``file_path, station, data_type, received_at``."""
    return (
        live_lines(lines.select("station", "file_path", "received_at"))
        .groupBy("file_path")
        .agg(F.first("station").alias("station"), F.first("data_type").alias("data_type"),
             F.max("received_at").alias("received_at"))
    )


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Latest delivery per (station, data type): latest ``received_at``, then greatest path."""
    return (
        deliveries(lines)
        .where(F.col("station").isNotNull())
        .groupBy("station", "data_type")
        .agg(F.max_by("file_path", F.struct("received_at", "file_path")).alias("file_path"))
    )


def delivery_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Parsed lines of the given delivery files (``files`` has ``file_path``, ``station``, ``data_type``)."""
    chosen = files.select("file_path", "station", "data_type")
    return parse_lines(lines.select("file_path", "line_no", "line").join(chosen, "file_path", "inner"))


def live_data_rows(lines: DataFrame) -> DataFrame:
    """Data rows of every live delivery: ``station, data_type, file_path, line_no, cells, n_cells, ts``."""
    parsed = parse_lines(live_lines(lines.select("station", "file_path", "line_no", "line")))
    return parsed.where(F.col("is_data")).select("station", "data_type", "file_path", "line_no", "cells", "n_cells", "ts")


def latest_reading_per_station(lines: DataFrame) -> DataFrame:
    """Greatest data-row time over each station's latest delivery per type.

    Every station with a live delivery has a row (``latest_ts`` null without readings).
    """
    latest = latest_deliveries(lines)
    rows = delivery_rows(lines, latest)
    readings = rows.groupBy("station").agg(F.max(F.when(F.col("is_data"), F.col("ts"))).alias("latest_ts"))
    return latest.select("station").distinct().join(readings, "station", "left")


def _freshness(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    hours = age_hours(F.col("latest_ts"), as_of)
    return df.withColumn("age_hours", hours).withColumn("status", freshness_status(F.col("age_hours"))).withColumn(
        "age_label", age_label(F.col("age_hours"))
    )


def station_status_board(manifest: DataFrame, lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Freshness of every manifest station from its latest live delivery per type."""
    stations = manifest.select(F.lower("station").alias("station")).distinct()
    latest = latest_reading_per_station(lines).withColumn("station", F.lower("station"))
    latest = latest.groupBy("station").agg(F.max("latest_ts").alias("latest_ts"))
    board = stations.join(latest, "station", "left")
    return _freshness(board, as_of).select("station", "latest_ts", "age_hours", "status", "age_label")


def station_freshness(lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Freshness of every station that has a live delivery."""
    return _freshness(latest_reading_per_station(lines), as_of).select(
        "station", "latest_ts", "age_hours", "status", "age_label"
    )


def freshness_summary(board: DataFrame) -> DataFrame:
    """Stations per status, exactly one row per status, zeros included."""
    spark = board.sparkSession
    statuses = spark.createDataFrame([(s, i) for i, s in enumerate(STATUSES)], "status string, ord int")
    counts = board.groupBy("status").agg(F.count(F.lit(1)).alias("stations"))
    return statuses.join(counts, "status", "left").select(
        "status", F.coalesce("stations", F.lit(0)).cast("long").alias("stations")
    )


def _named_deliveries(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Each station's latest delivery per type that has registry names, with the places of its time and measures.

    A small table, staged because both a delivery's rows and its names are looked up in it.
    """
    latest = latest_deliveries(lines).withColumn("header_key", F.concat(F.col("data_type"), F.lit(HEADER_SUFFIX)))
    named = latest.join(prepared_registry(registry), ["station", "header_key"])
    return materialize(named.select(
        "file_path", "station", "data_type", F.size("names").cast("int").alias("n_columns"),
        F.array_position("names", TIMESTAMP_NAME).cast("int").alias("time_cell"),
        F.arrays_zip("measure_names", "measure_idx").alias("measures")), "latest-deliveries")


def _delivery_times(lines: DataFrame, latest: DataFrame) -> DataFrame:
    """Parsed lines of the deliveries in ``latest``, each with its named ``timestamp``."""
    chosen = latest.select("file_path", "station", "data_type", "time_cell")
    rows = parse_lines(lines.select("file_path", "line_no", "line").join(chosen, "file_path"))
    return rows.withColumn("timestamp", parse_timestamp(F.get("cells", F.col("time_cell") - 1)))


def dataset_overview(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Rows, registered columns and time span of each station's latest delivery per type.

    A delivery without record rows still has its row (0 rows, null times).
    """
    latest = _named_deliveries(lines, registry)
    stats = _delivery_times(lines, latest).where(F.col("record")).groupBy("station", "data_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return latest.join(stats, ["station", "data_type"], "left").select(
        "station", "data_type", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), "n_columns",
        "first_ts", "last_ts",
    )


def recent_station_stats(lines: DataFrame, registry: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per station, type and measure of the latest delivery's last 72 hours:
    count, mean, min, max and sample standard deviation.

    A delivery without recent readings is summarised whole.  Cells are summarised by
    place, over recent and over all rows at once, and named at the end.
    """
    latest = _named_deliveries(lines, registry)
    recent = F.col("timestamp") >= wall_lit(as_of - dt.timedelta(hours=RECENT_HOURS))
    cells = _delivery_times(lines, latest).where(F.col("is_data")).select(
        "station", "data_type", F.coalesce(recent, F.lit(False)).alias("recent"), F.posexplode("cells").alias("at", "cell"))
    # Every data row has a first cell, which tells whether any row is recent.
    cells = cells.where((F.col("at") == 0) | (F.col("at") >= KEY_NAME_COUNT)).withColumn("value", parse_number(F.col("cell")))

    def summary(value: Column) -> Column:
        return F.struct(F.count(value).alias("n"), F.avg(value).alias("mean"), F.min(value).alias("min"), F.max(value).alias("max"),
                        F.stddev_samp(value).alias("stddev"))

    places = materialize(cells.groupBy("station", "data_type", "at").agg(
        F.max("recent").alias("any_recent"), summary(F.when(F.col("recent"), F.col("value"))).alias("latest"),
        summary(F.col("value")).alias("whole")), "cell-statistics")
    flags = places.where("at = 0").select("station", "data_type", F.col("any_recent").alias("has_recent"))
    stats = places.join(flags, ["station", "data_type"]).select(
        "station", "data_type", (F.col("at") + 1).alias("cell"), F.when(F.col("has_recent"), F.col("latest")).otherwise(F.col("whole")).alias("s"))
    # Every registered measure of every latest delivery has a row, even without readings.
    variables = latest.select("station", "data_type", F.explode("measures").alias("m")).select(
        "station", "data_type", F.col("m.measure_names").alias("variable"), F.col("m.measure_idx").alias("cell"))
    return variables.join(stats, ["station", "data_type", "cell"], "left").select(
        "station", "data_type", "variable", F.coalesce("s.n", F.lit(0)).cast("long").alias("n"),
        "s.mean", "s.min", "s.max", "s.stddev",
    )


def filter_recent(lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each live series' readings of the last 72 hours; a series with none is kept whole."""
    rows = live_data_rows(lines)
    cutoff = wall_lit(as_of - dt.timedelta(hours=RECENT_HOURS))
    series = rows.groupBy("station", "data_type").agg(
        F.max("ts").alias("_max_ts"), F.max(F.col("ts") >= cutoff).alias("_any_recent")
    )
    joined = rows.alias("r").join(
        series.alias("s"),
        F.col("r.station").eqNullSafe(F.col("s.station")) & F.col("r.data_type").eqNullSafe(F.col("s.data_type")),
        "inner",
    )
    kept = joined.where((F.col("r.ts") >= cutoff) | ~F.col("_any_recent"))
    return kept.select(
        "r.station", "r.data_type", "r.file_path", "r.line_no", F.col("r.ts").alias("timestamp"),
        age_hours(F.col("_max_ts"), as_of).alias("series_age_hours"),
    )


def variable_stats(base: DataFrame, measures: list[str]) -> DataFrame:
    """Mean, min, max and sample standard deviation of each measure per station.

    Sentinels and NaN are null first; repeated rows count each time.
    """
    stacked = base.select(
        "acronym",
        F.explode(F.array(*[F.struct(F.lit(m).alias("variable"), null_sentinel(F.col(m).cast("double")).alias("value"))
                            for m in measures])).alias("kv"),
    )
    return stacked.groupBy("acronym", F.col("kv.variable").alias("variable")).agg(
        F.count("kv.value").alias("n"),
        F.avg("kv.value").alias("mean"),
        F.min("kv.value").alias("min"),
        F.max("kv.value").alias("max"),
        F.stddev_samp("kv.value").alias("stddev"),
    )


def list_stations(lines: DataFrame) -> DataFrame:
    """Distinct stations with landed data, lower-cased, ranked in binary order."""
    st = lines.select(F.lower("station").alias("station")).where(F.col("station").isNotNull()).distinct()
    return st.select("station", F.row_number().over(Window.orderBy(F.col("station").cast("binary"))).cast("int").alias("rank"))


def station_dimension(sites: DataFrame, stations: DataFrame) -> DataFrame:
    """Coordinates per station with data: codes trimmed and lower-cased (``*`` kept),
    first listed row per code, ranked by code."""
    clean = sites.select(
        F.lower(F.trim(F.col("station"))).alias("station"), "latitude", "longitude", "altitude", "line_no"
    )
    kept = clean.join(stations.select("station"), "station", "left_semi")
    first = kept.groupBy("station").agg(
        F.min_by(F.struct("latitude", "longitude", "altitude"), "line_no").alias("c")
    )
    return first.select(
        "station", "c.latitude", "c.longitude", "c.altitude",
        F.row_number().over(Window.orderBy(F.col("station").cast("binary"))).cast("int").alias("rank"),
    )


def attach_coordinates(rows: DataFrame, dimension: DataFrame) -> DataFrame:
    """Left-join coordinates by station; rows of stations without an entry keep nulls."""
    return rows.join(dimension.select("station", "latitude", "longitude", "altitude"), "station", "left")


def localize_timestamps(rows: DataFrame, zone: str = "America/Sao_Paulo") -> DataFrame:
    """Wall-clock time in ``zone`` of each naive UTC timestamp."""
    return rows.withColumn("local_ts", F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col("timestamp")))


def add_clear_sky(rows: DataFrame, turbidity: float = DEFAULT_TURBIDITY, altitude: float = 0.0) -> DataFrame:
    """Add ``clearsky_ghi``, ``clearsky_dni`` and ``clearsky_dhi`` (rows need timestamp, latitude, longitude)."""
    ghi, dni, dhi = clear_sky(F.col("timestamp"), F.col("latitude"), F.col("longitude"), altitude, turbidity)
    return rows.withColumn("clearsky_ghi", ghi).withColumn("clearsky_dni", dni).withColumn("clearsky_dhi", dhi)


def shortwave_positions(registry_prepared: DataFrame) -> DataFrame:
    """Per registry entry, 1-based positions of the first names (in header order)
    containing ``avg`` and ``glo``, ``dif`` or ``dir`` (lower-cased)."""
    def first_pos(token: str):
        hits = F.filter(
            F.transform("names", lambda n, i: F.struct(n.alias("n"), (i + 1).alias("p"))),
            lambda s: F.lower(s["n"]).contains(token) & F.lower(s["n"]).contains("avg"),
        )
        return F.get(hits, 0)["p"]

    return registry_prepared.select(
        "station", "header_key", first_pos("glo").alias("glo_pos"), first_pos("dif").alias("dif_pos"),
        first_pos("dir").alias("dir_pos"),
    )


def sw_residual(named: DataFrame, low: float = 0.95, high: float = 1.05) -> DataFrame:
    """Shortwave closure residual ``global - (diffuse + direct)`` per reading.

    ``named`` needs ``cells``, ``timestamp`` and ``glo_pos``/``dif_pos``/``dir_pos``.
    The display thresholds are carried as constants; no flag is derived.
    """
    def val(pos):
        return parse_number(F.get(F.col("cells"), F.col(pos) - 1))

    res = val("glo_pos") - (val("dif_pos") + val("dir_pos"))
    usable = F.col("glo_pos").isNotNull() & F.col("dif_pos").isNotNull() & F.col("dir_pos").isNotNull()
    out = named.where(usable).withColumn("sw_res", res)
    return out.where(F.col("timestamp").isNotNull() & F.col("sw_res").isNotNull()).select(
        "file_path", "line_no", "timestamp", "sw_res", F.lit(low).alias("low"), F.lit(high).alias("high")
    )


# Minutes per day of the solar (SD) cadence; each 1-minute mean irradiance in
# W/m2 contributes value / 60 Wh/m2 to its day.
SOLAR_MINUTES_PER_DAY = 1440


def daily_irradiation(readings: DataFrame) -> DataFrame:
    """Daily global, diffuse and direct irradiation (Wh/m2) per station.

    ``readings`` are 1-minute solar rows with ``acronym, timestamp, glo_avg,
    dif_avg, dir_avg`` and lineage ``file_path, line_no``; a minute delivered
    more than once counts once (the last copy by file and line).  ``coverage``
    is the share of the day's minutes with a global reading.
    """
    one = readings.groupBy("acronym", "timestamp").agg(
        F.max_by(F.struct("glo_avg", "dif_avg", "dir_avg"), F.struct("file_path", "line_no")).alias("r")
    )
    return (
        one.groupBy("acronym", F.to_date("timestamp").alias("day"))
        .agg(
            (F.sum("r.glo_avg") / 60.0).alias("global_wh_m2"),
            (F.sum("r.dif_avg") / 60.0).alias("diffuse_wh_m2"),
            (F.sum("r.dir_avg") / 60.0).alias("direct_wh_m2"),
            F.count("r.glo_avg").alias("minutes"),
        )
        .withColumn("coverage", F.col("minutes") / F.lit(float(SOLAR_MINUTES_PER_DAY)))
    )
