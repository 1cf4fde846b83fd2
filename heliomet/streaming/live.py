"""Structured Streaming over live deliveries as they land.

The landing folder receives Parquet files of logger lines (the ``logger_lines``
layout) as deliveries arrive.  Two streams read it:

* :func:`start_ingest` conforms deliveries of enabled, listed stations and
  upserts one reading per (station, type, time) into a store partitioned by
  station, type and day.  The earliest arrival wins (received_at, then file path,
  then line), so overlapping tails, replays and restarts change nothing.
  Each micro-batch rewrites only the days it touches and publishes them in one
  commit, so a stop at any point loses nothing.
* :func:`start_freshness` keeps one state row per station with its newest
  reading time; status is judged against ``as_of`` when the board is read, so
  a silent station turns red without new input.

Both keep their progress in a checkpoint folder and resume after a stop; the
file source takes each landed file once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from heliomet.functions.paths import file_name, is_live, type_token
from heliomet.functions.timeutil import age_hours, freshness_status
from heliomet.operators.lines import parse_lines
from heliomet.operators.naming import measure_values, prepared_registry
from heliomet.sources.config import HEADER_SUFFIX, read_station_manifest
from heliomet.sources.store import Change, Store
from heliomet.sources.writers import has_data

LINES_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

KEY = ["station", "data_type", "timestamp"]
ORDER = ["received_at", "file_path", "line_no"]


def read_landing(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def conform_deliveries(lines: DataFrame, manifest: DataFrame, registry: DataFrame) -> DataFrame:
    """Named, valued data rows of live deliveries of enabled, listed stations.

    Deliveries without registry names are skipped.  Works on batch and streaming input.
    """
    listed = read_station_manifest(manifest).where(F.col("enabled")).select(
        "station", F.upper("file_name").alias("name_up")
    ).distinct()
    live = lines.where(is_live(F.col("file_path"))).withColumn("name_up", F.upper(file_name(F.col("file_path"))))
    chosen = live.join(listed, ["station", "name_up"], "left_semi").withColumn(
        "data_type", type_token(file_name(F.col("file_path")))
    )
    parsed = parse_lines(chosen).where(F.col("is_data"))
    keyed = parsed.withColumn("header_key", F.concat(F.col("data_type"), F.lit(HEADER_SUFFIX)))
    named = keyed.join(prepared_registry(registry), ["station", "header_key"], "inner")
    return named.select(
        "station", "data_type", "file_path", "line_no", F.col("ts").alias("timestamp"),
        measure_values(named).alias("values"), "received_at",
    )


def first_arrivals(rows: DataFrame) -> DataFrame:
    """One row per (station, type, time): the earliest by received_at, file path, line."""
    rest = [c for c in rows.columns if c not in KEY]
    best = rows.groupBy(*KEY).agg(F.min_by(F.struct(*rest), F.struct(*ORDER)).alias("r"))
    return best.select(*KEY, *[F.col(f"r.{c}").alias(c) for c in rest])


READINGS = "readings"
DAY = ["station", "data_type", "day"]


def upsert_first_arrival(batch: DataFrame, store: Store, staged: str) -> None:
    """Merge a batch into the stored readings; only the days it touches are read and written.

    The batch is written to ``staged`` first, since it is needed twice.
    """
    first_arrivals(batch).withColumn("day", F.to_date("timestamp")).write.mode("overwrite").parquet(staged)
    incoming = batch.sparkSession.read.parquet(staged)
    current = store.read(READINGS, incoming.schema).join(incoming.select(*DAY).distinct(), DAY, "left_semi")
    merged = first_arrivals(current.unionByName(incoming))
    store.commit({READINGS: Change(merged.select(*incoming.columns), DAY)})


def start_ingest(spark: SparkSession, landing: str, manifest: DataFrame, registry: DataFrame, target: str,
                 checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest stream; with ``availableNow`` it processes what has landed and stops."""
    stream = conform_deliveries(read_landing(spark, landing, max_files_per_trigger), manifest, registry)
    staging_root = f"{checkpoint.rstrip('/')}/_staging"

    def each(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            upsert_first_arrival(batch, Store(spark, target), f"{staging_root}/batch-{batch_id}")

    return (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def latest_per_station(lines: DataFrame) -> DataFrame:
    """Greatest data-row time of live deliveries per station (streaming aggregation state)."""
    live = lines.where(is_live(F.col("file_path")) & F.col("station").isNotNull())
    parsed = parse_lines(live.select(F.lower("station").alias("station"), "file_path", "line_no", "line"))
    return parsed.where(F.col("is_data")).groupBy("station").agg(F.max("ts").alias("latest_ts"))


def start_freshness(spark: SparkSession, landing: str, state_table: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep one row per station with its newest reading; the table is replaced each trigger."""
    agg = latest_per_station(read_landing(spark, landing, max_files_per_trigger))

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(state_table)

    return (agg.writeStream.outputMode("complete").foreachBatch(each)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def freshness_board(spark: SparkSession, manifest: DataFrame, state_table: str, as_of: dt.datetime) -> DataFrame:
    """Every manifest station with its newest reading and status judged at ``as_of``."""
    stations = manifest.select(F.lower("station").alias("station")).distinct()
    if has_data(spark, state_table):
        state = spark.read.parquet(state_table)
    else:
        state = spark.createDataFrame([], "station string, latest_ts timestamp_ntz")
    board = stations.join(state, "station", "left")
    hours = age_hours(F.col("latest_ts"), as_of)
    return board.select("station", "latest_ts", hours.alias("age_hours"), freshness_status(hours).alias("status"))


def ingested(spark: SparkSession, target: str) -> DataFrame:
    """The stored readings, in the hourly-refresh layout."""
    schema = "station string, data_type string, file_path string, line_no long, timestamp timestamp_ntz, values map<string,double>"
    return Store(spark, target).read(READINGS, schema).select("station", "data_type", "file_path", "line_no", "timestamp", "values")
