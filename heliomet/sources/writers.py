"""Writers and readers of the tables the jobs produce.

* plain tables (CSV or Parquet),
* canonical rows stored by station and calendar month,
* formatted monthly CSV files with a second header row of sensor labels,
* run-stamped snapshots of live deliveries,
* the file catalog as JSON.

File renames use the Hadoop file-system API of the session, so they work on
any file system the cluster uses.
"""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUPPORTED_FORMATS = ("csv", "parquet")
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", compression: str | None = None,
                encoding: str | None = None, mode: str = "errorifexists") -> None:
    """Write a table as CSV or Parquet.  Empty input and other formats are refused."""
    if fmt not in SUPPORTED_FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {SUPPORTED_FORMATS}")
    if df.isEmpty():
        raise ValueError("refusing to write an empty table")
    writer = df.write.mode(mode).format(fmt)
    if compression:
        writer = writer.option("compression", compression)
    if fmt == "csv":
        writer = writer.option("header", "true").option("timestampNTZFormat", CSV_TIME_FORMAT)
        if encoding:
            writer = writer.option("encoding", encoding)
    writer.save(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one data file (hidden and marker files aside)."""
    fs, jpath, _ = _fs(spark, path)
    if not fs.exists(jpath):
        return False
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def read_stored(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """A stored Parquet table, or no rows of ``schema`` when nothing was stored."""
    return spark.read.schema(schema).parquet(target) if has_data(spark, target) else spark.createDataFrame([], schema)


def monthly_schema(rows: DataFrame) -> T.StructType:
    """What :func:`write_monthly_partitions` stores of ``rows``, partition columns last."""
    keys = ("acronym", "year_month")
    return T.StructType([f for f in rows.schema.fields if f.name not in keys] + [T.StructField(k, T.StringType()) for k in keys])


def write_monthly_partitions(rows: DataFrame, target: str, overwrite: bool = False) -> None:
    """Store canonical rows by ``acronym`` and ``year_month`` (``yyyy-MM``), exact repeats dropped.

    Months already stored are skipped unless ``overwrite``; with ``overwrite`` only
    the months in ``rows`` are replaced (dynamic partition overwrite).
    """
    spark = rows.sparkSession
    staged = rows.withColumn("year_month", F.date_format("timestamp", "yyyy-MM")).distinct()
    if overwrite:
        (staged.repartition("acronym", "year_month").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("acronym", "year_month").parquet(target))
        return
    if has_data(spark, target):
        stored = spark.read.parquet(target).select("acronym", "year_month").distinct()
        staged = staged.join(stored, ["acronym", "year_month"], "left_anti")
    staged.repartition("acronym", "year_month").write.mode("append").partitionBy("acronym", "year_month").parquet(target)


def sensor_labels(registry: DataFrame, aliases: DataFrame, data_type: str) -> DataFrame:
    """Per station (``acronym``), ``label_map``: canonical column -> registered source name."""
    from heliomet.operators.conform import canonical_positions
    from heliomet.sources.config import registry_names

    pos = canonical_positions(registry, aliases, data_type)
    names = registry_names(registry).where(F.col("data_type") == data_type).select("station", "names")
    joined = pos.join(names, "station", "inner")
    return joined.select(
        F.upper("station").alias("acronym"),
        F.transform_values("canon_pos", lambda k, v: F.get(F.col("names"), v - 1)).alias("label_map"),
    )


def write_formatted_csv(rows: DataFrame, target: str, data_type: str, labels: DataFrame | None = None) -> None:
    """Write each station-month as one time-ordered CSV with two header rows.

    Row 1 holds the canonical names, row 2 the sensor labels (blank for the five
    key columns, and for every column when the station has no registry entry).
    Files land under ``station=<ST>/data_type=<TYPE>/year_month=<yyyy-MM>/``.
    """
    cols = rows.columns
    keyed = rows.withColumn("year_month", F.date_format("timestamp", "yyyy-MM"))
    data = keyed.select(
        "acronym", "year_month", F.lit(2).alias("kind"), "timestamp",
        F.to_csv(F.struct(*[F.col(c) for c in cols]), {"timestampNTZFormat": CSV_TIME_FORMAT}).alias("value"),
    )
    months = keyed.select("acronym", "year_month").distinct()
    header = months.select("acronym", "year_month", F.lit(0).alias("kind"),
                           F.lit(None).cast("timestamp_ntz").alias("timestamp"), F.lit(",".join(cols)).alias("value"))
    label_cells = [F.lit("")] * 5
    if labels is not None:
        lab = months.join(labels, "acronym", "left")
        measure_labels = [F.coalesce(F.try_element_at(F.col("label_map"), F.lit(c)), F.lit("")) for c in cols[5:]]
        label_row = lab.select("acronym", "year_month", F.lit(1).alias("kind"),
                               F.lit(None).cast("timestamp_ntz").alias("timestamp"),
                               F.concat_ws(",", *label_cells, *measure_labels).alias("value"))
    else:
        label_row = months.select("acronym", "year_month", F.lit(1).alias("kind"),
                                  F.lit(None).cast("timestamp_ntz").alias("timestamp"),
                                  F.lit("," * (len(cols) - 1)).alias("value"))
    lines = (header.unionByName(label_row).unionByName(data).withColumn("data_type", F.lit(data_type))
             .withColumnRenamed("acronym", "station"))
    (lines.repartition("station", "data_type", "year_month")
     .sortWithinPartitions("station", "data_type", "year_month", "kind", "timestamp")
     .select("station", "data_type", "year_month", "value")
     .write.mode("append").partitionBy("station", "data_type", "year_month").text(target))


def read_formatted_csv(spark: SparkSession, target: str, data_type: str, columns: list[str],
                       measure_type=T.DoubleType()) -> DataFrame:
    """Read the formatted files of one type back, names from row 1, label row set aside."""
    fields = []
    for c in columns:
        if c in ("acronym",):
            fields.append(T.StructField(c, T.StringType()))
        elif c == "timestamp":
            fields.append(T.StructField(c, T.TimestampNTZType()))
        elif c in ("year", "day", "min"):
            fields.append(T.StructField(c, T.IntegerType()))
        else:
            fields.append(T.StructField(c, measure_type))
    if not has_data(spark, target):
        return spark.createDataFrame([], T.StructType(fields))
    raw = (spark.read.option("header", "true").option("timestampNTZFormat", CSV_TIME_FORMAT)
           .option("basePath", target).schema(T.StructType(fields))
           .csv(f"{target}/station=*/data_type={data_type}/year_month=*"))
    # The label row is the only one with blank key columns.
    return raw.where(F.col("acronym").isNotNull()).select(*columns)


def label_rows(spark: SparkSession, target: str, data_type: str) -> DataFrame:
    """The sensor-label row of every formatted file of one type."""
    raw = spark.read.text(f"{target}/station=*/data_type={data_type}/year_month=*")
    return raw.where(F.col("value").startswith(",")).select(F.col("_metadata.file_path").alias("file"), "value")


SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("data_type", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("values", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("named", T.BooleanType()),
])


def write_snapshot(rows: DataFrame, target: str, run_ts: dt.datetime) -> list[str]:
    """Append the snapshots of a run, by station and type.

    Files are named ``processed_data_<ST>_<TYPE>_<YYYYMMDD>_<HHMMSS>.parquet`` under
    ``run_ts=<time>/station=<st>/``; a busy station has several, with a number in front.
    Each task writes a range of stations, so there are hardly more files than tasks and stations.
    Files that are there stay, also those of an earlier attempt at this run.  Returns the written
    file paths.
    """
    spark = rows.sparkSession
    stamp = run_ts.strftime("%Y%m%d_%H%M%S")
    staging = f"{target.rstrip('/')}/_staging_{stamp}_{uuid.uuid4().hex[:8]}"
    cols = [f.name for f in SNAPSHOT_SCHEMA.fields]
    (rows.select("station", *cols).repartitionByRange("station", "data_type", "file_path")
     .write.mode("errorifexists").partitionBy("station", "data_type").parquet(staging))
    fs, staging_path, jvm = _fs(spark, staging)
    run_dir = f"{target.rstrip('/')}/run_ts={run_ts.strftime('%Y-%m-%d %H:%M:%S').replace(':', '%3A')}"
    written = []
    # Names of each station and type that were not tried yet, the plain one first.
    fronts = collections.defaultdict(lambda: itertools.chain([""], (f"{i}_" for i in itertools.count(1))))
    for part in sorted(s.getPath().toString() for s in fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{staging}/station=*/data_type=*/*.parquet")) or []):
        station, data_type = (piece.split("=", 1)[1] for piece in part.split("/")[-3:-1])
        name = f"processed_data_{station.upper()}_{data_type}_{stamp}.parquet"
        places = (jvm.org.apache.hadoop.fs.Path(f"{run_dir}/station={station}/{front}{name}") for front in fronts[station, data_type])
        dest = next(place for place in places if not fs.exists(place))
        fs.mkdirs(dest.getParent())
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(part), dest):
            raise OSError(f"could not publish {dest.toString()}; the rows are in {part}")
        written.append(dest.toString())
    fs.delete(staging_path, True)
    return written


def read_snapshots(spark: SparkSession, target: str) -> DataFrame:
    """Read snapshots back, skipping empty or unreadable files; tag rows with their
    snapshot file name and the type named in it (third-last ``_`` token)."""
    schema = T.StructType(
        [f for f in SNAPSHOT_SCHEMA.fields if f.name != "data_type"]
        + [T.StructField("run_ts", T.TimestampType()), T.StructField("station", T.StringType())]
    )
    df = (spark.read.option("ignoreCorruptFiles", "true").option("basePath", target).schema(schema)
          .parquet(f"{target.rstrip('/')}/run_ts=*/station=*/*.parquet"))
    name = F.col("_metadata.file_name")
    return df.withColumn("source_file", name).withColumn("data_type", F.split_part(name, F.lit("_"), F.lit(-3)))


CATALOG_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("estacao", T.StringType()),
    T.StructField("is_historico", T.BooleanType()),
    T.StructField("tipo", T.StringType()),
    T.StructField("date", T.IntegerType()),
])


def write_catalog(catalog: DataFrame, target: str) -> None:
    """Write a catalog to a new folder."""
    catalog.select(*[f.name for f in CATALOG_SCHEMA.fields]).write.mode("errorifexists").json(target)


def read_catalog(spark: SparkSession, target: str, root: str = "/dados/") -> DataFrame:
    """Load a saved catalog with an explicit schema: ``caminho`` is ``root`` + path, ``date`` becomes ``ano``."""
    df = spark.read.schema(CATALOG_SCHEMA).json(target)
    return df.select("id", F.concat(F.lit(root), F.col("path")).alias("caminho"), "estacao", "is_historico", "tipo",
                     F.col("date").alias("ano"))
