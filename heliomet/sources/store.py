"""Tables that change by whole commits.

A store is a folder with one or more partitioned Parquet tables.  New partitions are
written beside the old ones, under a version of their own; nothing that readers see
changes until the commit is published, which is the rename of one small file.  A job
that stops before leaves data that no reader looks at, and running it again
completes the work.  A commit can change several tables at once.

Layout: ``<table>/data/_version=<v>/<partition>/*.parquet`` has the rows,
``<table>/partitions/<v>`` says which version of each partition counts, and
``_commits/<number>`` names the current list of every table.  Versions that no longer count stay
for readers that still use them; deleting them is left to the owner of the folder.
"""

from __future__ import annotations

import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliomet.sources.writers import has_data

VERSION = "_version"


class Change(NamedTuple):
    """New contents of the partitions that ``rows`` has, by the columns ``by`` (never null).

    Partitions that only ``gone`` has are removed, and the others stay.  With ``add``,
    the rows join what their partitions have.  ``arranged`` rows already lie together by partition, as
    those read from a store do, and are written without a shuffle.
    """

    rows: DataFrame
    by: list[str]
    gone: DataFrame | None = None
    add: bool = False
    arranged: bool = False


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        found = jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), found

    def head(self) -> dict:
        """The last commit: its ``number``, ``notes``, and ``tables`` with their lists of partitions."""
        files, folder = self._path(f"{self.root}/_commits")
        names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
        last = max((n for n in names if n.isdigit()), default=None)
        if last is None:
            return {"number": 0, "notes": {}, "tables": {}}
        return json.loads(self.spark.read.text(f"{self.root}/_commits/{last}", wholetext=True).first()[0])

    def _nothing(self, schema: T.StructType | str) -> DataFrame:
        """No rows, in a form that lets Spark drop the joins they take part in."""
        fields = self.spark.createDataFrame([], schema).schema
        return self.spark.range(1).where("false").select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])

    def _data(self, name: str, schema: T.StructType, by: list[str], version: str = "") -> DataFrame:
        fields = [f for f in schema.fields if f.name not in by]
        fields += [T.StructField(VERSION, T.StringType()), *(schema[c] for c in by)]
        data = f"{self.root}/{name}/data"
        return self.spark.read.schema(T.StructType(fields)).option("basePath", data).parquet(f"{data}/{VERSION}={version}" if version else data)

    def read(self, name: str, schema: T.StructType | str | None = None) -> DataFrame:
        """The table as of the last commit; without one, no rows of ``schema``."""
        table = self.head()["tables"].get(name)
        if table is None:
            return self._nothing(schema)
        stored = T.StructType.fromJson(table["schema"])
        current = self.spark.read.parquet(table["partitions"])
        if current.isEmpty():
            return self._nothing(stored)
        # The comparison lets Spark prune the partitions of other versions before it reads them.
        current = current.where(F.col(VERSION) > "")
        return self._data(name, stored, table["by"]).join(current, [VERSION, *table["by"]]).select(*stored.names)

    def partitions(self, name: str, schema: T.StructType | str) -> DataFrame:
        """The partitions that the table has, without reading its rows; ``schema`` is that of an empty table."""
        table = self.head()["tables"].get(name)
        if table is None:
            return self._nothing(schema)
        return self.spark.read.parquet(table["partitions"]).select(*table["by"]).distinct()

    def commit(self, changes: dict[str, Change], notes: dict | None = None) -> int:
        """Write the changes and publish them together; returns the number of the commit.

        ``notes`` are kept with the commit, over those of earlier ones.
        """
        head = self.head()
        number = head["number"] + 1
        version = f"{number}-{uuid.uuid4().hex[:8]}"
        tables = dict(head["tables"])
        for name, change in changes.items():
            tables[name] = self._write(name, change, version, tables.get(name))
        self._publish({"number": number, "notes": head["notes"] | (notes or {}), "tables": tables}, version)
        return number

    def _write(self, name: str, change: Change, version: str, before: dict | None) -> dict:
        by, schema = list(change.by), change.rows.schema
        if before and (before["by"] != by or _names(before["schema"]) != _names(schema.jsonValue())):
            raise ValueError(f"table {name} has other columns than the rows to store")
        target = f"{self.root}/{name}/data/{VERSION}={version}"
        # Rebalancing lets Spark split a large partition among tasks, which a plain repartition would give to one.
        rows = change.rows if change.arranged else change.rows.hint("rebalance", *by)
        rows.write.partitionBy(*by).option("compression", "zstd").parquet(target)
        keys = None
        if has_data(self.spark, target):
            keys = self._data(name, schema, by, version).select(*by).distinct()
        current = keys.withColumn(VERSION, F.lit(version)) if keys is not None else None
        if before:
            kept = self.spark.read.parquet(before["partitions"])
            for replaced in (None if change.add else keys, change.gone):
                if replaced is not None:
                    kept = kept.join(replaced.select(*by).distinct(), by, "left_anti")
            current = kept if current is None else kept.unionByName(current)
        if current is None:
            current = self._nothing(T.StructType([*(schema[c] for c in by), T.StructField(VERSION, T.StringType())]))
        partitions = f"{self.root}/{name}/partitions/{version}"
        current.coalesce(1).write.parquet(partitions)
        return {"partitions": partitions, "by": by, "schema": schema.jsonValue()}

    def _publish(self, commit: dict, version: str) -> None:
        files, draft = self._path(f"{self.root}/_commits/.{version}")
        _, final = self._path(f"{self.root}/_commits/{commit['number']:012d}")
        out = files.create(draft, False)
        out.write(bytearray(json.dumps(commit).encode()))
        out.close()
        if files.exists(final) or not files.rename(draft, final):
            raise RuntimeError(f"another job has published commit {commit['number']} of {self.root}; run this one again")


def _names(schema: dict) -> set:
    return {(f["name"], json.dumps(f["type"])) for f in schema["fields"]}
