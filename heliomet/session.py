"""Session settings and the shared work folder.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a real
cluster).  Only a local session without that setting gets a private folder,
which keeps tests self-contained.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for naive logger times and
# adaptive execution so joins against small configuration tables become
# broadcast joins once their measured size is known.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "heliomet") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for job outputs and lineage cuts.

    Uses the session's checkpoint folder.  When none is configured and the
    session is local, a private folder is created and registered as the
    checkpoint folder; a cluster session without one is an error, because a
    machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    local = tempfile.mkdtemp(prefix="heliomet-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the work root for one run of one job.

    The folder itself is not created; the first write creates it.
    """
    return f"{work_root(spark)}/heliomet/{purpose}-{uuid.uuid4().hex[:12]}"


# Staged copies that this process made under the work root.
_STAGED: list[str] = []


def staged_folders() -> tuple[str, ...]:
    """The intermediate tables that jobs of this process have staged and not deleted, oldest first."""
    return tuple(_STAGED)


def remove_staged(spark: SparkSession, folders: tuple[str, ...] | None = None) -> int:
    """Delete intermediate tables that jobs of this process staged, by default all; returns how many.

    Call it once the results of the jobs are written or collected: a DataFrame
    that still reads a staged copy can't be evaluated afterwards.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    for folder in [f for f in _STAGED if folders is None or f in folders]:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        removed += bool(path.getFileSystem(conf).delete(path, True))
        _STAGED.remove(folder)
    return removed


def materialize(df, purpose: str):
    """Write ``df`` to a fresh folder under the shared work root and read it back.

    Used where one intermediate feeds several branches of a job: it is computed
    once, later stages read it with column pruning, and the lineage is cut so a
    lost executor does not recompute the whole upstream plan.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    _STAGED.append(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
