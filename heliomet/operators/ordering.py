"""Row order within a file, computed without sending a whole file to one task.

Line order is data for logger files: day blocks, tails and thinning all count
rows of a file in line order.  A plain ``row_number()`` over a window
partitioned by file would put every line of a file into one task, so a single
very large file (or a station that re-delivers a huge tail) would serialise
the job.  Instead each file is cut into chunks of consecutive line numbers:

1. rows are numbered inside their ``(file, chunk)`` partition;
2. a small per-chunk table (row count, last value) gets running offsets per file;
3. the offsets are joined back, giving the global position and the value of
   the previous row in the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Lines per chunk: large enough that ordinary files are one chunk, small enough
# that one chunk sorts comfortably inside one task.
CHUNK_LINES = 1 << 18


def rank_in_file(
    df: DataFrame,
    part: str = "file_path",
    order: str = "line_no",
    prev_of: str | None = None,
    chunk_lines: int | None = None,
) -> DataFrame:
    """Add ``rn`` (1-based position by ``order`` within ``part``) and ``n_in_file``.

    When ``prev_of`` names a column, also add ``prev_<name>``: its value on the
    previous row of the same ``part`` (null on the first row).  ``order`` must
    be unique within ``part``.  ``chunk_lines`` defaults to :data:`CHUNK_LINES`.
    """
    chunk_lines = chunk_lines or CHUNK_LINES
    chunk = F.floor(F.col(order) / F.lit(chunk_lines)).cast("long")
    local_w = Window.partitionBy(part, "_chunk").orderBy(order)
    numbered = df.withColumn("_chunk", chunk).withColumn("_local_rn", F.row_number().over(local_w))
    if prev_of:
        numbered = numbered.withColumn("_local_prev", F.lag(prev_of).over(local_w))

    # Per-chunk stats come from the numbered rows, which are already clustered
    # by (file, chunk): no second pass over the input and no extra shuffle.
    aggs = [F.max("_local_rn").alias("_chunk_n")]
    if prev_of:
        aggs.append(F.max_by(F.col(prev_of), F.col(order)).alias("_chunk_last"))
    chunks = numbered.groupBy(part, "_chunk").agg(*aggs)
    file_w = Window.partitionBy(part).orderBy("_chunk")
    offsets = chunks.withColumn(
        "_offset", F.coalesce(F.sum("_chunk_n").over(file_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn("n_in_file", F.sum("_chunk_n").over(Window.partitionBy(part)))
    cols = [part, "_chunk", "_offset", "n_in_file"]
    if prev_of:
        offsets = offsets.withColumn("_prev_chunk_last", F.lag("_chunk_last").over(file_w))
        cols.append("_prev_chunk_last")
    out = numbered.join(offsets.select(*cols), [part, "_chunk"], "inner")
    out = out.withColumn("rn", (F.col("_offset") + F.col("_local_rn")).cast("long"))
    if prev_of:
        out = out.withColumn(
            f"prev_{prev_of}",
            F.when(F.col("_local_rn") == 1, F.col("_prev_chunk_last")).otherwise(F.col("_local_prev")),
        )
        out = out.drop("_local_prev", "_prev_chunk_last")
    return out.drop("_chunk", "_local_rn", "_offset")
