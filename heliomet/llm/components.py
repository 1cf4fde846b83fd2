"""Staged rows with stable numbers, and connected components of links between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliomet.session import materialize


def with_rows(documents: DataFrame, purpose: str, *columns: str) -> DataFrame:
    """A staged copy of ``documents``: ``row``, a unique number, and ``document``, a struct of the columns.

    The numbers are written with the rows, so they stay the same when lost tasks run again.
    """
    document = F.struct(*[F.col(f"`{c}`") for c in columns or documents.columns])
    return materialize(documents.select(F.monotonically_increasing_id().alias("row"), document.alias("document")), purpose)


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` of every node in ``links`` (columns ``a`` and ``b``, longs); the root is the smallest node.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Each step
    is a minimum per node and a join, so no node's neighbours are gathered in
    one place.
    """
    pair = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    edges, before = materialize(links.where(F.col("a") != F.col("b")).select(*pair).distinct(), "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where(F.col("a") != F.col("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
        )).alias("e")).select("e.*")
        edges = materialize(smaller.where(F.col("a") != F.col("b")).distinct(), "links")
