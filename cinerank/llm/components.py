"""Connected components of a graph stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and the node itself.

    ``larger`` moves only the neighbours above the node, else only those below it.
    """
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    joined = edges.join(low, "a")
    if larger:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(low.select("a", F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a`` and ``b``, 64-bit integers).

    A component is named after its smallest node. Each round halves the distance to
    it or better, and writes the edges to the checkpoint folder.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            low = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return low.unionByName(low.select(F.col("component").alias("node"), "component").distinct())
        before = state
        edges = _to_smallest(_to_smallest(edges, larger=True), larger=False).checkpoint()
