"""Ranking helpers that never route all rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order`` with a 1-based rank.

    Spark plans ``row_number() <= k`` as a window-group limit, so every
    partition keeps only ``k`` rows per group before the window sort.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows overall with a 1-based rank.

    ``orderBy().limit(k)`` is planned as a distributed take-ordered (each task
    keeps ``k`` rows); only the ``k`` survivors are ranked.
    """
    survivors = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(w).cast("int"))


def ascending_positions(values: DataFrame, col: str, bucket_bits: int = 16,
                        pos_col: str = "pos") -> DataFrame:
    """1-based positions of the distinct values of a bigint column.

    Values are bucketed by their high bits; a running sum over the small
    bucket table gives each bucket's offset, and values are ranked within
    their bucket (at most ``2**bucket_bits`` distinct values per task group).
    """
    distinct = values.select(col).distinct().withColumn("_bucket", F.shiftright(F.col(col), bucket_bits))
    per_bucket = distinct.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_bucket").orderBy(col)
    return (distinct.join(offsets, "_bucket")
            .select(col, (F.col("_start") + F.row_number().over(within)).cast("bigint").alias(pos_col)))
