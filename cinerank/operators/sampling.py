"""Seeded per-group sampling without replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.ratings import usable, utc_year
from cinerank.operators.ranking import top_k_per_group


def sample_ratings_by_year(ratings: DataFrame, per_year: int = 1000, seed: int = 42) -> DataFrame:
    """Up to ``per_year`` usable rows from each UTC year, chosen uniformly.

    Each row gets a pseudo-random priority from a seeded hash of its values
    (stable across runs and partitionings); the smallest priorities of each
    year are kept.  The per-year limit is applied in every task before the
    shuffle, so a large year never lands whole in one task.
    """
    cols = ["user_id", "movie_id", "rating", "ts"]
    rows = ratings.where(usable()).select(utc_year(F.col("ts")).alias("year"), *cols)
    # Equal rows are numbered, so each copy has a priority of its own.
    copies = rows.groupBy("year", *cols).count() \
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("count"))))
    keyed = copies.withColumn("_p", F.xxhash64(F.lit(seed), "copy", *cols))
    return top_k_per_group(keyed, ["year"], [F.col("_p"), *[F.col(c) for c in cols]], per_year, "_rank") \
        .select("year", *cols)
