"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

All three are single-pass, mergeable summaries built into Spark, so they run
with partial aggregation and bounded memory per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.ratings import usable, utc_month, utc_year


def approx_distinct_users(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per UTC month."""
    rows = ratings.where(usable())
    return (rows.groupBy(utc_year(F.col("ts")).alias("year"), utc_month(F.col("ts")).alias("month"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("est_users")))


def approx_rating_quantiles(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per movie (Greenwald-Khanna summaries).

    Each returned value is one of the movie's own ratings, with rank error at
    most ``n / accuracy``.
    """
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (ratings.where(usable()).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"), q.alias("q"))
            .select("movie_id", "n_ratings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def approx_popular_movies(ratings: DataFrame, share: float = 0.005, slack: float = 0.001) -> DataFrame:
    """Movies holding at least ``share`` of all usable ratings, with counts.

    A frequent-items pass (bounded counters per partition, merged) proposes at
    most ``1 / (share - slack)`` candidates containing every movie above
    ``share - slack``; a second pass counts only those candidates (a
    broadcast semi-join whose size is bounded by the candidate limit).  A
    movie is reported when its count reaches ``share - slack / 2`` of all rows.
    """
    rows = ratings.where(usable()).select("movie_id")
    support = share - slack
    candidates = rows.freqItems(["movie_id"], support).first()[0] or []
    spark = ratings.sparkSession
    cand = spark.createDataFrame([(int(m),) for m in candidates if m is not None], "movie_id bigint")
    counted = (rows.join(F.broadcast(cand), "movie_id", "left_semi")
               .groupBy("movie_id").agg(F.count(F.lit(1)).alias("c")))
    n = rows.count()
    threshold = (share - slack / 2) * n
    return counted.where(F.col("c") >= F.lit(threshold)) \
        .select("movie_id", F.col("c").cast("double").alias("est_count"))
