"""Baseline predictors: the training mean and damped user/movie biases.

Biases are grouped aggregates joined back to the rating rows; a sweep of
the alternating fit is two aggregations and two joins.  The movies' biases are
checkpointed to the shared folder after each sweep so the plan does not
grow with the number of sweeps.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOVIE_DAMPING = 10
USER_DAMPING = 15
# Training ratings of one part in the alternating fit.
PART_RATINGS = 2_000_000
# Movies up to which every executor gets all their biases.
BROADCAST_MOVIES = 10_000_000


def global_mean_error(train: DataFrame, test: DataFrame) -> DataFrame:
    """``n_test, mean_train, mse, rmse`` of predicting the training mean."""
    mu = train.agg(F.avg("rating")).first()[0]
    err = F.pow(F.col("rating") - F.lit(mu), 2)
    return (test.agg(F.count("*").alias("n_test"), F.avg(err).alias("mse"))
            .select("n_test", F.lit(mu).cast("double").alias("mean_train"), "mse",
                    F.sqrt("mse").alias("rmse")))


def movie_biases(train: DataFrame, mu: float, user_bias: DataFrame | None = None) -> DataFrame:
    rows = train if user_bias is None else train.join(user_bias, "user_id", "left")
    b_u = F.coalesce(F.col("b_u"), F.lit(0.0)) if user_bias is not None else F.lit(0.0)
    return rows.groupBy("movie_id").agg(
        (F.sum(F.col("rating") - F.lit(mu) - b_u) / (F.count("*") + F.lit(MOVIE_DAMPING))).alias("b_m"))


def user_biases(train: DataFrame, mu: float, movie_bias: DataFrame) -> DataFrame:
    rows = train.join(movie_bias, "movie_id", "left")
    b_m = F.coalesce(F.col("b_m"), F.lit(0.0))
    return rows.groupBy("user_id").agg(
        (F.sum(F.col("rating") - F.lit(mu) - b_m) / (F.count("*") + F.lit(USER_DAMPING))).alias("b_u"))


def bias_predictions(rows: DataFrame, mu: float, movie_bias: DataFrame, user_bias: DataFrame) -> DataFrame:
    """``rows`` plus ``prediction = mu + b_m + b_u`` (a missing bias counts as 0)."""
    return (rows.join(movie_bias, "movie_id", "left").join(user_bias, "user_id", "left")
            .withColumn("prediction", F.lit(mu) + F.coalesce("b_m", F.lit(0.0)) + F.coalesce("b_u", F.lit(0.0))))


def rmse(scored: DataFrame) -> DataFrame:
    return scored.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"))


def bias_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """``n_test, n_cold_users, n_cold_movies, rmse`` of the one-pass damped biases."""
    mu = train.agg(F.avg("rating")).first()[0]
    bm = movie_biases(train, mu)
    bu = user_biases(train, mu, bm)
    scored = bias_predictions(test, mu, bm, bu)
    return scored.agg(
        F.count("*").alias("n_test"),
        F.count_if(F.col("b_u").isNull()).alias("n_cold_users"),
        F.count_if(F.col("b_m").isNull()).alias("n_cold_movies"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"))


def iterative_biases(train: DataFrame, test: DataFrame, sweeps: int = 10) -> list[tuple[int, float, float]]:
    """Alternating bias sweeps from zero; ``(sweep, train_rmse, test_rmse)`` per sweep.

    Ratings are dealt by user once, into few large parts.  The movies' biases come to them,
    so users are summed in place, and a sweep shuffles one partial sum for each movie and part.
    """
    mu, n = train.agg(F.avg("rating"), F.count(F.lit(1))).first()
    parts = max(train.sparkSession.sparkContext.defaultParallelism, math.ceil(n / PART_RATINGS))
    rows = train.withColumn("known", F.lit(True)).unionByName(test.withColumn("known", F.lit(False))) \
        .repartition(parts, "user_id").sortWithinPartitions("user_id").persist(StorageLevel.MEMORY_AND_DISK)
    known, bu, out = rows.where("known"), None, []
    try:
        for sweep in range(1, sweeps + 1):
            bm = movie_biases(known, mu, bu).checkpoint()
            if bm.count() <= BROADCAST_MOVIES:
                bm = F.broadcast(bm)
            bu = user_biases(known, mu, bm)
            square = F.pow(F.col("rating") - F.col("prediction"), 2)
            errors = bias_predictions(rows, mu, bm, bu).agg(
                *[F.sqrt(F.avg(F.when(which, square))) for which in (F.col("known"), ~F.col("known"))]).first()
            out.append((sweep, *errors))
    finally:
        rows.unpersist()
    return out
