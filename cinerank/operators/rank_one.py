"""Rank-1 factor models by grouped sums.

With one number per user and movie, alternating least squares has a closed form: a user's
number is ``sum(rating * y) / (sum(y^2) + reg * n)`` over the user's ratings, a movie's
likewise. Every half sweep is therefore one grouped aggregate, which Spark adds up partly
before it shuffles, and several regularisation values are fitted side by side as columns.

Ratings are first reduced to their count and sum per user and movie, so an account that
rates the same movies again and again holds at most one row for each movie.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cinerank.session import scratch_path


# Relative change of the movies' numbers below which a fit has settled; vectors are stored in single precision.
SETTLED = 1e-7
# Ratings of one part of a fit. Large parts have more ratings of the same movie, which are summed before they are shuffled.
PART_RATINGS = 4_000_000
# Movies times fits up to which every executor gets all the movies' numbers.
BROADCAST_NUMBERS = 25_000_000
# Makes Spark delete shuffled rows as soon as the table that needed them is stored.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class FactorModel:
    """Vectors of users and movies as tables ``id bigint, features array<float>``.

    ``userFactors`` may also have a ``bucket`` column that the stored table is
    partitioned by; ``buckets`` is then their number.
    """

    rank: int
    userFactors: DataFrame
    itemFactors: DataFrame
    buckets: int = 1


@dataclass(frozen=True)
class Sweep:
    """Numbers after ``number`` sweeps: ``user_id, f0, f1, ...`` and ``movie_id, f0, f1, ...``, one for each fit."""

    number: int
    users: DataFrame
    movies: DataFrame

    def model(self, fit: int) -> FactorModel:
        return FactorModel(1, *[
            table.select(F.col(key).alias("id"), F.array(F.col(f"f{fit}").cast("float")).alias("features"))
            for table, key in ((self.users, "user_id"), (self.movies, "movie_id"))])


def _half_sweep(pairs: DataFrame, known: DataFrame, known_key: str, key: str, reg_params: list[float],
                before: list[int] | None) -> DataFrame:
    """The numbers of ``key`` that fit best while those of ``known_key`` stay."""
    solved = []
    for i, reg in enumerate(reg_params):
        f, n, total = F.col(f"f{i}"), F.col("n"), F.col("total")
        if before:
            n, total = (F.when(F.col("year") < before[i], c) for c in (n, total))
        solved.append((F.sum(total * f) / (F.sum(n * f * f) + reg * F.sum(n))).alias(f"f{i}"))
    return pairs.join(known, known_key).groupBy(key).agg(*solved)


def rating_sums(ratings: DataFrame, *more: str) -> DataFrame:
    """Count and sum of the ratings per user and movie, and per value of the columns ``more``."""
    rating = F.col("rating").cast("double")
    return ratings.groupBy("user_id", "movie_id", *more).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(rating).alias("total"), F.sum(rating * rating).alias("squares"))


def sweeps(train: DataFrame, reg_params: list[float], results_after: Iterable[int], seed: int) -> Iterator[Sweep]:
    """Fit one model for each of ``reg_params`` to single ratings; see ``sweeps_over_sums``."""
    return sweeps_over_sums(rating_sums(train), reg_params, results_after, seed, n_sums=train.count())


def sweeps_over_sums(sums: DataFrame, reg_params: list[float], results_after: Iterable[int], seed: int,
                     before: list[int] | None = None, n_sums: int | None = None) -> Iterator[Sweep]:
    """Fit one model for each of ``reg_params`` together and return them after the given numbers of sweeps.

    Once a sweep changes nothing that the stored vectors could show, the fit has settled and
    its numbers stand for all later sweeps. Movies start between 0.5 and 1.5 by their id and the seed. Tables are stored after every
    sweep, so plans stay short and a lost executor costs one sweep at most. ``reg_params`` must be positive.

    ``sums`` are those of ``rating_sums``, about ``n_sums`` rows; they are counted if that is not given. With ``before``, they are also by ``year``, and each
    fit learns only from the years before its own: users and movies without any have null.
    """
    spark = sums.sparkSession
    wanted = set(results_after)
    out = scratch_path(spark, "rank-one")

    def stored(table: DataFrame, name: str) -> DataFrame:
        # Else the partial sums of all sweeps stay on disk until the fit is over.
        before_write = spark.conf.get(FREE_SHUFFLES, "false")
        spark.conf.set(FREE_SHUFFLES, "true")
        try:
            table.write.parquet(f"{out}/{name}")
        finally:
            spark.conf.set(FREE_SHUFFLES, before_write)
        return spark.read.schema(table.schema).parquet(f"{out}/{name}")

    # Partitioned by user once: users are then summed and joined in place in every sweep.
    parts = max(spark.sparkContext.defaultParallelism, math.ceil((sums.count() if n_sums is None else n_sums) / PART_RATINGS))
    pairs = sums.drop("squares").repartition(parts, "user_id").sortWithinPartitions("user_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        start = F.pmod(F.xxhash64("movie_id", F.lit(seed)), F.lit(1000)) / 1000 + 0.5
        movies = stored(pairs.select("movie_id").distinct()
                        .select("movie_id", *[start.alias(f"f{i}") for i in range(len(reg_params))]), "movies-0")
        to_all = F.broadcast if movies.count() * len(reg_params) <= BROADCAST_NUMBERS else lambda table: table
        size = [0.0] * len(reg_params)
        for number in range(1, max(wanted) + 1):
            users = _half_sweep(pairs, to_all(movies), "movie_id", "user_id", reg_params, before)
            movies = _half_sweep(pairs, users, "user_id", "movie_id", reg_params, before)
            squares = Observation()
            movies = stored(movies.observe(squares, *[F.sum(F.pow(f"f{i}", F.lit(2))).alias(f"s{i}")
                                                      for i in range(len(reg_params))]), f"movies-{number}")
            old_size, size = size, [squares.get[f"s{i}"] or 0.0 for i in range(len(reg_params))]
            settled = all(abs(new - old) <= SETTLED * new for old, new in zip(old_size, size))
            if number in wanted or settled:
                users = stored(users, f"users-{number}")
            for due in sorted(w for w in wanted if w == number or (settled and w > number)):
                yield Sweep(due, users, movies)
            if settled:
                break
    finally:
        pairs.unpersist()
