"""Popularity: how often movies are rated, and the fallback list for new users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.ranking import ascending_positions, top_k

TOP_K = 5


def rating_counts(train: DataFrame) -> DataFrame:
    """``movie_id, n_ratings``: training rows per movie, whatever the score.

    A partial aggregate runs before the shuffle, so a movie holding a large
    share of all rows costs one row per task, not one task for all its rows.
    """
    return train.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def top_movies(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """``rank, movie_id, n_ratings`` of the k highest counts, ties by movie id."""
    return top_k(counts, [F.desc("n_ratings"), F.asc("movie_id")], k) \
        .select("rank", "movie_id", "n_ratings")


def popular_titles(train: DataFrame, movies: DataFrame, k: int = TOP_K) -> DataFrame:
    """``rank, movie_id, title, n_ratings`` of the k most-rated movies.

    The limit comes first and titles are attached afterwards, so a top movie
    missing from the catalogue leaves a gap instead of being refilled, and one
    that the catalogue holds several times stands once, with its first title.  The
    k-row side is broadcast; its size is bounded by ``k``.
    """
    top = top_movies(rating_counts(train), k)
    return (movies.select("movie_id", "title")
            .join(F.broadcast(top), "movie_id")
            .groupBy("rank", "movie_id", "n_ratings").agg(F.min("title").alias("title"))
            .select("rank", "movie_id", "title", "n_ratings"))


def distinct_users(train: DataFrame) -> DataFrame:
    """``user_id, pos``: distinct training users and their ascending position."""
    return ascending_positions(train.select("user_id"), "user_id")


def nth_user(train: DataFrame, n: int = 139) -> DataFrame:
    """The n-th smallest distinct user (the largest if there are fewer); no row if none."""
    first_n = train.select("user_id").distinct().orderBy("user_id").limit(n)
    return first_n.agg(F.max("user_id").alias("user_id")).where(F.col("user_id").isNotNull())


def lookup_title(movies: DataFrame, movie_id: int) -> DataFrame:
    """``movie_id, title`` of one id, or no row."""
    return movies.where(F.col("movie_id") == F.lit(movie_id)).select("movie_id", "title").limit(1)


def attach_titles(recs: DataFrame, movies: DataFrame) -> DataFrame:
    """Left-join titles by id; a movie missing from the catalogue gets null.

    The catalogue is the small side; the planner (and adaptive execution at
    run time) broadcasts it when its measured size allows.
    """
    return recs.join(movies.select("movie_id", "title"), "movie_id", "left")
