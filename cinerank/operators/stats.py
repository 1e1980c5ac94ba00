"""Descriptive statistics over ratings.

Every aggregate here is a ``groupBy`` with partial (map-side) aggregation, so
a hot key - the shared kiosk account, a blockbuster movie - costs one
partial row per task rather than a task holding all of its rows.  Joins to
the catalogue happen after aggregation, on one row per movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.genres import genre_array, release_year
from cinerank.functions.ratings import on_scale, usable, utc_month, utc_year
from cinerank.operators.ranking import top_k, top_k_per_group

def _usable(ratings: DataFrame) -> DataFrame:
    return ratings.where(usable())

def rating_stats_per_movie(ratings: DataFrame) -> DataFrame:
    return _usable(ratings).groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )

def rating_stats_per_user(ratings: DataFrame) -> DataFrame:
    return (_usable(ratings).groupBy("user_id").agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("mean_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))
        .withColumn("active_days", (F.col("last_ts") - F.col("first_ts")).cast("double") / F.lit(86400.0)))

def rating_histogram(ratings: DataFrame) -> DataFrame:
    """One row per rating value (and one for null) with its share of all rows."""
    per_value = ratings.groupBy("rating").agg(F.count("*").alias("n_rows"))
    # The grouped table has one row per distinct value: a handful of rows.
    total = F.sum("n_rows").over(Window.partitionBy())
    return per_value.select("rating", "n_rows", (F.col("n_rows") / total).alias("share"),
                            on_scale(F.col("rating")).alias("on_scale"))

def user_retention(ratings: DataFrame) -> DataFrame:
    """How many of the users who started in a month still rate in each later month.

    Months are UTC calendar months; a month without active users has no row. Rows
    without a user, a rating or a time are left out.
    """
    month = 12 * utc_year(F.col("ts")) + utc_month(F.col("ts")) - 1
    # A user has at most one entry for each month, however many ratings.
    users = _usable(ratings).where("user_id IS NOT NULL").select("user_id", month.alias("month")) \
        .groupBy("user_id").agg(F.min("month").alias("start"), F.collect_set("month").alias("months"))
    active = users.select("start", F.explode("months").alias("month")).groupBy("start", "month").agg(F.count("*").alias("n_active"))
    started = active.where("month = start").select("start", F.col("n_active").alias("n_users"))
    return active.join(started, "start").select(
        F.floor(F.col("start") / 12).cast("int").alias("start_year"), (F.pmod("start", F.lit(12)) + 1).cast("int").alias("start_month"),
        (F.col("month") - F.col("start")).alias("months_later"), "n_users", "n_active",
        (F.col("n_active") / F.col("n_users")).alias("share"))

def ratings_per_month(ratings: DataFrame) -> DataFrame:
    rows = _usable(ratings).select("user_id", "rating", utc_year(F.col("ts")).alias("year"),
                                   utc_month(F.col("ts")).alias("month"), "ts")
    monthly = rows.groupBy("year", "month").agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"))
    first = (rows.groupBy("user_id").agg(F.min("ts").alias("first_ts"))
             .groupBy(utc_year(F.col("first_ts")).alias("year"), utc_month(F.col("first_ts")).alias("month"))
             .agg(F.count("*").alias("n_new_users")))
    return (monthly.join(first, ["year", "month"], "left")
            .select("year", "month", "n_ratings", "n_users",
                    F.coalesce("n_new_users", F.lit(0).cast("bigint")).alias("n_new_users"), "mean_rating"))

def per_movie_sums(ratings: DataFrame, *keys: str) -> DataFrame:
    """Usable rows per movie (and extra keys): ``n`` and the rating sum ``s``."""
    return _usable(ratings).groupBy("movie_id", *keys).agg(F.count("*").alias("n"), F.sum("rating").alias("s"))

def movie_genres(movies: DataFrame) -> DataFrame:
    """``movie_id, title, genre``: one row per genre of each catalogue movie."""
    return movies.select("movie_id", "title", F.explode(genre_array(F.col("genres"))).alias("genre"))

def genre_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    sums = per_movie_sums(ratings)
    per_genre = movie_genres(movies).join(sums, "movie_id", "left")
    return per_genre.groupBy("genre").agg(
        F.count("*").alias("n_movies"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_ratings"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"))

def genre_trend_by_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    sums = per_movie_sums(ratings.withColumn("year", utc_year(F.col("ts"))), "year")
    known = sums.join(movies.select("movie_id"), "movie_id", "left_semi")
    n_year = known.groupBy("year").agg(F.sum("n").alias("n_year"))
    per = (known.join(movie_genres(movies), "movie_id")
           .groupBy("year", "genre").agg(F.sum("n").alias("n_ratings"), F.sum("s").alias("s")))
    return (per.join(n_year, "year")
            .select("year", "genre", F.col("n_ratings").cast("bigint").alias("n_ratings"),
                    (F.col("n_ratings") / F.col("n_year")).alias("share"),
                    (F.col("s") / F.col("n_ratings")).alias("mean_rating")))

def movies_by_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    sums = per_movie_sums(ratings)
    return (movies.select("movie_id", release_year(F.col("title")).alias("release_year"))
            .join(sums, "movie_id", "left")
            .groupBy("release_year").agg(
                F.count("*").alias("n_movies"),
                F.count("n").alias("n_rated"),
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_ratings")))

def genre_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user and genre: ``n_ratings``, their sum ``s``, and ``n_user``, the user's ratings of any catalogue movie.

    Ratings are first reduced to one row per (user, movie) so repeats of the
    kiosk account collapse before the genre fan-out.
    """
    sums = per_movie_sums(ratings, "user_id").join(movies.select("movie_id"), "movie_id", "left_semi")
    n_user = sums.groupBy("user_id").agg(F.sum("n").alias("n_user"))
    per = (sums.join(movie_genres(movies).select("movie_id", "genre"), "movie_id")
           .groupBy("user_id", "genre").agg(F.sum("n").alias("n_ratings"), F.sum("s").alias("s")))
    return per.join(n_user, "user_id")


def user_genre_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user and genre: ratings, share of the user's ratings, mean rating."""
    return (genre_ratings(ratings, movies)
            .select("user_id", "genre", F.col("n_ratings").cast("bigint").alias("n_ratings"),
                    (F.col("n_ratings") / F.col("n_user")).alias("share"),
                    (F.col("s") / F.col("n_ratings")).alias("mean_rating")))

def weighted_top_movies(ratings: DataFrame, movies: DataFrame, k: int = 20, prior: int = 25) -> DataFrame:
    """Movies ranked by the damped mean ``(s + prior * m) / (n + prior)``."""
    rows = ratings.where(F.col("ts").isNotNull() & on_scale(F.col("rating")))
    per = rows.groupBy("movie_id").agg(F.count("*").alias("n"), F.sum("rating").alias("s"))
    # The global mean from the per-movie table (one row per movie).
    everything = Window.partitionBy()
    m = F.sum("s").over(everything) / F.sum("n").over(everything)
    scored = per.withColumn("score", (F.col("s") + F.lit(prior) * m) / (F.col("n") + F.lit(prior)))
    best = top_k(scored, [F.desc("score"), F.asc("movie_id")], k)
    return (best.join(movies.select("movie_id", "title"), "movie_id", "left")
            .select("rank", "movie_id", "title", F.col("n").alias("n_ratings"),
                    (F.col("s") / F.col("n")).alias("mean_rating"), "score"))

def top_movies_per_genre(ratings: DataFrame, movies: DataFrame, k: int = 5) -> DataFrame:
    counts = _usable(ratings).groupBy("movie_id").agg(F.count("*").alias("n_ratings"))
    per = movie_genres(movies).join(counts, "movie_id")
    return top_k_per_group(per, ["genre"], [F.desc("n_ratings"), F.asc("movie_id")], k) \
        .select("genre", "rank", "movie_id", "title", "n_ratings")

def top_movies_per_year(ratings: DataFrame, k: int = 5) -> DataFrame:
    counts = _usable(ratings).groupBy(utc_year(F.col("ts")).alias("year"), "movie_id") \
        .agg(F.count("*").alias("n_ratings"))
    return top_k_per_group(counts, ["year"], [F.desc("n_ratings"), F.asc("movie_id")], k) \
        .select("year", "rank", "movie_id", "n_ratings")

def trending_movies(ratings: DataFrame, as_of: int = 1798761600, days: int = 30, k: int = 10) -> DataFrame:
    """Most-rated movies in the ``days`` before ``as_of`` against the period before."""
    span = days * 86400
    ts = F.col("ts")
    window = _usable(ratings).where((ts >= as_of - 2 * span) & (ts < as_of))
    per = window.groupBy("movie_id").agg(
        F.count_if(ts >= as_of - span).alias("n_recent"),
        F.count_if(ts < as_of - span).alias("n_before"))
    return top_k(per.where(F.col("n_recent") >= 1), [F.desc("n_recent"), F.asc("movie_id")], k) \
        .select("rank", "movie_id", "n_recent", "n_before")

def rating_matrix_density(ratings: DataFrame) -> DataFrame:
    pairs = _usable(ratings).select("user_id", "movie_id").distinct()
    return (pairs.agg(F.count_distinct("user_id").alias("n_users"),
                      F.count_distinct("movie_id").alias("n_movies"),
                      F.count("*").alias("n_pairs"))
            .withColumn("density", F.when(F.col("n_pairs") > 0,
                                          F.col("n_pairs").cast("double")
                                          / (F.col("n_users").cast("double") * F.col("n_movies").cast("double")))))
