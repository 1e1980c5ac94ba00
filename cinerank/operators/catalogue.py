"""The movie catalogue: replacing it by a newer export, records for display, and matching new movies to tastes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.genres import genre_array
from cinerank.operators.stats import per_movie_sums

# Users whose affinity to all genre sets is computed at once.
USERS_AT_ONCE = 1000


def catalogue_changes(movies: DataFrame, export: DataFrame) -> DataFrame:
    """What a newer export changes for each movie found in ``movies`` or ``export``.

    ``status`` is 'conflict' (the export has different rows for the movie), 'added',
    'removed', 'changed' or 'same'. ``title`` and ``genres`` are those of the updated
    catalogue, where a movie in conflict keeps its old row. ``listed`` tells whether the
    updated catalogue holds the movie at all.
    """
    new = export.select("movie_id", "title", "genres").distinct().groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.first(F.struct("title", "genres")).alias("new"))
    old = movies.select("movie_id", F.struct("title", "genres").alias("old"))
    status = F.when(F.col("n") > 1, "conflict").when(F.col("old").isNull(), "added") \
        .when(F.col("n").isNull(), "removed") \
        .when(F.col("old.title").eqNullSafe(F.col("new.title")) & F.col("old.genres").eqNullSafe(F.col("new.genres")), "same") \
        .otherwise("changed")
    row = F.when(F.col("n") > 1, F.col("old")).otherwise(F.col("new"))
    return old.join(new, "movie_id", "full").select(
        "movie_id", status.alias("status"), F.col("old.title").alias("old_title"), F.col("old.genres").alias("old_genres"),
        row["title"].alias("title"), row["genres"].alias("genres"), row.isNotNull().alias("listed"))


def movie_pages(movies: DataFrame, links: DataFrame, ratings: DataFrame, top_tags: DataFrame) -> DataFrame:
    """One record per movie: catalogue data, external ids, rating summary and its tags in rank order.

    Lists are empty where a movie has no links or tags.
    """
    ids = links.groupBy("movie_id").agg(*[F.array_sort(F.collect_set(c)).alias(f"{c}s") for c in ("imdb_id", "tmdb_id")])
    tags = top_tags.groupBy("movie_id").agg(F.array_sort(F.collect_list(F.struct("rank", "tag")))["tag"].alias("tags"))
    none = F.array()
    return movies.join(per_movie_sums(ratings), "movie_id", "left").join(ids, "movie_id", "left").join(tags, "movie_id", "left") \
        .select("movie_id", "title", "genres",
                *[F.coalesce(c, none.cast("array<bigint>")).alias(c) for c in ("imdb_ids", "tmdb_ids")],
                F.coalesce("n", F.lit(0)).cast("bigint").alias("n_ratings"), (F.col("s") / F.col("n")).alias("mean_rating"),
                F.coalesce("tags", none.cast("array<string>")).alias("tags"))


def new_movies_by_taste(tastes: DataFrame, export: DataFrame, ratings: DataFrame, k: int = 5) -> DataFrame:
    """Per user, the ``k`` unrated movies of ``export`` whose genres the user rates most.

    ``tastes`` has ``user_id, genre, n_ratings, n_user``. Movies with the same genres suit a
    user equally well, so users meet each set of genres once, with its ``k`` smallest movie
    ids. Of sets ordered by affinity and smallest id, only the first ``k`` can hold a winner.

    All sets travel to the users, few as they are, and each user's list is found where the
    user is, so no row for every user and set is ever stored or sorted.
    """
    rated = ratings.where(F.col("rating").isNotNull() & F.col("ts").isNotNull()).select("movie_id")
    sets = export.select("movie_id", F.explode(genre_array(F.col("genres"))).alias("genre")) \
        .join(rated, "movie_id", "left_anti") \
        .groupBy("movie_id").agg(F.array_sort(F.collect_set("genre")).alias("set")) \
        .groupBy("set").agg(F.slice(F.array_sort(F.collect_list("movie_id")), 1, k).alias("movies"))
    # One row for each combination of genres that new movies have.
    offer = sorted(sets.collect(), key=lambda s: s["movies"][0])
    genres = sorted({g for s in offer for g in s["set"]})
    member = np.array([[g in s["set"] for s in offer] for g in genres], np.float64).reshape(len(genres), len(offer))
    none = np.iinfo(np.int64).max
    ids = np.array([s["movies"] + [none] * (k - len(s["movies"])) for s in offer], np.int64).reshape(len(offer), k)

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), USERS_AT_ONCE):
                users = batch.iloc[start:start + USERS_AT_ONCE]
                counts = np.stack(users["counts"].to_list()).astype(np.float64)
                affinity = counts @ member / (member.sum(0) * users["n_user"].to_numpy(np.float64)[:, None])
                best = np.argsort(-affinity, axis=1, kind="stable")[:, :k]
                movies = ids[best].reshape(len(users), best.shape[1] * k)
                values = np.repeat(np.take_along_axis(affinity, best, 1), k, axis=1)
                order = np.lexsort((movies, -values), axis=1)
                movies, values = np.take_along_axis(movies, order, 1), np.take_along_axis(values, order, 1)
                wanted = (movies < none) & (values > 0)
                rank = np.cumsum(wanted, axis=1)
                row, place = np.nonzero(wanted & (rank <= k))
                yield pd.DataFrame({"user_id": users["user_id"].to_numpy()[row], "rank": rank[row, place],
                                    "movie_id": movies[row, place], "affinity": values[row, place]})

    held = F.map_from_entries(F.collect_list(F.struct("genre", "n_ratings")))
    names = F.array(*map(F.lit, genres)).cast("array<string>")
    return tastes.groupBy("user_id").agg(F.first("n_user").alias("n_user"), held.alias("held")) \
        .select("user_id", "n_user", F.transform(names, lambda g: F.coalesce(F.try_element_at("held", g), F.lit(0))
                                                 .cast("double")).alias("counts")) \
        .mapInPandas(choose, "user_id long, rank int, movie_id long, affinity double")
