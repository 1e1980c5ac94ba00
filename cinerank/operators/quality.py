"""Data-quality checks, de-duplication and upserts of rating rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.ratings import on_scale, usable
from cinerank.functions.tags import normal_tag
from cinerank.operators.ranking import top_k_per_group


# Plausible rating times: 1995-01-01 00:00:00 to 2027-12-31 23:59:59 UTC.
TS_MIN = 788918400
TS_MAX = 1830297599


def duplicate_rating_report(ratings: DataFrame) -> DataFrame:
    """Exact repeats and re-rated pairs, by two partial aggregations."""
    per_row = ratings.groupBy("user_id", "movie_id", "rating", "ts").agg(F.count("*").alias("c"))
    per_pair = per_row.groupBy("user_id", "movie_id").agg(
        F.sum("c").alias("n"),
        F.count("*").alias("n_distinct"),
        F.count_distinct("rating").alias("n_values"))
    return (per_pair.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct_rows"),
        F.count("*").alias("n_pairs"),
        F.count_if(F.col("n") > 1).alias("n_pairs_repeated"),
        F.count_if(F.col("n_values") >= 2).alias("n_pairs_rerated"))
        .select("n_rows", "n_distinct_rows", (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_exact_repeats"),
                "n_pairs", "n_pairs_repeated", "n_pairs_rerated"))


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings of movies missing from the catalogue, per missing movie."""
    return (ratings.join(movies.select("movie_id"), "movie_id", "left_anti")
            .groupBy("movie_id").agg(
                F.count("*").alias("n_rows"),
                F.count_distinct("user_id").alias("n_users"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts")))


def suspicious_accounts(ratings: DataFrame, min_repeats: int = 3) -> DataFrame:
    """Users who rated one movie at least ``min_repeats`` times."""
    per_pair = ratings.groupBy("user_id", "movie_id").agg(F.count("*").alias("c"))
    return (per_pair.groupBy("user_id").agg(
        F.sum("c").alias("n_rows"), F.count("*").alias("n_movies"), F.max("c").alias("max_repeats"))
        .where(F.col("max_repeats") >= min_repeats)
        .select("user_id", F.col("n_rows").cast("bigint").alias("n_rows"), "n_movies", "max_repeats",
                (F.lit(1.0) - F.col("n_movies") / F.col("n_rows")).alias("repeat_share")))


def rating_problems(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating row with ``problems``, the array of rules it breaks."""
    known = movies.select("movie_id").distinct().withColumn("_known", F.lit(True))
    rating, ts = F.col("rating"), F.col("ts")
    checks = [
        F.when(rating.isNull(), F.lit("null_rating")),
        F.when(ts.isNull(), F.lit("null_ts")),
        F.when(rating.isNotNull() & ~on_scale(rating), F.lit("off_scale")),
        F.when(ts.isNotNull() & ((ts < TS_MIN) | (ts > TS_MAX)), F.lit("ts_range")),
        F.when(F.col("_known").isNull(), F.lit("unknown_movie")),
    ]
    return (ratings.join(known, "movie_id", "left")
            .select("user_id", "movie_id", "rating", "ts",
                    F.filter(F.array(*checks), lambda p: p.isNotNull()).alias("problems")))


def validate_ratings(ratings: DataFrame, movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: rows breaking no rule, and one row per broken rule."""
    checked = rating_problems(ratings, movies)
    clean = checked.where(F.size("problems") == 0).drop("problems")
    quarantine = checked.select("user_id", "movie_id", "rating", "ts", F.explode("problems").alias("problem"))
    return clean, quarantine


def links_quality_report(links: DataFrame, movies: DataFrame) -> DataFrame:
    """Movies without links, links without movies, external ids shared by movies."""
    links = links.distinct()
    ids = movies.select("movie_id").distinct()
    no_link = (ids.join(links.select("movie_id"), "movie_id", "left_anti")
               .select("movie_id", F.lit("no_link").alias("kind"),
                       F.lit(None).cast("bigint").alias("imdb_id"), F.lit(None).cast("bigint").alias("tmdb_id")))
    no_movie = (links.join(ids, "movie_id", "left_anti")
                .select("movie_id", F.lit("no_movie").alias("kind"), "imdb_id", "tmdb_id"))
    out = [no_link, no_movie]
    for kind, col in (("shared_imdb", "imdb_id"), ("shared_tmdb", "tmdb_id")):
        shared = (links.groupBy(col).agg(F.count_distinct("movie_id").alias("_m"))
                  .where(F.col("_m") > 1).select(col))
        out.append(links.join(shared, col, "left_semi")
                   .select("movie_id", F.lit(kind).alias("kind"), "imdb_id", "tmdb_id"))
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result


def stale_recommendations(store: DataFrame, movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Stored list entries whose movie left the catalogue or was rated after the list."""
    unknown = (store.join(movies.select("movie_id"), "movie_id", "left_anti")
               .select("user_id", "rank", "movie_id", F.lit("unknown_movie").alias("problem")))
    latest = (ratings.where(usable()).groupBy("user_id", "movie_id").agg(F.max("ts").alias("last_ts")))
    rated = (store.join(latest, ["user_id", "movie_id"])
             .where(F.col("last_ts") > F.unix_timestamp(F.col("updated_at")))
             .select("user_id", "rank", "movie_id", F.lit("already_rated").alias("problem")))
    return unknown.unionByName(rated)


def dedup_latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user, movie): the latest rating (ties: greatest rating).

    A single partial aggregation of ``max(struct(ts, rating))``; no window
    over a user's rows, so the kiosk account does not stall one task.
    """
    latest = (ratings.where(usable()).groupBy("user_id", "movie_id")
              .agg(F.max(F.struct("ts", "rating")).alias("w"), F.count("*").alias("n_events")))
    return latest.select("user_id", "movie_id", F.col("w.rating").alias("rating"), F.col("w.ts").alias("ts"),
                         "n_events")


def merge_rating_drop(old: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert new rating rows into old ones: one current row per (user, movie).

    The greatest ``ts`` wins; on a tie a new row beats an old one, then the
    greater rating wins.
    """
    cols = ["user_id", "movie_id", "rating", "ts"]
    both = (old.where(usable()).select(*cols, F.lit(0).alias("is_new"))
            .unionByName(new.where(usable()).select(*cols, F.lit(1).alias("is_new"))))
    win = both.groupBy("user_id", "movie_id").agg(F.max(F.struct("ts", "is_new", "rating")).alias("w"))
    return win.select("user_id", "movie_id", F.col("w.rating").alias("rating"), F.col("w.ts").alias("ts"),
                      F.when(F.col("w.is_new") == 1, "drop").otherwise("ratings").alias("source"))


def user_time_split(ratings: DataFrame) -> DataFrame:
    """Each user's latest row (by ts, movie_id, rating) is 'test' when they have two or more.

    Rows meet their user's latest second by user and second, so the rows of a very
    active user are spread over many tasks and only those of one second are ranked.
    """
    cols = ["user_id", "movie_id", "rating", "ts"]
    rows = ratings.where(usable()).select(*cols)
    last = rows.groupBy("user_id").agg(F.max("ts").alias("ts"), F.count("*").alias("_n"))
    place = F.row_number().over(Window.partitionBy("user_id", "ts").orderBy(F.desc("movie_id"), F.desc("rating")))
    return rows.join(last, ["user_id", "ts"], "left").withColumn("_place", place) \
        .select(F.when((F.col("_place") == 1) & (F.col("_n") >= 2), "test").otherwise("train").alias("set"), *cols)


def tag_usage(tags: DataFrame) -> DataFrame:
    """Tags in normal form; tags empty after normalising are left out."""
    return (tags.select("user_id", "movie_id", normal_tag(F.col("tag")).alias("tag"))
            .where(F.col("tag") != ""))


def tag_counts(tags: DataFrame) -> DataFrame:
    return tag_usage(tags).groupBy("tag").agg(
        F.count("*").alias("n_uses"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"))


def top_tags_per_movie(tags: DataFrame, k: int = 3) -> DataFrame:
    per = tag_usage(tags).groupBy("movie_id", "tag").agg(
        F.count_distinct("user_id").alias("n_users"), F.count("*").alias("n_uses"))
    return top_k_per_group(per, ["movie_id"], [F.desc("n_users"), F.desc("n_uses"), F.asc("tag")], k) \
        .select("movie_id", "rank", "tag", "n_users", "n_uses")


def list_outcomes(lists: DataFrame, answers: DataFrame) -> DataFrame:
    """Per rank of the stored ``lists``, how often a listed movie was rated afterwards, and how highly.

    A row of ``answers`` (``user_id, movie_id, rating, time``) answers every list row of its
    user and movie with an earlier ``time``. Only answers later than the oldest list are shuffled.
    """
    oldest = lists.agg(F.min("time")).first()[0]
    lists = lists.groupBy("rank", "user_id", "movie_id", F.col("time").alias("stored")).agg(F.count(F.lit(1)).alias("n_listed"))
    key = ["rank", "user_id", "movie_id", "stored"]
    found = (lists.join(answers.where(F.col("time") > F.lit(oldest)), ["user_id", "movie_id"])
             .where(F.col("time") > F.col("stored"))
             .groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))
    per_rank = lists.join(found, key, "left").groupBy("rank").agg(
        F.sum("n_listed").alias("n_listed"), F.coalesce(F.sum(F.when(F.col("n") > 0, F.col("n_listed"))), F.lit(0)).alias("n_rated"),
        F.coalesce(F.sum(F.col("n") * F.col("n_listed")), F.lit(0)).alias("n_answers"),
        F.sum(F.col("s") * F.col("n_listed")).alias("s"))
    return per_rank.select("rank", "n_listed", "n_rated", (F.col("n_rated") / F.col("n_listed")).alias("rated_share"),
                           "n_answers", F.try_divide("s", "n_answers").alias("mean_rating"))
