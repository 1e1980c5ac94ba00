"""Reports and maintenance jobs over the stored rating tables.

Report functions take ``(spark, tables_dir)`` and return a DataFrame; jobs
take explicit input and output locations and write their results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.ratings import utc_month, utc_year
from cinerank.operators import cooccurrence, quality, sampling, sketches, stats
from cinerank.plans.ingest_jobs import (
    INGEST_LINKS_SQL, INGEST_MOVIES_SQL, INGEST_RATINGS_SQL, INGEST_TAGS_SQL, ingest_links, ingest_tags, read_lines,
)
from cinerank.session import scratch_path
from cinerank.sources import ingest
from cinerank.sources.tables import load, register_table, store_table, write_parquet


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "ratings")


def _movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "movies")


# statistics ------------------------------------------------------------------

def rating_stats_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.rating_stats_per_movie(_ratings(spark, tables_dir))


def rating_stats_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.rating_stats_per_user(_ratings(spark, tables_dir))


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.rating_histogram(_ratings(spark, tables_dir))


def ratings_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.ratings_per_month(_ratings(spark, tables_dir))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.user_retention(_ratings(spark, tables_dir))


def genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.genre_counts(_ratings(spark, tables_dir), _movies(spark, tables_dir))


def genre_trend_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.genre_trend_by_year(_ratings(spark, tables_dir), _movies(spark, tables_dir))


def movies_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.movies_by_year(_ratings(spark, tables_dir), _movies(spark, tables_dir))


def user_genre_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.user_genre_profile(_ratings(spark, tables_dir), _movies(spark, tables_dir))


def weighted_top_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.weighted_top_movies(_ratings(spark, tables_dir), _movies(spark, tables_dir))


def top_movies_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.top_movies_per_genre(_ratings(spark, tables_dir), _movies(spark, tables_dir))


def top_movies_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.top_movies_per_year(_ratings(spark, tables_dir))


def trending_movies(spark: SparkSession, tables_dir: str, as_of: int = 1798761600) -> DataFrame:
    return stats.trending_movies(_ratings(spark, tables_dir), as_of)


def rating_matrix_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.rating_matrix_density(_ratings(spark, tables_dir))


# quality ----------------------------------------------------------------------

def duplicate_rating_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_rating_report(_ratings(spark, tables_dir))


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_ratings(_ratings(spark, tables_dir), _movies(spark, tables_dir))


def suspicious_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.suspicious_accounts(_ratings(spark, tables_dir))


def run_validate_job(spark: SparkSession, ratings_path: str, movies_path: str,
                     clean_path: str, quarantine_path: str) -> DataFrame:
    """Write rows breaking no rule to ``clean_path`` and problem rows to ``quarantine_path``."""
    clean, quarantine = quality.validate_ratings(spark.read.parquet(ratings_path), spark.read.parquet(movies_path))
    write_parquet(clean, clean_path)
    write_parquet(quarantine, quarantine_path)
    return spark.read.parquet(quarantine_path)


def validate_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "validate")
    return run_validate_job(spark, f"{tables_dir}/ratings.parquet", f"{tables_dir}/movies.parquet",
                            f"{out}/clean", f"{out}/quarantine")


def links_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.links_quality_report(ingest_links(spark, tables_dir), _movies(spark, tables_dir))


def stale_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.stale_recommendations(load(spark, tables_dir, "rec_store"), _movies(spark, tables_dir),
                                         _ratings(spark, tables_dir))


def attach_titles_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = load(spark, tables_dir, "rec_store")
    return (store.join(_movies(spark, tables_dir).select("movie_id", "title"), "movie_id", "left")
            .select("user_id", "rank", "movie_id", "score", "title"))


def dedup_latest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dedup_latest_ratings(_ratings(spark, tables_dir))


def user_time_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.user_time_split(_ratings(spark, tables_dir))


def run_merge_drop_job(spark: SparkSession, ratings_path: str, drop_lines_path: str, out_path: str,
                       rejects_path: str, table_name: str | None = None) -> DataFrame:
    """Upsert a raw rating drop into the ratings table, writing a new version.

    The merged table goes to ``out_path``, a new folder, while readers still
    see the old one; with ``table_name`` the catalog table is then pointed at
    the new folder, so the replacement is a single step.  Rejected drop lines
    go to ``rejects_path``.  Re-running with the same drop writes the same table.
    """
    drop = ingest.ingest_ratings(read_lines(spark, drop_lines_path))
    write_parquet(drop.rejects, rejects_path)
    merged = quality.merge_rating_drop(spark.read.parquet(ratings_path), drop.rows)
    write_parquet(merged, out_path)
    if table_name:
        return register_table(spark, table_name, out_path)
    return spark.read.parquet(out_path)


def merge_rating_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "merged")
    return run_merge_drop_job(spark, f"{tables_dir}/ratings.parquet", f"{tables_dir}/rating_lines.parquet",
                              f"{out}/ratings", f"{out}/rejects")


def run_partitioned_write(spark: SparkSession, ratings_path: str, out_path: str,
                          rows_per_file: int = 5_000_000) -> DataFrame:
    """Store ratings in ``year=/month=`` folders, replacing only the folders written.

    Each month is spread over ``ceil(rows / rows_per_file)`` writers by a hash
    of the row, so a month holding a large share of all rows is written by
    many tasks and every file stays near ``rows_per_file`` rows.  The writer
    counts come from a per-month count (one small row per month).  Returns the
    per-folder counts read back from storage.
    """
    rows = spark.read.parquet(ratings_path)
    ts = F.col("ts")
    keyed = rows.withColumn("year", utc_year(ts)).withColumn("month", utc_month(ts))
    months = keyed.groupBy("year", "month").agg(F.count("*").alias("n")).collect()
    writers = F.create_map(*[x for r in months for x in (
        F.lit(f"{r['year']}-{r['month']}"), F.lit(max(1, -(-r["n"] // rows_per_file))))])
    month_key = F.concat_ws("-", F.col("year").cast("string"), F.col("month").cast("string"))
    spread = keyed.withColumn(
        "_w", F.pmod(F.xxhash64("user_id", "movie_id", "ts", "rating"), F.coalesce(writers[month_key], F.lit(1))))
    (spread.repartition("year", "month", "_w").drop("_w")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(out_path))
    stored = spark.read.parquet(out_path)
    return stored.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_rows"))


def write_ratings_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "by-month")
    return run_partitioned_write(spark, f"{tables_dir}/ratings.parquet", out)


# tags ---------------------------------------------------------------------------

def tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.tag_counts(ingest_tags(spark, tables_dir))


def top_tags_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.top_tags_per_movie(ingest_tags(spark, tables_dir))


# sketches, sampling, co-occurrence ---------------------------------------------------

def approx_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_users(_ratings(spark, tables_dir))


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_rating_quantiles(_ratings(spark, tables_dir))


def approx_popular_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_popular_movies(_ratings(spark, tables_dir))


def sample_ratings_by_year(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return sampling.sample_ratings_by_year(_ratings(spark, tables_dir), seed=seed)


def co_rated_movie_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cooccurrence.co_rated_movie_pairs(_ratings(spark, tables_dir))


def similar_movies_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = quality.dedup_latest_ratings(_ratings(spark, tables_dir)).select("user_id", "movie_id", "rating")
    latest = store_table(latest, scratch_path(spark, "latest"))
    return cooccurrence.similar_movies_cooccurrence(latest)




# Reference SQL (DuckDB) over the stored tables. ----------------------------------------

_USABLE = "(SELECT * FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL)"
_DAY = "(DATE '1970-01-01' + CAST(floor({ts} / 86400) AS INTEGER))"
_YEAR = "CAST(year(" + _DAY + ") AS INTEGER)"
_MONTH = "CAST(month(" + _DAY + ") AS INTEGER)"
_SCALE = "(0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"
_GENRES = """(SELECT movie_id, title, unnest(list_distinct(string_split(genres, '|'))) AS genre
  FROM movies WHERE genres IS NOT NULL AND genres <> '(no genres listed)')"""

RATING_STATS_PER_MOVIE_SQL = f"""
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
       stddev_samp(rating) AS stddev_rating, min(rating) AS min_rating, max(rating) AS max_rating,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM {_USABLE} GROUP BY movie_id"""

RATING_STATS_PER_USER_SQL = f"""
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
       min(ts) AS first_ts, max(ts) AS last_ts, (max(ts) - min(ts)) / 86400.0 AS active_days
FROM {_USABLE} GROUP BY user_id"""

RATING_HISTOGRAM_SQL = f"""
SELECT rating, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share,
       coalesce(rating IN {_SCALE}, false) AS on_scale
FROM ratings GROUP BY rating"""

RATINGS_PER_MONTH_SQL = f"""
WITH u AS (SELECT *, {_YEAR.format(ts="ts")} AS year, {_MONTH.format(ts="ts")} AS month FROM {_USABLE}),
first AS (SELECT user_id, min(ts) AS f FROM u GROUP BY user_id),
new AS (SELECT {_YEAR.format(ts="f")} AS year, {_MONTH.format(ts="f")} AS month, count(*) AS n_new_users
        FROM first GROUP BY ALL)
SELECT year, month, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       coalesce(any_value(n_new_users), 0) AS n_new_users, avg(rating) AS mean_rating
FROM u LEFT JOIN new USING (year, month) GROUP BY year, month"""

USER_RETENTION_SQL = f"""
WITH u AS (SELECT DISTINCT user_id, 12 * {_YEAR.format(ts="ts")} + {_MONTH.format(ts="ts")} - 1 AS month
           FROM {_USABLE} WHERE user_id IS NOT NULL),
s AS (SELECT user_id, min(month) AS start FROM u GROUP BY user_id),
n AS (SELECT start, count(*) AS n_users FROM s GROUP BY start)
SELECT CAST(floor(start / 12) AS INTEGER) AS start_year, CAST(start - 12 * floor(start / 12) + 1 AS INTEGER) AS start_month,
       CAST(month - start AS INTEGER) AS months_later, any_value(n_users) AS n_users, count(*) AS n_active,
       count(*) / any_value(n_users) AS share
FROM u JOIN s USING (user_id) JOIN n USING (start) GROUP BY start, month"""

GENRE_COUNTS_SQL = f"""
WITH g AS {_GENRES},
r AS (SELECT movie_id, count(*) AS n, sum(rating) AS s FROM {_USABLE} GROUP BY movie_id)
SELECT genre, count(*) AS n_movies, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_ratings, sum(s) / sum(n) AS mean_rating
FROM g LEFT JOIN r USING (movie_id) GROUP BY genre"""

GENRE_TREND_BY_YEAR_SQL = f"""
WITH u AS (SELECT *, {_YEAR.format(ts="ts")} AS year FROM {_USABLE} WHERE movie_id IN (SELECT movie_id FROM movies)),
ny AS (SELECT year, count(*) AS n_year FROM u GROUP BY year),
g AS {_GENRES}
SELECT year, genre, count(*) AS n_ratings, count(*) / any_value(n_year) AS share, avg(rating) AS mean_rating
FROM u JOIN g USING (movie_id) JOIN ny USING (year) GROUP BY year, genre"""

MOVIES_BY_YEAR_SQL = f"""
WITH m AS (SELECT movie_id,
             CASE WHEN regexp_matches(regexp_replace(title, '\\s+$', ''), '\\((\\d{{4}})\\)$')
                  THEN CAST(regexp_extract(regexp_replace(title, '\\s+$', ''), '\\((\\d{{4}})\\)$', 1) AS INTEGER)
             END AS release_year FROM movies),
r AS (SELECT movie_id, count(*) AS n FROM {_USABLE} GROUP BY movie_id)
SELECT release_year, count(*) AS n_movies, count(n) AS n_rated, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_ratings
FROM m LEFT JOIN r USING (movie_id) GROUP BY release_year"""

USER_GENRE_PROFILE_SQL = f"""
WITH u AS (SELECT * FROM {_USABLE} WHERE movie_id IN (SELECT movie_id FROM movies)),
nu AS (SELECT user_id, count(*) AS n_user FROM u GROUP BY user_id),
g AS {_GENRES}
SELECT user_id, genre, count(*) AS n_ratings, count(*) / any_value(n_user) AS share, avg(rating) AS mean_rating
FROM u JOIN g USING (movie_id) JOIN nu USING (user_id) GROUP BY user_id, genre"""

WEIGHTED_TOP_MOVIES_SQL = f"""
WITH r AS (SELECT * FROM ratings WHERE ts IS NOT NULL AND rating IN {_SCALE}),
m AS (SELECT avg(rating) AS m FROM r),
p AS (SELECT movie_id, count(*) AS n, sum(rating) AS s FROM r GROUP BY movie_id),
sc AS (SELECT p.*, (s + 25 * m) / (n + 25) AS score FROM p, m),
top AS (SELECT CAST(row_number() OVER (ORDER BY score DESC, movie_id) AS INTEGER) AS rank, * FROM sc
        ORDER BY score DESC, movie_id LIMIT 20)
SELECT rank, movie_id, title, n AS n_ratings, s / n AS mean_rating, score FROM top LEFT JOIN movies USING (movie_id)"""

TOP_MOVIES_PER_GENRE_SQL = f"""
WITH c AS (SELECT movie_id, count(*) AS n_ratings FROM {_USABLE} GROUP BY movie_id),
g AS {_GENRES},
r AS (SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank,
             movie_id, title, n_ratings FROM g JOIN c USING (movie_id))
SELECT * FROM r WHERE rank <= 5"""

TOP_MOVIES_PER_YEAR_SQL = f"""
WITH c AS (SELECT {_YEAR.format(ts="ts")} AS year, movie_id, count(*) AS n_ratings FROM {_USABLE} GROUP BY ALL),
r AS (SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank,
             movie_id, n_ratings FROM c)
SELECT * FROM r WHERE rank <= 5"""

TRENDING_MOVIES_SQL = f"""
WITH w AS (SELECT movie_id,
             count(*) FILTER (WHERE ts >= 1798761600 - 2592000 AND ts < 1798761600) AS n_recent,
             count(*) FILTER (WHERE ts >= 1798761600 - 5184000 AND ts < 1798761600 - 2592000) AS n_before
           FROM {_USABLE} GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY n_recent DESC, movie_id) AS INTEGER) AS rank, movie_id, n_recent, n_before
FROM w WHERE n_recent >= 1 ORDER BY n_recent DESC, movie_id LIMIT 10"""

RATING_MATRIX_DENSITY_SQL = f"""
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT (user_id, movie_id)) AS n_pairs,
       CASE WHEN count(*) > 0 THEN count(DISTINCT (user_id, movie_id))::DOUBLE
            / (count(DISTINCT user_id)::DOUBLE * count(DISTINCT movie_id)::DOUBLE) END AS density
FROM {_USABLE}"""

DUPLICATE_RATING_REPORT_SQL = """
WITH pairs AS (SELECT user_id, movie_id, count(*) AS n, count(DISTINCT rating) AS v FROM ratings GROUP BY ALL),
d AS (SELECT count(*) AS n_distinct_rows FROM (SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings))
SELECT (SELECT count(*) FROM ratings) AS n_rows, n_distinct_rows,
       (SELECT count(*) FROM ratings) - n_distinct_rows AS n_exact_repeats,
       (SELECT count(*) FROM pairs) AS n_pairs,
       (SELECT count(*) FROM pairs WHERE n > 1) AS n_pairs_repeated,
       (SELECT count(*) FROM pairs WHERE v >= 2) AS n_pairs_rerated
FROM d"""

ORPHAN_RATINGS_SQL = """
SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id"""

SUSPICIOUS_ACCOUNTS_SQL = """
WITH p AS (SELECT user_id, movie_id, count(*) AS c FROM ratings GROUP BY ALL)
SELECT user_id, sum(c)::BIGINT AS n_rows, count(*) AS n_movies, max(c) AS max_repeats,
       1 - count(*) / sum(c) AS repeat_share
FROM p GROUP BY user_id HAVING max(c) >= 3"""

VALIDATE_RATINGS_SQL = f"""
WITH r AS (SELECT *, movie_id IN (SELECT movie_id FROM movies) AS known FROM ratings)
SELECT user_id, movie_id, rating, ts, 'null_rating' AS problem FROM r WHERE rating IS NULL
UNION ALL SELECT user_id, movie_id, rating, ts, 'null_ts' FROM r WHERE ts IS NULL
UNION ALL SELECT user_id, movie_id, rating, ts, 'off_scale' FROM r WHERE rating IS NOT NULL AND rating NOT IN {_SCALE}
UNION ALL SELECT user_id, movie_id, rating, ts, 'ts_range' FROM r WHERE ts < 788918400 OR ts > 1830297599
UNION ALL SELECT user_id, movie_id, rating, ts, 'unknown_movie' FROM r WHERE NOT known"""

ATTACH_TITLES_ALL_SQL = """
SELECT user_id, rank, s.movie_id, score, title FROM rec_store s LEFT JOIN movies m ON s.movie_id = m.movie_id"""

STALE_RECOMMENDATIONS_SQL = """
SELECT user_id, rank, movie_id, 'unknown_movie' AS problem FROM rec_store
WHERE movie_id NOT IN (SELECT movie_id FROM movies)
UNION ALL
SELECT s.user_id, s.rank, s.movie_id, 'already_rated' FROM rec_store s
WHERE EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = s.user_id AND r.movie_id = s.movie_id
              AND r.rating IS NOT NULL AND r.ts IS NOT NULL AND r.ts > epoch(s.updated_at))"""

DEDUP_LATEST_RATINGS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS k,
                  count(*) OVER (PARTITION BY user_id, movie_id) AS n_events FROM {_USABLE})
SELECT user_id, movie_id, rating, ts, n_events FROM r WHERE k = 1"""

USER_TIME_SPLIT_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, movie_id DESC, rating DESC) AS k,
                  count(*) OVER (PARTITION BY user_id) AS n FROM {_USABLE})
SELECT CASE WHEN k = 1 AND n >= 2 THEN 'test' ELSE 'train' END AS set, user_id, movie_id, rating, ts FROM r"""

WRITE_RATINGS_PARTITIONED_SQL = f"""
SELECT {_YEAR.format(ts="ts")} AS year, {_MONTH.format(ts="ts")} AS month, count(*) AS n_rows
FROM ratings GROUP BY ALL"""

CO_RATED_MOVIE_PAIRS_SQL = f"""
WITH p AS (SELECT DISTINCT user_id, movie_id FROM {_USABLE}),
c AS (SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n_common
      FROM p a JOIN p b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY n_common DESC, movie_a, movie_b) AS INTEGER) AS rank, movie_a, movie_b, n_common
FROM c ORDER BY n_common DESC, movie_a, movie_b LIMIT 100"""

SIMILAR_MOVIES_COOCCURRENCE_SQL = f"""
WITH l AS (SELECT user_id, movie_id, rating FROM
             (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS k
              FROM {_USABLE}) WHERE k = 1),
nm AS (SELECT movie_id, sqrt(sum(rating * rating)) AS norm FROM l GROUP BY movie_id),
d AS (SELECT a.movie_id AS ma, b.movie_id AS mb, sum(a.rating * b.rating) AS dot, count(*) AS n_common
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL HAVING count(*) >= 2),
c AS (SELECT ma AS movie_id, mb AS similar_id, dot / (na.norm * nb.norm) AS cosine, n_common
      FROM d JOIN nm na ON na.movie_id = ma JOIN nm nb ON nb.movie_id = mb),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY cosine DESC, similar_id) AS INTEGER) AS rank FROM c)
SELECT movie_id, rank, similar_id, cosine, n_common FROM r WHERE rank <= 5"""

# Queries over ingested exports reuse the ingest statements.

LINKS_QUALITY_REPORT_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM ({INGEST_LINKS_SQL})),
ids AS (SELECT DISTINCT movie_id FROM movies)
SELECT movie_id, 'no_link' AS kind, NULL::BIGINT AS imdb_id, NULL::BIGINT AS tmdb_id FROM ids
  WHERE movie_id NOT IN (SELECT movie_id FROM l)
UNION ALL SELECT movie_id, 'no_movie', imdb_id, tmdb_id FROM l WHERE movie_id NOT IN (SELECT movie_id FROM ids)
UNION ALL SELECT movie_id, 'shared_imdb', imdb_id, tmdb_id FROM l WHERE imdb_id IN
  (SELECT imdb_id FROM l GROUP BY imdb_id HAVING count(DISTINCT movie_id) > 1)
UNION ALL SELECT movie_id, 'shared_tmdb', imdb_id, tmdb_id FROM l WHERE tmdb_id IN
  (SELECT tmdb_id FROM l GROUP BY tmdb_id HAVING count(DISTINCT movie_id) > 1)"""

MERGE_RATING_DROP_SQL = f"""
WITH both_ AS (
  SELECT user_id, movie_id, rating, ts, 0 AS is_new FROM {_USABLE}
  UNION ALL SELECT user_id, movie_id, rating, ts, 1 FROM ({INGEST_RATINGS_SQL})),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, is_new DESC, rating DESC) AS k
      FROM both_)
SELECT user_id, movie_id, rating, ts, CASE WHEN is_new = 1 THEN 'drop' ELSE 'ratings' END AS source FROM r WHERE k = 1"""

# Tag normal form: lower case by the full Unicode mapping (capital dotted I becomes i
# plus a combining dot, as in Java and Python), runs of Unicode white space made one
# space, trimmed.
_NORMAL_TAGS = f"""(SELECT user_id, movie_id,
    trim(regexp_replace(lower(replace(tag, '\u0130', 'i\u0307')), '[\\s\\p{{Z}}\\x{{0085}}\\x0B]+', ' ', 'g')) AS tag
  FROM ({INGEST_TAGS_SQL}))"""

TAG_COUNTS_SQL = f"""
SELECT tag, count(*) AS n_uses, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM {_NORMAL_TAGS} WHERE tag <> '' GROUP BY tag"""

TOP_TAGS_PER_MOVIE_SQL = f"""
WITH t AS (SELECT movie_id, tag, count(DISTINCT user_id) AS n_users, count(*) AS n_uses
           FROM {_NORMAL_TAGS} WHERE tag <> '' GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY n_users DESC, n_uses DESC, tag) AS INTEGER)
             AS rank FROM t)
SELECT movie_id, rank, tag, n_users, n_uses FROM r WHERE rank <= 3"""


# The start of the week a rating drop covers: 2027-01-01 00:00:00 UTC.
DROP_WEEK_START = 1798761600


def drop_arrival_report(spark: SparkSession, tables_dir: str, week_start: int = DROP_WEEK_START) -> DataFrame:
    """What a weekly rating drop brings, before it is merged.

    One row over the accepted drop rows: ``n_rows``, ``n_late`` (timestamps
    before the week), ``n_future`` (beyond 32-bit epoch seconds), ``n_new_users``
    and their rows (users absent from ratings), ``n_unknown_movie_rows``
    (movies absent from the catalogue) and ``n_newer_catalogue_rows`` (of
    those, movies the newest catalogue export already lists).
    """
    drop = ingest.ingest_ratings(load(spark, tables_dir, "rating_lines").select("value")).rows
    users = load(spark, tables_dir, "ratings").select("user_id").distinct().withColumn("_known_user", F.lit(True))
    movies = _movies(spark, tables_dir).select("movie_id").withColumn("_known_movie", F.lit(True))
    newest = (ingest.ingest_movies(load(spark, tables_dir, "movie_lines").select("value")).rows
              .select("movie_id").distinct().withColumn("_exported", F.lit(True)))
    rows = (drop.join(users, "user_id", "left").join(movies, "movie_id", "left")
            .join(newest, "movie_id", "left"))
    new_user = F.col("_known_user").isNull()
    unknown = F.col("_known_movie").isNull()
    return rows.agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("ts") < week_start).alias("n_late"),
        F.count_if(F.col("ts") >= 2 ** 32).alias("n_future"),
        F.count_distinct(F.when(new_user, F.col("user_id"))).alias("n_new_users"),
        F.count_if(new_user).alias("n_new_user_rows"),
        F.count_if(unknown).alias("n_unknown_movie_rows"),
        F.count_if(unknown & F.col("_exported").isNotNull()).alias("n_newer_catalogue_rows"))


DROP_ARRIVAL_REPORT_SQL = f"""
WITH d AS ({INGEST_RATINGS_SQL}),
n AS (SELECT DISTINCT movie_id FROM ({INGEST_MOVIES_SQL})),
r AS (SELECT d.*, d.user_id IN (SELECT user_id FROM ratings) AS known_user,
             d.movie_id IN (SELECT movie_id FROM movies) AS known_movie,
             d.movie_id IN (SELECT movie_id FROM n) AS exported FROM d)
SELECT count(*) AS n_rows, count(*) FILTER (WHERE ts < {DROP_WEEK_START}) AS n_late,
       count(*) FILTER (WHERE ts >= 4294967296) AS n_future,
       count(DISTINCT CASE WHEN NOT known_user THEN user_id END) AS n_new_users,
       count(*) FILTER (WHERE NOT known_user) AS n_new_user_rows,
       count(*) FILTER (WHERE NOT known_movie) AS n_unknown_movie_rows,
       count(*) FILTER (WHERE NOT known_movie AND exported) AS n_newer_catalogue_rows
FROM r"""
