"""Jobs over the rating topic: audits of delivered messages, the producer,
and the streaming jobs run to completion over the stored messages.

Report functions take ``(spark, tables_dir)``; the stored topic
``rating_messages`` stands in for the message bus and is read with the
streaming file source.  Each report runs its stream with an
``availableNow`` trigger into the shared folder and returns the final
content of the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import messages as msg
from cinerank.operators.ranking import top_k_per_group
from cinerank.plans.ingest_jobs import sql_dec, sql_int
from cinerank.plans.model_jobs import SERVED_LISTS_CTES, run_fit_job
from cinerank.plans.split_jobs import POPULAR_TITLES_SQL, SPLIT_CTE, run_popular_job, run_split_job
from cinerank.session import scratch_path
from cinerank.sources.sinks import publish_messages
from cinerank.sources.tables import load, write_parquet
from cinerank.streaming import jobs
from cinerank.streaming.sinks import latest_per_key, read_batches
from cinerank.streaming.source import read_rating_stream

ONCE = {"availableNow": True}


def message_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """The stored topic read as a stream of files."""
    options = {"maxFilesPerTrigger": str(max_files)} if max_files else {}
    return read_rating_stream(spark, fmt="parquet", options=options,
                              path=f"{tables_dir.rstrip('/')}/rating_messages*.parquet")


# batch audits of delivered messages ---------------------------------------------------

def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = msg.decode_messages(load(spark, tables_dir, "rating_messages"))
    return decoded.select("partition", "offset", "status", "user_id", "movie_id", "rating")


def dedup_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.delivery_report(load(spark, tables_dir, "rating_messages"))


def run_quarantine_job(spark: SparkSession, messages_path: str, dead_letter_path: str) -> DataFrame:
    """Store every distinct message that does not parse, with its reason."""
    write_parquet(msg.quarantine(spark.read.parquet(messages_path)), dead_letter_path)
    return spark.read.parquet(dead_letter_path)


def quarantine_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_quarantine_job(spark, f"{tables_dir}/rating_messages.parquet",
                              f"{scratch_path(spark, 'dead-letter')}/messages")


# producer --------------------------------------------------------------------------------

def run_publish_job(spark: SparkSession, test_path: str, topic: str, fmt: str = "kafka",
                    options: dict[str, str] | None = None, path: str | None = None) -> None:
    """Send every stored test rating to ``topic`` as a keyed text message, in parallel."""
    publish_messages(msg.encode_ratings(spark.read.parquet(test_path)), topic, fmt, options, path)


def publish_test_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish to a Parquet folder standing in for the topic and read it back."""
    out = scratch_path(spark, "publish")
    run_split_job(spark, f"{tables_dir}/ratings.parquet", f"{out}/train", f"{out}/test")
    run_publish_job(spark, f"{out}/test", "ratings", fmt="parquet", path=f"{out}/topic")
    return spark.read.parquet(f"{out}/topic").select("key", "value")


# streaming jobs ------------------------------------------------------------------------------

def _prepared(spark: SparkSession, tables_dir: str, with_model: bool = False) -> str:
    """Split (and optionally fit, save the model and store the popular list) into a new folder."""
    out = scratch_path(spark, "stream")
    run_split_job(spark, f"{tables_dir}/ratings.parquet", f"{out}/train", f"{out}/test")
    jobs.store_known_users(spark.read.parquet(f"{out}/train"), f"{out}/users")
    if with_model:
        run_fit_job(spark, f"{out}/train", f"{out}/test", f"{out}/model").collect()
        run_popular_job(spark, f"{out}/train", f"{tables_dir}/movies.parquet", f"{out}/popular")
    return out


def stream_route_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _prepared(spark, tables_dir)
    known = spark.read.parquet(f"{out}/users")
    q = jobs.start_route_users(message_stream(spark, tables_dir), known, f"{out}/routed", f"{out}/ckpt", ONCE)
    jobs.run_to_end(q)
    schema = "partition int, offset bigint, user_id bigint, movie_id bigint, rating double, is_known boolean"
    return read_batches(spark, f"{out}/routed/rows", schema).drop("batch_id")


def _serve(spark: SparkSession, tables_dir: str) -> str:
    out = _prepared(spark, tables_dir, with_model=True)
    q = jobs.start_serving(message_stream(spark, tables_dir), f"{out}/model", f"{out}/popular",
                           f"{tables_dir}/movies.parquet", f"{out}/answers", f"{out}/dead_letter",
                           f"{out}/ckpt", ONCE, split_root=f"{out}/parts")
    jobs.run_to_end(q)
    return out


def serve_rating_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _serve(spark, tables_dir)
    schema = ("partition int, offset bigint, user_id bigint, rank int, movie_id bigint, title string, "
              "score double, source string")
    return read_batches(spark, f"{out}/answers", schema).drop("batch_id")


def stream_personalised(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _serve(spark, tables_dir)
    schema = "partition int, offset bigint, user_id bigint, rank int, movie_id bigint, score double"
    return read_batches(spark, f"{out}/parts/personalised", schema).drop("batch_id")


def stream_cold_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _serve(spark, tables_dir)
    schema = "partition int, offset bigint, user_id bigint, rank int, movie_id bigint, title string"
    return read_batches(spark, f"{out}/parts/popular", schema).drop("batch_id")


def stream_ingest_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "ingest")
    q = jobs.start_ingest(message_stream(spark, tables_dir), f"{out}/table", f"{out}/dead_letter",
                          f"{out}/ckpt", ONCE)
    jobs.run_to_end(q)
    schema = "partition int, offset bigint, user_id bigint, movie_id bigint, rating double, event_time timestamp"
    return read_batches(spark, f"{out}/table", schema).drop("batch_id")


def stream_movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "movie-stats")
    q = jobs.start_movie_stats(message_stream(spark, tables_dir), f"{out}/updates", f"{out}/ckpt", ONCE)
    jobs.run_to_end(q)
    schema = "movie_id bigint, n_ratings bigint, mean_rating double, min_rating double, max_rating double"
    return latest_per_key(read_batches(spark, f"{out}/updates", schema), ["movie_id"])


def stream_movie_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "hourly")
    q = jobs.start_windowed_movie_counts(message_stream(spark, tables_dir), f"{out}/updates", f"{out}/ckpt",
                                         "1 hour", None, ONCE)
    jobs.run_to_end(q)
    schema = "window_start timestamp, movie_id bigint, n_ratings bigint, n_users bigint, mean_rating double"
    return latest_per_key(read_batches(spark, f"{out}/updates", schema), ["window_start", "movie_id"])


def stream_top_movies_sliding(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Sliding one-hour windows every fifteen minutes; top movies ranked from the final counts."""
    out = scratch_path(spark, "sliding")
    q = jobs.start_windowed_movie_counts(message_stream(spark, tables_dir), f"{out}/updates", f"{out}/ckpt",
                                         "1 hour", "15 minutes", ONCE)
    jobs.run_to_end(q)
    schema = "window_start timestamp, movie_id bigint, n_ratings bigint, n_users bigint, mean_rating double"
    counts = latest_per_key(read_batches(spark, f"{out}/updates", schema), ["window_start", "movie_id"])
    return top_k_per_group(counts, ["window_start"], [F.desc("n_ratings"), F.asc("movie_id")], k) \
        .select("window_start", "rank", "movie_id", "n_ratings")


def stream_new_user_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _prepared(spark, tables_dir)
    known = spark.read.parquet(f"{out}/users")
    q = jobs.start_new_user_rate(message_stream(spark, tables_dir), known, f"{out}/updates", f"{out}/ckpt",
                                 "10 minutes", ONCE)
    jobs.run_to_end(q)
    schema = "window_start timestamp, n_messages bigint, n_new bigint, new_share double"
    return latest_per_key(read_batches(spark, f"{out}/updates", schema), ["window_start"])


# Reference SQL (DuckDB) over the stored tables; streams state their final result. -------

_DECODED = f"""(SELECT topic, "partition", "offset", "key", value, "timestamp", u, m, r,
    CASE WHEN len(f) <> 3 THEN 'fields' WHEN u IS NULL THEN 'user_id' WHEN m IS NULL THEN 'movie_id'
         WHEN r IS NULL THEN 'rating' END AS reason
  FROM (SELECT *, {sql_int("f[1]")} AS u, {sql_int("f[2]")} AS m, {sql_dec("f[3]")} AS r
        FROM (SELECT *, string_split(value, '|') AS f FROM rating_messages)))"""

DECODE_MESSAGES_SQL = f"""
SELECT "partition" AS partition, "offset" AS offset, CASE WHEN reason IS NULL THEN 'ok' ELSE 'invalid' END AS status,
       CASE WHEN reason IS NULL THEN u END AS user_id, CASE WHEN reason IS NULL THEN m END AS movie_id,
       CASE WHEN reason IS NULL THEN r END AS rating
FROM {_DECODED}"""

DEDUP_MESSAGES_SQL = """
WITH o AS (SELECT topic, "partition", "offset", count(*) AS c FROM rating_messages GROUP BY ALL)
SELECT topic, "partition" AS partition, sum(c)::BIGINT AS n_rows, count(*) AS n_messages,
       sum(c)::BIGINT - count(*) AS n_redelivered, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS n_missing
FROM o GROUP BY ALL"""

QUARANTINE_MESSAGES_SQL = f"""
SELECT DISTINCT "partition" AS partition, "offset" AS offset, "key" AS key, value, reason
FROM {_DECODED} WHERE reason IS NOT NULL"""

PUBLISH_TEST_RATINGS_SQL = f"""WITH {SPLIT_CTE}
SELECT CAST(user_id AS VARCHAR) AS key,
       CAST(user_id AS VARCHAR) || '|' || CAST(movie_id AS VARCHAR) || '|' || CAST(rating AS VARCHAR) AS value
FROM test"""

# Each valid message once, with whether its user has training rows.
_ROUTED = f"""{SPLIT_CTE},
valid AS (SELECT DISTINCT topic, "partition", "offset", u AS user_id, m AS movie_id, r AS rating, "timestamp"
          FROM {_DECODED} WHERE reason IS NULL),
routed AS (SELECT *, user_id IN (SELECT user_id FROM train) AS is_known FROM valid)"""

STREAM_ROUTE_USERS_SQL = f"""WITH {_ROUTED}
SELECT "partition" AS partition, "offset" AS offset, user_id, movie_id, rating, is_known FROM routed"""

STREAM_COLD_START_SQL = f"""WITH {_ROUTED},
popular AS ({POPULAR_TITLES_SQL.replace(f"WITH {SPLIT_CTE},", "WITH")})
SELECT "partition" AS partition, "offset" AS offset, user_id, rank, popular.movie_id, title
FROM routed, popular WHERE NOT is_known"""

STREAM_INGEST_MESSAGES_SQL = f"""
SELECT DISTINCT "partition" AS partition, "offset" AS offset, u AS user_id, m AS movie_id, r AS rating,
       "timestamp" AS event_time
FROM {_DECODED} WHERE reason IS NULL"""

STREAM_MOVIE_RATING_STATS_SQL = f"""
WITH v AS (SELECT DISTINCT topic, "partition", "offset", m AS movie_id, r AS rating FROM {_DECODED} WHERE reason IS NULL)
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM v GROUP BY movie_id"""


def _bucket(seconds: int, back: str = "0") -> str:
    return f"to_timestamp(floor(epoch(\"timestamp\") / {seconds}) * {seconds} - {back})"


STREAM_MOVIE_COUNTS_HOURLY_SQL = f"""
WITH v AS (SELECT DISTINCT topic, "partition", "offset", u AS user_id, m AS movie_id, r AS rating, "timestamp"
           FROM {_DECODED} WHERE reason IS NULL)
SELECT {_bucket(3600)} AS window_start, movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating
FROM v GROUP BY ALL"""

STREAM_TOP_MOVIES_SLIDING_SQL = f"""
WITH v AS (SELECT DISTINCT topic, "partition", "offset", m AS movie_id, "timestamp" FROM {_DECODED} WHERE reason IS NULL),
w AS (SELECT {_bucket(900, "k * 900")} AS window_start, movie_id FROM v, (SELECT unnest([0, 1, 2, 3]) AS k)),
c AS (SELECT window_start, movie_id, count(*) AS n_ratings FROM w GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n_ratings DESC, movie_id) AS INTEGER)
             AS rank FROM c)
SELECT window_start, rank, movie_id, n_ratings FROM r WHERE rank <= 3"""

STREAM_NEW_USER_RATE_SQL = f"""WITH {_ROUTED}
SELECT {_bucket(600)} AS window_start, count(*) AS n_messages, count(*) FILTER (WHERE NOT is_known) AS n_new,
       count(*) FILTER (WHERE NOT is_known) / count(*) AS new_share
FROM routed GROUP BY ALL"""

# Personalised answers: the served model's lists (see model_jobs) per known message.

STREAM_PERSONALISED_SQL = f"""WITH {SERVED_LISTS_CTES},
valid AS (SELECT DISTINCT topic, "partition", "offset", u AS user_id FROM {_DECODED} WHERE reason IS NULL)
SELECT "partition" AS partition, "offset" AS offset, v.user_id, rank, movie_id, score
FROM valid v JOIN lists l ON v.user_id = l.user_id"""

SERVE_RATING_STREAM_SQL = f"""WITH {_ROUTED.replace(SPLIT_CTE + ",", SERVED_LISTS_CTES + ",", 1)},
popular AS ({POPULAR_TITLES_SQL.replace(f"WITH {SPLIT_CTE},", "WITH")})
SELECT "partition" AS partition, "offset" AS offset, r.user_id, l.rank, l.movie_id, m.title, l.score, 'model' AS source
FROM routed r JOIN lists l ON r.user_id = l.user_id LEFT JOIN movies m ON l.movie_id = m.movie_id WHERE is_known
UNION ALL
SELECT "partition", "offset", user_id, rank, popular.movie_id, title, NULL::DOUBLE, 'popular'
FROM routed, popular WHERE NOT is_known"""
