"""Structured Streaming jobs over the rating topic.

Every job reads the topic as a stream and answers each message identified
by ``(topic, partition, offset)`` once.  A ledger of handled keys skips
redelivered copies however late they come, and no message is too late to
count.  Every micro-batch is written idempotently by batch id.  Progress and operator state live in
the caller's checkpoint folder, so a stopped job resumes where it stopped
and a replayed batch rewrites the same output.

``trigger`` is passed to ``DataStreamWriter.trigger``: the serving default is
a micro-batch every five seconds; ``{"availableNow": True}`` drains what is
there and stops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinerank.operators import recommend
from cinerank.operators.messages import decode_messages
from cinerank.operators.rank_one import FactorModel
from cinerank.sources.models import load_model, only_users
from cinerank.sources.tables import read_table
from cinerank.streaming.sinks import KeyLedger, write_batch

SERVING_TRIGGER = {"processingTime": "5 seconds"}


def store_known_users(train: DataFrame, path: str) -> None:
    """Write the distinct training users once, for the routing joins of every batch."""
    train.select("user_id").distinct().write.mode("overwrite").parquet(path)


def route_batch(valid: DataFrame, known_users: DataFrame) -> DataFrame:
    """Add ``is_known`` (the user has training rows) to the messages of one micro-batch.

    The user table is first reduced to the batch's distinct users with a
    semi-join whose small side (the batch) adaptive execution broadcasts
    after measuring it, so the large table is scanned but never shuffled.
    """
    batch_users = valid.select("user_id").distinct()
    known = (known_users.select("user_id").join(batch_users, "user_id", "left_semi")
             .withColumn("_known", F.lit(True)))
    return (valid.join(known, "user_id", "left")
            .withColumn("is_known", F.coalesce(F.col("_known"), F.lit(False))).drop("_known"))


def known_users(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Requests whose user has training rows (a semi-join; repeats kept)."""
    return requests.join(users.select("user_id"), "user_id", "left_semi")


def new_users(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Requests whose user has no training rows (the anti-join complement)."""
    return requests.join(users.select("user_id"), "user_id", "left_anti")


def _start(df: DataFrame, handler, checkpoint: str, trigger: dict, mode: str = "append",
           name: str | None = None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return w.trigger(**trigger).start()


# routing and ingestion --------------------------------------------------------------

ROUTE_COLUMNS = ["partition", "offset", "user_id", "movie_id", "rating", "is_known"]


def start_route_users(stream: DataFrame, known_users: DataFrame, out_root: str, checkpoint: str,
                      trigger: dict = SERVING_TRIGGER) -> StreamingQuery:
    """Route each distinct valid message; every batch is written under ``out_root``."""
    ledger = KeyLedger(f"{out_root}/_keys")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        fresh = None
        try:
            if batch.isEmpty():
                return
            fresh = ledger.fresh(batch, batch_id).persist()
            valid = fresh.where(F.col("status") == "ok")
            write_batch(route_batch(valid, known_users).select(*ROUTE_COLUMNS), f"{out_root}/rows", batch_id)
            ledger.record(fresh, batch_id)
        finally:
            for df in (fresh, batch):
                if df is not None:
                    df.unpersist()

    return _start(decode_messages(stream), handle, checkpoint, trigger)


INGEST_COLUMNS = ["partition", "offset", "user_id", "movie_id", "rating", "event_time"]


def start_ingest(stream: DataFrame, table_root: str, dead_letter_root: str, checkpoint: str,
                 trigger: dict = SERVING_TRIGGER) -> StreamingQuery:
    """Append each distinct valid message to ``table_root`` once; invalid ones to the dead letters.

    Redelivered copies are recognised by key against a ledger of handled
    messages, so a copy is skipped however late it arrives.
    """
    decoded = decode_messages(stream)
    ledger = KeyLedger(f"{table_root}_keys")

    def handle(raw: DataFrame, batch_id: int) -> None:
        raw = raw.persist()
        batch = None
        try:
            if raw.isEmpty():
                return
            batch = ledger.fresh(raw, batch_id).persist()
            good = batch.where(F.col("status") == "ok").select(
                "partition", "offset", "user_id", "movie_id", "rating", F.col("timestamp").alias("event_time"))
            write_batch(good, table_root, batch_id)
            write_batch(batch.where(F.col("status") == "invalid")
                        .select("topic", "partition", "offset", "key", "value", "reason"), dead_letter_root, batch_id)
            ledger.record(batch, batch_id)
        finally:
            for df in (batch, raw):
                if df is not None:
                    df.unpersist()

    return _start(decoded, handle, checkpoint, trigger)


# running aggregates -------------------------------------------------------------------

def _start_totals(stream: DataFrame, out_root: str, checkpoint: str, trigger: dict, partial, total,
                  keys: list[str]) -> StreamingQuery:
    """Keep totals per key that are exact however late and in whatever batches messages come.

    Each batch stores the partial sums of its new messages (``partial``).  The keys it
    touches are then summed over all stored batches (``total``) and written as updated rows.
    """
    ledger = KeyLedger(f"{out_root}_keys")
    parts = f"{out_root}_parts"

    def handle(raw: DataFrame, batch_id: int) -> None:
        raw = raw.persist()
        fresh = None
        try:
            if raw.isEmpty():
                return
            fresh = ledger.fresh(raw, batch_id).persist()
            write_batch(partial(fresh.where(F.col("status") == "ok")), parts, batch_id)
            stored = raw.sparkSession.read.parquet(parts).where(F.col("batch_id") <= batch_id)
            touched = stored.where(F.col("batch_id") == batch_id).select(*keys).distinct()
            write_batch(total(stored.join(touched, keys, "left_semi").groupBy(*keys)), out_root, batch_id)
            ledger.record(fresh, batch_id)
        finally:
            for df in (fresh, raw):
                if df is not None:
                    df.unpersist()

    return _start(decode_messages(stream), handle, checkpoint, trigger)


_COUNT = "sum(n) AS n_ratings"
_MEAN = "sum(total) / sum(n) AS mean_rating"
_SUMS = ["count(*) AS n", "sum(rating) AS total"]


def _sums(*expressions: str) -> list[Column]:
    return [F.expr(e) for e in expressions]


def start_movie_stats(stream: DataFrame, out_root: str, checkpoint: str,
                      trigger: dict = SERVING_TRIGGER) -> StreamingQuery:
    """Running count, mean, min and max rating per movie; updated rows each batch."""
    return _start_totals(
        stream, out_root, checkpoint, trigger,
        lambda valid: valid.groupBy("movie_id").agg(*_sums(*_SUMS, "min(rating) AS low", "max(rating) AS high")),
        lambda movies: movies.agg(*_sums(_COUNT, _MEAN, "min(low) AS min_rating", "max(high) AS max_rating")),
        ["movie_id"])


def start_windowed_movie_counts(stream: DataFrame, out_root: str, checkpoint: str, length: str = "1 hour",
                                slide: str | None = None, trigger: dict = SERVING_TRIGGER) -> StreamingQuery:
    """Per event-time window and movie: messages, distinct users and mean rating."""
    window = F.window("timestamp", length, slide) if slide else F.window("timestamp", length)
    return _start_totals(
        stream, out_root, checkpoint, trigger,
        lambda valid: valid.groupBy(window.alias("w"), "movie_id", "user_id").agg(*_sums(*_SUMS))
        .select(F.col("w.start").alias("window_start"), "movie_id", "user_id", "n", "total"),
        lambda windows: windows.agg(*_sums(_COUNT, "count(DISTINCT user_id) AS n_users", _MEAN)),
        ["window_start", "movie_id"])


def start_new_user_rate(stream: DataFrame, known_users: DataFrame, out_root: str, checkpoint: str,
                        length: str = "10 minutes", trigger: dict = SERVING_TRIGGER) -> StreamingQuery:
    """Per event-time window: messages, and the share of them from users without training rows."""
    return _start_totals(
        stream, out_root, checkpoint, trigger,
        lambda valid: route_batch(valid, known_users).groupBy(F.window("timestamp", length).alias("w"))
        .agg(F.count("*").alias("n"), F.count_if(~F.col("is_known")).alias("new"))
        .select(F.col("w.start").alias("window_start"), "n", "new"),
        lambda windows: windows.agg(F.sum("n").alias("n_messages"), F.sum("new").alias("n_new"),
                                    (F.sum("new") / F.sum("n")).alias("new_share")),
        ["window_start"])


# serving ----------------------------------------------------------------------------------

def personalised_answers(requests: DataFrame, model: FactorModel, k: int = 5) -> DataFrame:
    """One full top-k list per request of a user the model knows."""
    lists = recommend.recommend_for_users(model, requests.select("user_id"), k)
    return requests.select("partition", "offset", "user_id").join(lists, "user_id") \
        .select("partition", "offset", "user_id", "rank", "movie_id", "score")


def popular_answers(requests: DataFrame, popular: DataFrame, k: int = 5) -> DataFrame:
    """The popular list once per request: each request takes ranks 1..k and joins the
    (at most k-row, broadcast) list on rank, so a gap in ranks stays a gap."""
    slots = requests.select("partition", "offset", "user_id",
                            F.explode(F.sequence(F.lit(1), F.lit(k))).alias("rank"))
    return slots.join(F.broadcast(popular.select("rank", "movie_id", "title")), "rank") \
        .select("partition", "offset", "user_id", "rank", "movie_id", "title")


ANSWER_COLUMNS = ["partition", "offset", "user_id", "rank", "movie_id", "title", "score", "source"]


def start_serving(stream: DataFrame, model_path: str, popular_path: str,
                  movies_path: str, answers_root: str, dead_letter_root: str, checkpoint: str,
                  trigger: dict = SERVING_TRIGGER, k: int = 5, split_root: str | None = None) -> StreamingQuery:
    """Answer every message: the model's list for known users, the popular list for new ones.

    The model served from ``model_path`` is looked up in every micro-batch, so a model
    saved there takes effect at the next batch while a running one keeps its own, and
    only the vectors near the batch's users are read.  Known users are those
    of the loaded model, so every message gets one of the two lists.
    ``split_root`` optionally also stores the personalised and popular parts.
    """
    decoded = decode_messages(stream)
    spark = stream.sparkSession
    ledger = KeyLedger(f"{answers_root}_keys")

    def handle(raw: DataFrame, batch_id: int) -> None:
        raw = raw.persist()
        batch = None
        requests = None
        answers = None
        try:
            if raw.isEmpty():
                return
            batch = ledger.fresh(raw, batch_id).persist()
            write_batch(batch.where(F.col("status") == "invalid")
                        .select("topic", "partition", "offset", "key", "value", "reason"), dead_letter_root, batch_id)
            valid = batch.where(F.col("status") == "ok")
            model = only_users(load_model(spark, model_path), valid)
            requests = route_batch(valid,
                                   model.userFactors.select(F.col("id").cast("long").alias("user_id"))).persist()
            movies = read_table(spark, movies_path).groupBy("movie_id").agg(F.min("title").alias("title"))
            known = personalised_answers(requests.where(F.col("is_known")), model, k)
            new = popular_answers(requests.where(~F.col("is_known")), read_table(spark, popular_path), k)
            answers = (known.join(movies, "movie_id", "left").withColumn("source", F.lit("model"))
                       .unionByName(new.withColumn("score", F.lit(None).cast("double"))
                                    .withColumn("source", F.lit("popular")))
                       .select(*ANSWER_COLUMNS)).persist()
            write_batch(answers, answers_root, batch_id)
            if split_root:
                write_batch(answers.where(F.col("source") == "model")
                            .select("partition", "offset", "user_id", "rank", "movie_id", "score"),
                            f"{split_root}/personalised", batch_id)
                write_batch(answers.where(F.col("source") == "popular")
                            .select("partition", "offset", "user_id", "rank", "movie_id", "title"),
                            f"{split_root}/popular", batch_id)
            ledger.record(batch, batch_id)
        finally:
            for df in (answers, requests, batch, raw):
                if df is not None:
                    df.unpersist()

    return _start(decoded, handle, checkpoint, trigger)


def run_to_end(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait for an ``availableNow`` query to drain its input, raising its error if any."""
    query.awaitTermination(timeout_s)
    error = query.exception()
    # Stopping a finished query waits until it is deregistered, so the same
    # checkpoint can be resumed right away.
    query.stop()
    if error is not None:
        raise error

