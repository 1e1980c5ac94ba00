"""Serving a rating stream: exactly one answer per message, across restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from cinerank.operators import factorization as fz
from cinerank.operators import popularity
from cinerank.schemas import MESSAGES
from cinerank.sources.models import save_model
from cinerank.streaming import jobs
from cinerank.streaming.sinks import read_batches
from cinerank.streaming.source import read_rating_stream

T0 = dt.datetime(2027, 1, 8, tzinfo=dt.timezone.utc)
ANSWERS = ("partition int, offset bigint, user_id bigint, rank int, movie_id bigint, title string, "
           "score double, source string")


def message(offset, value, seconds, partition=0):
    return (value.split("|")[0], value, "ratings", partition, offset, T0 + dt.timedelta(seconds=seconds))


def write_messages(spark, folder, name, rows):
    spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def setup_serving(spark, root, reg=1.0):
    # Users 1 and 2 are known; ten movies with a clear popularity order.
    rows = [(u, m, float(1 + (u * m) % 5)) for u in (1, 2, 3) for m in range(1, 11)]
    rows += [(4, m, 4.0) for m in range(1, 4)]
    train = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    train.write.mode("overwrite").parquet(f"{root}/train")
    movies = spark.createDataFrame([(m, f"Movie {m}") for m in range(1, 11)], "movie_id long, title string")
    movies.write.mode("overwrite").parquet(f"{root}/movies")
    popularity.popular_titles(train, movies, 5).write.mode("overwrite").parquet(f"{root}/popular")
    save_model(fz.fit(train, rank=1, max_iter=10, reg_param=reg), f"{root}/model")
    return train


def start(spark, root):
    stream = read_rating_stream(spark, fmt="parquet", options={"maxFilesPerTrigger": "1"},
                                path=f"{root}/topic/*")
    q = jobs.start_serving(stream, f"{root}/model", f"{root}/popular", f"{root}/movies",
                           f"{root}/answers", f"{root}/dead", f"{root}/ckpt", {"availableNow": True})
    jobs.run_to_end(q)


def test_one_answer_per_message_across_restarts(spark, scratch):
    setup_serving(spark, scratch)
    write_messages(spark, f"{scratch}/topic", "b1", [
        message(0, "1|5|4.0", 1), message(1, "1|6|3.0", 2), message(2, "1000001|5|2.5", 3)])
    write_messages(spark, f"{scratch}/topic", "b2", [
        message(3, "2|5|4.0", 10), message(4, "1000002|7|1.0", 11), message(5, "bad", 12),
        message(0, "1|5|4.0", 1)])  # a redelivered copy of the first message
    start(spark, scratch)
    answers = read_batches(spark, f"{scratch}/answers", ANSWERS)
    assert answers.count() == 25
    by_source = {r["source"]: r["count"] for r in answers.groupBy("source").count().collect()}
    assert by_source == {"model": 15, "popular": 10}
    assert answers.where(F.col("source") == "popular").where(F.col("score").isNotNull()).count() == 0
    assert read_batches(spark, f"{scratch}/dead", "value string").count() == 1

    # A restart from the checkpoint adds nothing.
    start(spark, scratch)
    assert read_batches(spark, f"{scratch}/answers", ANSWERS).count() == 25

    # Forget that the last batch committed: it is replayed and rewrites its own output.
    last = max(int(n) for n in os.listdir(f"{scratch}/ckpt/commits") if n.isdigit())
    os.remove(f"{scratch}/ckpt/commits/{last}")
    if os.path.exists(f"{scratch}/ckpt/commits/.{last}.crc"):
        os.remove(f"{scratch}/ckpt/commits/.{last}.crc")
    start(spark, scratch)
    assert read_batches(spark, f"{scratch}/answers", ANSWERS).count() == 25


def test_replaced_model_takes_effect(spark, scratch):
    train = setup_serving(spark, scratch, reg=1.0)
    write_messages(spark, f"{scratch}/topic", "b1", [message(0, "1|5|4.0", 1)])
    start(spark, scratch)
    replacement = fz.fit(train, rank=1, max_iter=10, reg_param=0.01)
    save_model(replacement, f"{scratch}/model")
    write_messages(spark, f"{scratch}/topic", "b2", [message(1, "1|6|3.0", 5)])
    start(spark, scratch)
    answers = read_batches(spark, f"{scratch}/answers", ANSWERS)
    second = {r["rank"]: r["score"] for r in answers.where(F.col("offset") == 1).collect()}
    from cinerank.operators import recommend
    want = {r["rank"]: r["score"] for r in recommend.recommend_for_users(
        replacement, spark.createDataFrame([(1,)], "user_id long"), 5).collect()}
    assert second == want


def test_stream_stats_do_not_depend_on_batching(spark, scratch, small_tables):
    from cinerank.operators.messages import valid_messages
    msgs = spark.read.parquet(f"{small_tables}/rating_messages.parquet")
    # The same messages cut into three consecutive offset ranges of every topic
    # partition (as a message bus hands them out), read one range per micro-batch.
    cuts = [(0, 40), (40, 80), (80, 1 << 62)]
    for i, (lo, hi) in enumerate(cuts):
        msgs.where((F.col("offset") >= lo) & (F.col("offset") < hi)) \
            .write.mode("overwrite").parquet(f"{scratch}/topic/part{i}")
    stream = read_rating_stream(spark, fmt="parquet", options={"maxFilesPerTrigger": "1"},
                                path=f"{scratch}/topic/*")
    q = jobs.start_movie_stats(stream, f"{scratch}/updates", f"{scratch}/ckpt", {"availableNow": True})
    jobs.run_to_end(q)
    from cinerank.streaming.sinks import latest_per_key
    got = latest_per_key(read_batches(spark, f"{scratch}/updates", "movie_id long"), ["movie_id"])
    want = (valid_messages(msgs).dropDuplicates(["topic", "partition", "offset"]).groupBy("movie_id")
            .agg(F.count("*").alias("n"), F.avg("rating").alias("m")))
    g = {r["movie_id"]: (r["n_ratings"], round(r["mean_rating"], 9)) for r in got.collect()}
    w = {r["movie_id"]: (r["n"], round(r["m"], 9)) for r in want.collect()}
    assert g == w


def test_ingest_keeps_late_originals_and_skips_late_copies(spark, scratch):
    write_messages(spark, f"{scratch}/topic", "b1", [message(0, "1|5|4.0", 0), message(1, "2|5|3.0", 86400)])
    # A day later in event time: a copy of offset 0, and an original whose clock is a day behind.
    write_messages(spark, f"{scratch}/topic", "b2", [message(0, "1|5|4.0", 2 * 86400), message(2, "3|6|2.0", -86400),
                                                     message(3, "4|6|x", 10)])
    stream = read_rating_stream(spark, fmt="parquet", options={"maxFilesPerTrigger": "1"},
                                path=f"{scratch}/topic/*")
    jobs.run_to_end(jobs.start_ingest(stream, f"{scratch}/table", f"{scratch}/dead", f"{scratch}/ckpt",
                                      {"availableNow": True}))
    stored = sorted(r["offset"] for r in read_batches(spark, f"{scratch}/table", "offset long").collect())
    assert stored == [0, 1, 2]
    assert [r["offset"] for r in read_batches(spark, f"{scratch}/dead", "offset long").collect()] == [3]


def test_totals_count_topic_partitions_that_lag_behind(spark, scratch, small_tables):
    from cinerank.operators.messages import valid_messages
    from cinerank.streaming.sinks import latest_per_key
    msgs = spark.read.parquet(f"{small_tables}/rating_messages.parquet")
    for r in msgs.select("partition").distinct().collect():
        msgs.where(F.col("partition") == r[0]).coalesce(1).write.parquet(f"{scratch}/topic/p{r[0]}")
    stream = read_rating_stream(spark, fmt="parquet", options={"maxFilesPerTrigger": "1"}, path=f"{scratch}/topic/*")
    jobs.run_to_end(jobs.start_windowed_movie_counts(stream, f"{scratch}/out", f"{scratch}/ckpt", trigger={"availableNow": True}))
    got = latest_per_key(read_batches(spark, f"{scratch}/out", "movie_id long"), ["window_start", "movie_id"])
    want = (valid_messages(msgs).dropDuplicates(["topic", "partition", "offset"])
            .groupBy(F.date_trunc("hour", "timestamp").alias("w"), "movie_id")
            .agg(F.count("*").alias("n"), F.countDistinct("user_id").alias("u")))
    assert {(r["window_start"], r["movie_id"], r["n_ratings"], r["n_users"]) for r in got.collect()} \
        == {tuple(r) for r in want.collect()}


def test_a_copy_a_thousand_batches_later_is_skipped(spark, scratch):
    from cinerank.streaming.sinks import KeyLedger
    ledger = KeyLedger(f"{scratch}/keys", range_size=10)
    batch = spark.createDataFrame([("t", 0, 5), ("t", 0, 5), ("t", 1, 25)], "topic string, partition int, offset long")
    assert ledger.fresh(batch, 0).count() == 2
    ledger.record(batch, 0)
    assert ledger.fresh(batch.union(spark.createDataFrame([("t", 0, 6)], batch.schema)), 1000).collect() == [("t", 0, 6)]
    assert ledger.fresh(batch, 0).count() == 2
