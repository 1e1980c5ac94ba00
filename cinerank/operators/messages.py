"""Rating messages ``userId|movieId|rating`` on a topic: decode, audit, encode.

The same column logic serves batch tables and streams.  A message is
identified by ``(topic, partition, offset)``; redelivered copies are
identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.messages import decoded, encode_value

MESSAGE_KEY = ["topic", "partition", "offset"]


def decode_messages(messages: DataFrame) -> DataFrame:
    """Messages plus ``status`` ('ok'/'invalid'), ``reason`` and the parsed fields."""
    d = decoded(F.col("value"))
    return messages.select(
        "*",
        F.when(d["reason"].isNull(), "ok").otherwise("invalid").alias("status"),
        d["reason"].alias("reason"),
        d["user_id"].alias("user_id"),
        d["movie_id"].alias("movie_id"),
        d["rating"].alias("rating"),
    )


def valid_messages(messages: DataFrame) -> DataFrame:
    return decode_messages(messages).where(F.col("status") == "ok")


def quarantine(messages: DataFrame) -> DataFrame:
    """One row per distinct invalid message with the reason it fails."""
    bad = decode_messages(messages).where(F.col("status") == "invalid").dropDuplicates(MESSAGE_KEY)
    return bad.select("partition", "offset", "key", "value", "reason")


def delivery_report(messages: DataFrame) -> DataFrame:
    """Per topic partition: deliveries, distinct offsets, redeliveries and gaps."""
    per_offset = messages.groupBy(*MESSAGE_KEY).agg(F.count("*").alias("c"))
    return (per_offset.groupBy("topic", "partition").agg(
        F.sum("c").cast("bigint").alias("n_rows"),
        F.count("*").alias("n_messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"))
        .select("topic", "partition", "n_rows", "n_messages",
                (F.col("n_rows") - F.col("n_messages")).alias("n_redelivered"),
                "min_offset", "max_offset",
                (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_messages")).alias("n_missing")))


def encode_ratings(rows: DataFrame) -> DataFrame:
    """``key, value`` messages for rating rows; a null field is an error, as skipping it would lose a rating."""
    complete = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("rating").isNotNull()
    value = encode_value(F.col("user_id"), F.col("movie_id"), F.col("rating"))
    return rows.select(F.col("user_id").cast("string").alias("key"),
                       F.when(complete, value).otherwise(F.raise_error(F.lit("a rating to publish has a null field")))
                       .alias("value"))
