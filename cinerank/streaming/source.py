"""The rating topic as a stream (or a batch table of delivered messages)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.schemas import MESSAGES


def read_rating_stream(spark: SparkSession, fmt: str = "kafka", topics: str | None = None,
                       options: dict[str, str] | None = None, path: str | None = None) -> DataFrame:
    """A streaming DataFrame of ``key, value, topic, partition, offset, timestamp``.

    ``fmt='kafka'`` subscribes to ``topics`` with the caller's ``kafka.*``
    options; any file format reads files of already-delivered messages from
    ``path`` (a folder or glob) with the declared message schema.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        raw = spark.readStream.format("kafka").option("subscribe", topics).options(**opts).load()
        return raw.select(F.col("key").cast("string"), F.col("value").cast("string"), "topic", "partition",
                          "offset", "timestamp")
    return spark.readStream.schema(MESSAGES).format(fmt).options(**opts).load(path)
