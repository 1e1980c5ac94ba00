"""Idempotent micro-batch sinks.

Each micro-batch is written to its own ``batch_id=N`` folder with overwrite,
so a batch replayed after a failure replaces its own output instead of
adding to it.  Together with the query checkpoint (which replays a batch
with the same offsets and state) this gives exactly-once output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batch outputs under ``root`` (empty with ``schema`` when none were written)."""
    try:
        return spark.read.parquet(root)
    except Exception as err:  # no batch folder yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema + ", batch_id int")
        raise


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row of every key across update batches (highest ``batch_id``)."""
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return updates.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n", "batch_id")


class KeyLedger:
    """Message keys already handled, stored by range of offsets and micro-batch.

    ``fresh`` keeps the rows of a batch whose ``(topic, partition, offset)`` no
    earlier batch handled, each key once, however late a copy arrives.  Only the
    offset ranges that the batch touches are read, by their own folders, and only
    from earlier batch ids, so a replayed batch is judged exactly as the first time
    and rewrites the same output.
    """

    KEYS = ["topic", "partition", "offset"]

    def __init__(self, root: str, range_size: int = 1_000_000):
        self.root = root
        self.range = F.floor(F.col("offset") / range_size)

    def _ranges(self, batch: DataFrame) -> list[int]:
        """The offset ranges of a batch: a few for each topic partition at most."""
        return sorted(r[0] for r in batch.select(self.range).distinct().collect())

    def fresh(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Rows of ``batch`` (persist it first: it is read twice) not handled before."""
        once = batch.dropDuplicates(self.KEYS)
        for r in self._ranges(batch):
            stored = read_batches(batch.sparkSession, f"{self.root}/range={r}", "topic string, partition int, offset bigint")
            once = once.join(stored.where(F.col("batch_id") < batch_id).select(*self.KEYS), self.KEYS, "left_anti")
        return once

    def record(self, handled: DataFrame, batch_id: int) -> None:
        for r in self._ranges(handled):
            write_batch(handled.where(self.range == r).select(*self.KEYS), f"{self.root}/range={r}", batch_id)
