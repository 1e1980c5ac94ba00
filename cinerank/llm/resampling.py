"""Importance resampling towards a target: the documents most like a target's texts, with chance.

Every text is a bag of hashed word n-grams. A bucket's gain says how much more frequent it is
in the target than in the documents; a document's weight is the sum of its gains, and a
random term that only depends on its id makes the highest scores a weighted draw without
replacement. The cutoff of the draw is found by halving the range of scores, and then of the
ids tied at the cutoff, with one exact count for each step; only the drawn rows are sorted.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.words import let, words
from cinerank.session import scratch_path


def features(text: Column, max_n: int = 1) -> Column:
    """All runs of 1 to ``max_n`` consecutive words, joined by one space; null has none."""
    if max_n == 1:
        return words(text)

    def runs(own: Column) -> Column:
        sizes = F.sequence(F.lit(1), F.least(F.lit(max_n), F.size(own)))
        return F.when(F.size(own) == 0, own).otherwise(F.flatten(F.transform(sizes, lambda n: F.transform(
            F.sequence(F.lit(1), F.size(own) - n + 1), lambda i: F.array_join(F.slice(own, i, n), " ")))))

    return let(words(text), runs)


def bucket_counts(rows: DataFrame, text_col: str, buckets: int, max_n: int) -> dict[int, int]:
    """Number of features in each bucket; at most ``buckets`` entries."""
    found = rows.select(F.explode(features(F.col(text_col), max_n)).alias("feature"))
    return dict(found.groupBy((F.crc32("feature") % buckets).alias("bucket")).count().collect())


def bucket_gains(docs: DataFrame, target: DataFrame, text_col: str = "text", buckets: int = 10_000,
                 max_n: int = 1) -> list[int]:
    """For each bucket the floor of 1000 times the log ratio of its smoothed shares in target and documents."""
    own, wanted = bucket_counts(docs, text_col, buckets, max_n), bucket_counts(target, text_col, buckets, max_n)
    n_own, n_wanted = sum(own.values()) + buckets, sum(wanted.values()) + buckets
    return [math.floor(1000 * math.log((wanted.get(b, 0) + 1) * n_own / ((own.get(b, 0) + 1) * n_wanted)))
            for b in range(buckets)]


def _noise(id_col: str, seed: int) -> Column:
    """The floor of 1000 times a Gumbel variate that is fixed by the row's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def score_documents(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    buckets: int = 10_000, max_n: int = 1, seed: int = 2024) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` for every row of ``docs``."""
    gains = F.from_json(F.lit(json.dumps(bucket_gains(docs, target, text_col, buckets, max_n))), "array<bigint>")
    found = F.transform(features(F.col(text_col), max_n), lambda f: F.get(gains, (F.crc32(f) % buckets).cast("int")))
    n = F.size("gains").cast("bigint")
    n_words = n if max_n == 1 else F.size(words(F.col(text_col))).cast("bigint")
    return docs.select(id_col, text_col, found.alias("gains")).select(
        F.col(id_col).alias("doc_id"), n_words.alias("n_words"), n.alias("n_features"),
        F.aggregate("gains", F.lit(0).cast("bigint"), lambda total, x: total + x).alias("weight"),
        _noise(id_col, seed).alias("noise")) \
        .select("doc_id", "n_words", "n_features", "weight", (F.col("weight") + F.col("noise")).alias("score"))


def _halve(rows: DataFrame, value: str, wanted: int) -> int:
    """The smallest ``v`` for which at least ``wanted`` rows have ``value <= v``; one exact count for each step."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        middle = (low + high) // 2
        if rows.where(F.col(value) <= middle).count() >= wanted:
            high = middle
        else:
            low = middle + 1
    return low


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, id_col: str = "doc_id",
             text_col: str = "text", buckets: int = 10_000, max_n: int = 1, seed: int = 2024) -> DataFrame:
    """Draw ``floor(percent * N / 100)`` of the ``N`` documents with at least ``min_words`` words.

    Returns every row's ``doc_id, n_features, weight, score, rank``; ``rank`` is null for rows
    that were not drawn. Scores rank from high to low, ties by ascending id, null ids last.
    Ids must be whole numbers. Repeated rows each take part, with equal scores and ranks that
    follow each other. Texts that are null or have no words get weight 0 and are never drawn
    unless ``min_words`` is 0.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "scores")
    last = F.lit(2 ** 63 - 1)
    score_documents(docs, target, id_col, text_col, buckets, max_n, seed) \
        .withColumn("below", -F.col("score")).withColumn("tie", F.coalesce(F.col("doc_id").cast("bigint"), last)) \
        .write.parquet(path)
    scored = spark.read.parquet(path)
    able = scored.where(F.col("n_words") >= min_words)
    drawn = able.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not drawn:
        return scored.select(*columns, F.lit(None).cast("bigint").alias("rank"))

    cut = _halve(able, "below", drawn)
    tied = able.where(F.col("below") == cut)
    last_id = _halve(tied, "tie", drawn - able.where(F.col("below") < cut).count())
    chosen = (F.col("n_words") >= min_words) & (
        (F.col("below") < cut) | ((F.col("below") == cut) & (F.col("tie") <= last_id)))
    return _ranked(scored.where(chosen), drawn).select(*columns, "rank") \
        .unionByName(scored.where(~chosen).select(*columns, F.lit(None).cast("bigint").alias("rank")))


def _ranked(rows: DataFrame, drawn: int) -> DataFrame:
    """``rows`` with their place by ``below, tie``; places beyond ``drawn``, which only repeated rows take, are null.

    Rows are range-partitioned and sorted; a row's place is its place in its partition plus
    the sizes of the partitions before.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "ranks")
    # The identifier counts rows in its lower 33 bits and partitions above.
    rows.repartitionByRange("below", "tie").sortWithinPartitions("below", "tie") \
        .withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    placed = spark.read.parquet(path).withColumn("part", F.shiftright("place", 33))
    starts, total = [], 0
    for part, n in sorted(placed.groupBy("part").count().collect()):
        starts.append((part, total))
        total += n
    # One row for each partition.
    offsets = F.broadcast(spark.createDataFrame(starts, "part bigint, start bigint"))
    rank = F.col("start") + F.col("place").bitwiseAND(2 ** 33 - 1) + 1
    return placed.join(offsets, "part").withColumn("rank", F.when(rank <= drawn, rank))
