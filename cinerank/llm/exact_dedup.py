"""Exact de-duplication by sorting content.

Rows are range-partitioned on a bounded key of their text (its first characters
and its SHA-256), so the sampled splitters stay small however long the texts are.
Inside a partition an external sort places equal texts next to each other, and the
run of rows whose whole text equals its neighbour's keeps one row.

A group of copies larger than a fraction of a partition is dealt over several
partitions by id first; the runs it leaves are merged afterwards. There are at most
``4 * partitions`` such groups, so the table that describes them is always small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.joins import keep_marked

PREFIX_CHARS = 16


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    keep: str = "largest") -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical; null counts as the empty text. ``keep`` names
    which id of a group stays, ``largest`` or ``smallest``. A null id stays only
    when the whole group has none, and of repeated rows with that id exactly one is
    kept. Other input columns are ignored, whatever their names.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")) \
        .withColumn("text_sha256", F.sha2("text", 256))
    order = F.desc_nulls_last("doc_id") if keep == "largest" else F.asc_nulls_last("doc_id")
    best = F.max if keep == "largest" else F.min

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    limit = max(1, docs.count() // (4 * partitions))
    hot = texts.groupBy("text_sha256").count().where(F.col("count") > limit) \
        .select("text_sha256", F.ceil(F.col("count") / limit).alias("parts"))

    run = Window.partitionBy("head", "text_sha256", "part", "text").orderBy(order)
    whole = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = texts.join(F.broadcast(hot), "text_sha256", "left") \
        .withColumn("part", F.when(F.col("parts").isNotNull(), F.pmod(F.xxhash64("doc_id"), F.col("parts")))) \
        .withColumn("head", F.substring("text", 1, PREFIX_CHARS)) \
        .repartitionByRange("head", "text_sha256", "part") \
        .select("doc_id", "text_sha256", "part", F.row_number().over(run).alias("place"),
                F.first("doc_id").over(whole).alias("run_id"), F.count(F.lit(1)).over(whole).alias("run_size")) \
        .checkpoint()

    merged = runs.where(F.col("part").isNotNull() & (F.col("place") == 1)).groupBy("text_sha256") \
        .agg(best("run_id").alias("all_id"), F.sum("run_size").alias("all_size"))
    split = F.col("part").isNotNull()
    keep_id = F.when(split, F.col("all_id")).otherwise(F.col("run_id"))
    return runs.join(F.broadcast(merged), "text_sha256", "left").select(
        "doc_id", keep_id.alias("keep_id"),
        F.when(split, F.col("all_size")).otherwise(F.col("run_size")).alias("group_size"),
        ((F.col("place") == 1) & F.col("doc_id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    keep: str = "largest") -> DataFrame:
    """One row of ``docs`` for each text, with all its columns; ids may be null or repeated."""
    marked = mark_duplicates(docs, id_col, text_col, keep).where("group_size > 1") \
        .select(F.col("doc_id").alias("_id"), F.xxhash64("text_sha256").alias("_text"), "kept")
    return keep_marked(docs, marked, id_col, F.xxhash64(F.sha2(F.coalesce(docs[text_col], F.lit("")), 256)))
