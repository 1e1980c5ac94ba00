"""Prepares a corpus for language-model training, stage by stage.

Every stage takes ``(spark, docs, tables)`` and returns a DataFrame, which is written and
read again before the next one starts. Rows may be repeated and ids or texts may be null: of
equal texts one row stays, a text that is null or has no letters goes in the first stage.
Further columns may have any names, and stay up to the last stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import bpe, decontamination, exact_dedup, jaccard_join, language
from cinerank.session import scratch_path


# Whole texts that travel to a Python worker at once.
BATCH_ROWS = 2000


def with_short_batches(spark: SparkSession) -> None:
    """Texts can be long: let Spark hand fewer of them to Python at once, so that workers stay small."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without any letter; the others get the language that the model tells."""
    with_short_batches(spark)
    # Numbered columns cannot clash with those of the prediction.
    numbered = docs.toDF(*[f"column_{i}" for i in range(len(docs.columns))])
    text = f"column_{docs.columns.index('text')}"
    known = language.add_languages(numbered, language.fit_languages(docs), text).where(F.col("_lang") != language.UNKNOWN)
    return known.select(*[F.col("_lang" if c == "lang" else f"column_{i}").alias(c) for i, c in enumerate(docs.columns)])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group that is connected by similar word 5-grams."""
    with_short_batches(spark)
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The tokens of each document that is left."""
    with_short_batches(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode_texts(docs, tokenizer).select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
