"""The operators applied to stored tables: functions of a session and a table folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import (bpe, clusters, decontamination, exact_dedup, jaccard_join, language, licenses, line_dedup,
                          resampling, warc, wrappers)
from cinerank.session import scratch_path


def _joined(values: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how many of its words stand in passages of the benchmark, and of which items."""
    found = decontamination.contamination_report(
        spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
    items = F.coalesce(F.col("item_ids").cast("array<string>"), F.array().cast("array<string>"))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(_joined(items), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, the document that stays of all with the same text."""
    return exact_dedup.mark_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, the licences it names and where the plain licence phrases stand."""
    found = licenses.scan_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
    base = F.filter("places", lambda p: p["base"])
    starts = F.transform(base, lambda p: p["start"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        _joined(F.transform(base, lambda p: p["label"])).alias("base_labels"),
        _joined(F.transform("places", lambda p: p["label"])).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score"))


def encoded_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, its number of tokens and digests of their ids and of the decoded text."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = bpe.encode_texts(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer)
    return found.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, its language as a model tells that never saw the held-out quarter of the documents."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.fit_languages(docs.where(~held_out))
    return language.predict_languages(docs, model) \
        .select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, the smallest id among the documents that are similar to it, directly or through others."""
    return jaccard_join.near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Per page, the text of its article."""
    found = wrappers.extract_main_text(spark.read.parquet(f"{tables}/pages.parquet"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Per page, its record after all pages were written to WARC archives and read back."""
    path = scratch_path(spark, "archives")
    warc.write_archives(spark.read.parquet(f"{tables}/pages.parquet"), path)
    return warc.read_archives(spark, path, payloads=False).where("record_type <> 'gap'") \
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def distinct_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, its text without lines that nearly repeat an earlier line of any document."""
    return line_dedup.dedup_lines(spark.read.parquet(f"{tables}/documents.parquet"))


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Per embedding vector, its cluster of 40, its squared distance to the centre and how tight the clusters are."""
    found = clusters.cluster_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(centroid, 256).alias("centroid_sha256"))


def benchmark_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, its likeness to the benchmark's texts and its rank among the tenth drawn by it."""
    return resampling.resample(spark.read.parquet(f"{tables}/documents.parquet"),
                               spark.read.parquet(f"{tables}/benchmark.parquet"))
