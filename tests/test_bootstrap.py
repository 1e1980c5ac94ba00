"""Serving starts from nothing but the four raw exports, with tables known by name."""

from __future__ import annotations

import uuid

from cinerank.plans.bootstrap_jobs import run_bootstrap_job
from cinerank.sources.tables import read_table, store_table
from cinerank.streaming import jobs
from cinerank.streaming.sinks import read_batches
from cinerank.streaming.source import read_rating_stream
from test_streaming import ANSWERS, message, write_messages


def write_exports(spark, folder):
    """Small made-up exports as text files, with lines that loading refuses or skips."""
    lines = {
        "links": ["movieId,imdbId,tmdbId", "1,0012345,7", "2,0012346,", "3,x,9"],
        "movies": ["movieId,title,genres", '1,"Harbor, The (1998)",Drama', "2,Second (2001),Comedy", "2,Second (2001),Comedy", "x,Bad,Drama"],
        "ratings": ["userId,movieId,rating,timestamp"] + [f"{u},{m},{(u + m) % 5 + 1}.0,{1000 + 10 * u + m}" for u in range(1, 6) for m in (1, 2)] + ["9,1,good,5"],
        "tags": ["userId,movieId,tag,timestamp", "1,1,dark,funny,100", "1,1,,"],
    }
    for name, own in lines.items():
        spark.createDataFrame([(v,) for v in own], "value string").coalesce(1).write.text(f"{folder}/{name}")
    return {name: f"{folder}/{name}" for name in lines}


def test_catalog_tables_from_text_files_then_serving(spark, scratch):
    exports = write_exports(spark, f"{scratch}/exports")
    database = f"shop_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}/database'")
    want = {"links": 1, "movies": 3, "ratings": 10, "tags": 1, "rejects": 3, "train": 6, "test": 4, "popular": 2, "lists": 6}
    for _ in range(2):  # the second run replaces everything
        found = run_bootstrap_job(spark, exports, f"{database}.", f"{scratch}/model")
        assert {r["name"]: r["n_rows"] for r in found.collect()} == want
    assert {(r["source"], r["reason"]) for r in spark.table(f"{database}.rejects").collect()} \
        == {("links", "imdb_id"), ("movies", "movie_id"), ("ratings", "rating")}
    assert spark.table(f"{database}.tags").first()["tag"] == "darkfunny"

    write_messages(spark, f"{scratch}/topic", "b1", [message(0, "1|2|4.0", 1), message(1, "77|2|4.0", 2)])
    stream = read_rating_stream(spark, fmt="parquet", path=f"{scratch}/topic/*")
    jobs.run_to_end(jobs.start_serving(stream, f"{scratch}/model", f"{database}.popular", f"{database}.movies",
                                       f"{scratch}/answers", f"{scratch}/dead", f"{scratch}/ckpt", {"availableNow": True}))
    answers = read_batches(spark, f"{scratch}/answers", ANSWERS)
    assert sorted((r["offset"], r["source"], r["title"]) for r in answers.collect()) == [
        (0, "model", "Harbor, The (1998)"), (0, "model", "Second (2001)"),
        (1, "popular", "Harbor, The (1998)"), (1, "popular", "Second (2001)")]


def test_a_named_table_can_be_replaced_from_itself(spark):
    name = f"kept_{uuid.uuid4().hex[:8]}"
    store_table(spark.range(5).toDF("n"), name)
    store_table(read_table(spark, name).where("n > 2"), name)
    assert sorted(r["n"] for r in read_table(spark, name).collect()) == [3, 4]
