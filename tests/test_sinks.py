"""Sinks: keyed upsert, relational export, partitioned write."""

from __future__ import annotations

import datetime as dt

STORE = "user_id long, rank int, movie_id long, score double, updated_at timestamp"


def test_partitioned_write_round_trip(spark, scratch):
    from cinerank.plans.report_jobs import run_partitioned_write
    rows = [(1, 1, 3.0, 0), (1, 1, 3.0, 0), (2, 2, 4.0, None), (3, 3, 5.0, 1798761600), (4, 4, None, 1798761601)]
    spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long") \
        .write.mode("overwrite").parquet(f"{scratch}/ratings")
    counts = {(r["year"], r["month"]): r["n_rows"] for r in
              run_partitioned_write(spark, f"{scratch}/ratings", f"{scratch}/out").collect()}
    assert counts == {(1970, 1): 2, (None, None): 1, (2027, 1): 2}
    back = spark.read.parquet(f"{scratch}/out").select("user_id", "movie_id", "rating", "ts")
    assert sorted(map(str, back.collect())) == sorted(map(str, spark.read.parquet(f"{scratch}/ratings").collect()))
    # Rewriting one month leaves the other folders in place.
    spark.createDataFrame([(5, 5, 1.0, 1798761600)], "user_id long, movie_id long, rating double, ts long") \
        .write.mode("overwrite").parquet(f"{scratch}/drop")
    counts = {(r["year"], r["month"]): r["n_rows"] for r in
              run_partitioned_write(spark, f"{scratch}/drop", f"{scratch}/out").collect()}
    assert counts == {(1970, 1): 2, (None, None): 1, (2027, 1): 1}


def test_catalog_job_registers_named_tables(spark, small_tables, scratch):
    from cinerank.plans.ingest_jobs import LINE_TABLES, SOURCES, run_catalog_job
    lines = {s: f"{small_tables}/{LINE_TABLES[s]}.parquet" for s in SOURCES}
    outs = {s: f"{scratch}/{s}" for s in SOURCES}
    names = {s: f"catalog_{s}" for s in SOURCES}
    first = sorted(map(tuple, run_catalog_job(spark, lines, outs, f"{scratch}/rejects", names).collect()))
    again = sorted(map(tuple, run_catalog_job(spark, lines, outs, f"{scratch}/rejects", names).collect()))
    assert first == again
    loaded = {row[0]: row[-1] for row in again}
    assert spark.table("catalog_ratings").count() == loaded["ratings"]


def test_merge_job_swaps_the_named_table(spark, small_tables, scratch):
    from cinerank.plans.report_jobs import run_merge_drop_job
    first = run_merge_drop_job(spark, f"{small_tables}/ratings.parquet", f"{small_tables}/rating_lines.parquet",
                               f"{scratch}/v1", f"{scratch}/rejects1", "merged_ratings")
    rows = sorted(map(tuple, first.collect()))
    spark.sql("ALTER TABLE merged_ratings SET TBLPROPERTIES ('note' = 'first')")
    again = run_merge_drop_job(spark, f"{small_tables}/ratings.parquet", f"{small_tables}/rating_lines.parquet",
                               f"{scratch}/v2", f"{scratch}/rejects2", "merged_ratings")
    assert rows == sorted(map(tuple, again.collect()))
    # The table was switched, not dropped and made anew.
    assert ("note", "first") in [tuple(r) for r in spark.sql("SHOW TBLPROPERTIES merged_ratings").collect()]
    assert all(f"{scratch}/v2/" in f for f in spark.table("merged_ratings").inputFiles())
    keys = again.groupBy("user_id", "movie_id").count().where("count > 1").count()
    assert keys == 0
