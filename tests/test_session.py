"""Session settings that the jobs bring along."""

from __future__ import annotations

import pytest

from cinerank.sources.tables import load, read_table

ROWS_AT_ONCE = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m", "spark.sql.files.maxPartitionBytes": "32m"}


@pytest.mark.parametrize("read", [lambda s, d: load(s, d, "movies"), lambda s, d: read_table(s, f"{d}/movies.parquet")])
def test_tasks_read_few_rows_at_once(spark, scratch, read):
    spark.range(3).write.parquet(f"{scratch}/movies.parquet")
    fresh = spark.newSession()
    assert read(fresh, scratch).count() == 3
    assert {k: fresh.conf.get(k) for k in ROWS_AT_ONCE} == ROWS_AT_ONCE


def test_sizes_given_by_the_session_stay(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/movies.parquet")
    own = spark.newSession()
    for key in ROWS_AT_ONCE:
        own.conf.set(key, "5m")
    load(own, scratch, "movies")
    assert {own.conf.get(k) for k in ROWS_AT_ONCE} == {"5m"}
