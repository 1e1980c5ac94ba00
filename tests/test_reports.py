"""Reports whose result is open within bounds, and the salted pair generator."""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cinerank.operators import catalogue, sampling, sketches

RATINGS = "user_id long, movie_id long, rating double, ts long"


def test_heavy_hitters_within_bounds(spark, medium_tables):
    ratings = spark.read.parquet(f"{medium_tables}/ratings.parquet")
    usable = ratings.where("rating IS NOT NULL AND ts IS NOT NULL")
    n = usable.count()
    exact = {r["movie_id"]: r["count"] for r in usable.groupBy("movie_id").count().collect()}
    got = {r["movie_id"]: r["est_count"] for r in sketches.approx_popular_movies(ratings).collect()}
    for m, c in exact.items():
        if c >= 0.005 * n:
            assert m in got
        if c < 0.004 * n:
            assert m not in got
    for m, est in got.items():
        assert abs(est - exact[m]) <= 0.001 * n


def test_quantiles_within_bounds(spark, medium_tables):
    ratings = spark.read.parquet(f"{medium_tables}/ratings.parquet")
    values = {}
    for r in ratings.where("rating IS NOT NULL AND ts IS NOT NULL").select("movie_id", "rating").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in sketches.approx_rating_quantiles(ratings).collect():
        v = sorted(values[r["movie_id"]])
        n = len(v)
        assert r["n_ratings"] == n and r["p50"] <= r["p90"]
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert any(v[i - 1] == got and abs(i - q * n) <= 0.01 * n + 1 for i in range(1, n + 1))


def test_distinct_users_within_five_percent(spark, medium_tables):
    from cinerank.functions.ratings import utc_month, utc_year
    ratings = spark.read.parquet(f"{medium_tables}/ratings.parquet")
    exact = {(r[0], r[1]): r[2] for r in ratings.where("rating IS NOT NULL AND ts IS NOT NULL")
             .groupBy(utc_year(F.col("ts")), utc_month(F.col("ts"))).agg(F.count_distinct("user_id")).collect()}
    got = {(r["year"], r["month"]): r["est_users"] for r in sketches.approx_distinct_users(ratings).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_sample_per_year(spark):
    # 1,500 rows in 2000, 1,200 in 2001 and 300 in 2002.
    rows = [(u, u % 7, 3.0, 946684800 + (0 if u < 1500 else 1 if u < 2700 else 2) * 366 * 86400)
            for u in range(3000)]
    rows += [(1, 1, 3.0, 946684800)] * 3  # an exact repeat counts as separate items
    df = spark.createDataFrame(rows, RATINGS)
    got = sampling.sample_ratings_by_year(df, per_year=1000, seed=5).collect()
    per_year = Counter(r["year"] for r in got)
    assert per_year == {2000: 1000, 2001: 1000, 2002: 300}
    source = Counter(rows)
    picked = Counter((r["user_id"], r["movie_id"], r["rating"], r["ts"]) for r in got)
    assert all(picked[k] <= source[k] for k in picked)
    again = sampling.sample_ratings_by_year(df, per_year=1000, seed=5).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))

def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_new_movies_are_matched_without_a_row_for_every_genre_set(spark):
    tastes = [(1, "Drama", 3, 4), (1, "War", 1, 4), (2, "Comedy", 2, 2), (3, "Western", 5, 5)]
    export = [(10, "a", "Drama"), (11, "b", "Drama|War"), (12, "c", "War"), (13, "d", "Comedy|Drama"), (14, "e", "Drama"),
              (15, "f", "Drama"), (16, "g", "(no genres listed)")]
    found = catalogue.new_movies_by_taste(
        spark.createDataFrame(tastes, "user_id long, genre string, n_ratings long, n_user long"),
        spark.createDataFrame(export, "movie_id long, title string, genres string"),
        spark.createDataFrame([(9, 15, 4.0, 1)], RATINGS), k=3)
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, 10, 0.75), (1, 2, 14, 0.75), (1, 3, 11, 0.5), (2, 1, 13, 0.5)]
    assert "Window" not in _plan(found)
