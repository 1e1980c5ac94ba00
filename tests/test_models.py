"""Rank-1 fits, the tuning grid, and stored models that are replaced while they are read."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from cinerank.operators import baselines, factorization as fz
from cinerank.operators import rank_one
from cinerank.plans import model_jobs
from cinerank.sources import models


def ratings(seed=1, users=12, movies=9):
    """Made-up ratings: user 0 rates the same movies again and again, as a shared account does."""
    rng = random.Random(seed)
    rows = [(u, m, rng.randrange(1, 11) / 2) for u in range(1, users) for m in range(movies) if rng.random() < 0.5]
    return rows + [(0, rng.randrange(movies), rng.randrange(1, 11) / 2) for _ in range(200)]


def plain_als(rows, movies, reg, count):
    """Alternating least squares over single rows, from the given start."""
    y = dict(movies)
    for _ in range(count):
        x = {u: sum(r * y[m] for v, m, r in rows if v == u) / sum(y[m] ** 2 + reg for v, m, _ in rows if v == u)
             for u in {u for u, _, _ in rows}}
        y = {m: sum(r * x[u] for u, w, r in rows if w == m) / sum(x[u] ** 2 + reg for u, w, _ in rows if w == m) for m in y}
    return x, y


def table(spark, rows):
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double")


def test_sweeps_equal_plain_least_squares(spark):
    rows, regs = ratings(), [0.01, 1.0]
    train = table(spark, rows)
    start = F.pmod(F.xxhash64("movie_id", F.lit(42)), F.lit(1000)) / 1000 + 0.5
    first = dict(train.select("movie_id").distinct().select("movie_id", start).collect())
    for sweep in rank_one.sweeps(train, regs, [1, 3], seed=42):
        for i, reg in enumerate(regs):
            x, y = plain_als(rows, first, reg, sweep.number)
            assert {r["user_id"]: r[f"f{i}"] for r in sweep.users.collect()} == pytest.approx(x)
            assert {r["movie_id"]: r[f"f{i}"] for r in sweep.movies.collect()} == pytest.approx(y)


def test_grid_equals_single_fits_and_saves_the_best(spark, scratch):
    train, test = table(spark, ratings()), table(spark, ratings(2) + [(99, 1, 3.0), (1, 99, 3.0)])
    train.write.parquet(f"{scratch}/train")
    test.write.parquet(f"{scratch}/test")
    trials = model_jobs.run_tuning_job(spark, f"{scratch}/train", f"{scratch}/test", f"{scratch}/trials", f"{scratch}/model",
                                       [0.01, 0.5], [2, 5]).orderBy("trial").collect()
    assert [(t["trial"], t["reg_param"], t["max_iter"], t["n_cold"]) for t in trials] \
        == [(1, 0.01, 2, 2), (2, 0.01, 5, 2), (3, 0.5, 2, 2), (4, 0.5, 5, 2)]
    for t in trials:
        model = fz.fit(train, 1, t["max_iter"], t["reg_param"])
        assert fz.prediction_error(fz.score_pairs(model, test)).first()["rmse"] == pytest.approx(t["rmse"], rel=1e-5)
    best = min(trials, key=lambda t: (t["rmse"], t["trial"]))
    saved = fz.prediction_error(fz.score_pairs(models.load_model(spark, f"{scratch}/model"), test)).first()
    assert saved["rmse"] == pytest.approx(best["rmse"], rel=1e-5)


def test_nothing_to_score_leaves_no_model(spark, scratch):
    table(spark, ratings()).write.parquet(f"{scratch}/train")
    table(spark, [(99, 1, 3.0)]).write.parquet(f"{scratch}/test")
    trials = model_jobs.run_tuning_job(spark, f"{scratch}/train", f"{scratch}/test", f"{scratch}/trials", f"{scratch}/model",
                                       [0.1], [1, 2]).collect()
    assert [(t["n_scored"], t["n_cold"], t["rmse"]) for t in trials] == [(0, 1, None)] * 2
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        models.load_model(spark, f"{scratch}/model")


def vectors(model):
    return {r["id"]: r["features"] for r in model.userFactors.collect()}


def test_replaced_model_stays_readable(spark, scratch):
    train = table(spark, ratings())
    root = models.save_model(fz.fit(train, reg_param=1.0), f"{scratch}/model")
    old = models.load_model(spark, root)
    before = vectors(old)
    models.save_model(fz.fit(train, reg_param=0.01), root)
    new = models.load_model(spark, root)
    assert vectors(old) == before != vectors(new)
    # Higher ranks are kept in the same place.
    models.save_model(fz.fit(train, rank=3, max_iter=2), root)
    assert models.load_model(spark, root).rank == 3
    first = models.served_versions(spark, root).orderBy("number").first()
    models.serve_version(spark, root, first["version"], first["buckets"])
    assert vectors(models.load_model(spark, root)) == before


def test_only_the_buckets_of_wanted_users_are_read(spark, scratch, monkeypatch):
    monkeypatch.setattr(models, "BUCKET_USERS", 10)
    rows = [(u, m, float(1 + (u + m) % 5)) for u in range(200) for m in range(3)]
    model = models.load_model(spark, models.save_model(fz.fit(table(spark, rows), max_iter=1), f"{scratch}/model"))
    wanted = spark.createDataFrame([(7,), (7,), (1234567,)], "user_id long")
    some = models.only_users(model, wanted)
    assert model.buckets == 20
    assert vectors(some) == {7: vectors(model)[7]}
    read = some.userFactors.select("bucket").distinct().count()
    assert read == 1
    plan = some.userFactors._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^]]*bucket", plan), plan


def test_bias_sweeps_do_not_deal_ratings_by_movie(spark, monkeypatch):
    scored, plain = [], baselines.bias_predictions
    monkeypatch.setattr(baselines, "bias_predictions", lambda *args: scored.append(plain(*args)) or scored[-1])
    train = spark.createDataFrame([(1, 1, 5.0), (1, 2, 3.0), (2, 1, 4.0)], "user_id long, movie_id long, rating double")
    test = spark.createDataFrame([(2, 2, 4.0), (3, 3, 4.0)], train.schema)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As for tables that are too large to be broadcast by themselves.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        (sweep, _, error), = baselines.iterative_biases(train, test, sweeps=1)
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in scored]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # The mean is 4; movies get 1/12 and -1/11, the second user -1/12/16.
    assert sweep == 1 and error == pytest.approx((((-1 / 11 - 1 / 12 / 16) ** 2) / 2) ** 0.5)
    assert plans and not any("hashpartitioning(movie_id" in plan for plan in plans)


def test_fits_do_not_deal_ratings_by_movie(spark, monkeypatch):
    tables, plain = [], rank_one._half_sweep
    monkeypatch.setattr(rank_one, "_half_sweep", lambda *args: tables.append(plain(*args)) or tables[-1])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As for tables that are too large to be broadcast by themselves.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        next(rank_one.sweeps(spark.createDataFrame(ratings(), "user_id long, movie_id long, rating double"), [1.0], [1], 42))
        plan = tables[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(user_id" in plan and "hashpartitioning(movie_id" not in plan


def test_fits_free_what_they_shuffled(spark, monkeypatch):
    """Shuffled rows are deleted whenever a fit stores numbers; afterwards the session is as before."""
    train = spark.createDataFrame([(u, m, float(1 + (u * m) % 5)) for u in range(6) for m in range(5)],
                                  "user_id long, movie_id long, rating double")
    before, seen, write = spark.conf.get(rank_one.FREE_SHUFFLES, "false"), [], DataFrameWriter.parquet

    def parquet(self, *args, **kwargs):
        seen.append(spark.conf.get(rank_one.FREE_SHUFFLES))
        write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    next(rank_one.sweeps(train, [1.0], [2], seed=42))
    assert seen == ["true"] * 4
    assert spark.conf.get(rank_one.FREE_SHUFFLES) == before
