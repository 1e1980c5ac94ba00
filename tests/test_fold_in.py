"""Lists for users whom the saved model has never seen."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cinerank.operators import factorization as fz
from cinerank.operators import fold_in
from cinerank.operators.rank_one import FactorModel


def known_model(spark, rank=3, movies=40, seed=4):
    """A made-up model: every fourth movie shares its vector with the one before, so that scores tie."""
    rng = random.Random(seed)
    vectors = [[rng.uniform(-1, 1) for _ in range(rank)] for _ in range(movies)]
    for m in range(4, movies, 4):
        vectors[m] = vectors[m - 1]
    items = spark.createDataFrame([(m, v) for m, v in enumerate(vectors)], "id long, features array<float>")
    return FactorModel(rank, items.limit(0), items), {m: np.array(v, np.float32).astype(float) for m, v in enumerate(vectors)}


def plain(vectors, rows, k, reg):
    lists = {}
    for user in {u for u, _, _ in rows}:
        own = [(vectors[m], r) for u, m, r in rows if u == user and m in vectors]
        if not own:
            continue
        y, r = np.array([v for v, _ in own]), np.array([r for _, r in own])
        x = np.linalg.solve(y.T @ y + reg * len(own) * np.eye(y.shape[1]), y.T @ r)
        named = {m for u, m, _ in rows if u == user}
        # Equal vectors have equal scores; rounding keeps ties exact here.
        best = sorted((-round(float(x @ v), 9), m) for m, v in vectors.items() if m not in named)[:k]
        lists[user] = [(m, -s, len(own)) for s, m in best]
    return lists


@pytest.mark.parametrize("block", [7, 1000])
def test_equals_single_solves(spark, monkeypatch, block):
    monkeypatch.setattr(fold_in, "BLOCK_MOVIES", block)
    model, vectors = known_model(spark)
    rng = random.Random(5)
    rows = [(u, rng.randrange(45), rng.randrange(1, 11) / 2) for u in range(30) for _ in range(rng.randrange(1, 8))]
    rows += [(100, 999, 4.0), (101, 3, 5.0), (101, 3, 1.0)]        # only an unknown movie; one movie twice
    rows += [(102, m, 3.0) for m in range(38)]                      # two movies are left
    found = fold_in.recommend_for_new_users(model, spark.createDataFrame(rows, "user_id long, movie_id long, rating double"))
    lists = {}
    for r in found.orderBy("user_id", "rank").collect():
        lists.setdefault(r["user_id"], []).append((r["movie_id"], pytest.approx(r["score"], abs=1e-6), r["n_used"]))
    assert plain(vectors, rows, 5, 0.1) == lists
    assert len(lists[102]) == 2 and 100 not in lists


def test_a_known_user_gets_back_their_vector(spark):
    rng = random.Random(6)
    rows = [(u, m, float(rng.randrange(1, 6))) for u in range(20) for m in range(15) if rng.random() < 0.7]
    train = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    model = fz.fit(train, rank=1, max_iter=60, reg_param=0.5)
    folded = {r["user_id"]: r["uf"][0] for r in fold_in.fold_in_users(model, train, reg_param=0.5).collect()}
    assert folded == pytest.approx({r["user_id"]: r["uf"][0] for r in fz.user_vectors(model).collect()}, rel=1e-4)


def test_no_messages(spark):
    model, _ = known_model(spark)
    assert fold_in.recommend_for_new_users(model, spark.createDataFrame([], "user_id long, movie_id long, rating double")).count() == 0
