"""Factor models and top-k lists, checked against brute force over the model's vectors."""

from __future__ import annotations

import numpy as np
import pytest

from cinerank.operators import factorization as fz
from cinerank.operators import recommend
from cinerank.operators.similarity import similar_by_vectors

SCHEMA = "user_id long, movie_id long, rating double"


def planted(spark):
    """Users 0..39, movies 0..19: 5.0 when the ids share parity, else 1.0."""
    rows = [(u, m, 5.0 if (u - m) % 2 == 0 else 1.0) for u in range(40) for m in range(20)]
    held = [r for r in rows if (r[0] + 3 * r[1]) % 7 == 0]
    train = [r for r in rows if (r[0] + 3 * r[1]) % 7 != 0]
    return spark.createDataFrame(train, SCHEMA), spark.createDataFrame(held, SCHEMA)


def vectors(model):
    u = {r["user_id"]: np.array(r["uf"]) for r in fz.user_vectors(model).collect()}
    m = {r["movie_id"]: np.array(r["mf"]) for r in fz.movie_vectors(model).collect()}
    return u, m


def brute_lists(u, m, k, exclude=None):
    out = {}
    for user, x in u.items():
        scored = [(-float(x @ y), mid) for mid, y in m.items()
                  if not exclude or (user, mid) not in exclude]
        out[user] = [mid for _, mid in sorted(scored)[:k]]
    return out


def lists_of(df, key="user_id", item="movie_id"):
    out = {}
    for r in df.orderBy(key, "rank").collect():
        out.setdefault(r[key], []).append(r[item])
    return out


def test_planted_preferences_rank_two(spark):
    train, held = planted(spark)
    model = fz.fit(train, rank=2, max_iter=10, reg_param=0.01)
    err = fz.prediction_error(fz.score_pairs(model, held)).first()
    assert err["rmse"] < 0.1
    recs = recommend.recommend_for_users(model, None, 5).collect()
    assert len(recs) == 40 * 5
    assert all((r["user_id"] - r["movie_id"]) % 2 == 0 for r in recs)


def test_rank_one_lists_match_brute_force(spark, small_tables):
    from cinerank.plans.split_jobs import train_and_test
    train, _ = train_and_test(spark, small_tables)
    model = fz.fit(train, rank=1, max_iter=20, reg_param=1.0)
    u, m = vectors(model)
    got = lists_of(recommend.recommend_for_users(model, None, 5))
    want = brute_lists(u, m, 5)
    assert got.keys() == want.keys()
    for user in want:
        assert got[user] == want[user]
    by_movie = lists_of(recommend.recommend_users_for_movies(model, 5), "movie_id", "user_id")
    want_movie = brute_lists(m, u, 5)
    assert by_movie == want_movie


def test_unseen_lists_match_brute_force(spark, small_tables):
    from cinerank.plans.split_jobs import train_and_test
    train, _ = train_and_test(spark, small_tables)
    model = fz.fit(train, rank=1, max_iter=20, reg_param=1.0)
    seen = {(r["user_id"], r["movie_id"]) for r in train.select("user_id", "movie_id").collect()}
    u, m = vectors(model)
    got = lists_of(recommend.recommend_unseen(model, train, 5))
    want = {k: v for k, v in brute_lists(u, m, 5, seen).items() if v}
    assert got == want
    assert not any((user, mid) in seen for user, mids in got.items() for mid in mids)


def test_saved_model_predicts_the_same(spark, scratch):
    train, held = planted(spark)
    model = fz.fit(train, rank=2, max_iter=5, reg_param=0.1)
    model.write().overwrite().save(f"{scratch}/model")
    from pyspark.ml.recommendation import ALSModel
    again = ALSModel.load(f"{scratch}/model")
    a = {(r[0], r[1]): r[3] for r in fz.predict(model, held).collect()}
    b = {(r[0], r[1]): r[3] for r in fz.predict(again, held).collect()}
    assert a == b


def test_prediction_error_counts_cold_rows(spark):
    df = spark.createDataFrame([(4.0, 3.0), (2.0, 4.0), (5.0, float("nan")), (3.0, None)],
                               "rating double, prediction double")
    got = fz.prediction_error(df).first()
    assert (got["n_scored"], got["n_cold"]) == (2, 2)
    assert got["mse"] == pytest.approx(2.5)
    assert got["rmse"] == pytest.approx(1.581139, rel=1e-6)
    empty = fz.prediction_error(df.where("prediction > 100")).first()
    assert empty["mse"] is None and empty["rmse"] is None


def test_best_trial_skips_nan_and_prefers_earliest(spark):
    trials = spark.createDataFrame([(1, float("nan")), (2, 0.9), (3, 0.8), (4, 0.8), (5, None)],
                                   "trial int, rmse double")
    assert fz.best_trial(trials).first()["trial"] == 3


@pytest.mark.parametrize("block_size", [3, 1000])
def test_blocked_similarity_matches_brute_force(spark, block_size):
    rng = np.random.default_rng(7)
    vecs = {i: rng.normal(size=4) for i in range(1, 30)}
    vecs[30] = np.zeros(4)  # a zero vector has no defined similarity
    df = spark.createDataFrame([(k, v.tolist()) for k, v in vecs.items()], "movie_id long, vec array<double>")
    got = lists_of(similar_by_vectors(df, 5, block_size), "movie_id", "similar_id")
    for q, x in vecs.items():
        cands = []
        for c, y in vecs.items():
            if c == q:
                continue
            nx, ny = np.linalg.norm(x), np.linalg.norm(y)
            s = float(x @ y / (nx * ny)) if nx and ny else None
            cands.append((s is None, -(s or 0.0), c))
        assert got[q] == [c for *_, c in sorted(cands)[:5]]


def test_pipeline_matches_the_plain_fit(spark):
    train, held = planted(spark)
    pipeline, metrics = fz.fit_pipeline(train, held, rank=2, max_iter=10, reg_param=0.01)
    plain = fz.fit(train, rank=2, max_iter=10, reg_param=0.01)
    a = metrics.first()
    b = fz.prediction_error(fz.score_pairs(plain, held)).first()
    assert a["n_scored"] == b["n_scored"] and a["n_cold"] == b["n_cold"]
    assert a["rmse"] < 0.1 and b["rmse"] < 0.1


def test_known_and_new_users_partition_requests(spark):
    from cinerank.streaming.jobs import known_users, new_users
    requests = spark.createDataFrame([(1, 0), (1, 1), (2, 2), (7, 3)], "user_id long, offset long")
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id long")
    known = sorted(r["offset"] for r in known_users(requests, users).collect())
    new = sorted(r["offset"] for r in new_users(requests, users).collect())
    assert known == [0, 1, 2] and new == [3]


@pytest.mark.parametrize("light_limit", [3, 100])
def test_unseen_lists_higher_rank_match_brute_force(spark, light_limit):
    train, _ = planted(spark)
    # Drop some rows so users have seen different numbers of movies.
    train = train.where("(user_id * 7 + movie_id * 5) % 4 <> 0 OR user_id < 5")
    model = fz.fit(train, rank=2, max_iter=5, reg_param=0.1)
    seen = {(r["user_id"], r["movie_id"]) for r in train.collect()}
    u, m = vectors(model)
    got = lists_of(recommend.recommend_unseen(model, train, 5, light_limit))
    want = {k: v for k, v in brute_lists(u, m, 5, seen).items() if v}
    assert got.keys() == want.keys()
    for user in want:
        # Equal scores may list in either order; the score at every rank must match.
        got_scores = [float(u[user] @ m[mid]) for mid in got[user]]
        want_scores = [float(u[user] @ m[mid]) for mid in want[user]]
        assert got_scores == pytest.approx(want_scores, rel=1e-9)
        assert not any((user, mid) in seen for mid in got[user])


def test_higher_rank_ties_are_broken_by_id(spark):
    # Ten movies rated identically by everyone get identical vectors: a tie past the fetched candidates.
    rows = [(u, m, 4.0) for u in range(12) for m in range(10)] + [(u, 100 + u, 1.0) for u in range(12)]
    train = spark.createDataFrame(rows, SCHEMA)
    model = fz.fit(train, rank=2, max_iter=5, reg_param=0.1)
    u, m = vectors(model)
    got = lists_of(recommend.recommend_for_users(model, None, 5))
    for user, mids in got.items():
        want = brute_lists({user: u[user]}, m, 5)[user]
        got_scores = [float(u[user] @ m[x]) for x in mids]
        want_scores = [float(u[user] @ m[x]) for x in want]
        assert got_scores == pytest.approx(want_scores, rel=1e-9)
        # Among equal scores the smaller ids come first.
        for a, b in zip(mids, mids[1:]):
            if float(u[user] @ m[a]) == float(u[user] @ m[b]):
                assert a < b


def test_lists_from_similar_movies_deal_ratings_by_user_once(spark, monkeypatch):
    monkeypatch.setattr(recommend, "TASK_RATINGS", 1)
    latest = spark.createDataFrame([(1, 10, 4.0), (1, 11, 2.0), (2, 10, 5.0)], SCHEMA)
    similar = spark.createDataFrame([(10, 11, 0.5), (10, 12, 0.5), (11, 12, 1.0)], "movie_id long, similar_id long, cosine double")
    found = recommend.from_similar_movies(latest, similar)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 12, 4.0, 2), (2, 1, 11, 2.5, 1), (2, 2, 12, 2.5, 1)]
    plan = found._jdf.queryExecution().sparkPlan().toString() + found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(user_id" in plan
    assert not [line for line in plan.splitlines() if "hashpartitioning(user_id" in line and "movie_id" in line.split("hashpartitioning")[1]]
