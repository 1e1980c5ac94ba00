"""The chronological split: sizes, disjointness, brute-force equality."""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cinerank.operators import split

SCHEMA = "user_id long, movie_id long, rating double, ts long"


def brute_force(rows, fraction=0.6):
    usable = sorted((r for r in rows if r[2] is not None and r[3] is not None),
                    key=lambda r: (r[3], r[0], r[1], r[2]))
    n = len(usable)
    n_train, n_test = math.floor(n * fraction), math.floor(n * (1 - fraction))
    train = [r[:3] for r in usable[:n_train]]
    test = [r[:3] for r in usable[n - n_test:]] if n_test else []
    return sorted(train), sorted(test)


@pytest.mark.parametrize("n,expected", [(0, (0, 0, 0)), (1, (0, 0, 1)), (5, (3, 2, 0)),
                                        (11, (6, 4, 1)), (12, (7, 4, 1))])
@pytest.mark.parametrize("same_time", [False, True])
def test_sizes(spark, n, expected, same_time):
    rows = [(i % 3, i, 3.0, 1000 if same_time else 1000 + i) for i in range(n)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = split.split_sizes(df).first()
    assert (got["n_train"], got["n_test"], got["n_neither"]) == expected
    train, test = split.train_test(df)
    assert train.count() == expected[0]
    assert test.count() == expected[1]
    assert (train.count(), test.count()) == tuple(len(x) for x in brute_force(rows))


def test_nulls_are_not_placed(spark):
    rows = [(1, 1, None, 10), (1, 2, 4.0, None), (1, 3, 4.0, 5), (2, 3, 2.0, 6), (3, 3, 2.0, 7),
            (4, 4, 1.0, 8), (5, 5, 1.0, 9)]
    df = spark.createDataFrame(rows, SCHEMA)
    train, test = split.train_test(df)
    assert sorted(map(tuple, train.collect())) == brute_force(rows)[0]
    assert sorted(map(tuple, test.collect())) == brute_force(rows)[1]


row = st.tuples(st.integers(1, 4), st.integers(1, 5), st.sampled_from([0.5, 1.0, 3.5, 5.0, None]),
                st.one_of(st.none(), st.integers(0, 3).map(lambda d: d * 86400 + 7), st.integers(0, 300000)))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, max_size=40), st.integers(1, 5))
def test_matches_brute_force_any_partitioning(spark, rows, parts):
    """Exact-repeat rows, shared timestamps and nulls; any number of input partitions."""
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    train, test = split.train_test(df)
    want_train, want_test = brute_force(rows)
    assert sorted(map(tuple, train.collect())) == want_train
    assert sorted(map(tuple, test.collect())) == want_test


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, max_size=30))
def test_positions_are_a_permutation(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r["pos"], r["ts"], r["user_id"], r["movie_id"], r["rating"])
                 for r in split.order_by_time(df).collect())
    usable = sorted((r[3], r[0], r[1], r[2]) for r in rows if r[2] is not None and r[3] is not None)
    assert [g[0] for g in got] == list(range(1, len(usable) + 1))
    assert [g[1:] for g in got] == usable


def test_split_plan_has_no_single_partition_exchange(spark):
    rows = [(i % 7, i % 11, 3.0, 1000 + i % 13) for i in range(200)]
    train, _ = split.train_test(spark.createDataFrame(rows, SCHEMA))
    plan = train._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
