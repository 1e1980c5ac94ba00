from __future__ import annotations

import random

from cinerank.llm.clusters import cluster_vectors
from rows import sha256

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain(rows, k, rounds, seed, dims):
    """The same clusters, computed vector by vector."""
    def whole(v):
        return v is not None and len(v) == dims and all(x is not None and abs(x) < float("inf") for x in v)

    kept = [(i, [int(256 * x // 1) for x in v]) for i, v, _ in rows if whole(v)]
    start = sorted((sha256(f"{seed}:{'' if i is None else i}"), v) for i, v in kept)[:k]
    centroids = [v for _, v in start]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(near(v)[1], []).append(v)
        for i, own in groups.items():
            centroids[i] = [sum(x) // len(own) for x in zip(*own)]
    found = [(i, *near(v)) for i, v in kept]
    total = {c: sum(d for _, d, e in found if e == c) for _, _, c in found}
    return sorted(((i, c, d, total[c], sum(total.values()), centroids[c]) for i, d, c in found), key=str)


def test_equals_plain_clustering(spark):
    rng = random.Random(3)
    rows = [(i, [round(rng.uniform(-1, 1), 1) for _ in range(4)], "x") for i in range(200)]
    rows += [(500 + i, [0.5, 0.5, 0.5, 0.5], "copies") for i in range(100)]
    rows += [(900, None, None), (901, [0.1], ""), (902, [0.1, None, 0.2, 0.3], ""), (903, [0.1, float("nan"), 0.2, 0.3], ""),
             (904, [0.1, float("inf"), 0.2, 0.3], ""), (905, [], ""), (None, [0.3, 0.2, 0.1, 0.0], "")]
    # Values as the column stores them, in single precision.
    stored = [tuple(r) for r in spark.createDataFrame(rows, SCHEMA).collect()]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), k=7, rounds=3, seed=2, dims=4).collect()
    assert sorted((tuple(r) for r in found), key=str) == plain(stored, 7, 3, 2, 4)


def test_fewer_vectors_than_clusters(spark):
    rows = [(1, [1.0, 0.0], ""), (1, [1.0, 0.0], ""), (2, [0.0, 1.0], "")]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), k=10, dims=2).collect()
    assert len(found) == 3 and {r["distance"] for r in found} == {0}
    assert cluster_vectors(spark.createDataFrame([], SCHEMA), dims=2).count() == 0
