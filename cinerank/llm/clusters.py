"""k-means over integer vectors, in built-in expressions.

Centroids are literal arrays in the plan, so every round is one scan: distances and the
choice of a cluster are computed row by row, and the component sums of each cluster are
partly added up before anything is shuffled. Only ``k`` rows come back to the driver.
All arithmetic is on integers, so the result does not depend on how rows are partitioned.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.session import scratch_path


def integer_vectors(rows: DataFrame, dims: int, scale: int = 256, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``vec_id, vector``: ``floor(scale * x)`` of every component.

    Rows are left out when the vector is null, has another number of components than
    ``dims``, or holds a null or non-finite component.
    """
    values = F.col(vector_col).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return rows.where((F.size(vector_col) == dims) & F.coalesce(finite, F.lit(False))) \
        .select(F.col(id_col).alias("vec_id"), F.transform(values, lambda x: F.floor(x * scale)).alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The ``k`` vectors with the smallest SHA-256 of ``seed:vec_id``; all of them if there are fewer."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return [r["vector"] for r in vectors.orderBy(order, "vector").limit(k).select("vector").collect()]


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """``struct(distance, cluster)`` of the nearest centroid, the first one on ties."""
    literal = F.from_json(F.lit(json.dumps(centroids)), "array<array<bigint>>")

    def distance(centroid: Column) -> Column:
        squares = F.zip_with(vector, centroid, lambda x, c: (x - c) * (x - c))
        return F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, x: total + x)

    return F.array_min(F.transform(literal, lambda c, i: F.struct(distance(c).alias("distance"), i.alias("cluster"))))


def fit_centroids(vectors: DataFrame, k: int, rounds: int, seed: int) -> list[list[int]]:
    """Centroids after ``rounds`` of assigning every vector and taking the floor of each cluster's means.

    A cluster without vectors keeps its centroid. There are fewer than ``k`` centroids only
    if there are fewer vectors.
    """
    centroids = first_centroids(vectors, k, seed)
    if not centroids:
        return []
    dims = len(centroids[0])
    for _ in range(rounds):
        means = vectors.select("vector", nearest(F.col("vector"), centroids)["cluster"].alias("cluster")) \
            .groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(dims)])
        for row in means.collect():
            centroids[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(dims)]
    return centroids


def cluster_vectors(rows: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2, dims: int = 64, scale: int = 256,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per vector that ``integer_vectors`` keeps, its cluster and how tight the clusters are.

    Returns ``vec_id, cluster, distance, cluster_inertia, inertia, centroid``: the squared
    distance to the final centroid, its sum over the cluster and over all vectors, and the
    centroid itself. Repeated rows count and are returned each; null ids are allowed; an empty
    table has no rows. Scaled components must stay below 2**27 in size, else the sums raise
    an overflow error instead of a wrong result.
    """
    spark = rows.sparkSession
    vectors = integer_vectors(rows, dims, scale, id_col, vector_col)
    centroids = fit_centroids(vectors, k, rounds, seed)
    found = vectors.select("vec_id", nearest(F.col("vector"), centroids or [[0] * dims]).alias("near"))
    path = scratch_path(spark, "clusters")
    found.select("vec_id", "near.cluster", "near.distance").write.parquet(path)
    assigned = spark.read.parquet(path)
    sums = {r["cluster"]: r["s"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    described = spark.createDataFrame(
        [(i, sums.get(i, 0), sum(sums.values()), c) for i, c in enumerate(centroids)],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    # One row for each centroid.
    return assigned.join(F.broadcast(described), "cluster") \
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
