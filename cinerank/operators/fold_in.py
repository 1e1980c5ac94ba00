"""Lists for users that a stored factor model has never seen.

Movie vectors stay as they are. A new user's vector solves a small least-squares problem whose
sums Spark adds up per user; only the solving itself and the scoring run in numpy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from cinerank.operators.factorization import movie_vectors
from cinerank.operators.rank_one import FactorModel
from cinerank.operators.ranking import top_k_per_group

# Movies scored at once; their vectors are sent along with the tasks.
BLOCK_MOVIES = 65_536
# Users scored at once: with a full block of movies, 64 MB of scores.
STEP_USERS = 128
_LISTS = "user_id bigint, movie_id bigint, score double, n_used bigint"


@F.pandas_udf(ArrayType(DoubleType()))
def _solve(products: pd.Series, targets: pd.Series, ridge: pd.Series) -> pd.Series:
    """The vector x with ``(P + ridge I) x = t`` for each row; ``products`` holds P row by row."""
    if not len(targets):
        return pd.Series([], dtype=object)
    t = np.stack(targets.to_numpy())
    rank = t.shape[1]
    p = np.stack(products.to_numpy()).reshape(-1, rank, rank)
    x = np.linalg.solve(p + ridge.to_numpy()[:, None, None] * np.eye(rank), t[:, :, None])
    return pd.Series(list(x[:, :, 0]))


def fold_in_users(model: FactorModel | ALSModel, ratings: DataFrame, reg_param: float = 0.1) -> DataFrame:
    """``user_id, uf, n_used`` for every user of ``ratings`` (``user_id, movie_id, rating``) who rated a known movie.

    ``uf`` minimises the squared error over the user's ratings of movies in the model plus
    ``reg_param * n_used * |uf|^2``; several ratings of one movie all count.
    """
    rank, y = model.rank, F.col("mf")
    known = ratings.select("user_id", "movie_id", F.col("rating").cast("double").alias("rating")) \
        .join(movie_vectors(model), "movie_id")
    products = {(i, j): F.sum(y[i] * y[j]).alias(f"p{i}_{j}") for i in range(rank) for j in range(i, rank)}
    targets = [F.sum(F.col("rating") * y[i]).alias(f"t{i}") for i in range(rank)]
    sums = known.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_used"), *products.values(), *targets)
    square = F.array(*[F.col(f"p{min(i, j)}_{max(i, j)}") for i in range(rank) for j in range(rank)])
    return sums.select("user_id", _solve(square, F.array(*[F.col(f"t{i}") for i in range(rank)]),
                                         F.col("n_used") * F.lit(float(reg_param))).alias("uf"), "n_used")


def _best_of_block(ids: np.ndarray, vectors: np.ndarray, k: int):
    """A function that gives every user of a batch the ``k`` best of these movies, without the ones they named."""
    places = {int(m): i for i, m in enumerate(ids)}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), STEP_USERS):
                users = batch.iloc[start:start + STEP_USERS]
                scores = np.stack(users["uf"].to_numpy()) @ vectors.T
                rows = []
                for user, used, named, own in zip(users["user_id"], users["n_used"], users["named"], scores):
                    own[[places[m] for m in named if m in places]] = -np.inf
                    # All movies that tie with the k-th best take part, so ids decide between them.
                    least = np.partition(own, -k)[-k] if len(own) > k else -np.inf
                    near = np.flatnonzero((own >= least) & (own > -np.inf))
                    for i in near[np.lexsort((ids[near], -own[near]))][:k]:
                        rows.append((user, ids[i], own[i], used))
                yield pd.DataFrame(rows, columns=["user_id", "movie_id", "score", "n_used"])

    return run


def recommend_for_new_users(model: FactorModel | ALSModel, ratings: DataFrame, k: int = 5,
                            reg_param: float = 0.1) -> DataFrame:
    """``user_id, rank, movie_id, score, n_used``: the ``k`` best movies that a new user has not rated yet.

    Best first, ties by ascending movie id. Movies are scored in blocks of a fixed size, each
    against all users, so a task's memory depends neither on the users nor on the catalogue.
    """
    named = ratings.groupBy("user_id").agg(F.collect_set("movie_id").alias("named"))
    users = fold_in_users(model, ratings, reg_param).join(named, "user_id").checkpoint()
    movies = movie_vectors(model)
    blocks = max(1, math.ceil(movies.count() / BLOCK_MOVIES))
    best = None
    for block in range(blocks):
        own = movies.where(F.pmod(F.xxhash64("movie_id"), F.lit(blocks)) == block).toPandas()
        if own.empty:
            continue
        found = users.mapInPandas(_best_of_block(own["movie_id"].to_numpy(), np.stack(own["mf"].to_numpy()), k), _LISTS)
        best = found if best is None else best.unionByName(found)
    if best is None:
        best = ratings.sparkSession.createDataFrame([], _LISTS)
    return top_k_per_group(best, ["user_id"], [F.desc("score"), F.asc("movie_id")], k) \
        .select("user_id", "rank", "movie_id", "score", "n_used")
