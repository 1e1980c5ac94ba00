"""Matrix factorisation, scoring and error metrics.

Fits are explicit-feedback alternating least squares (regularisation scaled by
each user's and movie's row count), always seeded: rank 1 by grouped sums, which
split a very active user over tasks, higher ranks with ``pyspark.ml`` ALS.  Scores are dot products of the learned
vectors computed in double precision from the model's factor tables, so
predictions, lists and metrics all use the same arithmetic.

Ids are 64-bit columns whose values fit in 32 bits, as ALS requires.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.operators.rank_one import FactorModel, sweeps

SEED = 42
# The tuning grid: regularisation (outer loop) by iteration count (inner).
REG_PARAMS = [0.001, 0.005, 0.01, 0.015, 0.02, 0.1]
MAX_ITERS = [10, 20, 30, 40]


def als(rank: int = 1, max_iter: int = 10, reg_param: float = 0.01, seed: int = SEED,
        num_blocks: int | None = None) -> ALS:
    """An explicit ALS estimator over ``user_id, movie_id, rating``.

    Every parameter is passed explicitly (the library defaults differ).
    ``num_blocks`` sets user and item block counts; by default the session's
    parallelism, so each block is one task.
    """
    est = ALS(rank=rank, maxIter=max_iter, regParam=reg_param, seed=seed,
              userCol="user_id", itemCol="movie_id", ratingCol="rating",
              implicitPrefs=False, nonnegative=False, coldStartStrategy="nan",
              checkpointInterval=10)
    if num_blocks:
        est = est.setNumUserBlocks(num_blocks).setNumItemBlocks(num_blocks)
    return est


def fit(train: DataFrame, rank: int = 1, max_iter: int = 10, reg_param: float = 0.01,
        seed: int = SEED, num_blocks: int | None = None) -> FactorModel | ALSModel:
    if rank == 1:
        return next(sweeps(train, [reg_param], [max_iter], seed)).model(0)
    if num_blocks is None:
        num_blocks = max(2, train.sparkSession.sparkContext.defaultParallelism)
    return als(rank, max_iter, reg_param, seed, num_blocks).fit(train)


def user_vectors(model: FactorModel | ALSModel) -> DataFrame:
    """``user_id bigint, uf array<double>``."""
    return model.userFactors.select(F.col("id").cast("bigint").alias("user_id"),
                                    F.col("features").cast("array<double>").alias("uf"))


def movie_vectors(model: FactorModel | ALSModel) -> DataFrame:
    """``movie_id bigint, mf array<double>``."""
    return model.itemFactors.select(F.col("id").cast("bigint").alias("movie_id"),
                                    F.col("features").cast("array<double>").alias("mf"))


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length double arrays, evaluated in the JVM."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def score_pairs(model: FactorModel | ALSModel, pairs: DataFrame) -> DataFrame:
    """``pairs`` plus ``prediction`` (double); null when user or movie is unknown."""
    return (pairs.join(user_vectors(model), "user_id", "left")
            .join(movie_vectors(model), "movie_id", "left")
            .withColumn("prediction", dot(F.col("uf"), F.col("mf")))
            .drop("uf", "mf"))


def predict(model: FactorModel | ALSModel, pairs: DataFrame) -> DataFrame:
    """Scored pairs only: rows the model cannot score are left out."""
    return score_pairs(model, pairs).where(F.col("prediction").isNotNull())


def prediction_error(scored: DataFrame) -> DataFrame:
    """``n_scored, n_cold, mse, rmse`` over rows with a prediction; nulls when none."""
    err = F.pow(F.col("rating") - F.col("prediction"), 2)
    scored_flag = F.col("prediction").isNotNull() & ~F.isnan(F.col("prediction"))
    return (scored.agg(F.count_if(scored_flag).alias("n_scored"),
                       F.count_if(~scored_flag | F.col("prediction").isNull()).alias("n_cold"),
                       F.avg(F.when(scored_flag, err)).alias("mse"))
            .withColumn("rmse", F.sqrt("mse")))


TRIALS = "trial int, reg_param double, max_iter int, n_scored bigint, n_cold bigint, rmse double"


def tune(train: DataFrame, tests: list[DataFrame], reg_params: list[float] = REG_PARAMS,
         max_iters: list[int] = MAX_ITERS, seed: int = SEED) -> tuple[list[DataFrame], dict[int, FactorModel]]:
    """Fit rank-1 models over a grid and score each on every table of ``tests``.

    One fit of ``max(max_iters)`` sweeps gives all trials: the regularisation values are its
    columns, and its numbers are taken whenever a wanted count of sweeps is reached. Returns
    a trials table for each test table, and the models by trial number (regularisation
    values in the outer loop, from 1).
    """
    rows: list[list[tuple]] = [[] for _ in tests]
    models = {}
    for sweep in sweeps(train, reg_params, max_iters, seed):
        for test, found in zip(tests, rows):
            errors = _grid_errors(sweep.users, sweep.movies, test, len(reg_params))
            for i, reg in enumerate(reg_params):
                trial = i * len(max_iters) + max_iters.index(sweep.number) + 1
                found.append((trial, float(reg), sweep.number, errors["n_scored"], errors["n_cold"], errors[f"rmse{i}"]))
                models[trial] = sweep.model(i)
    return [train.sparkSession.createDataFrame(sorted(found), TRIALS) for found in rows], models


def _grid_errors(users: DataFrame, movies: DataFrame, test: DataFrame, n_fits: int):
    """Test errors of all fits in one pass, as ``n_scored, n_cold, rmse0, rmse1, ...``."""
    u, m = users.alias("u"), movies.alias("m")
    known = F.col("u.f0").isNotNull() & F.col("m.f0").isNotNull()
    errors = [F.sqrt(F.avg(F.pow(F.col("rating") - F.col(f"u.f{i}") * F.col(f"m.f{i}"), 2))).alias(f"rmse{i}")
              for i in range(n_fits)]
    return test.join(u, "user_id", "left").join(m, "movie_id", "left") \
        .agg(F.count_if(known).alias("n_scored"), F.count_if(~known).alias("n_cold"), *errors).first()


def best_trial(trials: DataFrame) -> DataFrame:
    """The trial with the lowest RMSE, earliest on ties; null and NaN never win."""
    ok = trials.where(F.col("rmse").isNotNull() & ~F.isnan("rmse"))
    return ok.orderBy("rmse", "trial").limit(1)


# The pipeline form of the served model ------------------------------------------------

def rename_for_model(df: DataFrame) -> DataFrame:
    """Rename the id columns to ``user`` and ``item``, as the pipeline stage expects."""
    return df.withColumnsRenamed({"user_id": "user", "movie_id": "item"})


def fit_pipeline(train: DataFrame, test: DataFrame, rank: int = 1, max_iter: int = 20, reg_param: float = 1.0,
                 seed: int = SEED):
    """A one-stage ``Pipeline`` (ALS on ``user``/``item``) and its test metrics.

    Returns ``(pipeline_model, metrics)``; metrics are ``n_scored, n_cold,
    mse, rmse`` with cold rows (unknown user or movie) counted, not scored.
    """
    from pyspark.ml import Pipeline

    stage = ALS(rank=rank, maxIter=max_iter, regParam=reg_param, seed=seed, userCol="user", itemCol="item",
                ratingCol="rating", implicitPrefs=False, nonnegative=False, coldStartStrategy="nan")
    model = Pipeline(stages=[stage]).fit(rename_for_model(train))
    scored = model.transform(rename_for_model(test)).withColumn("prediction", F.col("prediction").cast("double"))
    return model, prediction_error(scored)
