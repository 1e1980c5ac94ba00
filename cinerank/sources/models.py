"""Stored factor models that can be replaced while they are served.

Every saved model is a new version in its own folder, which is never written again. A
version is served from the moment a small entry naming it appears in ``served``; Spark adds
that file in one step, so readers find the old model or the new one, never a part. Whoever
still reads an older version can finish, and ``serve_version`` can go back to it.
"""

from __future__ import annotations

import math
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.rank_one import FactorModel

# Users of one bucket of a stored rank-1 model.
BUCKET_USERS = 200_000
SERVED = "number bigint, version string, buckets int"


def _bucket(user_id: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(user_id.cast("bigint")), F.lit(buckets)).cast("int")


def store_version(model: FactorModel | ALSModel, root: str) -> tuple[str, int]:
    """Write ``model`` beside the versions below ``root``; its name and number of user buckets."""
    version = uuid.uuid4().hex
    path = f"{root}/versions/{version}"
    if not isinstance(model, FactorModel):
        model.write().save(path)
        return version, 0
    buckets = max(1, math.ceil(model.userFactors.count() / BUCKET_USERS))
    users = model.userFactors.select("id", "features", _bucket(F.col("id"), buckets).alias("bucket"))
    (users.repartition("bucket") if buckets > 1 else users).write.partitionBy("bucket").parquet(f"{path}/userFactors")
    model.itemFactors.select("id", "features").write.parquet(f"{path}/itemFactors")
    return version, buckets


def served_versions(spark: SparkSession, root: str) -> DataFrame:
    """All switches so far: ``number, version, buckets``; the highest number is served."""
    return spark.read.schema(SERVED).json(f"{root}/served")


def serve_version(spark: SparkSession, root: str, version: str, buckets: int) -> None:
    """Let readers of ``root`` find ``version`` from now on."""
    try:
        last = served_versions(spark, root).agg(F.max("number")).first()[0] or 0
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        last = 0  # nothing served yet
    spark.createDataFrame([(last + 1, version, buckets)], SERVED).coalesce(1).write.mode("append").json(f"{root}/served")


def save_model(model: FactorModel | ALSModel, root: str) -> str:
    """Store ``model`` below ``root`` and serve it; the model served before stays readable."""
    spark = model.itemFactors.sparkSession
    serve_version(spark, root, *store_version(model, root))
    return root


def load_version(spark: SparkSession, root: str, version: str, buckets: int) -> FactorModel | ALSModel:
    path = f"{root}/versions/{version}"
    if not buckets:
        return ALSModel.load(path)
    return FactorModel(1, spark.read.parquet(f"{path}/userFactors"), spark.read.parquet(f"{path}/itemFactors"), buckets)


def load_model(spark: SparkSession, root: str) -> FactorModel | ALSModel:
    """The model that is served from ``root`` now."""
    last = served_versions(spark, root).orderBy(F.desc("number"), "version").first()
    return load_version(spark, root, last["version"], last["buckets"])


def only_users(model: FactorModel | ALSModel, users: DataFrame) -> FactorModel | ALSModel:
    """``model`` with the vectors of ``users`` (``user_id``) alone, reading only their buckets.

    Only the numbers of the touched buckets reach the driver. A model of higher rank is
    returned as it is.
    """
    if not isinstance(model, FactorModel):
        return model
    ids = users.select(F.col("user_id").alias("id")).distinct()
    vectors = model.userFactors
    if model.buckets > 1:
        touched = [r[0] for r in ids.select(_bucket(F.col("id"), model.buckets)).distinct().collect()]
        vectors = vectors.where(F.col("bucket").isin(touched))
    return FactorModel(model.rank, vectors.join(ids, "id", "left_semi"), model.itemFactors)
