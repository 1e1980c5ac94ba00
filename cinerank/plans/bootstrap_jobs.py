"""From raw exports to everything that serving needs, in one go.

Tables are named by the caller: ``tables`` is put before ``links``, ``movies``, ``ratings``,
``tags``, ``rejects``, ``train``, ``test``, ``popular`` and ``lists``. ``shop.`` makes them
catalog tables of a database, ``/data/shop/`` Parquet folders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import recommend
from cinerank.plans.ingest_jobs import INGEST_MOVIES_SQL, INGEST_RATINGS_SQL, LINE_TABLES, LOAD_CATALOG_FILES_SQL, \
    SOURCES, run_ingest_job
from cinerank.plans.model_jobs import run_fit_job
from cinerank.plans.split_jobs import SPLIT_CTE, run_popular_job, run_split_job
from cinerank.session import scratch_path
from cinerank.sources.models import load_model
from cinerank.sources.tables import read_table, store_table

RESULTS = (*SOURCES, "rejects", "train", "test", "popular", "lists")


def run_bootstrap_job(spark: SparkSession, line_paths: dict[str, str], tables: str, model_path: str,
                      k: int = 5) -> DataFrame:
    """Load the four exports, split, rank, fit and list; ``name, n_rows`` of every stored result.

    ``line_paths`` maps ``links, movies, ratings, tags`` to their exports. Every stage reads
    what the one before stored, by its name, so each of them can also be run again alone. A
    second run replaces all results; readers of catalog tables and of the model switch to the
    new ones one by one.
    """
    for source in SOURCES:
        run_ingest_job(spark, source, line_paths[source], f"{tables}{source}", f"{tables}{source}_rejects")
    rejects = [read_table(spark, f"{tables}{s}_rejects").withColumn("source", F.lit(s)) for s in SOURCES]
    store_table(reduce(DataFrame.unionByName, rejects).select("source", "value", "reason"), f"{tables}rejects")

    run_split_job(spark, f"{tables}ratings", f"{tables}train", f"{tables}test")
    run_popular_job(spark, f"{tables}train", f"{tables}movies", f"{tables}popular", k)
    run_fit_job(spark, f"{tables}train", f"{tables}test", model_path)
    store_table(recommend.recommend_for_users(load_model(spark, model_path), None, k), f"{tables}lists")
    return reduce(DataFrame.unionByName, [
        read_table(spark, f"{tables}{name}").agg(F.lit(name).alias("name"), F.count(F.lit(1)).alias("n_rows"))
        for name in RESULTS])


def bootstrap_from_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of all results that the exports in ``tables_dir`` lead to."""
    out = scratch_path(spark, "bootstrap")
    return run_bootstrap_job(spark, {s: f"{tables_dir}/{LINE_TABLES[s]}.parquet" for s in SOURCES},
                             f"{out}/", f"{out}/model")


# Reference SQL (DuckDB) over the stored line tables. ------------------------------------

BOOTSTRAP_FROM_EXPORTS_SQL = f"""WITH report AS ({LOAD_CATALOG_FILES_SQL}),
loaded AS ({INGEST_RATINGS_SQL}),
{SPLIT_CTE.replace("FROM ratings WHERE", "FROM loaded WHERE")},
top AS (SELECT movie_id, count(*) AS n_ratings FROM train GROUP BY movie_id ORDER BY n_ratings DESC, movie_id LIMIT 5)
SELECT source AS name, n_loaded AS n_rows FROM report
UNION ALL SELECT 'rejects', CAST(sum(n_rejected) AS BIGINT) FROM report
UNION ALL SELECT 'train', n_train FROM sizes
UNION ALL SELECT 'test', n_test FROM sizes
UNION ALL SELECT 'popular', count(*) FROM top WHERE movie_id IN (SELECT movie_id FROM ({INGEST_MOVIES_SQL}))
UNION ALL SELECT 'lists', count(DISTINCT user_id) * least(5, count(DISTINCT movie_id)) FROM train"""
