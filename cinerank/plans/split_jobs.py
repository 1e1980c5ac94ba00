"""Jobs and reports around the chronological split.

Functions named like reports take ``(spark, tables_dir)``: a folder holding
the stored Parquet tables (``ratings.parquet``, ``movies.parquet`` ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import popularity, split
from cinerank.session import scratch_path
from cinerank.sources.tables import load, read_table, store_table


def train_and_test(spark: SparkSession, tables_dir: str,
                   fraction: float = split.FRACTION) -> tuple[DataFrame, DataFrame]:
    """Training and test triples of the stored ratings table."""
    return split.train_test(load(spark, tables_dir, "ratings"), fraction)


def run_split_job(spark: SparkSession, ratings_path: str, train_path: str, test_path: str,
                  fraction: float = split.FRACTION) -> split.SplitPlan:
    """Store the oldest share of ratings as ``train`` and the newest as ``test``.

    Tables are paths or catalog names, and both outputs are replaced.  The plan is computed once and both sets are
    written from the same boundaries, so they never share a position.
    """
    ratings = read_table(spark, ratings_path)
    plan = split.plan_split(ratings, fraction)
    cols = ["user_id", "movie_id", "rating"]
    store_table(split.set_rows(ratings, plan, "train").select(*cols), train_path)
    store_table(split.set_rows(ratings, plan, "test").select(*cols), test_path)
    return plan


def split_ratings_by_time(spark: SparkSession, tables_dir: str,
                          fraction: float = split.FRACTION) -> DataFrame:
    """Run the split job into the shared folder and return both stored sets."""
    out = scratch_path(spark, "split")
    run_split_job(spark, f"{tables_dir}/ratings.parquet", f"{out}/train", f"{out}/test", fraction)
    train = spark.read.parquet(f"{out}/train").withColumn("set", F.lit("train"))
    test = spark.read.parquet(f"{out}/test").withColumn("set", F.lit("test"))
    return train.unionByName(test).select("set", "user_id", "movie_id", "rating")


def split_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split.split_sizes(load(spark, tables_dir, "ratings"))


def order_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split.order_by_time(load(spark, tables_dir, "ratings"))


def train_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_and_test(spark, tables_dir)[0]


def test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_and_test(spark, tables_dir)[1]


def cold_users_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test users and movies without any training row, with their test rows."""
    train, test = train_and_test(spark, tables_dir)
    out = []
    for kind, col in (("user", "user_id"), ("movie", "movie_id")):
        cold = test.join(train.select(col).distinct(), col, "left_anti")
        out.append(cold.groupBy(F.col(col).alias("id"))
                   .agg(F.count(F.lit(1)).alias("n_test_rows"),
                        F.count_distinct("user_id").alias("n_test_users"))
                   .select(F.lit(kind).alias("kind"), "id", "n_test_rows", "n_test_users"))
    return out[0].unionByName(out[1])


# popularity -----------------------------------------------------------------

def run_popular_job(spark: SparkSession, train_path: str, movies_path: str, popular_path: str,
                    k: int = popularity.TOP_K) -> DataFrame:
    """Store the k most-rated training movies with titles, replacing the old list."""
    train, movies = read_table(spark, train_path), read_table(spark, movies_path)
    return store_table(popularity.popular_titles(train, movies, k), popular_path)


def popular_titles_job(spark: SparkSession, tables_dir: str, k: int = popularity.TOP_K) -> DataFrame:
    """Split, then store and return the popular list for new users."""
    out = scratch_path(spark, "popular")
    run_split_job(spark, f"{tables_dir}/ratings.parquet", f"{out}/train", f"{out}/test")
    return run_popular_job(spark, f"{out}/train", f"{tables_dir}/movies.parquet", f"{out}/popular", k)


def popular_titles(spark: SparkSession, tables_dir: str, k: int = popularity.TOP_K) -> DataFrame:
    """The popular list computed lazily from the stored tables (no writes)."""
    train = train_and_test(spark, tables_dir)[0]
    return popularity.popular_titles(train, load(spark, tables_dir, "movies"), k)


def rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return popularity.rating_counts(train_and_test(spark, tables_dir)[0])


def distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return popularity.distinct_users(train_and_test(spark, tables_dir)[0])


def nth_user(spark: SparkSession, tables_dir: str, n: int = 139) -> DataFrame:
    return popularity.nth_user(train_and_test(spark, tables_dir)[0], n)


def lookup_title(spark: SparkSession, tables_dir: str, movie_id: int = 1) -> DataFrame:
    """Title of one movie."""
    return popularity.lookup_title(load(spark, tables_dir, "movies"), movie_id)


# Reference SQL (DuckDB) over the stored tables, stating the same results. ----------

# Usable rows, their position in time order, and the two set sizes.
SPLIT_CTE = """
usable AS (SELECT user_id, movie_id, rating, ts FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL),
placed AS (SELECT *, row_number() OVER (ORDER BY ts, user_id, movie_id, rating) AS pos FROM usable),
sizes AS (SELECT count(*) AS n,
                 CAST(floor(count(*)::DOUBLE * 0.6::DOUBLE) AS BIGINT) AS n_train,
                 CAST(floor(count(*)::DOUBLE * (1.0::DOUBLE - 0.6::DOUBLE)) AS BIGINT) AS n_test FROM usable),
train AS (SELECT user_id, movie_id, rating FROM placed, sizes WHERE pos <= n_train),
test AS (SELECT user_id, movie_id, rating FROM placed, sizes WHERE pos > n - n_test)
"""

SPLIT_SIZES_SQL = f"WITH {SPLIT_CTE} SELECT n, n_train, n_test, n - n_train - n_test AS n_neither FROM sizes"

ORDER_BY_TIME_SQL = f"WITH {SPLIT_CTE} SELECT pos, user_id, movie_id, rating, ts FROM placed"

TRAIN_SPLIT_SQL = f"WITH {SPLIT_CTE} SELECT * FROM train"

TEST_SPLIT_SQL = f"WITH {SPLIT_CTE} SELECT * FROM test"

SPLIT_RATINGS_BY_TIME_SQL = f"""WITH {SPLIT_CTE}
SELECT 'train' AS set, * FROM train UNION ALL SELECT 'test' AS set, * FROM test"""

COLD_USERS_REPORT_SQL = f"""WITH {SPLIT_CTE}
SELECT 'user' AS kind, user_id AS id, count(*) AS n_test_rows, count(DISTINCT user_id) AS n_test_users
FROM test WHERE user_id NOT IN (SELECT user_id FROM train) GROUP BY user_id
UNION ALL
SELECT 'movie' AS kind, movie_id AS id, count(*) AS n_test_rows, count(DISTINCT user_id) AS n_test_users
FROM test WHERE movie_id NOT IN (SELECT movie_id FROM train) GROUP BY movie_id"""

RATING_COUNTS_SQL = f"WITH {SPLIT_CTE} SELECT movie_id, count(*) AS n_ratings FROM train GROUP BY movie_id"

POPULAR_TITLES_SQL = f"""WITH {SPLIT_CTE},
top AS (SELECT movie_id, count(*) AS n_ratings FROM train GROUP BY movie_id
        ORDER BY n_ratings DESC, movie_id LIMIT 5),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank, * FROM top)
SELECT rank, ranked.movie_id, title, n_ratings FROM ranked JOIN movies USING (movie_id)"""

DISTINCT_USERS_SQL = f"""WITH {SPLIT_CTE}
SELECT user_id, row_number() OVER (ORDER BY user_id) AS pos FROM (SELECT DISTINCT user_id FROM train)"""

NTH_USER_SQL = f"""WITH {SPLIT_CTE}
SELECT max(user_id) AS user_id FROM (SELECT DISTINCT user_id FROM train ORDER BY user_id LIMIT 139)
HAVING count(*) > 0"""

LOOKUP_TITLE_SQL = """SELECT movie_id, title FROM movies WHERE movie_id = 1"""
