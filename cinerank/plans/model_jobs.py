"""Training, evaluation and recommendation jobs.

Report functions take ``(spark, tables_dir)``; jobs take explicit input and
output locations: the path of a Parquet folder, or the name of a catalog
table.  A model saved where one is served replaces it in one step.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import backtest, baselines, factorization as fz, fold_in, messages, popularity, quality, recommend, similarity, split
from cinerank.operators.rank_one import FactorModel
from cinerank.plans.split_jobs import SPLIT_CTE, run_split_job, train_and_test
from cinerank.session import local_path, scratch_path
from cinerank.sources import ingest
from cinerank.sources.sinks import export_jdbc, upsert_by_key
from cinerank.sources.models import load_model, save_model
from cinerank.sources.tables import load, read_table, register_table, store_table, write_parquet
from cinerank.plans.ingest_jobs import read_lines

# The single served model: rank 1, 20 iterations, lambda 1.0.
SERVED = {"rank": 1, "max_iter": 20, "reg_param": 1.0}
# The quick default fit: rank 1, 10 iterations, lambda 0.01.
DEFAULT_FIT = {"rank": 1, "max_iter": 10, "reg_param": 0.01}
TOP_K = 5


def one_row(spark: SparkSession, schema: str, values: tuple) -> DataFrame:
    """A one-row result built from scalar metrics of earlier aggregate jobs."""
    return spark.createDataFrame([values], schema)


def fit_served_model(spark: SparkSession, tables_dir: str) -> tuple[FactorModel, DataFrame, DataFrame]:
    train, test = train_and_test(spark, tables_dir)
    return fz.fit(train, **SERVED), train, test


def saved_served_model(spark: SparkSession, tables_dir: str) -> tuple[FactorModel, DataFrame, DataFrame]:
    """Fit the served model, save it to the shared folder and load it back."""
    model, train, test = fit_served_model(spark, tables_dir)
    path = save_model(model, scratch_path(spark, "model"))
    return load_model(spark, path), train, test


# fitting and evaluation ----------------------------------------------------------

def train_als(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors learned and training error of the default fit."""
    train, _ = train_and_test(spark, tables_dir)
    model = fz.fit(train, **DEFAULT_FIT)
    err = fz.prediction_error(fz.score_pairs(model, train)).first()
    return one_row(spark, "n_users bigint, n_movies bigint, train_rmse double",
                   (model.userFactors.count(), model.itemFactors.count(), err["rmse"]))


def run_fit_job(spark: SparkSession, train_path: str, test_path: str, model_path: str) -> DataFrame:
    """Fit the served model on stored tables, save it, and report its test error."""
    train = read_table(spark, train_path)
    test = read_table(spark, test_path)
    model = fz.fit(train, **SERVED)
    save_model(model, model_path)
    err = fz.prediction_error(fz.score_pairs(model, test)).first()
    return one_row(spark, "n_train bigint, n_test bigint, n_scored bigint, n_cold bigint, mse double, rmse double",
                   (train.count(), err["n_scored"] + err["n_cold"], err["n_scored"], err["n_cold"],
                    err["mse"], err["rmse"]))


def fit_als_single(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "fit")
    run_split_job(spark, f"{tables_dir}/ratings.parquet", f"{out}/train", f"{out}/test")
    return run_fit_job(spark, f"{out}/train", f"{out}/test", f"{out}/model")


def predict_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _, test = fit_served_model(spark, tables_dir)
    return fz.predict(model, test).select("user_id", "movie_id", "rating", "prediction")


def save_and_reload_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the test rows with a fitted model and with its saved copy."""
    model, _, test = fit_served_model(spark, tables_dir)
    path = save_model(model, scratch_path(spark, "model"))
    reloaded = load_model(spark, path)
    first = fz.predict(model, test).withColumnRenamed("prediction", "p1")
    both = fz.predict(reloaded, first).withColumnRenamed("prediction", "p2")
    m = both.agg(F.count("*").alias("n"), F.max(F.abs(F.col("p1") - F.col("p2"))).alias("d")).first()
    return one_row(spark, "n_scored bigint, n_users bigint, n_movies bigint, max_abs_diff double",
                   (m["n"], reloaded.userFactors.count(), reloaded.itemFactors.count(),
                    float(m["d"]) if m["d"] is not None else 0.0))


def run_tuning_job(spark: SparkSession, train_path: str, test_path: str, trials_path: str, model_path: str,
                   reg_params: list[float] = fz.REG_PARAMS, max_iters: list[int] = fz.MAX_ITERS) -> DataFrame:
    """Fit the grid, store the trials table and save the best model at ``model_path``."""
    trials, models = fz.tune(read_table(spark, train_path), [read_table(spark, test_path)], reg_params, max_iters)
    stored = store_table(trials[0].coalesce(1), trials_path)
    best = fz.best_trial(stored).first()
    if best is not None:
        save_model(models[best["trial"]], model_path)
    return stored


def tune_als_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "tune")
    run_split_job(spark, f"{tables_dir}/ratings.parquet", f"{out}/train", f"{out}/test")
    return run_tuning_job(spark, f"{out}/train", f"{out}/test", f"{out}/trials", f"{out}/best_model")


def run_backtest_job(spark: SparkSession, ratings: str, sums: str, report: str) -> DataFrame:
    """Store the yearly sums of a ratings table, then the report on the served model refitted for every year."""
    stored = store_table(backtest.yearly_sums(read_table(spark, ratings)), sums)
    years = backtest.backtest_years(stored, SERVED["reg_param"], SERVED["max_iter"], fz.SEED)
    return store_table(years.coalesce(1), report)


def rolling_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "backtest")
    return run_backtest_job(spark, f"{tables_dir}/ratings.parquet", f"{out}/sums", f"{out}/report")


def global_mean_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = train_and_test(spark, tables_dir)
    return baselines.global_mean_error(train, test)


def bias_baseline_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = train_and_test(spark, tables_dir)
    return baselines.bias_baseline(train, test)


def iterative_bias_fit(spark: SparkSession, tables_dir: str, sweeps: int = 10) -> DataFrame:
    train, test = train_and_test(spark, tables_dir)
    rows = baselines.iterative_biases(train, test, sweeps)
    return spark.createDataFrame(rows, "sweep int, train_rmse double, test_rmse double")


# Activity buckets by training rows per user: lower bounds and labels.
ACTIVITY_BUCKETS = [(1000, "1000+"), (100, "100-999"), (20, "20-99"), (5, "5-19"), (1, "1-4")]


def rmse_by_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, train, test = fit_served_model(spark, tables_dir)
    activity = train.groupBy("user_id").agg(F.count("*").alias("n_u"))
    bucket = F.lit(None).cast("string")
    for low, label in reversed(ACTIVITY_BUCKETS):
        bucket = F.when(F.col("n_u") >= low, F.lit(label)).otherwise(bucket)
    scored = fz.predict(model, test).join(activity, "user_id").withColumn("bucket", bucket)
    return scored.groupBy("bucket").agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count("*").alias("n_scored"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"))


# recommendation --------------------------------------------------------------------

def recommend_for_all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _, _ = saved_served_model(spark, tables_dir)
    return recommend.recommend_for_users(model, None, TOP_K)


def run_single_user_job(spark: SparkSession, train_path: str, movies_path: str, model_path: str,
                        n: int = 139, k: int = TOP_K) -> DataFrame:
    """The k best movies, with titles, for the n-th smallest training user."""
    model = load_model(spark, model_path)
    user = popularity.nth_user(read_table(spark, train_path), n)
    recs = recommend.recommend_for_users(model, user, k)
    return (recommend.attach_titles(recs, read_table(spark, movies_path))
            .select("user_id", "rank", "movie_id", "title", "score"))


def recommend_for_nth_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "one-user")
    run_split_job(spark, f"{tables_dir}/ratings.parquet", f"{out}/train", f"{out}/test")
    run_fit_job(spark, f"{out}/train", f"{out}/test", f"{out}/model").collect()
    return run_single_user_job(spark, f"{out}/train", f"{tables_dir}/movies.parquet", f"{out}/model")


def recommend_for_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh lists for the users holding a stored list."""
    model, _, _ = saved_served_model(spark, tables_dir)
    users = load(spark, tables_dir, "rec_store").select("user_id")
    return recommend.recommend_for_users(model, users, TOP_K)


def recommend_users_for_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _, _ = saved_served_model(spark, tables_dir)
    return recommend.recommend_users_for_movies(model, TOP_K)


def recommend_unseen_for_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, train, _ = saved_served_model(spark, tables_dir)
    return recommend.recommend_unseen(model, train, TOP_K)


def similar_movies_by_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine neighbours of movie vectors from a rank-10 model."""
    train, _ = train_and_test(spark, tables_dir)
    model = fz.fit(train, rank=10, max_iter=10, reg_param=0.1)
    vectors = model.itemFactors.select(F.col("id").cast("bigint").alias("movie_id"), F.col("features").alias("vec"))
    return similarity.similar_by_vectors(vectors, TOP_K)


def run_fold_in_job(spark: SparkSession, messages_path: str, model_path: str, lists_path: str, k: int = TOP_K) -> DataFrame:
    """Store lists for the users of delivered rating messages whom the saved model does not know.

    Redelivered messages count once; the model is only read.
    """
    model = load_model(spark, model_path)
    valid = messages.valid_messages(read_table(spark, messages_path)).dropDuplicates(messages.MESSAGE_KEY)
    new = valid.join(fz.user_vectors(model).select("user_id"), "user_id", "left_anti")
    return store_table(fold_in.recommend_for_new_users(model, new.select("user_id", "movie_id", "rating"), k), lists_path)


def fold_in_new_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lists for new users from their first messages, by the vectors of a rank-10 model."""
    train, _ = train_and_test(spark, tables_dir)
    out = scratch_path(spark, "fold-in")
    save_model(fz.fit(train, rank=10, max_iter=10, reg_param=0.1), f"{out}/model")
    return run_fold_in_job(spark, f"{tables_dir}/rating_messages.parquet", f"{out}/model", f"{out}/lists")


def ranking_metrics_at_k(spark: SparkSession, tables_dir: str, k: int = TOP_K, relevant_from: float = 4.0) -> DataFrame:
    """Precision, recall and hit rate of the top-k lists against high test ratings."""
    model, train, test = fit_served_model(spark, tables_dir)
    lists = recommend.recommend_for_users(model, None, k)
    relevant = test.where(F.col("rating") >= relevant_from).select("user_id", "movie_id").distinct()
    n_rel = relevant.groupBy("user_id").agg(F.count("*").alias("n_rel"))
    hits = (lists.join(relevant, ["user_id", "movie_id"]).groupBy("user_id").agg(F.count("*").alias("hits")))
    users = (n_rel.join(train.select("user_id").distinct(), "user_id", "left_semi")
             .join(hits, "user_id", "left")
             .withColumn("hits", F.coalesce("hits", F.lit(0))))
    return users.agg(
        F.count("*").alias("n_users"),
        F.avg(F.col("hits") / F.lit(k)).alias("precision_at_5"),
        F.avg(F.col("hits") / F.col("n_rel")).alias("recall_at_5"),
        F.avg(F.when(F.col("hits") > 0, 1.0).otherwise(0.0)).alias("hit_rate"))


def catalog_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _, _ = fit_served_model(spark, tables_dir)
    lists = recommend.recommend_for_users(model, None, TOP_K)
    per_movie = lists.groupBy("movie_id").agg(F.count("*").alias("c"))
    n_catalogue = load(spark, tables_dir, "movies").count()
    return (per_movie.agg(F.count("*").alias("n_recommended"), F.sum("c").alias("n_rows"), F.max("c").alias("top"))
            .select(F.lit(n_catalogue).cast("bigint").alias("n_catalogue"), "n_recommended",
                    (F.col("n_recommended") / F.lit(n_catalogue)).alias("coverage"),
                    (F.col("top") / F.col("n_rows")).alias("top_share")))


# export and upsert ---------------------------------------------------------------------

def run_export_job(spark: SparkSession, train_path: str, model_path: str, url: str, table: str,
                   properties: dict[str, str], k: int = TOP_K) -> DataFrame:
    """Rank movies for every training user and replace the external table in one write.

    Returns the rows written. ``numPartitions`` in ``properties`` limits the connections.
    """
    model = load_model(spark, model_path)
    users = read_table(spark, train_path).select("user_id")
    recs = recommend.recommend_for_users(model, users, k).checkpoint()
    export_jdbc(recs, url, table, properties)
    return recs


def export_all_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk export into an embedded relational database in the shared folder."""
    out = scratch_path(spark, "export")
    run_split_job(spark, f"{tables_dir}/ratings.parquet", f"{out}/train", f"{out}/test")
    run_fit_job(spark, f"{out}/train", f"{out}/test", f"{out}/model").collect()
    url = f"jdbc:derby:{local_path(out)}/db;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    return run_export_job(spark, f"{out}/train", f"{out}/model", url, "RECOMMENDATIONS", props) \
        .select("user_id", "rank", "movie_id", "score")


def run_upsert_job(spark: SparkSession, train_path: str, model_path: str, store_path: str, out_path: str,
                   run_time: datetime, keys: tuple[str, ...] = ("user_id", "rank"), k: int = TOP_K,
                   table_name: str | None = None) -> DataFrame:
    """Write a new version of the keyed store: new lists replace rows by key.

    The version is written to ``out_path`` while readers keep the old one;
    with ``table_name`` the catalog table then points at the new version.
    """
    model = load_model(spark, model_path)
    users = read_table(spark, train_path).select("user_id")
    new = (recommend.recommend_for_users(model, users, k)
           .withColumn("updated_at", F.lit(run_time).cast("timestamp")))
    merged = upsert_by_key(read_table(spark, store_path), new, list(keys))
    write_parquet(merged, out_path)
    if table_name:
        return register_table(spark, table_name, out_path)
    return spark.read.parquet(out_path)


def upsert_recommendations(spark: SparkSession, tables_dir: str,
                           run_time: datetime = datetime(2027, 1, 8, tzinfo=timezone.utc)) -> DataFrame:
    out = scratch_path(spark, "upsert")
    run_split_job(spark, f"{tables_dir}/ratings.parquet", f"{out}/train", f"{out}/test")
    run_fit_job(spark, f"{out}/train", f"{out}/test", f"{out}/model").collect()
    return run_upsert_job(spark, f"{out}/train", f"{out}/model", f"{tables_dir}/rec_store.parquet",
                          f"{out}/store_v1", run_time)


# periodic refresh ----------------------------------------------------------------------

def run_refresh_job(spark: SparkSession, ratings_path: str, drop_lines_path: str, out_dir: str,
                    k: int = TOP_K) -> DataFrame:
    """Merge a rating drop, re-split, refit the served model and re-export all lists.

    Writes ``ratings`` (merged), ``rejects``, ``train``, ``test``, ``model``
    and ``recommendations`` below ``out_dir``; returns the stored lists.
    """
    drop = ingest.ingest_ratings(read_lines(spark, drop_lines_path))
    write_parquet(drop.rejects, f"{out_dir}/rejects")
    merged = quality.merge_rating_drop(read_table(spark, ratings_path), drop.rows)
    write_parquet(merged.select("user_id", "movie_id", "rating", "ts"), f"{out_dir}/ratings")
    run_split_job(spark, f"{out_dir}/ratings", f"{out_dir}/train", f"{out_dir}/test")
    run_fit_job(spark, f"{out_dir}/train", f"{out_dir}/test", f"{out_dir}/model").collect()
    model = load_model(spark, f"{out_dir}/model")
    write_parquet(recommend.recommend_for_users(model, None, k), f"{out_dir}/recommendations")
    return spark.read.parquet(f"{out_dir}/recommendations")


def refresh_model_with_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_refresh_job(spark, f"{tables_dir}/ratings.parquet", f"{tables_dir}/rating_lines.parquet",
                           scratch_path(spark, "refresh"))



# Reference SQL (DuckDB) over the stored tables. ----------------------------------------

GLOBAL_MEAN_BASELINE_SQL = f"""WITH {SPLIT_CTE},
mu AS (SELECT avg(rating) AS mu FROM train)
SELECT count(*) AS n_test, any_value(mu) AS mean_train, avg((rating - mu) ^ 2) AS mse,
       sqrt(avg((rating - mu) ^ 2)) AS rmse
FROM test, mu"""


def _bias_sweep_ctes(sweeps: int) -> str:
    """Alternating damped bias sweeps from zero, one pair of CTEs per sweep."""
    parts = ["bu0 AS (SELECT DISTINCT user_id, 0.0::DOUBLE AS b_u FROM train)"]
    for i in range(1, sweeps + 1):
        parts.append(f"""bm{i} AS MATERIALIZED (SELECT movie_id, sum(rating - mu - coalesce(b_u, 0)) / (count(*) + 10) AS b_m
  FROM train LEFT JOIN bu{i - 1} USING (user_id), mu GROUP BY movie_id)""")
        parts.append(f"""bu{i} AS MATERIALIZED (SELECT user_id, sum(rating - mu - coalesce(b_m, 0)) / (count(*) + 15) AS b_u
  FROM train LEFT JOIN bm{i} USING (movie_id), mu GROUP BY user_id)""")
    return ",\n".join(parts)


def _bias_rmse(rows: str, i: int) -> str:
    return (f"(SELECT sqrt(avg((rating - (mu + coalesce(b_m, 0) + coalesce(b_u, 0))) ^ 2)) FROM {rows} "
            f"LEFT JOIN bm{i} USING (movie_id) LEFT JOIN bu{i} USING (user_id), mu)")


BIAS_BASELINE_RMSE_SQL = f"""WITH {SPLIT_CTE},
mu AS (SELECT avg(rating) AS mu FROM train),
{_bias_sweep_ctes(1)}
SELECT count(*) AS n_test, count(*) FILTER (WHERE b_u IS NULL) AS n_cold_users,
       count(*) FILTER (WHERE b_m IS NULL) AS n_cold_movies,
       sqrt(avg((rating - (mu + coalesce(b_m, 0) + coalesce(b_u, 0))) ^ 2)) AS rmse
FROM test LEFT JOIN bm1 USING (movie_id) LEFT JOIN bu1 USING (user_id), mu"""

ITERATIVE_BIAS_FIT_SQL = f"""WITH {SPLIT_CTE},
mu AS (SELECT avg(rating) AS mu FROM train),
{_bias_sweep_ctes(10)}
""" + "\nUNION ALL\n".join(
    f"SELECT {i} AS sweep, {_bias_rmse('train', i)} AS train_rmse, {_bias_rmse('test', i)} AS test_rmse"
    for i in range(1, 11))


def _rank_one_als_ctes(iterations: int, reg: float) -> str:
    """Rank-1 ALS unrolled: from movie factors 1, alternate the closed-form user and
    movie updates ``x = sum(r y) / (sum(y^2) + reg * n)``."""
    parts = ["y0 AS (SELECT DISTINCT movie_id, 1.0::DOUBLE AS y FROM train)"]
    for i in range(1, iterations + 1):
        parts.append(f"""x{i} AS MATERIALIZED (SELECT user_id, sum(rating * y) / (sum(y * y) + {reg} * count(*)) AS x
  FROM train JOIN y{i - 1} USING (movie_id) GROUP BY user_id)""")
        parts.append(f"""y{i} AS MATERIALIZED (SELECT movie_id, sum(rating * x) / (sum(x * x) + {reg} * count(*)) AS y
  FROM train JOIN x{i} USING (user_id) GROUP BY movie_id)""")
    return ",\n".join(parts)


# The served model's test error; equal to the fitted model's within about 1e-6 at these settings.
FIT_ALS_SINGLE_SQL = f"""WITH {SPLIT_CTE},
{_rank_one_als_ctes(20, 1.0)},
scored AS (SELECT rating, x * y AS prediction FROM test LEFT JOIN x20 USING (user_id) LEFT JOIN y20 USING (movie_id))
SELECT (SELECT count(*) FROM train) AS n_train, count(*) AS n_test,
       count(prediction) AS n_scored, count(*) - count(prediction) AS n_cold,
       avg((rating - prediction) ^ 2) AS mse, sqrt(avg((rating - prediction) ^ 2)) AS rmse
FROM scored"""

PREDICT_RATINGS_SQL = f"""WITH {SPLIT_CTE},
{_rank_one_als_ctes(20, 1.0)}
SELECT user_id, movie_id, rating, x * y AS prediction FROM test JOIN x20 USING (user_id) JOIN y20 USING (movie_id)"""

# The served model's vectors (unrolled rank-1 ALS) and every user's top five movies by
# x * y, ties by movie id; near-equal scores (relative gap below 1e-6) may swap.
SERVED_LISTS_CTES = f"""{SPLIT_CTE},
{_rank_one_als_ctes(20, 1.0)},
scores AS (SELECT user_id, movie_id, x * y AS score FROM x20, y20),
lists AS (SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, score FROM
  (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank FROM scores)
  WHERE rank <= 5)"""

RECOMMEND_FOR_ALL_USERS_SQL = f"WITH {SERVED_LISTS_CTES} SELECT user_id, rank, movie_id, score FROM lists"

EXPORT_ALL_RECOMMENDATIONS_SQL = RECOMMEND_FOR_ALL_USERS_SQL

RECOMMEND_FOR_USER_SQL = f"""WITH {SERVED_LISTS_CTES}
SELECT user_id, rank, movie_id, score FROM lists WHERE user_id IN (SELECT user_id FROM rec_store)"""

RECOMMEND_FOR_NTH_USER_SQL = f"""WITH {SERVED_LISTS_CTES},
nth AS (SELECT max(user_id) AS user_id FROM (SELECT DISTINCT user_id FROM train ORDER BY user_id LIMIT 139))
SELECT l.user_id, rank, l.movie_id, title, score FROM lists l LEFT JOIN movies m ON l.movie_id = m.movie_id
WHERE l.user_id = (SELECT user_id FROM nth)"""

RECOMMEND_USERS_FOR_MOVIES_SQL = f"""WITH {SERVED_LISTS_CTES}
SELECT movie_id, CAST(rank AS INTEGER) AS rank, user_id, score FROM
  (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, user_id) AS rank FROM scores)
WHERE rank <= 5"""

RECOMMEND_UNSEEN_FOR_ALL_SQL = f"""WITH {SERVED_LISTS_CTES},
unseen AS (SELECT * FROM scores WHERE (user_id, movie_id) NOT IN (SELECT (user_id, movie_id) FROM train))
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, score FROM
  (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank FROM unseen)
WHERE rank <= 5"""

RANKING_METRICS_AT_K_SQL = f"""WITH {SERVED_LISTS_CTES},
rel AS (SELECT DISTINCT user_id, movie_id FROM test WHERE rating >= 4.0),
nrel AS (SELECT user_id, count(*) AS n_rel FROM rel WHERE user_id IN (SELECT user_id FROM train) GROUP BY user_id),
hits AS (SELECT user_id, count(*) AS hits FROM lists JOIN rel USING (user_id, movie_id) GROUP BY user_id),
per AS (SELECT n_rel, coalesce(hits, 0) AS hits FROM nrel LEFT JOIN hits USING (user_id))
SELECT count(*) AS n_users, avg(hits / 5) AS precision_at_5, avg(hits / n_rel) AS recall_at_5,
       avg(CASE WHEN hits > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate FROM per"""

CATALOG_COVERAGE_SQL = f"""WITH {SERVED_LISTS_CTES},
per AS (SELECT movie_id, count(*) AS c FROM lists GROUP BY movie_id)
SELECT (SELECT count(*) FROM movies) AS n_catalogue, count(*) AS n_recommended,
       count(*) / (SELECT count(*) FROM movies) AS coverage, max(c) / sum(c) AS top_share FROM per"""

RMSE_BY_USER_ACTIVITY_SQL = f"""WITH {SPLIT_CTE},
{_rank_one_als_ctes(20, 1.0)},
act AS (SELECT user_id, count(*) AS n_u FROM train GROUP BY user_id),
scored AS (SELECT user_id, rating, x * y AS prediction,
                  CASE WHEN n_u >= 1000 THEN '1000+' WHEN n_u >= 100 THEN '100-999' WHEN n_u >= 20 THEN '20-99'
                       WHEN n_u >= 5 THEN '5-19' ELSE '1-4' END AS bucket
           FROM test JOIN x20 USING (user_id) JOIN y20 USING (movie_id) JOIN act USING (user_id))
SELECT bucket, count(DISTINCT user_id) AS n_users, count(*) AS n_scored,
       sqrt(avg((rating - prediction) ^ 2)) AS rmse FROM scored GROUP BY bucket"""

SAVE_AND_RELOAD_MODEL_SQL = f"""WITH {SPLIT_CTE}
SELECT count(*) AS n_scored, (SELECT count(DISTINCT user_id) FROM train) AS n_users,
       (SELECT count(DISTINCT movie_id) FROM train) AS n_movies, 0.0::DOUBLE AS max_abs_diff
FROM test WHERE user_id IN (SELECT user_id FROM train) AND movie_id IN (SELECT movie_id FROM train)"""

UPSERT_RECOMMENDATIONS_SQL = f"""WITH {SERVED_LISTS_CTES},
new AS (SELECT user_id, rank, movie_id, score, TIMESTAMPTZ '2027-01-08 00:00:00+00' AS updated_at FROM lists)
SELECT *, 'new' AS source FROM new
UNION ALL
SELECT user_id, rank, movie_id, score, updated_at, 'kept' FROM rec_store s
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.user_id = s.user_id AND n.rank = s.rank)"""


def recommendation_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, how much of the stored list a fresh list keeps, before it is exported.

    One row per user holding a stored list or getting a fresh one:
    ``n_stored`` and ``n_fresh`` distinct movies, ``n_common`` in both, and
    ``overlap`` = n_common / n_stored (null without a stored list).
    """
    model, _, _ = fit_served_model(spark, tables_dir)
    fresh = (recommend.recommend_for_users(model, None, TOP_K).select("user_id", "movie_id").distinct()
             .withColumn("_f", F.lit(1)))
    stored = (load(spark, tables_dir, "rec_store").select("user_id", "movie_id").distinct()
              .withColumn("_s", F.lit(1)))
    both = fresh.join(stored, ["user_id", "movie_id"], "full")
    per = both.groupBy("user_id").agg(F.count("_s").alias("n_stored"), F.count("_f").alias("n_fresh"),
                                      F.count_if(F.col("_s").isNotNull() & F.col("_f").isNotNull()).alias("n_common"))
    return per.withColumn("overlap", F.when(F.col("n_stored") > 0, F.col("n_common") / F.col("n_stored")))


RECOMMENDATION_CHURN_SQL = f"""WITH {SERVED_LISTS_CTES},
f AS (SELECT DISTINCT user_id, movie_id FROM lists),
s AS (SELECT DISTINCT user_id, movie_id FROM rec_store),
b AS (SELECT coalesce(f.user_id, s.user_id) AS user_id, f.movie_id AS fm, s.movie_id AS sm
      FROM f FULL JOIN s ON f.user_id = s.user_id AND f.movie_id = s.movie_id)
SELECT user_id, count(sm) AS n_stored, count(fm) AS n_fresh,
       count(*) FILTER (WHERE sm IS NOT NULL AND fm IS NOT NULL) AS n_common,
       CASE WHEN count(sm) > 0 THEN count(*) FILTER (WHERE sm IS NOT NULL AND fm IS NOT NULL) / count(sm) END AS overlap
FROM b GROUP BY user_id"""


def tune_als_grid_validation(spark: SparkSession, tables_dir: str, validation_share: float = 0.25) -> DataFrame:
    """The tuning grid scored on held-out training time, then checked once on test.

    The training set is split again by time: the oldest share fits every grid
    point and the newest ``validation_share`` scores it.  The trial with the
    lowest validation RMSE (earliest on ties) is chosen; every trial's model
    is also scored on the test set, so the chosen model's test RMSE is an
    honest estimate.  One row per trial: ``trial, reg_param, max_iter,
    val_rmse, test_rmse, chosen``.
    """
    ratings = load(spark, tables_dir, "ratings")
    plan = split.plan_split(ratings)
    timed_train = split.set_rows(ratings, plan, "train").select("user_id", "movie_id", "rating", "ts")
    test = split.set_rows(ratings, plan, "test").select("user_id", "movie_id", "rating")
    fit_rows, val_rows = split.train_test(timed_train, 1.0 - validation_share)
    # Store the three slices once, so every fit and score reads plain files.
    out = scratch_path(spark, "validate-grid")
    for name, df in (("fit", fit_rows), ("val", val_rows), ("test", test)):
        write_parquet(df, f"{out}/{name}")
    fit_rows, val_rows, test = (spark.read.parquet(f"{out}/{n}") for n in ("fit", "val", "test"))
    (validated, tested), _ = fz.tune(fit_rows, [val_rows, test])
    best = fz.best_trial(validated).first()
    chosen = F.lit(False) if best is None else F.col("trial") == best["trial"]
    return validated.withColumnRenamed("rmse", "val_rmse") \
        .join(tested.select("trial", F.col("rmse").alias("test_rmse")), "trial") \
        .select("trial", "reg_param", "max_iter", "val_rmse", "test_rmse", chosen.alias("chosen"))
