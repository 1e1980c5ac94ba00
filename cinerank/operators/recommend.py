"""Top-k lists from a factor model.

Scores are ``x_u . y_m`` in double precision; lists are ordered by score
descending, ties by id ascending.  Movies the user already rated are kept
unless a function says otherwise; scores are not clipped.

**Rank 1.**  With one factor per side, ``x_u * y_m`` orders movies by
``y_m`` descending when ``x_u > 0``, ascending when ``x_u < 0``, and leaves
all scores equal (zero) when ``x_u = 0``.  Every user's list is therefore one
of three k-row lists, each a distributed take-ordered over the movie
factors.  Users join that three-list table (at most ``3k`` rows, broadcast)
on the sign of their factor: one pass over users, no user-by-movie scoring.

**Higher ranks** use Spark's blocked ``recommendForAllUsers`` /
``recommendForUserSubset`` (per-block top-k, never all pairs as rows),
fetching a few extra candidates and re-ranking them with the id tie-break;
the rare users whose tie at rank k reaches past the fetched candidates are
ranked again over the whole catalogue, so the lists stay exact.
"""

from __future__ import annotations

import math

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.operators.factorization import movie_vectors, user_vectors
from cinerank.operators.ranking import top_k, top_k_per_group

TOP_K = 5
# Extra candidates fetched from the blocked scorer for the id tie-break.
OVERFETCH = 5
# Rows of similar movies up to which every executor gets them whole.
BROADCAST_ROWS = 10_000_000
# Ratings whose neighbours one task scores.
TASK_RATINGS = 250_000


def _sign(c: Column) -> Column:
    return F.when(c > 0, 1).when(c < 0, -1).otherwise(0)


def _sign_lists(vectors: DataFrame, id_col: str, value: Column, k: int) -> DataFrame:
    """``sign, id, value, rank``: the k best ids for a positive, negative and zero partner."""
    v = vectors.select(id_col, value.alias("v"))
    lists = []
    for sign, order in ((1, [F.desc("v"), F.asc(id_col)]),
                        (-1, [F.asc("v"), F.asc(id_col)]),
                        (0, [F.asc(id_col)])):
        lists.append(top_k(v, order, k).withColumn("sign", F.lit(sign)))
    out = lists[0]
    for part in lists[1:]:
        out = out.unionByName(part)
    return out


def _rank_one_lists(queries: DataFrame, query_id: str, query_value: Column,
                    targets: DataFrame, target_id: str, target_value: Column, k: int) -> DataFrame:
    lists = _sign_lists(targets, target_id, target_value, k)
    q = queries.select(query_id, query_value.alias("x"))
    return (q.join(F.broadcast(lists), _sign(F.col("x")) == F.col("sign"))
            .select(query_id, "rank", target_id, (F.col("x") * F.col("v")).alias("score")))


def _rerank(candidates: DataFrame, query_id: str, target_id: str, k: int) -> DataFrame:
    return top_k_per_group(candidates, [query_id], [F.desc("score"), F.asc(target_id)], k) \
        .select(query_id, "rank", target_id, "score")


def _explode_recs(recs: DataFrame, query_id: str, target_id: str, model: ALSModel) -> DataFrame:
    """Flatten ``recommendations`` arrays and re-score in double precision."""
    item_col = model.getItemCol() if target_id == "movie_id" else model.getUserCol()
    flat = recs.select(F.col(recs.columns[0]).cast("bigint").alias(query_id),
                       F.explode("recommendations").alias("r"))
    flat = flat.select(query_id, F.col(f"r.{item_col}").cast("bigint").alias(target_id))
    uv, mv = user_vectors(model), movie_vectors(model)
    if query_id == "user_id":
        scored = flat.join(uv, "user_id").join(mv, "movie_id")
    else:
        scored = flat.join(mv, "movie_id").join(uv, "user_id")
    return scored.withColumn("score", F.aggregate(F.zip_with("uf", "mf", lambda a, b: a * b), F.lit(0.0),
                                                  lambda acc, v: acc + v))


def recommend_for_users(model: ALSModel, users: DataFrame | None = None, k: int = TOP_K) -> DataFrame:
    """``user_id, rank, movie_id, score`` for every model user, or the given users.

    ``users`` (a ``user_id`` column) may repeat ids and name unknown users:
    each known user gets one list, unknown users none.
    """
    uv = user_vectors(model)
    if users is not None:
        uv = uv.join(users.select("user_id").distinct(), "user_id", "left_semi")
    if model.rank == 1:
        return _rank_one_lists(uv, "user_id", F.col("uf")[0], movie_vectors(model), "movie_id",
                               F.col("mf")[0], k)
    if users is None:
        recs = model.recommendForAllUsers(k + OVERFETCH)
    else:
        recs = model.recommendForUserSubset(uv.select(F.col("user_id").cast("int").alias(model.getUserCol())),
                                            k + OVERFETCH)
    cands = _explode_recs(recs, "user_id", "movie_id", model)
    return _with_tie_fallback(model, cands, k)


def _with_tie_fallback(model: ALSModel, cands: DataFrame, k: int) -> DataFrame:
    """Re-rank fetched candidates; users whose k-th score ties the last fetched one
    (within 1e-6) may hide equal scores past the cut, so only they are ranked again
    over the whole catalogue."""
    fetched = cands.groupBy("user_id").agg(F.count("*").alias("n"), F.min("score").alias("lo"),
                                           F.sort_array(F.collect_list("score"), asc=False).alias("s"))
    tight = F.abs(F.get(F.col("s"), k - 1) - F.col("lo")) <= F.lit(1e-6) * F.abs(F.col("lo"))
    tied = fetched.where((F.col("n") == k + OVERFETCH) & tight).select("user_id")
    settled = cands.join(tied, "user_id", "left_anti")
    ranked = _rerank(settled, "user_id", "movie_id", k)
    if tied.isEmpty():
        return ranked
    depth = model.itemFactors.count()
    deep = model.recommendForUserSubset(tied.select(F.col("user_id").cast("int").alias(model.getUserCol())), depth)
    return ranked.unionByName(_rerank(_explode_recs(deep, "user_id", "movie_id", model), "user_id", "movie_id", k))


def recommend_users_for_movies(model: ALSModel, k: int = TOP_K) -> DataFrame:
    """``movie_id, rank, user_id, score``: the k users scoring each movie highest."""
    if model.rank == 1:
        return _rank_one_lists(movie_vectors(model), "movie_id", F.col("mf")[0], user_vectors(model),
                               "user_id", F.col("uf")[0], k)
    recs = model.recommendForAllItems(k + OVERFETCH)
    return _rerank(_explode_recs(recs, "movie_id", "user_id", model), "movie_id", "user_id", k)


def _unseen_blocked(model: ALSModel, seen: DataFrame, k: int, light_limit: int) -> DataFrame:
    """Higher ranks: the blocked scorer asked for ``k + c`` candidates per user.

    Users who have seen at most ``light_limit`` movies get ``k + light_limit``
    candidates; the few who have seen more (at most rows / light_limit users)
    get ``k`` plus their own largest count.  Both tiers are exact.
    """
    counts = seen.groupBy("user_id").agg(F.count("*").alias("c"))
    users = user_vectors(model).select("user_id").join(counts, "user_id", "left") \
        .withColumn("c", F.coalesce("c", F.lit(0)))
    parts = []
    for tier in (F.col("c") <= light_limit, F.col("c") > light_limit):
        members = users.where(tier)
        most = members.agg(F.max("c")).first()[0]
        if most is None:
            continue
        depth = k + (light_limit if most <= light_limit else int(most))
        ids = members.select(F.col("user_id").cast("int").alias(model.getUserCol()))
        recs = model.recommendForUserSubset(ids, depth)
        cands = _explode_recs(recs, "user_id", "movie_id", model).join(seen, ["user_id", "movie_id"], "left_anti")
        parts.append(_rerank(cands, "user_id", "movie_id", k))
    if not parts:
        return user_vectors(model).where(F.lit(False)).select(
            "user_id", F.lit(1).alias("rank"), F.lit(None).cast("bigint").alias("movie_id"),
            F.lit(None).cast("double").alias("score"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def recommend_unseen(model: ALSModel, seen: DataFrame, k: int = TOP_K, light_limit: int = 100) -> DataFrame:
    """Lists that leave out movies the user has rated (``seen``: user_id, movie_id).

    Rank 1: all movies are ordered once per sign (a table the size of the
    catalogue).  A user who has seen ``c`` movies needs at most the first
    ``k + c`` movies of their order, so each user expands to ``k + c``
    candidate positions, joined to the order by position, minus seen pairs.
    The work is linear in users plus rated pairs.
    """
    seen = seen.select("user_id", "movie_id").distinct()
    uv = user_vectors(model)
    if model.rank != 1:
        return _unseen_blocked(model, seen, k, light_limit)
    mv = movie_vectors(model).select("movie_id", F.col("mf")[0].alias("v"))
    orders = []
    for sign, order in ((1, [F.desc("v"), F.asc("movie_id")]),
                        (-1, [F.asc("v"), F.asc("movie_id")]),
                        (0, [F.asc("movie_id")])):
        # One row per catalogue movie: the window runs over the (bounded) catalogue.
        orders.append(mv.withColumn("ord", F.row_number().over(Window.orderBy(*order)))
                      .withColumn("sign", F.lit(sign)))
    order_table = orders[0].unionByName(orders[1]).unionByName(orders[2])
    n_movies = F.lit(mv.count())
    counts = seen.groupBy("user_id").agg(F.count("*").alias("c"))
    users = (uv.select("user_id", F.col("uf")[0].alias("x"))
             .join(counts, "user_id", "left")
             .withColumn("sign", _sign(F.col("x")))
             .withColumn("ord", F.explode(F.sequence(F.lit(1), F.least(n_movies, F.lit(k) + F.coalesce("c", F.lit(0)))))))
    cands = (users.join(order_table, ["sign", "ord"])
             .join(seen, ["user_id", "movie_id"], "left_anti"))
    ranked = top_k_per_group(cands, ["user_id"], [F.asc("ord")], k)
    return ranked.select("user_id", "rank", "movie_id", (F.col("x") * F.col("v")).alias("score"))


def attach_titles(recs: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title`` by movie id (null when the movie left the catalogue)."""
    return recs.join(movies.select("movie_id", "title"), "movie_id", "left")


def from_similar_movies(latest: DataFrame, similar: DataFrame, k: int = 5) -> DataFrame:
    """Per user, the ``k`` best neighbours (``movie_id, similar_id, cosine``) of the movies in ``latest``.

    A neighbour scores the user's ratings weighted by cosine. Ratings are dealt by user once and
    meet the movies' neighbours there. Every rated movie comes along as a row without a score, so
    that one sum both scores the neighbours and leaves out the rated ones.
    """
    near = similar.groupBy("movie_id").agg(F.collect_list(F.struct("similar_id", "cosine")).alias("near"))
    if similar.count() <= BROADCAST_ROWS:
        near = F.broadcast(near)
    rated = F.array(F.struct("movie_id", F.lit(None).cast("double").alias("part")))
    offered = F.transform("near", lambda n: F.struct(n["similar_id"].alias("movie_id"), (F.col("rating") * n["cosine"]).alias("part")))
    parts = math.ceil(latest.count() / TASK_RATINGS) or 1
    scored = latest.select("user_id", "movie_id", "rating").repartition(parts, "user_id").join(near, "movie_id", "left") \
        .select("user_id", F.inline(F.when(F.col("near").isNull(), rated).otherwise(F.concat(rated, offered)))) \
        .groupBy("user_id", "movie_id").agg(
            F.sum("part").alias("score"), F.count("part").alias("n_sources"), F.count(F.lit(1)).alias("_rows")) \
        .where(F.col("_rows") == F.col("n_sources"))
    # Sums differ in their last digits with the order of their parts; ties must not.
    return top_k_per_group(scored, ["user_id"], [F.desc(F.round("score", 9)), F.asc("movie_id")], k) \
        .select("user_id", "rank", "movie_id", "score", "n_sources")
