"""Chronological train/test split of ratings.

The split orders usable ratings by ``(ts, user_id, movie_id, rating)`` and
keeps the oldest ``floor(n * f)`` rows for training and the newest
``floor(n * (1 - f))`` rows for testing; the two sizes are truncated
separately, so one row may fall in neither set.

A global sort or a huge ``LIMIT`` funnels every row through one task.  Here
the split never shuffles the rating rows:

1. count rows per UTC day (a partial aggregate; the day table is small);
2. a running sum over the day table finds the day holding each boundary
   position, and a running sum over that one day's per-second counts finds
   the boundary timestamp;
3. only the rows sharing a boundary timestamp are ranked; every other row is
   placed by a comparison of its ``ts`` with the two boundary timestamps,
   which the Parquet scan can use for pruning.

Full positions for every row (``order_by_time``) use the same day/second
offsets and one shuffle keyed by ``ts``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.ratings import SECONDS_PER_DAY, day_bucket, usable

FRACTION = 0.6
TIE_ORDER = ["user_id", "movie_id", "rating"]
TIME_ORDER = ["ts", *TIE_ORDER]


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with a rating and a time; repeats, re-rates and off-scale values stay."""
    return ratings.where(usable()).select("user_id", "movie_id", "rating", "ts")


def split_sizes(ratings: DataFrame, fraction: float = FRACTION) -> DataFrame:
    """One row: ``n``, ``n_train``, ``n_test``, ``n_neither``.

    Both sizes are computed in double precision and truncated separately.
    """
    n = F.count(F.lit(1))
    n_train = F.floor(n.cast("double") * F.lit(fraction)).cast("bigint")
    n_test = F.floor(n.cast("double") * (F.lit(1.0) - F.lit(fraction))).cast("bigint")
    return (usable_ratings(ratings)
            .agg(n.alias("n"), n_train.alias("n_train"), n_test.alias("n_test"))
            .withColumn("n_neither", F.col("n") - F.col("n_train") - F.col("n_test")))


def sizes_for(n: int, fraction: float = FRACTION) -> tuple[int, int]:
    """``(n_train, n_test)`` for ``n`` rows, with the same double arithmetic."""
    return math.floor(float(n) * fraction), math.floor(float(n) * (1.0 - fraction))


@dataclass(frozen=True)
class Boundary:
    """The row at a global position: its timestamp and its rank among the
    rows sharing that timestamp (1-based, in ``TIE_ORDER``)."""

    ts: int
    rank_in_ts: int


def _day_offsets(rows: DataFrame) -> DataFrame:
    """Rows per UTC day and the number of rows on earlier days."""
    per_day = rows.groupBy(day_bucket(F.col("ts")).alias("day")).agg(F.count(F.lit(1)).alias("n_day"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return per_day.withColumn("day_start", F.coalesce(F.sum("n_day").over(before), F.lit(0)))


def _hits(lo: str, width: str, positions: list[int]):
    """True where the range ``(lo, lo + width]`` holds one of ``positions``."""
    cond = F.lit(False)
    for p in positions:
        cond = cond | ((F.col(lo) < p) & (F.col(lo) + F.col(width) >= p))
    return cond


def _locate(rows: DataFrame, day_offsets: DataFrame, positions: list[int]) -> dict[int, Boundary]:
    """Timestamp and in-timestamp rank of each requested global position.

    Two small jobs: pick the (at most two) days holding the positions from the
    day table, then count that day's rows per second, reading only ``ts``.
    """
    wanted = sorted({p for p in positions if p > 0})
    if not wanted:
        return {}
    days = [(r["day"], r["day_start"]) for r in
            day_offsets.where(_hits("day_start", "n_day", wanted)).select("day", "day_start").collect()]
    if not days:
        return {}
    starts = F.create_map(*[x for d, s in days for x in (F.lit(d), F.lit(s))])
    in_days = F.lit(False)
    for d, _ in days:
        in_days = in_days | ((F.col("ts") >= d * SECONDS_PER_DAY) & (F.col("ts") < (d + 1) * SECONDS_PER_DAY))
    before = Window.partitionBy("day").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    per_ts = (rows.where(in_days).groupBy("ts").agg(F.count(F.lit(1)).alias("n_ts"))
              .withColumn("day", day_bucket(F.col("ts")))
              .withColumn("ts_start", starts[F.col("day")] + F.coalesce(F.sum("n_ts").over(before), F.lit(0))))
    found: dict[int, Boundary] = {}
    for r in per_ts.where(_hits("ts_start", "n_ts", wanted)).select("ts", "n_ts", "ts_start").collect():
        for p in wanted:
            if r["ts_start"] < p <= r["ts_start"] + r["n_ts"]:
                found[p] = Boundary(ts=r["ts"], rank_in_ts=p - r["ts_start"])
    return found


@dataclass(frozen=True)
class SplitPlan:
    """Sizes and boundaries of one split, found by small aggregate jobs."""

    n: int
    n_train: int
    n_test: int
    train_last: Boundary | None
    test_first: Boundary | None


def plan_split(ratings: DataFrame, fraction: float = FRACTION) -> SplitPlan:
    """Count usable rows and find the last training and first test row."""
    rows = usable_ratings(ratings)
    # The day table is tiny (one row per active day); materialise it once in
    # the shared checkpoint folder so the scan below is not repeated.
    day_offsets = _day_offsets(rows).checkpoint()
    n = day_offsets.agg(F.sum("n_day")).first()[0] or 0
    n_train, n_test = sizes_for(n, fraction)
    first_test = n - n_test + 1
    found = _locate(rows, day_offsets, [n_train] + ([first_test] if n_test > 0 else []))
    return SplitPlan(n=n, n_train=n_train, n_test=n_test,
                     train_last=found.get(n_train) if n_train > 0 else None,
                     test_first=found.get(first_test) if n_test > 0 else None)


def _boundary_rows(rows: DataFrame, plan: SplitPlan) -> DataFrame:
    """Rows sharing a boundary timestamp, ranked within their timestamp."""
    stamps = [b.ts for b in (plan.train_last, plan.test_first) if b is not None]
    w = Window.partitionBy("ts").orderBy(*TIE_ORDER)
    return rows.where(F.col("ts").isin(*stamps)).withColumn("rank_in_ts", F.row_number().over(w))


def _edge_sets(rows: DataFrame, plan: SplitPlan) -> DataFrame:
    """Boundary-timestamp rows that belong to a set, with ``set``."""
    tl, tf = plan.train_last, plan.test_first
    ts, rank = F.col("ts"), F.col("rank_in_ts")
    edge_set = F.lit(None).cast("string")
    if tf is not None:
        edge_set = F.when((ts == tf.ts) & (rank >= tf.rank_in_ts), "test")
    if tl is not None:
        edge_set = F.when((ts == tl.ts) & (rank <= tl.rank_in_ts), "train").otherwise(edge_set)
    return (_boundary_rows(rows, plan).withColumn("set", edge_set)
            .where(F.col("set").isNotNull()).drop("rank_in_ts"))


def set_rows(ratings: DataFrame, plan: SplitPlan, which: str) -> DataFrame:
    """The rows of one set (``'train'`` or ``'test'``) with ``ts``.

    Rows away from the boundaries are selected by a plain range predicate on
    ``ts`` (pushed to the Parquet scan); rows sharing a boundary timestamp
    come from the small ranked boundary set.
    """
    rows = usable_ratings(ratings)
    bound = plan.train_last if which == "train" else plan.test_first
    if bound is None:
        return rows.where(F.lit(False)).withColumn("set", F.lit(which))
    ts = F.col("ts")
    # The other boundary lies on the far side of this one, so the range excludes it.
    bulk = rows.where(ts < bound.ts if which == "train" else ts > bound.ts)
    edge = _edge_sets(rows, plan).where(F.col("set") == which)
    return bulk.withColumn("set", F.lit(which)).unionByName(edge)


def assign_sets(ratings: DataFrame, plan: SplitPlan) -> DataFrame:
    """Every placed usable row with ``set`` = 'train' or 'test' and its ``ts``."""
    return set_rows(ratings, plan, "train").unionByName(set_rows(ratings, plan, "test"))


def train_test(ratings: DataFrame, fraction: float = FRACTION) -> tuple[DataFrame, DataFrame]:
    """The training and test triples ``user_id, movie_id, rating``."""
    plan = plan_split(ratings, fraction)
    cols = ["user_id", "movie_id", "rating"]
    return set_rows(ratings, plan, "train").select(*cols), set_rows(ratings, plan, "test").select(*cols)


def train_split(ratings: DataFrame, fraction: float = FRACTION) -> DataFrame:
    return train_test(ratings, fraction)[0]


def test_split(ratings: DataFrame, fraction: float = FRACTION) -> DataFrame:
    return train_test(ratings, fraction)[1]


def order_by_time(ratings: DataFrame) -> DataFrame:
    """``pos, user_id, movie_id, rating, ts``: 1-based position in time order.

    Per-second counts are offset by the rows of earlier days (a small table)
    and by earlier seconds of the same day (a window over at most 86,400 rows
    per day); rows are then ranked within their second after one shuffle on
    ``ts``.  No step holds more than one second's rows in a task.
    """
    rows = usable_ratings(ratings)
    per_ts = rows.groupBy("ts").agg(F.count(F.lit(1)).alias("n_ts")) \
        .withColumn("day", day_bucket(F.col("ts")))
    per_day = per_ts.groupBy("day").agg(F.sum("n_ts").alias("n_day"))
    day_before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    day_start = per_day.select("day", F.coalesce(F.sum("n_day").over(day_before), F.lit(0)).alias("day_start"))
    ts_before = Window.partitionBy("day").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    ts_start = (per_ts.join(day_start, "day")
                .select("ts", (F.col("day_start") + F.coalesce(F.sum("n_ts").over(ts_before), F.lit(0)))
                        .alias("ts_start")))
    within = Window.partitionBy("ts").orderBy(*TIE_ORDER)
    return (rows.join(ts_start, "ts")
            .select((F.col("ts_start") + F.row_number().over(within)).cast("bigint").alias("pos"),
                    "user_id", "movie_id", "rating", "ts"))
