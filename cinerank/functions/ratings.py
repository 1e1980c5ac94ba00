"""Column expressions over rating rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rating scale: half stars from 0.5 to 5.0.
RATING_SCALE = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

SECONDS_PER_DAY = 86400


def usable(rating: str = "rating", ts: str = "ts") -> Column:
    """A row the split and the statistics use: rating and time both present."""
    return F.col(rating).isNotNull() & F.col(ts).isNotNull()


def on_scale(rating: Column) -> Column:
    """True for 0.5, 1.0, ..., 5.0; false for other values and for null."""
    return F.coalesce(rating.isin(*RATING_SCALE), F.lit(False))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of epoch seconds, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(ts / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))


def utc_month(ts: Column) -> Column:
    return F.month(utc_date(ts))


def day_bucket(ts: Column) -> Column:
    """Whole UTC days since the epoch (floor division, also for negatives)."""
    return F.floor(ts / F.lit(SECONDS_PER_DAY)).cast("bigint")
