"""Broadcasts behind a check of their size, and decisions that are joined back to rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def small(rows: DataFrame) -> DataFrame:
    """``rows`` of a few short columns, marked for broadcast only when they are few enough."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def keep_marked(docs: DataFrame, marked: DataFrame, id_col: str, text_key: Column) -> DataFrame:
    """``docs`` without the rows that ``marked`` (``_id, _text, kept``) drops; rows it does not name stay.

    A row is known by its id, which may be null or repeated, together with ``text_key``, a
    hash of its text. Of rows that agree in both, exactly one stays if any of them is kept.
    The columns of ``docs`` may have any names.
    """
    decided = marked.groupBy("_id", "_text").agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n")) \
        .where(~F.col("kept") | (F.col("n") > 1)).checkpoint()
    named = docs.select(F.struct("*").alias("row"), docs[id_col].alias("row_id"), text_key.alias("row_text"))
    same = F.col("row_id").eqNullSafe(F.col("_id")) & (F.col("row_text") == F.col("_text"))
    rest = named.join(small(decided), same, "left_anti")
    repeated = decided.where("kept")
    if not repeated.isEmpty():
        rest = rest.unionByName(named.join(small(repeated), same, "left_semi").dropDuplicates(["row_id", "row_text"]))
    return rest.select("row.*")
