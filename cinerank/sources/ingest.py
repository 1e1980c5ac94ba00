"""Ingest of raw CSV export lines into typed tables.

Every line of an export gets exactly one status, checked in this order:

* ``header``   - its trimmed comma-split fields equal the file's column names;
* ``dropped``  - its last character is a comma (an empty last field);
* ``rejected`` - the file's rule refuses it; ``reason`` names the first
  field that fails (or ``fields``/``quote`` for a malformed line);
* ``ok``       - parsed into typed columns.

Parsing uses only built-in column expressions, so it stays in the JVM, runs
per partition without shuffles, and never throws on dirty input.  Each
``ingest_*`` returns the loaded rows and the rejected lines separately.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions.lines import (
    csv_fields, ends_with_comma, field, is_well_quoted, parse_decimal, parse_integer, split_fields,
    trim_controls,
)

LINK_HEADER = ["movieId", "imdbId", "tmdbId"]
MOVIE_HEADER = ["movieId", "title", "genres"]
RATING_HEADER = ["userId", "movieId", "rating", "timestamp"]
TAG_HEADER = ["userId", "movieId", "tag", "timestamp"]


class Ingested(NamedTuple):
    rows: DataFrame      # typed rows of accepted lines, repeats included
    rejects: DataFrame   # source, value, reason of refused lines


def _first_failure(names: list[str]) -> Column:
    """Name of the first column in ``names`` that is null, else null."""
    reason = F.lit(None).cast("string")
    for name in reversed(names):
        reason = F.when(F.col(name).isNull(), F.lit(name)).otherwise(reason)
    return reason


def _classify(parsed: DataFrame, header: list[str], reason: Column, columns: list[str]) -> DataFrame:
    """Add ``status`` and ``reason`` to parsed lines and null the fields of other lines.

    ``parsed`` holds ``value``, the split fields ``_f`` and one column per
    parsed field.  Each step is its own projection, so the split and the
    regular expressions run once per line and are only referenced afterwards.
    """
    value = F.col("value")
    header_fields = F.transform(F.col("_f"), lambda f: F.lower(trim_controls(f)))
    with_reason = parsed.select("*", reason.alias("_why"),
                                (header_fields == F.array(*[F.lit(n.lower()) for n in header])).alias("_header"))
    status = (F.when(F.col("_header"), "header")
              .when(ends_with_comma(value), "dropped")
              .when(F.col("_why").isNotNull(), "rejected")
              .otherwise("ok"))
    staged = with_reason.select("*", status.alias("status"))
    ok = F.col("status") == "ok"
    return staged.select(
        "value", "status",
        F.when(F.col("status") == "rejected", F.col("_why")).alias("reason"),
        *[F.when(ok, F.col(c)).alias(c) for c in columns],
    )


def _split(lines: DataFrame) -> DataFrame:
    return lines.select("value", split_fields(F.col("value")).alias("_f"))


def _trimmed(df: DataFrame, n: int) -> DataFrame:
    return df.select("*", *[field(F.col("_f"), i).alias(f"_t{i}") for i in range(n)])


def _ingested(classified: DataFrame, source: str, columns: list[str]) -> Ingested:
    rows = classified.where(F.col("status") == "ok").select(*columns)
    rejects = classified.where(F.col("status") == "rejected") \
        .select(F.lit(source).alias("source"), "value", "reason")
    return Ingested(rows, rejects)


# links ---------------------------------------------------------------------

LINK_COLUMNS = ["movie_id", "imdb_id", "tmdb_id"]


def classify_link_lines(lines: DataFrame) -> DataFrame:
    """Lines ``movieId,imdbId,tmdbId``: three integers (leading zeros allowed)."""
    t = _trimmed(_split(lines), 3)
    parsed = t.select("value", "_f", *[parse_integer(F.col(f"_t{i}")).alias(c) for i, c in enumerate(LINK_COLUMNS)])
    return _classify(parsed, LINK_HEADER, _first_failure(LINK_COLUMNS), LINK_COLUMNS)


def ingest_links(lines: DataFrame) -> Ingested:
    return _ingested(classify_link_lines(lines), "links", LINK_COLUMNS)


# movies --------------------------------------------------------------------

MOVIE_COLUMNS = ["movie_id", "title", "genres"]


def classify_movie_lines(lines: DataFrame) -> DataFrame:
    """RFC-4180 lines ``movieId,title,genres``; titles keep commas and quotes."""
    value = F.col("value")
    quoted = _split(lines).select("*", is_well_quoted(value).alias("_quoted"))
    fields = quoted.select("*", F.when(F.col("_quoted"), csv_fields(value)).alias("_csv"))
    parsed = fields.select(
        "value", "_f", "_quoted", F.size("_csv").alias("_n"),
        parse_integer(F.get(F.col("_csv"), 0)).alias("movie_id"),
        F.get(F.col("_csv"), 1).alias("title"),
        F.get(F.col("_csv"), 2).alias("genres"))
    reason = (F.when(~F.col("_quoted"), F.lit("quote"))
              .when(F.col("_n") < 3, F.lit("fields"))
              .when(F.col("movie_id").isNull(), F.lit("movie_id")))
    return _classify(parsed, MOVIE_HEADER, reason, MOVIE_COLUMNS)


def ingest_movies(lines: DataFrame) -> Ingested:
    return _ingested(classify_movie_lines(lines), "movies", MOVIE_COLUMNS)


# ratings -------------------------------------------------------------------

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Lines ``userId,movieId,rating,timestamp``; no range check."""
    t = _trimmed(_split(lines), 4)
    parsed = t.select(
        "value", "_f",
        parse_integer(F.col("_t0")).alias("user_id"),
        parse_integer(F.col("_t1")).alias("movie_id"),
        parse_decimal(F.col("_t2")).alias("rating"),
        parse_integer(F.col("_t3")).alias("ts"))
    return _classify(parsed, RATING_HEADER, _first_failure(RATING_COLUMNS), RATING_COLUMNS)


def ingest_ratings(lines: DataFrame) -> Ingested:
    return _ingested(classify_rating_lines(lines), "ratings", RATING_COLUMNS)


# tags ----------------------------------------------------------------------

TAG_COLUMNS = ["user_id", "movie_id", "tag", "ts"]


def repaired_parts(value: Column) -> tuple[Column, Column, Column, Column]:
    """The four fields of a tag line after the comma repair, untrimmed.

    Fields between the second and the last are joined with no separator and
    lose their ASCII double quotes; missing fields are empty strings.
    """
    raw = split_fields(value)
    n = F.size(raw)
    fields = F.when(n < 3, F.concat(raw, F.array_repeat(F.lit(""), F.lit(3) - n))).otherwise(raw)
    return _parts_of(fields)


def _parts_of(fields: Column) -> tuple[Column, Column, Column, Column]:
    n = F.size(fields)
    middle = F.replace(F.array_join(F.slice(fields, 3, n - 3), ""), F.lit('"'), F.lit(""))
    return F.get(fields, 0), F.get(fields, 1), middle, F.element_at(fields, -1)


def repair_tag_line(value: Column) -> Column:
    """The line rewritten into exactly four comma-separated fields."""
    first, second, middle, last = repaired_parts(value)
    return F.concat_ws(",", first, second, middle, last)


def classify_tag_lines(lines: DataFrame) -> DataFrame:
    """Lines ``userId,movieId,tag,timestamp`` with commas repaired inside tags."""
    raw = _split(lines)
    n = F.size("_f")
    padded = raw.select("*", F.when(n < 3, F.concat("_f", F.array_repeat(F.lit(""), F.lit(3) - n)))
                        .otherwise(F.col("_f")).alias("_p"))
    first, second, middle, last = _parts_of(F.col("_p"))
    parts = padded.select("value", "_f", trim_controls(first).alias("_t0"), trim_controls(second).alias("_t1"),
                          trim_controls(middle).alias("tag"), trim_controls(last).alias("_t3"))
    parsed = parts.select("value", "_f", parse_integer(F.col("_t0")).alias("user_id"),
                          parse_integer(F.col("_t1")).alias("movie_id"), "tag",
                          parse_integer(F.col("_t3")).alias("ts"))
    return _classify(parsed, TAG_HEADER, _first_failure(["user_id", "movie_id", "ts"]), TAG_COLUMNS)


def ingest_tags(lines: DataFrame) -> Ingested:
    return _ingested(classify_tag_lines(lines), "tags", TAG_COLUMNS)


# all four ------------------------------------------------------------------

CLASSIFIERS: dict[str, tuple[Callable[[DataFrame], DataFrame], list[str]]] = {
    "links": (classify_link_lines, LINK_COLUMNS),
    "movies": (classify_movie_lines, MOVIE_COLUMNS),
    "ratings": (classify_rating_lines, RATING_COLUMNS),
    "tags": (classify_tag_lines, TAG_COLUMNS),
}


def line_report(classified: DataFrame, source: str) -> DataFrame:
    """One row: how many lines of ``source`` ended in each status."""
    st = F.col("status")
    return classified.agg(
        F.lit(source).alias("source"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(st == "header").alias("n_header"),
        F.count_if(st == "dropped").alias("n_dropped"),
        F.count_if(st == "rejected").alias("n_rejected"),
        F.count_if(st == "ok").alias("n_loaded"),
    )


def drop_incomplete(lines: DataFrame) -> DataFrame:
    """Lines whose last character is not a comma."""
    return lines.where(~ends_with_comma(F.col("value")))


def incomplete_report(lines: DataFrame, source: str) -> DataFrame:
    """``source, n_lines, n_kept, n_dropped`` for one export."""
    dropped = ends_with_comma(F.col("value"))
    return lines.agg(F.lit(source).alias("source"), F.count(F.lit(1)).alias("n_lines"),
                     F.count_if(~dropped).alias("n_kept"), F.count_if(dropped).alias("n_dropped"))
