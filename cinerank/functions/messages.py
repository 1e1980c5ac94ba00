"""Codec for rating messages ``userId|movieId|rating``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinerank.functions.lines import parse_decimal, parse_integer, trim_controls


def encode_value(user_id: Column, movie_id: Column, rating: Column) -> Column:
    """Render ``7|20|4.0``: ids in decimal, the rating as its shortest text."""
    return F.concat_ws("|", user_id.cast("string"), movie_id.cast("string"), rating.cast("string"))


def decode_fields(value: Column) -> Column:
    """Split a message value on the literal character ``|``."""
    return F.split(value, r"\|", -1)


def decoded(value: Column) -> dict[str, Column]:
    """Parsed fields of a message and why it fails, as named expressions.

    ``reason`` is null for a valid message, ``fields`` when the value does not
    split into exactly three fields, else the first field that does not parse.
    """
    parts = decode_fields(value)
    three = F.size(parts) == 3
    user = parse_integer(trim_controls(F.get(parts, 0)))
    movie = parse_integer(trim_controls(F.get(parts, 1)))
    rating = parse_decimal(trim_controls(F.get(parts, 2)))
    reason = (F.when(value.isNull() | ~three, F.lit("fields"))
              .when(user.isNull(), F.lit("user_id"))
              .when(movie.isNull(), F.lit("movie_id"))
              .when(rating.isNull(), F.lit("rating")))
    ok = reason.isNull()
    return {
        "reason": reason,
        "user_id": F.when(ok, user),
        "movie_id": F.when(ok, movie),
        "rating": F.when(ok, rating),
    }
