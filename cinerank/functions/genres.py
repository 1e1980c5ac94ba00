"""Genre strings: pipe-separated names, or a marker for none."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_GENRES = "(no genres listed)"


def genre_array(genres: Column) -> Column:
    """The genre names of a movie; empty for null and for the no-genre marker."""
    return F.when(genres.isNull() | (genres == NO_GENRES), F.array().cast("array<string>")) \
        .otherwise(F.array_distinct(F.split(genres, r"\|", -1)))


def release_year(title: Column) -> Column:
    """Four digits of a final ``(dddd)`` once trailing white space is removed."""
    year = F.regexp_extract(F.regexp_replace(title, r"\s+$", ""), r"\((\d{4})\)$", 1)
    return F.when(year != "", year.cast("int"))
