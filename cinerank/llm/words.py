"""Column expressions for word streams, shared by the word-based operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything below U+0080 that is neither a digit nor a letter.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone.

    ``lower`` does the same for pure ASCII text, and much faster than ``translate``.
    """
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """Lower-cased words of digits, letters and all non-ASCII characters; null has none."""
    return F.array_remove(F.split(F.coalesce(lower_ascii(text), F.lit("")), SEPARATORS), "")


def count_words(text: Column) -> Column:
    """Number of ``words`` without lower-casing them first."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    A column that a lambda function refers to may be merged into the lambda and then
    computed again for every element; a lambda variable is not.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
