"""Tag text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normal_tag(tag: Column) -> Column:
    """Lower case, runs of white space made one space, ends trimmed."""
    return F.trim(F.regexp_replace(F.lower(tag), r"(?U)\s+", " "))
