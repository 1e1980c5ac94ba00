"""Column expressions for raw comma-separated export lines.

All parsing is done with built-in Spark SQL functions (regular expressions,
``split``, ``try_cast``), so it runs inside whole-stage code generation and
never raises on dirty input: a field that does not parse becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing characters up to U+0020 (space, tab, CR, other controls).
_EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+$"
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def trim_controls(col: Column) -> Column:
    """Trim characters up to U+0020 from both ends (``trim`` only strips spaces)."""
    return F.regexp_replace(col, _EDGE_CONTROLS, "")


def parse_integer(col: Column) -> Column:
    """A base-10 integer with optional sign and leading zeros, else null."""
    return F.when(col.rlike(_INTEGER), col.try_cast("bigint"))


def parse_decimal(col: Column) -> Column:
    """A decimal number such as ``4.5`` or ``4.50``, else null."""
    return F.when(col.rlike(_DECIMAL), col.try_cast("double"))


def split_fields(value: Column) -> Column:
    """Split a line on every comma, keeping empty and trailing fields."""
    return F.split(value, ",", -1)


def field(fields: Column, i: int) -> Column:
    """The i-th field (0-based) trimmed of edge controls, null when missing."""
    return trim_controls(F.get(fields, i))


def ends_with_comma(value: Column) -> Column:
    """True when the very last character of the line is a comma."""
    return value.endswith(",")


# One RFC-4180 field: a quoted field (inner quotes doubled) with optional
# padding outside the quotes, or an unquoted field without quotes or commas.
# Possessive quantifiers never backtrack, so very long fields need no deep stack.
_QUOTED = r'[\x00-\x20]*+"[^"]*+(?:""[^"]*+)*+"[\x00-\x20]*+'
_PLAIN = r'[^,"]*+'
_CSV_FIELD = f"(?:{_QUOTED}|{_PLAIN})"
_CSV_LINE = f"^{_CSV_FIELD}(?:,{_CSV_FIELD})*+$"


def is_well_quoted(value: Column) -> Column:
    """True when the line splits into RFC-4180 fields (no unclosed quote)."""
    return value.rlike(_CSV_LINE)


def csv_fields(value: Column) -> Column:
    """RFC-4180 fields of a well-quoted line, unquoted and edge-trimmed."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), value), F.lit(f",({_QUOTED}|{_PLAIN})"), 1)

    def unquote(tok: Column) -> Column:
        t = trim_controls(tok)
        inner = F.substring(t, 2, F.length(t) - 2)
        return F.when(t.startswith('"'), trim_controls(F.replace(inner, F.lit('""'), F.lit('"')))).otherwise(t)

    return F.transform(tokens, unquote)
