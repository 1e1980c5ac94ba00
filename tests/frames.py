"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["ratings", "movies", "movie_lines", "link_lines", "tag_lines", "rating_lines",
          "rating_messages", "rec_store"]


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every stored table registered as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, np.bool_):
        v = bool(v)
    elif isinstance(v, np.integer):
        v = int(v)
    elif isinstance(v, np.floating):
        v = float(v)
    elif isinstance(v, np.ndarray):
        v = v.tolist()
    if v is None or v is pd.NA or v is pd.NaT:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            # pandas turns nulls of integer columns into NaN; count both as null.
            return ("0null",)
        return ("2num", v)
    if isinstance(v, bool):
        return ("3bool", v)
    if isinstance(v, int):
        return ("2num", float(v))
    if isinstance(v, pd.Timestamp):
        ts = v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")
        return ("4ts", ts.value // 1000)
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo"):
        return _norm(pd.Timestamp(v))
    return ("5str", str(v))


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple, np.ndarray)) and pd.isna(v) and not isinstance(v, float))
                                else v) for v in rec))
    return sorted(out, key=lambda r: tuple((x[0], x[1] if len(x) > 1 else 0) for x in r))


def same_value(a, b, rel: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "2num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=rel)
    return a == b


def compare(spark_df, duck_pdf: pd.DataFrame, rel: float = 1e-9) -> str | None:
    """None when both hold the same rows (as multisets), else a short description."""
    spdf = spark_df.toPandas()
    cols = list(spdf.columns)
    if sorted(cols) != sorted(duck_pdf.columns):
        return f"columns differ: {cols} vs {list(duck_pdf.columns)}"
    a, b = rows_of(spdf, cols), rows_of(duck_pdf, cols)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for i, (ra, rb) in enumerate(zip(a, b)):
        if not all(same_value(x, y, rel) for x, y in zip(ra, rb)):
            return f"row {i} differs: spark {ra} vs sql {rb}"
    return None
