"""Numbers that travel between tasks as packed arrays, a few large rows instead of one row for each."""

from __future__ import annotations

import numpy as np
import pandas as pd


def split_packed(part: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    """One row for each value of ``part``, with the packed values that belong to it."""
    order = np.argsort(part, kind="stable")
    keys, starts = np.unique(part[order], return_index=True)
    return pd.DataFrame({"part": keys.astype(np.int32)} | {
        k: [x.tobytes() for x in np.split(v[order], starts[1:])] if len(keys) else [] for k, v in columns.items()})


def unpacked(values: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(values), kind)
