"""Nearest neighbours by cosine over learned vectors (blocked, exact).

Vectors are hashed into ``B`` blocks.  Every (query block, candidate block)
pair meets in one cogroup, where numpy computes the block's cosine matrix
and keeps the k best candidates of each query; a final per-query top-k
merges the ``B`` partial lists.  Each task holds two blocks, never the whole
table, and emits at most ``k`` rows per query.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.ranking import top_k_per_group

BLOCK_SIZE = 2048
_SCHEMA = "movie_id long, similar_id long, similarity double"


def similar_by_vectors(vectors: DataFrame, k: int = 5, block_size: int = BLOCK_SIZE) -> DataFrame:
    """``movie_id, rank, similar_id, similarity`` from ``movie_id, vec`` rows."""
    # Defined here so the function ships to workers by value.
    def _block_top_k(k: int):
        def run(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
            if q.empty or c.empty:
                return pd.DataFrame({"movie_id": [], "similar_id": [], "similarity": []})
            qv = np.vstack(q["vec"].to_numpy()).astype(np.float64)
            cv = np.vstack(c["vec"].to_numpy()).astype(np.float64)
            qn = np.linalg.norm(qv, axis=1)
            cn = np.linalg.norm(cv, axis=1)
            with np.errstate(divide="ignore", invalid="ignore"):
                sims = (qv @ cv.T) / np.outer(qn, cn)
            sims[~np.isfinite(sims)] = np.nan
            qid = q["movie_id"].to_numpy()
            cid = c["movie_id"].to_numpy()
            rows_q, rows_c, rows_s = [], [], []
            for i in range(len(qid)):
                s = sims[i]
                keep = cid != qid[i]
                ids, vals = cid[keep], s[keep]
                # Best first: higher similarity, NaN last, then smaller id.
                order = np.lexsort((ids, -np.nan_to_num(vals, nan=0.0), np.isnan(vals)))[:k]
                rows_q.extend([qid[i]] * len(order))
                rows_c.extend(ids[order].tolist())
                rows_s.extend(vals[order].tolist())
            out = pd.DataFrame({"movie_id": rows_q, "similar_id": rows_c, "similarity": rows_s})
            out["similarity"] = out["similarity"].astype("float64")
            return out
        return run

    n = vectors.count()
    blocks = max(1, math.ceil(n / block_size))
    v = vectors.select("movie_id", F.col("vec").cast("array<double>").alias("vec"))
    home = F.pmod(F.xxhash64("movie_id"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    queries = v.select("movie_id", "vec", home.alias("qb"), every.alias("cb"))
    cands = v.select("movie_id", "vec", every.alias("qb"), home.alias("cb"))
    partial = (queries.groupBy("qb", "cb").cogroup(cands.groupBy("qb", "cb"))
               .applyInPandas(_block_top_k(k), _SCHEMA))
    order = [F.desc_nulls_last("similarity"), F.asc("similar_id")]
    return top_k_per_group(partial, ["movie_id"], order, k).select("movie_id", "rank", "similar_id", "similarity")
