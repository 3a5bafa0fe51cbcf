"""Exact top-k search by inner product, in three phases with one threshold per query.

Vectors lie in blocks of bounded size, and each block of queries meets each block of vectors in
a task of its own.  First every block sends a short list of approximate scores per query.  The
k-th best of these, less the greatest rounding error, is a cutoff that no result can fall below.
The cutoffs go back to the blocks, which then send what reaches them.  Only those entries are
scored exactly, in integers, and ranked.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.llm.tables import settle

VECTORS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 2048
SCALE = 1024

_EXACT = 2.0 ** 53


def _matrix(frame: pd.DataFrame) -> np.ndarray:
    """Integer components as doubles; shorter vectors end in zeros."""
    rows = [np.asarray(v, float) for v in frame["vector"]]
    out = np.zeros((len(rows), max(map(len, rows), default=0)))
    for i, v in enumerate(rows):
        out[i, :len(v)] = v
    return out


def _pair(queries: pd.DataFrame, vectors: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Both matrices, their approximate scores without a query's own row, and the error bound per query."""
    q, v = _matrix(queries), _matrix(vectors)
    width = min(q.shape[1], v.shape[1])
    q, v = q[:, :width], v[:, :width]
    scale_q, scale_v = np.abs(q).max(initial=1), np.abs(v).max(initial=1)
    rough = ((q / scale_q).astype(np.float32) @ (v / scale_v).astype(np.float32).T).astype(float)
    norms = np.linalg.norm(q / scale_q, axis=1) * np.linalg.norm(v / scale_v, axis=1).max(initial=0)
    own = queries["vec_id"].to_numpy()[:, None] == vectors["vec_id"].to_numpy()[None, :]
    rough = np.where(own, -np.inf, rough) * scale_q * scale_v
    return q, v, rough, (norms * (width + 4) * 2.0 ** -23 + 1e-30) * scale_q * scale_v


def _exact_scores(q: np.ndarray, v: np.ndarray) -> list[int]:
    """Integer inner products, row by row; beyond 64 bits the nearest 64-bit number."""
    if np.abs(q).max(initial=0) * np.abs(v).max(initial=0) * max(1, q.shape[1]) < _EXACT:
        return np.einsum("ij,ij->i", q, v).astype(np.int64).tolist()
    return [min(max(sum(int(a) * int(b) for a, b in zip(x, y)), -2 ** 63), 2 ** 63 - 1) for x, y in zip(q, v)]


def _short_lists(k: int) -> Callable:
    def phase(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(vectors):
            return pd.DataFrame({"query_id": [], "low": []}).astype({"query_id": "int64", "low": float})
        _, _, rough, error = _pair(queries, vectors)
        n = min(k, rough.shape[1])
        best = -np.partition(-rough, n - 1, axis=1)[:, :n] - error[:, None]
        out = pd.DataFrame({"query_id": np.repeat(queries["vec_id"].to_numpy(), n), "low": best.ravel()})
        return out[np.isfinite(out["low"])]
    return phase


def _entries(k: int) -> Callable:
    def phase(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(vectors):
            q, v, rough, error = _pair(queries, vectors)
            ids = vectors["vec_id"].to_numpy()
            for i, (query, cutoff) in enumerate(zip(queries["vec_id"], queries["cutoff"])):
                at = np.flatnonzero((rough[i] >= cutoff - error[i]) & np.isfinite(rough[i]))
                scores = _exact_scores(np.broadcast_to(q[i], (len(at), q.shape[1])), v[at])
                found += [(query, int(ids[j]), s) for s, j in sorted(zip(scores, at), key=lambda x: (-x[0], ids[x[1]]))[:k]]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")
    return phase


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``, each component floor(scale * x); rows that are NULL or hold NULL,
    NaN or infinite components are left out.  Components beyond 64 bits become the nearest 64-bit number."""
    x = F.col("embedding").cast("array<double>")
    whole = F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & ~F.exists(
        x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vectors.where(whole).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(x, lambda c: F.floor(c * F.lit(float(scale))).cast("double")).alias("vector"))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both inputs are ``(vec_id, vector)`` with whole-numbered components, as from
    :func:`integer_vectors`.  A query's own id is no candidate for it.  Returns ``query_id, rank``
    (from 1), ``vec_id`` and ``score``; ties go to the smaller id, and fewer than ``k`` rows come
    back only if there are fewer candidates.  Repeated rows of an id are one vector.  Shorter
    vectors count as ending in zeros.  Scores that need more than 64 bits count as the largest or smallest such number.  Empty inputs give an empty result.
    """
    vectors, queries = (settle(df.dropDuplicates(["vec_id"])).select(F.col("vec_id").alias("vec_id"), F.col("vector").alias("vector"))
                        for df in (vectors, queries))
    blocks = vectors.count() // VECTORS_PER_BLOCK + 1
    groups = queries.count() // QUERIES_PER_BLOCK + 1
    each_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    each_group = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")
    dealt = vectors.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
    left = queries.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group"))
    right = dealt.select("*", each_group).groupBy("group", "block")

    lists = left.select("*", each_block).groupBy("group", "block").cogroup(right).applyInPandas(
        _short_lists(-(-2 * k // blocks)), "query_id long, low double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("low")))
    cutoffs = (lists.withColumn("n", place).where(F.col("n") == k)
               .select(F.col("query_id").alias("vec_id"), F.col("low").alias("cutoff")))
    aimed = left.join(cutoffs, "vec_id", "left").fillna(float("-inf"), "cutoff")
    entries = aimed.select("*", each_block).groupBy("group", "block").cogroup(right).applyInPandas(
        _entries(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return entries.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
