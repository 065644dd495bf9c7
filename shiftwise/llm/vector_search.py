"""Exact top-k search by inner product, pruned by segment statistics.

A vector is cut into segments, each described by its mean and its deviation.
The distance between two vectors is at least the distance between their
descriptions; and since a score is (|q|^2 + |x|^2 - distance^2) / 2, no score
exceeds the one that belongs to that least distance. Few coarse segments rule
out most candidates, finer ones more, and only survivors are scored in full.

Queries and candidates meet in blocks of bounded size, and each block returns
at most k candidates a query.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftwise.llm.tables import corpus_table, keep, workers_find_package

_BLOCK = 1 << 14
_QUERIES_AT_ONCE = 8  # bounds the survivors held at once
_RESOLUTIONS = (4, 16)


def describe(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of the segments, scaled so that the distance
    between two descriptions is at most that of the vectors."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    means = [p.mean(1) * np.sqrt(p.shape[1]) for p in parts]
    deviations = [np.sqrt(((p - p.mean(1, keepdims=True)) ** 2).sum(1)) for p in parts]
    return np.column_stack(means + deviations)


def best_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, row id and score of each query's k best rows (more on a tie,
    by the smaller id)."""
    if not rows.shape[1]:
        queries, rows = np.zeros((len(queries), 1), np.int64), np.zeros((len(rows), 1), np.int64)
    q, x = queries.astype(float), rows.astype(float)
    scale = np.linalg.norm(q, axis=1).max() * np.linalg.norm(x, axis=1).max()
    # Floats are exact up to 2**53; larger scores take Python's integers.
    exact = (q, x) if scale < 2**52 else (queries.astype(object), rows.astype(object))
    described = [(describe(q, s), describe(x, s)) for s in _RESOLUTIONS]
    found = []
    for start in range(0, len(q), _QUERIES_AT_ONCE):
        part = slice(start, start + _QUERIES_AT_ONCE)
        most = described[0][0][part] @ described[0][1].T + 1e-9 * scale
        own = query_ids[part, None] == ids
        most[own] = -np.inf
        n = min(k, len(ids))
        likely = np.argpartition(-most, n - 1, axis=1)[:, :n]
        known = (exact[0][part][:, None] * exact[1][likely]).sum(2).astype(float)
        known[np.take_along_axis(own, likely, 1)] = -np.inf
        enough = known.min(1)  # k rows reach this score
        at, row = np.nonzero((most >= enough[:, None]) & ~own)
        for mine, theirs in described[1:]:
            bound = np.einsum("ij,ij->i", mine[part][at], theirs[row]) + 1e-9 * scale
            at, row = at[bound >= enough[at]], row[bound >= enough[at]]
        score = (exact[0][part][at] * exact[1][row]).sum(1)
        order = np.lexsort((ids[row], -score.astype(float) if score.dtype != object else [-s for s in score], at))
        at, row, score = at[order], row[order], score[order]
        rank = np.arange(len(at)) - np.searchsorted(at, at)
        kept = rank < k
        limits = np.iinfo(np.int64)
        found.append((query_ids[part][at[kept]], ids[row[kept]],
                      np.array([min(max(int(s), limits.min), limits.max) for s in score[kept]], np.int64)))
    return tuple(np.concatenate(columns) for columns in zip(*found))


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and vector of ``vectors`` (vec_id, embedding), each component x
    as floor(scale * x); rows without an id, and vectors that are null or hold
    a null or non-finite component, are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def top_k(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """Each query's k highest inner products with ``rows`` of the same length
    and another id; ties go to the smaller id. Both hold vec_id and vector.

    Rows that repeat an id are candidates each; equal queries are asked once.
    A query without candidates has no rows.
    """
    workers_find_package(rows.sparkSession)
    rows, queries = keep(rows, "vector_search"), keep(queries.distinct(), "vector_search")
    row_blocks, query_blocks = (max(1, ceil(df.count() / _BLOCK)) for df in (rows, queries))

    def in_blocks(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.select("vec_id", "vector", F.size("vector").alias("length"),
                         F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    def search(mine: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        if not len(mine) or not len(theirs):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        found = best_in_block(mine["vec_id"].to_numpy(), np.stack(mine["vector"]), theirs["vec_id"].to_numpy(), np.stack(theirs["vector"]), k)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))

    by = ["length", "query_block", "row_block"]
    near = in_blocks(queries, "query_block", query_blocks, "row_block", row_blocks).groupBy(*by).cogroup(
        in_blocks(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy(*by)
    ).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches of every fiftieth embedding among all others."""
    rows = integer_vectors(corpus_table(spark, data_dir, "embeddings"))
    return top_k(rows.where("vec_id % 50 = 0"), rows, 5)
