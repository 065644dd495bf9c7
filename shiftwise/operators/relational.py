"""Joins, scalar subqueries and ranked limits written the way Spark plans them best.

* A one-row aggregate attached to every row is broadcast: its size is one row,
  whatever the table size, so the broadcast is bounded by construction.
* ``NOT IN`` is written as a shuffled anti join plus a one-row aggregate of the
  inner side (does it hold a null? is it empty?), instead of Spark's
  null-aware anti join, which can only run as a broadcast of the whole inner set.
* Per-key measures are aggregated before they meet a dimension, so a join sees
  one row per key instead of one per fact, and partial aggregation absorbs
  hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame (an aggregate) to every row."""
    return df.crossJoin(F.broadcast(one_row))


def not_in(
    outer: DataFrame,
    outer_key: str,
    inner_keys: DataFrame,
    inner_key: str,
    guarded: bool = True,
) -> DataFrame:
    """Rows of ``outer`` whose key is NOT IN the inner key column.

    guarded: nulls are dropped from the inner set first.
    unguarded: SQL semantics; one null in the inner set empties the result.
    Either way a null outer key survives only when the inner set is empty.
    """
    inner = inner_keys.select(F.col(inner_key).alias("_inner_key"))
    facts = inner.agg(
        F.count(F.lit(1)).alias("_inner_rows"),
        F.count("_inner_key").alias("_inner_present"),
    )
    survivors = outer.join(
        inner.where(F.col("_inner_key").isNotNull()).distinct(),
        F.col(outer_key) == F.col("_inner_key"),
        "left_anti",
    )
    inner_size = F.col("_inner_present") if guarded else F.col("_inner_rows")
    keep = F.col(outer_key).isNotNull() | (inner_size == 0)
    if not guarded:
        keep = keep & (F.col("_inner_rows") == F.col("_inner_present"))
    return attach_scalars(survivors, facts).where(keep).drop(
        "_inner_rows", "_inner_present"
    )


def ranked_limit(df: DataFrame, order: Sequence[Column], k: int, position: str) -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    ``order`` must be total (end with a unique key) so ties cannot make the
    result depend on partitioning. Spark plans this as a per-partition top-k
    (TakeOrderedAndProject); only k rows ever meet in one task.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rows_at_max(df: DataFrame, value: str) -> DataFrame:
    """Every row whose ``value`` equals the column maximum (all ties kept)."""
    best = df.agg(F.max(value).alias("_best"))
    return attach_scalars(df, best).where(F.col(value) == F.col("_best")).drop("_best")
