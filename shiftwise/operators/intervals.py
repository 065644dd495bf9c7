"""Counting overlapping intervals per key without forming pairs.

Intervals [s, e) of one key, sorted by (s, id), overlap exactly when the
later one starts before the earlier one ends. So the number of overlapping
pairs of a key is

    sum over intervals i of  C(e_i) - rank_i,   C(x) = #{j : s_j < x},

where rank_i is i's 1-based position in (s, id) order (every earlier
interval starts before e_i, because e_i > s_i). The ranks sum to n(n+1)/2, and
C only has to be evaluated once per distinct end time:

    pairs = sum over distinct e of  (#intervals ending at e) * C(e)  -  n(n+1)/2.

C(e) is a running count over the merged, sorted distinct start and end
times of the key. Duplicate times collapse before the window, so a key's
window partition is bounded by the number of distinct time points, not by
how many intervals it holds. A key with a third of all rows does not put a
third of the data in one task, and no pair is ever materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def overlapping_pair_counts(
    intervals: DataFrame, key: str, start: str, end: str
) -> DataFrame:
    """Per ``key``: ``intervals`` (rows) and ``overlapping_pairs``.

    ``intervals`` must hold one row per interval with ``end > start``;
    equal starts overlap, and an interval ending exactly where another
    starts does not. Intervals with a null start or end are ignored (the
    test sits after the event split, so an expensive start expression is
    evaluated once, not again in a pushed-down filter).
    """
    # Each interval emits a start event and an end event; equal events of a
    # key collapse into one row with a count before the window.
    def event(t: str, is_start: int):
        return F.struct(F.col(t).cast("double").alias("t"), F.lit(is_start).alias("is_start"))

    events = (
        intervals.select(key, F.explode(F.array(event(start, 1), event(end, 0))).alias("_ev"))
        .where(F.col("_ev.t").isNotNull())
        .groupBy(key, "_ev.t", "_ev.is_start")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # At equal times ends sort first, so C(e) counts starts strictly before e.
    w = Window.partitionBy(key).orderBy("t", "is_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    events = events.withColumn(
        "starts_before", F.sum(F.when(F.col("is_start") == 1, F.col("n")).otherwise(0)).over(w)
    )
    is_end = F.col("is_start") == 0
    totals = events.groupBy(key).agg(
        F.sum(F.when(~is_end, F.col("n"))).alias("intervals"),
        F.sum(F.when(is_end, F.col("n").cast(_WIDE) * F.col("starts_before").cast(_WIDE))).alias("_reach"),
    )
    # Exact integer arithmetic: pair counts grow with the square of a key's size.
    n = F.col("intervals").cast(_WIDE)
    ranks = F.floor(n * (n + 1) / 2).cast(_WIDE)
    return totals.select(
        key, "intervals", (F.col("_reach") - ranks).cast("bigint").alias("overlapping_pairs")
    )


_WIDE = "decimal(38,0)"
