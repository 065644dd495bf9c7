"""Generic profiling operators: any table, any columns, one scan where possible.

Column-wise checks are fused into a single aggregate and then unpivoted, so a
table with many checked columns is scanned once rather than once per column.
Keys are grouped with partial aggregation, so a hot key costs one row per
partition in the shuffle, not one row per record.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def per_column_counts(
    df: DataFrame,
    columns: Sequence[str],
    measure: Callable[[Column], Column],
    value_name: str,
    label: str = "column_name",
) -> DataFrame:
    """One row per column: ``label`` and the aggregate ``measure(col)``.

    All measures run in one aggregate (one scan), then ``unpivot`` turns the
    single wide row into rows.
    """
    wide = df.agg(*(measure(F.col(c)).cast("bigint").alias(c) for c in columns))
    return wide.unpivot([], list(columns), label, value_name)


def key_summary(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Total rows and distinct key values. A composite key is compared as a
    whole (a struct), so a null part is a value and no row is skipped."""
    k = F.struct(*key)
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(k).alias("distinct_keys"))


def repeated_keys(df: DataFrame, key: Sequence[str], count_name: str = "times_seen") -> DataFrame:
    """Key values held by more than one row, with how many rows hold each."""
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def rows_in_repeated_groups(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: rows that share their key with another row, and such groups."""
    return repeated_keys(df, key, "_n").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("groups"),
    )


def value_frequencies(df: DataFrame, column: str) -> DataFrame:
    """Each stored value (null is its own value) with its row count."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("times_seen"))


def orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows with a non-null key that no parent row holds."""
    return child.where(F.col(key).isNotNull()).join(parent.select(key), key, "left_anti")


def join_row_counts(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """One row: child rows before and after an inner join to the parent.

    Both sides are first reduced to per-key row counts, so the join meets one
    row per key; after = sum of child count * parent count per key.
    """
    c = child.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    p = parent.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_p"))
    matched = c.join(p, key, "left")
    return matched.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("before"),
        F.coalesce(F.sum(F.col("_c") * F.coalesce("_p", F.lit(0))), F.lit(0)).cast("bigint").alias("after"),
    )


def stack_tables(parts: Mapping[str, DataFrame], label: str = "table_name") -> DataFrame:
    """Union same-shaped results, each tagged with its table name."""
    frames = [df.select(F.lit(name).alias(label), *df.columns) for name, df in parts.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
