"""Write-time rules that Parquet does not enforce: not null, primary key,
foreign key, and "first row per key wins".

Every gate labels rows instead of dropping them, so accepted plus rejected
always equals the input and each rejected row carries its reason.

Choosing one row per key never collects a crowded key's rows in one task.
Keys are first counted by the bucket of their hash, which shuffles next to
nothing. Keys of ordinary buckets meet in one window. For the others identical
rows are first collapsed into (row, copies) by a partial aggregation, the
winner per key is a ``min`` over a struct (also partially aggregated), and
the winner is marked by grouping on every column, a high-cardinality key, so
a key holding a third of the table still spreads over many tasks. Where
collapsed rows are written out again, those with very many copies are dealt
out to many tasks in pieces of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.functions.nulls import first_null


def not_null_gate(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Adds ``reason`` ('null:<first null column>' or null) and ``accepted``."""
    return df.withColumn("reason", first_null(required)).withColumn(
        "accepted", F.col("reason").isNull()
    )


def foreign_key_outcome(
    child: DataFrame, parent: DataFrame, key: str, enabled: bool = True
) -> DataFrame:
    """Adds ``outcome``: 'orphan', 'null_key' (left to the not-null rule) or
    'accepted'; with the rule switched off every row is 'accepted'.

    The parent side is reduced to distinct keys first, so repeated parent
    rows never multiply children.
    """
    if not enabled:
        return child.withColumn("outcome", F.lit("accepted"))
    keys = parent.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_parent", F.lit(True))
    outcome = (
        F.when(F.col(key).isNull(), "null_key")
        .when(F.col("_parent").isNull(), "orphan")
        .otherwise("accepted")
    )
    return child.join(keys, key, "left").withColumn("outcome", outcome).drop("_parent")


_COPIES_AT_ONCE = 1 << 16


def _numbered_copies(df: DataFrame, first: str, last: str, number: str) -> DataFrame:
    """Each row once for every ``number`` from ``first`` to ``last`` (columns,
    replaced by it). No array exceeds ``_COPIES_AT_ONCE``."""
    cols = [c for c in df.columns if c not in (first, last)]
    many = F.col(last) - F.col(first) >= _COPIES_AT_ONCE
    piece = F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"({last} - {first}) div {_COPIES_AT_ONCE}")))
    start = F.col(first) + F.col("_piece") * _COPIES_AT_ONCE
    pieces = (
        df.where(many).select("*", piece.alias("_piece")).repartition("_piece")
        .withColumns({first: start, last: F.least(F.col(last), start + (_COPIES_AT_ONCE - 1))})
    )
    return df.where(~many).unionByName(pieces.drop("_piece")).select(
        *cols, F.explode(F.sequence(first, last)).alias(number))


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the least in ``order`` (nulls first), then by the
    remaining columns, as a partially aggregated ``min`` of a struct."""
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    return (
        df.groupBy(*key)
        .agg(F.min(packed).alias("_w"))
        .select(*key, *[F.col(f"_w.{c}").alias(c) for c in [*order, *rest]])
        .select(*df.columns)
    )


#: Keys are counted in so many buckets. One is crowded if it holds this many
#: rows more than four times the mean.
_BUCKETS = 1 << 14
_CROWD = 1 << 13
#: At most about so many rows go to a task, so that it can sort and group them in memory.
#: Fewer would make more than 200 parts of half a billion rows. From there on Spark sorts
#: whatever a task has read before it shuffles that, and spills what exceeds the memory.
_ROWS_A_TASK = 2_500_000


def _rows_in_buckets(df: DataFrame, bucket: Column) -> dict[int, int]:
    return {r.bucket: r["count"] for r in df.groupBy(bucket.alias("bucket")).count().collect()}


def _crowded(counts: dict[int, int]) -> list[int]:
    """Buckets that a key with very many rows may be in, a quarter of all at most."""
    most = 4 * sum(counts.values()) / _BUCKETS + _CROWD
    return sorted(b for b, n in counts.items() if n > most)


def _crowded_buckets(df: DataFrame, bucket: Column) -> list[int]:
    return _crowded(_rows_in_buckets(df, bucket))


def spread(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, DataFrame | None]:
    """``df`` shuffled by the columns ``by``, in as many parts as its rows need,
    and apart from it the rows, not shuffled, whose values there may be too
    frequent for one task (None without such rows).

    No value is in both, and rows with equal values in the first are in one
    task, so windows, groups and joins on ``by`` shuffle them no more.
    """
    bucket = F.pmod(F.xxhash64(*by), F.lit(_BUCKETS)).cast("int")
    counts = _rows_in_buckets(df, bucket)
    crowded = _crowded(counts)
    common = df.where(~bucket.isin(crowded)) if crowded else df
    session, rows = df.sparkSession, sum(counts.values())
    if rows <= session.sparkContext.defaultParallelism * _ROWS_A_TASK:
        common = common.repartition(*by)
    else:
        # With fewer parts than a join makes by itself, Spark would shuffle them again for it.
        common = common.repartition(max(int(session.conf.get("spark.sql.shuffle.partitions")), rows // _ROWS_A_TASK + 1), *by)
    return common, df.where(bucket.isin(crowded)) if crowded else None


def first_in_window(key: Sequence[str | Column], order: Sequence[str]) -> Column:
    """Whether a row is the first of its key in ``order``."""
    # Asked for row number 1, Spark would sort all rows before the shuffle too, to drop the few repeats early.
    return F.lag(F.lit(1)).over(Window.partitionBy(*key).orderBy(*order)).isNull()


def mark_first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], flag: str = "is_first"
) -> DataFrame:
    """Every input row, with ``flag`` true for exactly one row per key.

    The winner is the least row in ``order`` then the remaining columns
    (nulls first); among identical copies of it, one is flagged. ``df`` is read
    once to find crowded keys; all other rows are shuffled once.
    """
    common, crowded = spread(df, key)
    rest = [c for c in df.columns if c not in key and c not in order]
    marked = common.withColumn(flag, first_in_window(key, [*order, *rest]))
    return marked if crowded is None else marked.unionByName(_mark_first_of_crowd(crowded, key, order, flag))


def _mark_first_of_crowd(df: DataFrame, key: Sequence[str], order: Sequence[str], flag: str) -> DataFrame:
    """``mark_first_per_key`` for keys with any number of rows.

    Winners are marked by a union with the rows and a grouping on every column
    (which collapses identical copies map-side and groups nulls together
    natively), not by a join: two shuffles, the winners' one partially aggregated.
    """
    cols = df.columns
    winners = first_per_key(df, key, order)
    marked = (
        df.select(*cols, F.lit(1).cast("bigint").alias("_copies"), F.lit(False).alias("_win"))
        .unionByName(winners.select(*cols, F.lit(0).cast("bigint").alias("_copies"), F.lit(True).alias("_win")))
        .groupBy(*cols)
        .agg(F.sum("_copies").alias("_copies"), F.max("_win").alias("_win"))
    )
    marked = marked.withColumn("_first", F.lit(1).cast("bigint"))
    return _numbered_copies(marked, "_first", "_copies", "_copy").select(
        *cols, (F.col("_win") & (F.col("_copy") == 1)).alias(flag)
    )


def rank_in_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], rank: str = "rank_in_key"
) -> DataFrame:
    """Every input row with its 1-based position among rows of its key,
    ordered by ``order`` ascending with nulls first; identical rows take
    distinct consecutive ranks.

    Identical rows collapse before the window, so a key's window holds its
    distinct variants only, however many copies it has.
    """
    cols = df.columns
    variants = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    w = Window.partitionBy(*key).orderBy(
        *[F.col(c).asc_nulls_first() for c in order]
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = F.sum("_copies").over(w)
    spans = variants.select(*cols, (upto - F.col("_copies") + 1).alias("_from"), upto.alias("_to"))
    return _numbered_copies(spans, "_from", "_to", rank).withColumn(rank, F.col(rank).cast("int"))


def insert_or_ignore(
    target: DataFrame, batch: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Batch rows to append: non-null keys not yet stored, one per key (the
    least in ``order``, then remaining columns, nulls first). Applying the
    result and running again yields nothing new."""
    fresh = batch.where(F.col(key).isNotNull()).join(target.select(key), key, "left_anti")
    return first_per_key(fresh, [key], order)
