"""Table contracts: the declared rules of a table, checked by Spark jobs.

Parquet stores whatever it is given, so a table's guarantees (columns that
must be present, a primary key, foreign keys) are kept as a ``TableContract``
and enforced or audited explicitly:

* ``validate`` labels each row of an incoming batch accepted or rejected, in
  rule order: not null, then foreign keys, then primary key (stored rows win,
  then the first row of the batch in a stated order).
* ``audit`` counts violations of every rule in a stored table.

Both are plain DataFrame plans built from the gates, so they scale the same way.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.functions.nulls import first_null
from shiftwise.operators.gates import mark_first_per_key
from shiftwise.operators.profiling import orphans, per_column_counts


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableContract:
    name: str
    required: tuple[str, ...]
    primary_key: str
    foreign_keys: tuple[ForeignKey, ...] = field(default=())


def validate(
    contract: TableContract,
    batch: DataFrame,
    stored: DataFrame,
    parents: Mapping[str, DataFrame],
    order: Sequence[str],
) -> DataFrame:
    """Every batch row with ``status`` and ``reason``.

    Reasons, first failing rule wins: 'null:<column>' (first required column
    that is null), 'orphan' (a foreign key with no parent), 'duplicate_key'
    (key already stored, or not the first batch row of its key in ``order``,
    exact copies included). Accepted plus rejected equals the batch.
    """
    key = contract.primary_key
    labelled = batch.withColumn("reason", first_null(contract.required))
    for i, fk in enumerate(contract.foreign_keys):
        flag = f"_parent_{i}"
        known = (
            parents[fk.parent].select(F.col(fk.parent_column).alias(fk.column)).where(F.col(fk.column).isNotNull())
            .join(batch.select(fk.column).distinct(), fk.column, "left_semi").distinct()
            .withColumn(flag, F.lit(True))
        )
        labelled = labelled.join(known, fk.column, "left").withColumn(
            "reason", F.when(F.col("reason").isNull() & F.col(flag).isNull(), F.lit("orphan")).otherwise(F.col("reason"))
        ).drop(flag)
    existing = (
        stored.select(key).where(F.col(key).isNotNull())
        .join(batch.select(key).distinct(), key, "left_semi").distinct()
        .withColumn("_stored", F.lit(True))
    )
    labelled = labelled.join(existing, key, "left").withColumn(
        "reason", F.when(F.col("reason").isNull() & F.col("_stored").isNotNull(), F.lit("duplicate_key"))
        .otherwise(F.col("reason"))
    ).drop("_stored")
    cols = batch.columns
    passing = mark_first_per_key(labelled.where(F.col("reason").isNull()).select(*cols), [key], list(order), "_first")
    firsts = passing.select(*cols, F.when(~F.col("_first"), F.lit("duplicate_key")).alias("reason"))
    out = labelled.where(F.col("reason").isNotNull()).select(*cols, "reason").unionByName(firsts)
    return out.withColumn("status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"))


def audit(contract: TableContract, df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, constraint_type, column_name, violations for every rule.

    Primary key: rows whose key is null or shared with another row. Not
    null: null cells of each required column other than the key. Foreign
    key: rows whose non-null reference no parent row holds.
    """
    key = contract.primary_key
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    bad = F.col(key).isNull() | (F.col("_n") > 1)
    parts = [
        per_key.agg(F.coalesce(F.sum(F.when(bad, F.col("_n"))), F.lit(0)).cast("bigint").alias("violations"))
        .select(F.lit("primary_key").alias("constraint_type"), F.lit(key).alias("column_name"), "violations")
    ]
    not_null = [c for c in contract.required if c != key]
    if not_null:
        counts = per_column_counts(df, not_null, lambda c: F.count_if(c.isNull()), "violations")
        parts.append(counts.select(F.lit("not_null").alias("constraint_type"), "column_name", "violations"))
    for fk in contract.foreign_keys:
        parent = parents[fk.parent].select(F.col(fk.parent_column).alias(fk.column))
        parts.append(
            orphans(df.select(fk.column), parent, fk.column).agg(F.count(F.lit(1)).alias("violations"))
            .select(F.lit("foreign_key").alias("constraint_type"), F.lit(fk.column).alias("column_name"), "violations")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(contract.name).alias("table_name"), "constraint_type", "column_name", "violations")
