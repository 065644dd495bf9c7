"""Keys and foreign keys that nobody declared, found in the data itself."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

#: Rows on which column sets are tried before the whole table is asked.
_FIRST_ROWS = 1 << 14
#: Sets that pass there are first compared in one of so many parts of their values.
_PARTS = 64


def _fingerprint(columns: Sequence[str]) -> Column:
    """96 bits that are equal for equal values. Null is a value of its own
    (hashes pass over nulls, so their places are hashed too)."""
    values = [*map(F.col, columns), *(F.col(c).isNull() for c in columns)]
    return F.struct(F.xxhash64(*values).alias("a"), F.hash(*values).alias("b"))


# ---------------------------------------------------------------- foreign keys

def contained_columns(tables: Mapping[str, DataFrame], min_share: float) -> DataFrame:
    """Pairs of columns where at least ``min_share`` of the child's values occur
    in the parent, a column in which no two different rows share a value.

    Columns of whole numbers and text take part. One pass groups all values of
    all tables by the columns that hold them; after that only these
    combinations of columns, which are few, are compared. Equal values of a
    column are added up before anything is shuffled.
    """
    spark = next(iter(tables.values())).sparkSession
    names, parts = [], []
    for table, df in tables.items():
        columns = [f.name for f in df.schema if isinstance(f.dataType, (IntegralType, StringType))]
        held = [F.struct(F.lit(len(names) + i).alias("column"), F.col(c).cast("string").alias("value")) for i, c in enumerate(columns)]
        names += [(len(names) + i, table, c) for i, c in enumerate(columns)]
        parts.append(df.select(F.explode(F.array(*held)).alias("h"), _fingerprint(df.columns).alias("row")))
    cells = parts[0]
    for part in parts[1:]:
        cells = cells.unionByName(part)
    per_column = cells.where("h.value is not null").groupBy("h.value", "h.column").agg(
        # Number by number, which unlike whole structs needs no sorting.
        F.count("*").alias("rows"), ((F.min("row.a") == F.max("row.a")) & (F.min("row.b") == F.max("row.b"))).alias("in_one_row"))
    per_value = per_column.groupBy("value").agg(F.sort_array(F.collect_list(F.struct("column", "in_one_row", "rows"))).alias("held"))
    together = F.transform("held", lambda h: h["column"]).alias("together")
    patterns = per_value.select(together, F.explode("held").alias("h")).groupBy("together", "h.column").agg(
        F.sum("h.rows").alias("rows"), F.min("h.in_one_row").alias("in_one_row"))

    columns = patterns.groupBy("column").agg(F.sum("rows").alias("child_values"), F.min("in_one_row").alias("is_key"))
    shared = patterns.select(F.col("column").alias("child"), F.explode("together").alias("parent"), "rows").where("child <> parent")
    found = shared.groupBy("child", "parent").agg(F.sum("rows").alias("found"))
    named = spark.createDataFrame(names, "column int, table string, name string")
    child, parent = (named.select(F.col("column").alias(side), F.col("table").alias(f"{side}_table"), F.col("name").alias(f"{side}_column"))
                     for side in ("child", "parent"))
    pairs = found
    if min_share <= 0:  # pairs that share no value count too
        pairs = child.select("child").join(parent.select("parent")).where("child <> parent").join(found, ["child", "parent"], "left").na.fill(0)
    enough = F.col("found") >= F.lit(Decimal(str(min_share))) * F.col("child_values")
    return (
        pairs.join(columns.where("is_key").select(F.col("column").alias("parent")), "parent")
        .join(columns.select(F.col("column").alias("child"), "child_values"), "child").where(enough)
        .join(child, "child").join(parent, "parent")
        .select("child_table", "child_column", "parent_table", "parent_column", "child_values",
                (F.col("child_values") - F.col("found")).alias("missing"))
    )


# ---------------------------------------------------------------- keys

def _without_repeats(rows: DataFrame, candidates: list[tuple[str, ...]], parts: int = 1) -> list[tuple[str, ...]]:
    """Those of the column sets, all of one width, in which no two of ``rows``
    agree; all are tried in one pass.

    With more ``parts``, only one part of each set's values is compared. Equal
    values are in the same part, so most sets with repeats show one there, for
    a fraction of the shuffle.
    """
    if not candidates:
        return []
    # Every value is hashed once a row, however many sets hold its column.
    hashed = rows.select(*[F.array(*[h(F.col(c), F.col(c).isNull()) for c in rows.columns]).alias(name)
                           for name, h in (("wide", F.xxhash64), ("narrow", F.hash))])
    places = F.array(*[F.array(*[F.lit(rows.columns.index(c)) for c in candidate]) for candidate in candidates])
    of_set = {h: [F.col(h)[F.col("places")[k]] for k in range(len(candidates[0]))] for h in hashed.columns}
    tried = hashed.select("*", F.posexplode(places).alias("i", "places")).select(
        "i", F.xxhash64(*of_set["wide"]).alias("a"), F.hash(*of_set["narrow"]).alias("b"))
    repeats = tried.where(F.pmod("a", F.lit(parts)) == 0).groupBy("i", "a", "b").count().where("count > 1").select("i").distinct()
    repeated = {r.i for r in repeats.collect()}  # at most the number of candidates
    return [c for i, c in enumerate(candidates) if i not in repeated]


def minimal_keys(records: DataFrame, max_width: int) -> list[tuple[str, ...]]:
    """The smallest sets of at most ``max_width`` columns that tell all rows of
    ``records`` apart, which are distinct and stored (they are read often).

    Narrow sets come first, and wider ones that hold a known key are never
    tried. Most sets already repeat in a few thousand rows, and most others in
    a part of their values; only what is left is compared in full.
    """
    few = records.limit(_FIRST_ROWS)
    n = records.count()
    keys: list[tuple[str, ...]] = []
    for width in range(1, max_width + 1) if n > 1 else ():
        found = [c for c in combinations(records.columns, width) if not any(set(key) <= set(c) for key in keys)]
        found = _without_repeats(few, found)
        if n > _FIRST_ROWS:
            found = _without_repeats(records, _without_repeats(records, found, _PARTS))
        keys += found
    return keys
