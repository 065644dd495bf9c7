"""What the roster tables say about their own structure."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.operators import discovery
from shiftwise.runtime import run_folder
from shiftwise.sources import SCHEMAS, TableStore, read_table


def contained_columns(spark: SparkSession, data_dir: str, min_share: float = 0.9) -> DataFrame:
    """Undeclared foreign keys: columns whose values nearly all occur in a
    column that could be a key."""
    return discovery.contained_columns({name: read_table(spark, data_dir, name) for name in SCHEMAS}, min_share)


def key_discovery(spark: SparkSession, data_dir: str, max_width: int = 3) -> DataFrame:
    """Every minimal key of each table, of at most ``max_width`` columns."""
    store = TableStore(spark, run_folder(spark, "key_discovery"))
    found = spark.createDataFrame([], "table_name string, key_columns string, width int, null_records bigint")
    for name in SCHEMAS:
        store.replace(name, read_table(spark, data_dir, name).distinct())
        records = store.read(name)
        keys = discovery.minimal_keys(records, max_width)
        if not keys:
            continue
        nulls = [F.count_if(F.greatest(*(F.col(c).isNull() for c in key), F.lit(False))).alias(f"k{i}") for i, key in enumerate(keys)]
        rows = [F.struct(F.lit(name).alias("table_name"), F.lit(",".join(key)).alias("key_columns"),
                         F.lit(len(key)).alias("width"), F.col(f"k{i}").alias("null_records")) for i, key in enumerate(keys)]
        found = found.unionByName(records.agg(*nulls).select(F.inline(F.array(*rows))))
    return found


def _columns(name: str, *types: str) -> list[str]:
    fields = [field.strip().split(" ") for field in SCHEMAS[name].split(",")]
    return [column for column, type_ in fields if not types or type_ in types]


def _contained_columns_sql(min_share: float = 0.9) -> str:
    """Brute force: every column against every other."""
    columns = [(t, c) for t in SCHEMAS for c in _columns(t, "bigint", "int", "string")]
    values = " UNION ALL ".join(f"SELECT '{t}' AS t, '{c}' AS c, CAST({c} AS VARCHAR) AS v FROM {t} WHERE {c} IS NOT NULL" for t, c in columns)
    keys = " UNION ALL ".join(
        f"SELECT '{t}' AS t, '{c}' AS c FROM (SELECT DISTINCT * FROM {t}) WHERE {c} IS NOT NULL HAVING count(*) = count(DISTINCT {c}) AND count(*) > 0"
        for t, c in columns)
    return f"""
WITH held AS (SELECT t, c, v, count(*) AS n FROM ({values}) GROUP BY ALL),
keys AS ({keys}),
sizes AS (SELECT t, c, sum(n) AS n FROM held GROUP BY ALL),
found AS (SELECT a.t AS ct, a.c AS cc, b.t AS pt, b.c AS pc, sum(a.n) AS n
          FROM held a JOIN held b ON a.v = b.v AND (a.t, a.c) <> (b.t, b.c) GROUP BY ALL)
SELECT ct AS child_table, cc AS child_column, pt AS parent_table, pc AS parent_column,
       CAST(s.n AS BIGINT) AS child_values, CAST(s.n - f.n AS BIGINT) AS missing
FROM found f JOIN sizes s ON ct = s.t AND cc = s.c JOIN keys k ON pt = k.t AND pc = k.c
WHERE f.n >= {min_share} * s.n
"""


CONTAINED_COLUMNS_SQL = _contained_columns_sql()


def _key_discovery_sql(max_width: int = 3) -> str:
    """Brute force: every set of columns on its own."""
    tried = []
    for t in SCHEMAS:
        for width in range(1, max_width + 1):
            for key in combinations(_columns(t), width):
                any_null = " OR ".join(f"{c} IS NULL" for c in key)
                tried.append(
                    f"SELECT '{t}' AS table_name, {list(key)} AS key, count(*) FILTER (WHERE {any_null}) AS null_records "
                    f"FROM {t}_records HAVING count(*) > 1 AND count(*) = count(DISTINCT row({', '.join(key)}))")
    records = ", ".join(f"{t}_records AS MATERIALIZED (SELECT DISTINCT * FROM {t})" for t in SCHEMAS)
    return f"""
WITH {records}, keys AS ({" UNION ALL ".join(tried)})
SELECT table_name, array_to_string(key, ',') AS key_columns, CAST(len(key) AS INTEGER) AS width, null_records
FROM keys k WHERE NOT EXISTS (
  SELECT 1 FROM keys s WHERE s.table_name = k.table_name AND len(s.key) < len(k.key) AND list_has_all(k.key, s.key))
"""


KEY_DISCOVERY_SQL = _key_discovery_sql()
