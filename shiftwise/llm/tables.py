"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import shiftwise
from shiftwise.runtime import run_folder


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def workers_find_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where it lies here; they
    may also have it installed."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(shiftwise.__file__)))
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([root, *filter(None, paths)])


def keep(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there:
    it is computed once, and a lost executor costs no earlier stage."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key() -> Column:
    """64 bits of a row's text, which with its id tell it from other rows."""
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")


def one_row_a_group(docs: DataFrame, members: DataFrame, largest_id: bool) -> DataFrame:
    """``docs`` with all its columns, and of each group only one row: that of
    the smallest (or largest) doc_id.

    ``members`` has doc_id, text_key and group of every row of ``docs``. Rows
    are told apart by id and text, so a text whose id is used again for a copy
    of another stays, and of a row that is there several times one stays. Rows
    without an id stay only if their group has no other.
    """
    rows = members.groupBy("group", "doc_id", "text_key").agg(F.count("*").alias("copies"))
    rank = F.struct(F.col("doc_id").isNotNull(), F.col("doc_id") if largest_id else -F.col("doc_id"), "text_key")
    groups = rows.groupBy("group").agg(F.max_by(F.struct("doc_id", "text_key"), rank).alias("stays"), F.sum("copies").alias("size"))
    shared = rows.join(groups.where("size > 1"), "group")
    stays = F.struct("doc_id", "text_key").eqNullSafe(F.col("stays"))
    # One entry for each id and text to look at again: to drop, or to keep once.
    marked = shared.where(~stays | (F.col("copies") > 1)).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_text"), stays.alias("_once"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (text_key() == F.col("_text"))
    marked = keep(marked, "one_row_a_group")
    repeated = docs.join(marked.where("_once"), same, "left_semi").withColumn("_text", text_key()).dropDuplicates(["doc_id", "_text"])
    return docs.join(marked, same, "left_anti").unionByName(repeated.select(*docs.columns))
