"""Exact duplicates found through counting quotient filters.

Every partition builds a filter of its text fingerprints: the leading bits of
a fingerprint (the quotient) name a slot, the trailing bits (the remainder)
lie sorted inside it with a counter. Two filters merge without loss, slot by
slot, by merging sorted remainders and adding counters. Only documents whose
fingerprint counts above one can have a copy; their texts are then compared
byte by byte by grouping on the text itself. All others are done.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.llm.tables import corpus_table, keep, one_row_a_group, text_key, workers_find_package

_SLOT_SIZE = 1 << 14
_SLOTS = "slot long, remainders binary, counts binary"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is; null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def count_remainders(remainders: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct remainders and the sum of each one's counts."""
    order = np.argsort(remainders, kind="stable")
    remainders, counts = remainders[order], counts[order]
    first = np.flatnonzero(np.r_[True, remainders[1:] != remainders[:-1]])
    return remainders[first], np.add.reduceat(counts, first)


def filter_slots(fingerprints: np.ndarray, quotient_bits: int) -> Iterator[tuple[int, bytes, bytes]]:
    """The occupied slots of one filter: quotient, remainders and counters."""
    if not len(fingerprints):
        return
    distinct, counts = count_remainders(fingerprints, np.ones(len(fingerprints), np.int64))
    shift = np.uint64(64 - quotient_bits)
    quotients = distinct >> shift
    ends = np.flatnonzero(np.r_[quotients[1:] != quotients[:-1], True]) + 1
    remainders = distinct & ((np.uint64(1) << shift) - np.uint64(1))
    for start, end in zip(np.r_[0, ends[:-1]], ends, strict=True):
        yield int(quotients[start]), remainders[start:end].tobytes(), counts[start:end].tobytes()


def repeated_fingerprints(fingerprints: DataFrame, quotient_bits: int) -> DataFrame:
    """Of one column of 64-bit fingerprints, those that occur more than once."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = list(filter_slots(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64), quotient_bits))
            if slots:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*slots), (pa.int64(), pa.binary(), pa.binary()))],
                    names=["slot", "remainders", "counts"])

    def merge(slot: pd.DataFrame) -> pd.DataFrame:
        remainders, counts = count_remainders(
            np.frombuffer(b"".join(slot["remainders"]), np.uint64), np.frombuffer(b"".join(slot["counts"]), np.int64))
        quotient = np.uint64(slot["slot"].iloc[0]) << np.uint64(64 - quotient_bits)
        return pd.DataFrame({"fingerprint": (remainders[counts > 1] | quotient).view(np.int64)})

    return fingerprints.mapInArrow(build, _SLOTS).groupBy("slot").applyInPandas(merge, "fingerprint long")


def duplicate_groups(docs: DataFrame, *others: Column) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): the row that stays of its
    group of equal texts, the group's size and the text's SHA-256.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. The largest doc_id of a group stays. Rows that repeat an id with
    its text count in the size and stay or go together. Other columns are
    ignored, but for ``others``, which are returned too; an empty table gives no
    rows.
    """
    workers_find_package(docs.sparkSession)
    docs = docs.select("doc_id", lower_ascii(F.col("text")).alias("text"), *others)
    names = docs.columns[2:]
    fingerprint = F.xxhash64("text").alias("fingerprint")
    hashed = keep(docs.select("doc_id", *names, fingerprint, F.sha2("text", 256).alias("text_sha256")), "exact_dedup")
    quotient_bits = max(4, (hashed.count() // _SLOT_SIZE).bit_length())
    repeated = repeated_fingerprints(hashed.select("fingerprint"), quotient_bits)
    # Grouping by the text compares bytes, and copies collapse before the shuffle.
    groups = (
        docs.withColumn("fingerprint", fingerprint).join(repeated, "fingerprint", "left_semi")
        .groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1").select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return hashed.join(groups, "text_sha256", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256", *names)


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, and of equal texts only the row with the
    largest doc_id.

    Rows are judged one by one: a text stays though its id is used again for
    another text's copy, and of a row that is there several times one stays.
    Null texts count as empty; an empty table stays empty.
    """
    groups = duplicate_groups(docs, text_key())
    return one_row_a_group(docs, groups.select("doc_id", "text_key", F.col("text_sha256").alias("group")), largest_id=True)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays of its group."""
    return duplicate_groups(corpus_table(spark, data_dir, "documents"))
