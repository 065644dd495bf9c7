"""Near-duplicates by SimHash, with candidates found by the pigeonring rule.

Two 64-bit fingerprints within 3 bits are cut into a ring of four 16-bit
segments. Some segment then starts a chain whose summed differences stay
within the proportional budgets: 0 after one segment, 1 after two, 2 after
three, 3 after all. So candidates meet on one equal segment and, since the
next one differs in at most a bit, on an equal half of it: 24 equal bits. The
longer chains prune what meets before the full distance is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from shiftwise.llm.tables import corpus_table, keep, one_row_a_group, text_key, workers_find_package
from shiftwise.llm.tokenizing import texts_of
from shiftwise.operators.identity import connected_components

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_BYTE = np.arange(8) * 256


def fingerprint(text: str, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a text: a bit is set if more than half of its shingles'
    XXH64 values have it. Words are lower-cased in A-Z; a text of fewer words
    is one shingle, and one without words has fingerprint 0."""
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    counts = np.zeros(2048, np.int64)
    for i in range(0, len(shingles), 1 << 20):
        digests = b"".join(map(xxh64_digest, shingles[i : i + (1 << 20)], repeat(seed)))
        counts += np.bincount((np.frombuffer(digests, np.uint8).reshape(-1, 8) + _BYTE).ravel(), minlength=2048)
    set_in = np.einsum("ij,jk->ik", counts.reshape(8, 256), _BITS).ravel()
    return int.from_bytes(np.packbits(2 * set_in > len(shingles)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id, text_key and fingerprint (as a signed long) of every row's whole text."""
    workers_find_package(docs.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in texts_of(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(found.view(np.int64))], names=["doc_id", "text_key", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text", text_key()).mapInArrow(apply, "doc_id long, text_key long, fingerprint long")


def links(vertices: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of ``vertices`` (vertex, distinct fingerprint)
    whose fingerprints differ in at most 3 bits."""
    rings = F.explode(F.array(*[F.struct(
        F.lit(ring).alias("ring"),
        F.expr(f"shiftleft(fingerprint, {16 * ring}) | shiftrightunsigned(fingerprint, {(64 - 16 * ring) % 64})"
               if ring else "fingerprint").alias("bits")) for ring in range(4)]))
    halves = F.explode(F.array(
        F.expr("shiftrightunsigned(r.bits, 40) * 8 + r.ring"),
        F.expr("(shiftrightunsigned(r.bits, 48) * 256 + (shiftrightunsigned(r.bits, 32) & 255)) * 8 + 4 + r.ring")))
    keyed = vertices.select("vertex", "fingerprint", rings.alias("r")).select("vertex", "r.bits", halves.alias("key"))
    a, b = keyed.alias("a"), keyed.alias("b")
    return a.join(b, F.expr(
        "a.key = b.key and a.vertex < b.vertex"
        " and bit_count(shiftrightunsigned(a.bits ^ b.bits, 32)) <= 1"
        " and bit_count(shiftrightunsigned(a.bits ^ b.bits, 16)) <= 2"
        " and bit_count(a.bits ^ b.bits) <= 3",
    )).select(F.col("a.vertex").alias("a"), F.col("b.vertex").alias("b")).distinct()


def _with_components(docs: DataFrame, shingle_words: int) -> DataFrame:
    """What ``fingerprints`` says of every row, with its component: ``group``
    (one of the component's fingerprints) and ``component_id``, its smallest
    doc_id. Fingerprints are linked, not ids, which may be used twice."""
    hashed = keep(fingerprints(docs, shingle_words), "simhash")
    vertices = keep(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "simhash")
    found = connected_components(links(vertices.withColumn("vertex", F.col("fingerprint"))))
    groups = keep(vertices.join(found.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("group")), "simhash")
    named = groups.groupBy("group").agg(F.min("least_id").alias("component_id"))
    return hashed.join(groups.drop("least_id").join(named, "group"), "fingerprint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Fingerprint and component of every row of ``docs`` (doc_id, text).

    Rows link at 3 or fewer differing bits; a component is named by its
    smallest doc_id. Null texts count as empty, and all texts without words
    link. Rows without an id take no part in naming: among themselves, they have
    a null component. Repeated rows are kept; other columns are ignored.
    """
    return _with_components(docs, shingle_words).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with all its columns, and of each component only the row with
    the smallest doc_id.

    Rows are judged one by one, as in exact de-duplication: a text stays though
    its id is used again, and of a row that is there several times one stays.
    """
    return one_row_a_group(docs, _with_components(docs, shingle_words).select("doc_id", "text_key", "group"), largest_id=False)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and component."""
    return near_duplicate_groups(corpus_table(spark, data_dir, "documents"))
