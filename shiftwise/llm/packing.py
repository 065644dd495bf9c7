"""Harmonic packing of tokenised documents into fixed-length sequences.

A piece whose length lies in (capacity/(k+1), capacity/k] belongs to class k,
and any k such pieces fit one sequence. So sequences are filled by count
alone: a piece's number within its class says which sequence it joins, with
no search and no exchange between workers. Plain harmonic packing pads long
pieces heavily; since documents may be cut, a piece that would waste more than
``slack`` of its sequence gives up its front at the exact length of the next
class instead, and only the short rest goes on. At most k-1 pieces of a class
are left over. Their number is bounded by the capacity, not by the corpus, and
they share sequences by first fit.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftwise.llm.tables import corpus_table, keep, workers_find_package
from shiftwise.llm.tokenizing import encoder, read_text, texts_of, tokenizer_folder

_PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("part", pa.int64()), ("per_sequence", pa.int64()), ("nth", pa.int64()),
])


def cut(n_tokens: int, capacity: int, slack: float = 1 / 128, whole: float = 1 / 32) -> list[tuple[int, int]]:
    """Lengths of a document's pieces, each with how many of its class fill a
    sequence. A rest of at most ``whole`` of the capacity is not cut again."""
    pieces = [(capacity, 1)] * (n_tokens // capacity)
    rest = n_tokens % capacity
    while rest:
        fit = capacity // rest
        if rest > whole * capacity and capacity - fit * rest > slack * capacity:
            fit += 1
            pieces.append((capacity // fit, fit))
        else:
            pieces.append((rest, fit))
        rest -= pieces[-1][0]
    return pieces


def first_fit(lengths: Iterable[int], capacity: int) -> list[tuple[int, int]]:
    """(bin, offset) of each length, longest first into the first bin with room."""
    filled: list[int] = []
    places = {}
    for i, n in sorted(enumerate(lengths), key=lambda x: -x[1]):
        b = next((b for b, used in enumerate(filled) if used + n <= capacity), len(filled))
        if b == len(filled):
            filled.append(0)
        places[i] = (b, filled[b])
        filled[b] += n
    return [places[i] for i in range(len(places))]


def pack(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of all ``docs`` (doc_id, text) with their place in a sequence.

    Null and empty texts are one token, the end id. Repeated rows are packed
    as often as they occur; other columns are ignored. No rows give no pieces.
    """
    spark = docs.sparkSession
    workers_find_package(spark)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, counts = encoder(tokenizer_json).encode, TaskContext.get().partitionId(), Counter()
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), strict=True):
                ids = memoryview(encode(text) + end)
                start = 0
                for length, fit in cut(len(ids) // 4, capacity):
                    crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                    rows.append((doc_id, start, length, crc, len(ids) // 4, part, fit, counts[fit]))
                    counts[fit] += 1
                    start += length
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _PIECES.types)], schema=_PIECES)

    found = keep(
        docs.select("doc_id", "text").mapInArrow(
            pieces, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
            "part long, per_sequence long, nth long"),
        "packing",
    )

    # One row per task and class says where the task's pieces start in the class.
    counted = found.groupBy("part", "per_sequence").agg(F.count("*").alias("n"))
    per_class = Window.partitionBy("per_sequence")
    classes = counted.groupBy("per_sequence").agg(F.sum("n").alias("total")).withColumn(
        "sequences", F.expr("total div per_sequence"))
    up_to = F.sum("sequences").over(Window.orderBy("per_sequence"))
    classes = classes.select("per_sequence", "total", (up_to - F.col("sequences")).alias("first_sequence"),
                             F.sum("sequences").over(Window.partitionBy()).alias("all_sequences"))
    before = F.sum("n").over(per_class.orderBy("part")) - F.col("n")
    starts = counted.withColumn("before", before).drop("n").join(classes, "per_sequence")
    numbered = found.join(starts, ["part", "per_sequence"]).withColumn("number", F.col("before") + F.col("nth"))
    full = F.col("number") < F.expr("total - total % per_sequence")
    out = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    filled = numbered.where(full).withColumn("sequence_id", F.expr("first_sequence + number div per_sequence"))
    ahead = F.sum("length").over(Window.partitionBy("sequence_id").orderBy("number"))
    filled = filled.withColumn("offset", ahead - F.col("length")).select(*out)

    def share(rest: pd.DataFrame) -> pd.DataFrame:
        places = first_fit(rest["length"], capacity)
        rest["sequence_id"] = rest["all_sequences"] + [b for b, _ in places]
        rest["offset"] = [o for _, o in places]
        return rest[out]

    rest = numbered.where(~full).select(*out[:5], "all_sequences")
    return filled.unionByName(rest.groupBy("all_sequences").applyInPandas(share, filled.schema))


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    tokenizer = read_text(f"{tokenizer_folder(tokenizers)}/byte_bpe_50k.json")
    return pack(corpus_table(spark, data_dir, "documents"), tokenizer)
