"""Token ids of a corpus as compact files, and reading them back.

A file set is a Parquet folder. Its files follow each other in ascending
doc_id order; each row is a segment: whole documents, their ids and lengths,
and their token ids as range-coded blocks that are reset and checksummed one
by one. Spark's writer commits the files, so a lost executor leaves none
behind, and any store that Spark reaches can hold them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftwise.llm import range_coder
from shiftwise.llm.tables import corpus_table, workers_find_package
from shiftwise.llm.tokenizing import encoder, read_text, texts_of, tokenizer_folder
from shiftwise.runtime import run_folder

_SEGMENT_IDS = 1 << 22
_SEGMENT = pa.schema([
    ("file", pa.int64()), ("segment", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
    ("n_ids", pa.int64()), ("symbols", pa.binary()), ("block_words", pa.list_(pa.int32())),
    ("block_crc32", pa.list_(pa.int64())), ("payload", pa.binary()),
])
_SEGMENT_DDL = (
    "file long, segment long, doc_ids array<long>, doc_tokens array<long>, n_ids long, symbols binary, "
    "block_words array<int>, block_crc32 array<long>, payload binary"
)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0) -> None:
    """Write the ids of every whole text of ``docs`` (doc_id, text), each
    followed by ``end_id``, to the new folder ``path``.

    Null texts count as empty and hold the end id alone; rows without an id
    come first; repeated rows are written as often as they occur; other
    columns are ignored. An empty table gives an empty file set.
    """
    workers_find_package(docs.sparkSession)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, file, end = encoder(tokenizer_json).encode, TaskContext.get().partitionId(), end_id.to_bytes(4, "little")
        doc_ids, coded, held, segment = [], [], 0, 0

        def close() -> pa.RecordBatch:
            found = range_coder.encode(np.frombuffer(b"".join(coded), "<u4"))
            row = (file, segment, doc_ids, [len(c) // 4 for c in coded], found.n_ids, found.symbols,
                   found.block_words, found.block_crc32, found.payload)
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, _SEGMENT.types)], schema=_SEGMENT)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), strict=True):
                doc_ids.append(doc_id)
                coded.append(encode(text) + end)
                held += len(coded[-1]) // 4
                if held >= _SEGMENT_IDS:
                    yield close()
                    doc_ids, coded, held, segment = [], [], 0, segment + 1
        if coded:
            yield close()

    docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id").mapInArrow(segments, _SEGMENT_DDL).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the file set: doc_id, start (ids of all documents
    before it), n_tokens and the CRC-32 of its ids, from the decoded blocks."""
    workers_find_package(spark)
    files = spark.read.schema(_SEGMENT_DDL).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = range_coder.decode(range_coder.Segment(
                    row["n_ids"], row["symbols"], row["block_words"], row["block_crc32"], row["payload"]))
                n_tokens = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(n_tokens)
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(ends - n_tokens, ends)]
                n = len(crcs)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["file"]] * n, pa.int64()), pa.array([row["segment"]] * n, pa.int64()),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(ends - n_tokens), pa.array(n_tokens), pa.array(crcs, pa.int64())],
                    names=["file", "segment", "doc_id", "inside", "n_tokens", "ids_crc32"])

    found = files.mapInArrow(documents, "file long, segment long, doc_id long, inside long, n_tokens long, ids_crc32 long")
    sizes = files.select("file", "segment", "n_ids")
    per_file = sizes.groupBy("file").agg(F.sum("n_ids").alias("all_ids"))
    per_file = per_file.select("file", (F.sum("all_ids").over(Window.orderBy("file")) - F.col("all_ids")).alias("before_file"))
    inside_file = F.sum("n_ids").over(Window.partitionBy("file").orderBy("segment")) - F.col("n_ids")
    offsets = sizes.join(per_file, "file").select("file", "segment", (F.col("before_file") + inside_file).alias("before"))
    return found.join(offsets, ["file", "segment"]).select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def documents_through_token_files(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents written as token files and read back from them."""
    path = run_folder(spark, "token_files")
    tokenizer = read_text(f"{tokenizer_folder(tokenizers)}/byte_bpe_50k.json")
    write_token_files(corpus_table(spark, data_dir, "documents"), path, tokenizer)
    return read_token_files(spark, path)
