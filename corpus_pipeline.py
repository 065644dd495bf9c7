"""From raw documents to packed training sequences, in four stages.

Each stage is a function of (spark, docs, data_dir). ``run`` writes what a
stage returns and hands it to the next one as its documents, so a restart or a
lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftwise.llm import exact_dedup, packing, quality, simhash
from shiftwise.llm.tables import corpus_table, keep
from shiftwise.llm.tokenizing import read_text, tokenizer_folder


def good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the rated ones, accepts."""
    ratings = quality.table_ratings(corpus_table(spark, data_dir, "labels"))
    return quality.accepted(docs, quality.train(docs, ratings))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_copies(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens, packed into sequences of 2048."""
    return packing.pack(docs, read_text(f"{tokenizer_folder()}/byte_bpe_50k.json"))


STAGES = [
    ("quality_classifier", good_texts),
    ("exact_dedup", distinct_texts),
    ("simhash_near_dedup", distinct_contents),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
