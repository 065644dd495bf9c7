"""The whole pipeline, and its de-duplication, on ids that are missing or used twice."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from shiftwise.llm import exact_dedup, simhash

WORDS = [a + b for a in ("ri", "sto", "he", "wil", "ma", "lan") for b in ("ver", "ne", "ron", "low", "ple", "tern")]


def _text(seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=60))


# Made-up rows: an id used for a copy and for a text of its own, a whole row
# repeated, rows without an id, and texts that are missing.
ROWS = [
    (1, _text(1)), (2, _text(1).upper()), (1, _text(2)), (3, _text(3)), (3, _text(3)), (3, _text(3)),
    (None, _text(4)), (None, _text(4)), (None, _text(3)), (4, None), (5, ""), (6, _text(6)),
]
KEPT = {(2, _text(1).upper()), (1, _text(2)), (3, _text(3)), (None, _text(4)), (5, ""), (6, _text(6))}


@pytest.fixture
def docs(spark):
    rows = [(i, t, "en", "src", len(t or ""), 7) for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, copies int").repartition(3)


def test_each_text_stays_once_whatever_its_id(docs):
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert len(found) == len(KEPT) and set(found) == KEPT


def test_each_near_group_keeps_its_smallest_id(docs):
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    found = [(r.doc_id, r.text or "") for r in kept.collect()]
    assert sorted(found, key=repr) == sorted({(1, _text(1)), (1, _text(2)), (3, _text(3)), (None, _text(4)), (4, ""), (6, _text(6))}, key=repr)


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_packs_what_is_left(spark, docs, tmp_path, empty):
    docs = docs.limit(0) if empty else docs
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    # Everything is rated good, so only copies go.
    labels = spark.createDataFrame([(i, 1, 0) for i in range(1, 7)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id for r in pieces if r.start == 0), key=repr) == ([] if empty else [1, 2, 3, 5, 6, None])
