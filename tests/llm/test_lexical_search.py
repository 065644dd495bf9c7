"""Ranked lexical search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import numpy as np

from shiftwise.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_terms(text: str | None) -> list[str]:
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def plain_ranking(texts: dict[int, str | None], items: dict[int, str | None], k: int) -> dict[tuple[int, int], tuple[int, int]]:
    docs = {i: Counter(plain_terms(t)) for i, t in texts.items()}
    sizes = {i: sum(c.values()) for i, c in docs.items() if c}
    n, length = len(sizes), sum(sizes.values())
    df = Counter(t for c in docs.values() for t in c)
    found = {}
    for item, text in items.items():
        scores = []
        for i, size in sizes.items():
            m = 100 - 25 + (25 * size * n) // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((1000000000 * docs[i][t]) // (1000 * docs[i][t] + 12 * m))
                for t in plain_terms(text) if docs[i][t])
            scores.append((-score, i))
        found |= {(item, rank): (i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0])[:k], 1)}
    return found


def _corpus() -> tuple[dict[int, str | None], dict[int, str | None]]:
    """Made-up documents in three topics, with copies, odd texts and one long text."""
    rng = random.Random(9)
    words = [f"{a}{b}" for a in ("ri", "Sto", "é", "中", "9") for b in ("ver", "ne", "x_y", "wn-up", "7")]
    texts = [None, "", "...", "river river", "ÉTÉ étÉ", " ".join(rng.choices(words, k=3000))]
    for topic in range(3):
        texts += [" ".join(rng.choices(words[topic * 8 : topic * 8 + 9] + ["the"] * 5, k=rng.randrange(40))) for _ in range(120)]
    texts += texts[-3:] * 9
    items = [None, "", "the", "the the THE river", "unseen", *(" ".join(rng.choices([*words, "the", "unseen"], k=rng.randint(1, 15))) for _ in range(30))]
    return dict(enumerate(texts)), dict(enumerate(items))


def _found(spark, texts, items, k):
    docs = spark.createDataFrame([(i, t, 5) for i, t in texts.items()], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([(i, t, 5) for i, t in items.items()], "item_id long, text string, doc_id int")
    return {(r.item_id, r.rank): (r.doc_id, r.score) for r in lexical_search.rank_documents(docs, asked, k).collect()}


def test_ranking_matches_scoring_everything(spark):
    texts, items = _corpus()
    assert _found(spark, texts, items, 7) == plain_ranking(texts, items, 7)


def test_ranking_in_several_groups_and_chunks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 150)
    monkeypatch.setattr(lexical_search, "_CHUNK", 1)
    texts, items = _corpus()
    assert _found(spark, texts, items, 20) == plain_ranking(texts, items, 20)


def test_blocks_are_skipped():
    rng = np.random.default_rng(3)
    topics = np.repeat(np.eye(10), 40, axis=1) * 900
    parts = (topics[rng.integers(0, 10, 5000)] * (rng.random((5000, 400)) < 0.3) + rng.integers(0, 2, (5000, 400))).astype(np.float32)
    weights = np.where(topics.T[:, :10] > 0, 50.0, 1.0)
    best = lexical_search._Best(10, 5)
    scored = sum(lexical_search.search_chunk(np.arange(i, i + 500), parts[i : i + 500], weights, best) for i in range(0, 5000, 500))
    assert scored < 0.5 * 5000 * 10
    scores = parts.astype(float) @ weights
    for item, (ids, _) in enumerate(best.found):
        assert ids.tolist() == sorted(range(5000), key=lambda i: (-scores[i, item], i))[:5]


def test_empty_tables_give_no_rows(spark):
    assert _found(spark, {}, {1: "river"}, 3) == _found(spark, {1: "river"}, {}, 3) == {}
