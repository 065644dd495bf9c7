"""Periodic runs against a plain search over every period and start."""

from __future__ import annotations

import hashlib
import random

import pytest

from shiftwise.llm import periodic_runs
from shiftwise.llm.word_factors import basic_factors, word_numbers


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            inner = words[start : start + length]
            smallest = all(any(inner[i] != inner[i + q] for i in range(length - q)) for q in range(1, period))
            if end > start and length >= max(6, 4 * period) and smallest:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def _texts() -> list[str | None]:
    """Made-up texts: odd ones, few different words, and passages repeated whole or in part."""
    rng = random.Random(11)
    texts = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "a a " * 7, "x y " * 4, "x y x y x", "b " * 999 + "c " * 7]
    texts += [" ".join(rng.choices("ab", weights=(8, 1), k=rng.randrange(90))) for _ in range(60)]
    for _ in range(60):
        passage = rng.choices("abcdefg", k=rng.randint(1, 40))
        words = rng.choices("abc", k=rng.randrange(9)) + (passage * 9)[: rng.randint(1, 9 * len(passage))] + rng.choices("abc", k=rng.randrange(9))
        texts.append("  ".join(words))
    return texts + texts[-2:]


def test_runs_match_plain_search(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, runs int, start int").repartition(3)
    found = periodic_runs.collapse_runs(docs)
    digests = {r.doc_id: r for r in periodic_runs.summarise_runs(found).collect()}
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(texts) == len(digests)
    several = 0
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        several += len(runs) > 1
        assert [tuple(r) for r in rows[i].runs] == runs
        assert rows[i].collapsed == plain_collapse(words, runs)
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert tuple(digests[i]) == (
            i, len(runs), start, length, period, length and 1000 * length // period,
            hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest(), hashlib.sha256(rows[i].collapsed.encode()).hexdigest())
    assert several > 10


def test_empty_table_gives_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.summarise_runs(periodic_runs.collapse_runs(none)).isEmpty()


@pytest.mark.parametrize("n_texts", [1, 5])
def test_factors_share_a_name_exactly_if_equal(n_texts):
    rng = random.Random(n_texts)
    group = [[w.encode() for w in rng.choices("ab", k=40)] for _ in range(n_texts)]
    marked = [(i, w) for i, words in enumerate(group) for w in words]
    for factors in basic_factors(word_numbers(group)):
        stretches = [tuple(marked[p : p + factors.width]) for p in range(len(factors.names))]
        assert len(set(zip(stretches, factors.names.tolist()))) == len(set(stretches)) == len(set(factors.names.tolist()))
