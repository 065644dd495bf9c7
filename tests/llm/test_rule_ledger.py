"""Measurements, bits and policies of the rule ledger against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from shiftwise.llm import rule_ledger
from shiftwise.llm.rule_ledger import BASE, PROSE, RULES, Policy

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    """Made-up texts: odd ones, repeated lines and passages, symbols, capitals and stutter."""
    rng = random.Random(4)
    vocabulary = ["river", "bank", "Été", "中文", "NASA", "***", "12.5", "a|b", "so,"]
    lines = [" ".join(rng.choices(vocabulary, k=rng.randrange(12))) for _ in range(12)]
    texts = [None, "", " \n\t\n", "one", "go " * 30, "#" * 9, "a b  c\x1cd " * 8, "x y z\n" * 9, " ".join(map(str, range(5000)))]
    return texts + ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(80)] + ["x y z\n" * 9]


def plain(text: str) -> dict[str, int]:
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(8)}
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text), "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated), "n_echoes": sum(a == b for a, b in zip(words, words[1:])),
        "n_capital_words": sum(w.isupper() for w in words), "n_letterless": sum(w.lower() == w.upper() for w in words), "n_distinct_words": len(set(words)),
    }


@pytest.fixture(scope="module")
def entries(spark):
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(_texts())], "doc_id long, text string, n_words int, kept int")
    return rule_ledger.ledger(docs.repartition(3)).cache()


def test_measurements_match_plain_counting(entries):
    rows = {r.doc_id: r.asDict() for r in entries.collect()}
    assert len(rows) == len(_texts())
    for i, text in enumerate(_texts()):
        assert {m: rows[i][m] for m in rule_ledger.MEASUREMENTS} == plain(text or "")


def _failing(n: dict[str, int]) -> set[str]:
    return {
        name for name, fails in {
            "few_words": n["n_words"] < 20, "repeated_passages": n["n_repeat_words"] > 0.3 * n["n_words"], "stutter": n["n_echoes"] > 0.3 * n["n_words"],
            "repeated_lines": n["n_dup_lines"] > 0.5 * n["n_lines"], "many_symbols": n["n_symbols"] > 0.1 * n["n_words"]}.items() if fails}


def test_policies_and_ablations_follow_the_bits(entries):
    policy = Policy("mine", 2, ("stutter", "few_words", "repeated_lines", "many_symbols", "repeated_passages"))
    failing = [_failing(plain(t or "")) for t in _texts()]
    kept = {r.doc_id: r.kept for r in rule_ledger.judge(entries, policy).collect()}
    assert kept == {i: not f for i, f in enumerate(failing)} and 0 < sum(kept.values()) < len(kept)
    base = {r.doc_id: r.kept for r in rule_ledger.judge(entries, BASE).collect()}
    assert base == {i: not f & set(BASE.rules) for i, f in enumerate(failing)}
    found = {(r.policy, r.rule): (r.version, r.failing, r.failing_only_this) for r in rule_ledger.ablations(entries, [policy, BASE]).collect()}
    assert found == {
        (p.name, rule): (p.version, sum(rule in f for f in failing), sum(f & set(p.rules) == {rule} for f in failing))
        for p in (policy, BASE) for rule in p.rules}


def test_unknown_rules_and_empty_tables(spark):
    with pytest.raises(KeyError):
        Policy("mine", 1, ("no such rule",)).mask
    none = rule_ledger.ledger(spark.createDataFrame([], "doc_id long, text string"))
    assert rule_ledger.judge(none, PROSE).isEmpty()
    assert {(r.failing, r.failing_only_this) for r in rule_ledger.ablations(none, [PROSE]).collect()} == {(0, 0)}
    assert len(PROSE.rules) == len(RULES)
