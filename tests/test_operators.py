"""Operators against brute force on small hand-built rows."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from shiftwise.operators.gates import first_per_key, mark_first_per_key, rank_in_key
from shiftwise.operators.identity import connected_components
from shiftwise.operators.intervals import overlapping_pair_counts
from shiftwise.operators.relational import not_in, ranked_limit


def test_not_in_null_semantics(spark):
    outer = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")
    with_null = spark.createDataFrame([(1,), (None,)], "k bigint")
    empty = spark.createDataFrame([], "k bigint")
    only_null = spark.createDataFrame([(None,)], "k bigint")

    def keys(inner, guarded):
        return sorted((r.k for r in not_in(outer, "k", inner, "k", guarded).collect()), key=str)

    assert keys(with_null, True) == [2]
    assert keys(with_null, False) == []
    assert keys(empty, True) == [1, 2, None]
    assert keys(empty, False) == [1, 2, None]
    assert keys(only_null, True) == [1, 2, None]
    assert keys(only_null, False) == []


def test_rank_in_key_counts_identical_rows_once_each(spark):
    rows = [(1, None, 5.0), (1, None, 5.0), (1, 3, 1.0), (1, 2, None), (2, 7, 1.0), (None, 1, 1.0), (None, 1, 1.0)]
    df = spark.createDataFrame(rows, "k bigint, a bigint, b double")
    ranked = rank_in_key(df, ["k"], ["a", "b"]).collect()
    assert len(ranked) == len(rows)
    by_key = {}
    for r in ranked:
        by_key.setdefault(r.k, []).append((r.rank_in_key, r.a, r.b))
    assert sorted(by_key[1]) == [(1, None, 5.0), (2, None, 5.0), (3, 2, None), (4, 3, 1.0)]
    assert sorted(x[0] for x in by_key[None]) == [1, 2]


def test_first_per_key_nulls_first_and_copies(spark):
    rows = [(1, 5, "x"), (1, None, "y"), (1, None, "y"), (2, 3, None), (2, 3, "a")]
    df = spark.createDataFrame(rows, "k bigint, o bigint, v string")
    firsts = {r.k: (r.o, r.v) for r in first_per_key(df, ["k"], ["o"]).collect()}
    assert firsts == {1: (None, "y"), 2: (3, None)}
    marked = mark_first_per_key(df, ["k"], ["o"]).collect()
    assert len(marked) == len(rows)
    assert sum(r.is_first for r in marked) == 2


def _brute_pairs(intervals):
    out = {}
    for (k1, i1, s1, e1), (k2, i2, s2, e2) in itertools.combinations(intervals, 2):
        if k1 == k2 and i1 != i2 and s1 < e2 and s2 < e1:
            out[k1] = out.get(k1, 0) + 1
    return out


def test_overlap_counts_match_brute_force(spark):
    rng = random.Random(7)
    intervals = []
    for i in range(300):
        k = rng.choice([1, 1, 1, 2, 3])
        s = float(rng.randrange(0, 60, 5))
        intervals.append((k, i, s, s + rng.choice([5.0, 10.0, 0.5, 30.0])))
    intervals += [(4, 1000, 0.0, 8.0), (4, 1001, 8.0, 10.0), (4, 1002, 0.0, 8.0)]
    df = spark.createDataFrame(intervals, "k bigint, id bigint, s double, e double")
    got = {r.k: r.overlapping_pairs for r in overlapping_pair_counts(df, "k", "s", "e").collect()}
    want = _brute_pairs(intervals)
    assert {k: v for k, v in got.items() if v} == want


def test_connected_components_chains_in_any_order(spark):
    edges = [(5, 4), (4, 3), (3, 2), (2, 1), (10, 11), (12, 11), (20, 20)]
    comps = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    got = {r.vertex: r.component for r in comps}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 10: 10, 11: 10, 12: 10}


def test_ranked_limit_positions(spark):
    df = spark.createDataFrame([(i, float(i % 3)) for i in range(10)], "id bigint, v double")
    top = ranked_limit(df, [F.col("v").desc(), F.col("id").asc()], 4, "pos").collect()
    assert [(r.id, r.pos) for r in top] == [(2, 1), (5, 2), (8, 3), (1, 4)]
