"""Names one slip apart, rows with many copies, and recoded flags."""

from __future__ import annotations

from itertools import combinations

import pytest

from shiftwise.operators import gates
from shiftwise.operators.near_text import one_slip_pairs
from shiftwise.plans import cleaning, profiling
from shiftwise.sources import SCHEMAS


def _one_slip(a: str, b: str) -> bool:
    """Plain version: try every slip on ``a``."""
    letters = set(b)
    slips = {a[:i] + a[i + 1 :] for i in range(len(a))}
    slips |= {a[:i] + c + a[i + k :] for i in range(len(a) + 1) for c in letters for k in (0, 1)}
    slips |= {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    return b in slips


def test_one_slip_pairs_match_brute_force(spark):
    # Names made up for the test.
    names = ["", "A", "B", "AB", "BA", "ABC", "ACB", "CBA", "BCA", "ÉVA", "EVA", "EAV", "VÉA", "ANNA", "ANA", "ANNNA", "NANA", "𝒜B", "𝒜", "漢字", "字漢"]
    found = one_slip_pairs(spark.createDataFrame([(n,) for n in [*names, "AB", None]], "name string"), "name")
    wanted = {tuple(sorted(p)) for p in combinations(names, 2) if _one_slip(*p)}
    assert sorted(map(tuple, found.collect())) == sorted(wanted)


def test_near_names_are_never_broadcast(spark, sf001):
    """However small the staff table looks, its names' forms may not fit one process."""
    plan = profiling.near_duplicate_names(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_many_copies_are_written_out_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(gates, "_COPIES_AT_ONCE", 4)
    rows = spark.createDataFrame([(1, "a")] * 11 + [(1, "b")] * 4 + [(2, None)] * 5 + [(None, "c")], "k int, v string")
    marked = gates.mark_first_per_key(rows, ["k"], ["v"], "first")
    assert sorted(map(str, marked.drop("first").collect())) == sorted(map(str, rows.collect()))
    assert sorted(map(str, marked.where("first").drop("first").collect())) == sorted(
        ["Row(k=1, v='a')", "Row(k=2, v=None)", "Row(k=None, v='c')"])
    ranked = gates.rank_in_key(rows, ["k"], ["v"], "rank")
    assert sorted(r["rank"] for r in ranked.where("k = 1").collect()) == list(range(1, 16))
    assert {r.v for r in ranked.where("k = 1 and rank > 11").collect()} == {"b"}


@pytest.mark.parametrize("mapping, accepted", [(None, {1, 2}), ({2: 1}, {1, 2, 3})])
def test_flags_are_recoded_before_they_are_judged(spark, tmp_path, mapping, accepted):
    shifts = [(i, 7, "2025-03-01", "09:00", 8.0, flag) for i, flag in enumerate((0, 1, 2, 5, None), 1)]
    spark.createDataFrame(shifts, SCHEMAS["shifts"]).write.parquet(f"{tmp_path}/shifts.parquet")
    found = cleaning.recode_overnight_flag(spark, str(tmp_path), mapping).collect()
    assert {r.shift_id for r in found if r.accepted} == accepted and len(found) == 5
    assert {r.shift_id: r.is_overnight for r in found}[3] == (mapping or {2: 2})[2]


def test_ordinary_rows_are_shuffled_once_to_find_first_ones(spark):
    rows = spark.range(100).selectExpr("id % 40 as k", "id as v")
    marked = gates.mark_first_per_key(rows, ["k"], ["v"], "first")
    for found in (marked, marked.where("first")):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == plan.count("Sort ") == 1 and "Window" in plan


def test_crowded_keys_never_meet_in_a_window(spark, monkeypatch):
    values = [(k, v) for k in (1, 2, None) for v in (3, 3, None, 1)] + [(7, v) for v in range(50)]
    rows = spark.createDataFrame(values, "k int, v int")
    plain = sorted(map(str, gates.mark_first_per_key(rows, ["k"], ["v"]).collect()))
    monkeypatch.setattr(gates, "_CROWD", 20)
    marked = gates.mark_first_per_key(rows, ["k"], ["v"])
    assert gates._crowded_buckets(rows, rows.k) == [7]
    assert "Union" in marked._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, marked.collect())) == plain


def test_larger_tables_are_marked_in_more_parts(spark, monkeypatch):
    """What one task sorts does not grow with the table."""
    monkeypatch.setattr(gates, "_ROWS_A_TASK", 10)
    for rows in (1000, 2000):
        marked = gates.mark_first_per_key(spark.range(rows).selectExpr("id div 2 as k", "id as v"), ["k"], ["v"])
        assert marked.rdd.getNumPartitions() == rows // 10 + 1 and marked.where("is_first").count() == rows / 2


def test_nearly_half_a_billion_rows_are_shuffled_without_sorting_them_first(spark, monkeypatch):
    """Beyond 200 parts every task would hold all it reads in memory, or spill it."""
    monkeypatch.setattr(gates, "_rows_in_buckets", lambda df, bucket: dict.fromkeys(range(98), 5_000_000))
    monkeypatch.setattr(gates, "_crowded", lambda counts: [])
    common, crowded = gates.spread(spark.range(10), ["id"])
    assert common.rdd.getNumPartitions() <= 200 and crowded is None
