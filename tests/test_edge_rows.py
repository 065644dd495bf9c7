"""Cases that file statistics, number types, restarts and case folding could spoil."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shiftwise.operators import gates
from shiftwise.operators.identity import connected_components
from shiftwise.plans import analysis, profiling
from shiftwise.sources import SCHEMAS

STAFF = [(1, "A", "Wei\u00df", "Cashier", "X", 2_000_000.0, "2020-01-01"), (2, "B", "Bo", "Cashier", "X", 10.0, "2020-01-01")]


def _roster(spark, tmp_path, shifts, staff=STAFF):
    """Tables written by pyarrow, which leaves NaN out of its statistics."""
    for name, rows in (("staff", staff), ("shifts", shifts)):
        fields = spark.createDataFrame([], SCHEMAS[name]).schema
        kinds = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string()}
        columns = [pa.array([r[i] for r in rows], kinds[f.dataType.simpleString()]) for i, f in enumerate(fields)]
        pq.write_table(pa.table(columns, names=fields.names), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_nan_rows_stay_when_nothing_else_matches(spark, tmp_path):
    hours = [5.0, float("nan"), 7.0]
    data = _roster(spark, tmp_path, [(i, 1, "2025-01-01", "22:00", h, 1) for i, h in enumerate(hours)], [STAFF[0][:5] + (float("nan"), "2020-01-01")])
    assert [r.shift_id for r in analysis.long_shifts(spark, data).collect()] == [1]
    assert [r.shift_id for r in analysis.overnight_long_shifts(spark, data).collect()] == [1]
    assert {(r.table_name, r.row_id) for r in profiling.out_of_range_rows(spark, data).collect()} == {("shifts", 1), ("staff", 1)}


def test_large_rates_count_in_full_or_raise(spark, tmp_path):
    shifts = [(1, 1, "2025-01-01", "09:00", 1.0, 0), (2, 2, "2025-01-01", "09:00", 1.0, 0)]
    data = _roster(spark, tmp_path, shifts)
    assert analysis.wage_cost_by_site(spark, data).first().wage_cost == 2_000_010.0
    data = _roster(spark, tmp_path, shifts, [STAFF[0][:5] + (1e15, "2020-01-01")])
    with pytest.raises(Exception, match="does not fit"):
        analysis.wage_cost_by_site(spark, data).collect()


def test_pattern_case_does_not_change_the_rows(spark, tmp_path):
    data = _roster(spark, tmp_path, [])
    for pattern in ("wei\u00df%", "WEISS%", "WEI_"):
        assert analysis.staff_name_like(spark, data, pattern).count() == 1, pattern


def test_long_chain_merges_onto_its_lowest_id(spark):
    ids = list(range(1000))
    random.Random(7).shuffle(ids)
    found = connected_components(spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long"))
    assert found.count() == 1000 and found.where("component <> 0").isEmpty()


def test_shifts_are_told_apart_only_after_their_shuffle(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    spark.createDataFrame([(i, i % 5, f"2025-01-{i // 5 % 9 + 1:02}", "09:00", 8.0, 0) for i in range(60)], SCHEMAS["shifts"]).write.parquet(f"{folder}/shifts.parquet")
    spark.createDataFrame([], SCHEMAS["staff"]).write.parquet(f"{folder}/staff.parquet")
    found = profiling.overlapping_shifts_per_staff(spark, folder)
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Before it, a task would hold all shifts of its files in memory.
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
    rows = sorted(found.collect())
    monkeypatch.setattr(gates, "_BUCKETS", 8)
    monkeypatch.setattr(gates, "_crowded", lambda counts: sorted(counts)[::2])
    assert len(rows) == 5 and sorted(profiling.overlapping_shifts_per_staff(spark, folder).collect()) == rows
