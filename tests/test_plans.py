"""Physical plans: filters reach the scan, only needed columns are read,
and no row ever leaves the JVM for Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from shiftwise.plans import analysis, checks, discovery, profiling, sites


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_date_filter_is_pushed_into_the_scan(spark, sf001):
    text = plan_text(analysis.shifts_before_date(spark, sf001))
    assert "PushedFilters: [IsNotNull(shift_date), LessThan(shift_date,2025-07-01)]" in text


def test_projection_prunes_columns(spark, sf001):
    text = plan_text(analysis.wage_cost_by_site(spark, sf001))
    assert "ReadSchema: struct<staff_id:bigint,hours:double>" in text
    assert "ReadSchema: struct<staff_id:bigint,site:string,hourly_rate:double>" in text


def test_site_filter_sits_below_the_join(spark, sf001):
    text = plan_text(analysis.site_overnight_shifts(spark, sf001))
    assert "EqualTo(site,Kestrel Park)" in text
    assert "EqualTo(is_overnight,1)" in text


@pytest.mark.parametrize("build", [
    analysis.wage_cost_by_site, analysis.hours_per_site, analysis.staff_hours_band,
    analysis.shift_period_label, profiling.overlapping_shifts_per_staff, profiling.constraint_audit,
    checks.fitness_verdict,
])
def test_no_python_evaluation(spark, sf001, build):
    text = plan_text(build(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text



def test_shifts_are_not_sorted_to_meet_the_opening_dates(spark, sf001):
    """One record has a tenth of all shifts, which a task would have to sort."""
    text = plan_text(sites.shifts_before_site_opened(spark, sf001))
    assert "ShuffledHashJoin" in text and "Sort (" not in text


def test_values_are_compared_across_columns_without_sorting_them(spark, sf001):
    """Sorted, all cells of all tables would go to disk."""
    assert "SortAggregate" not in plan_text(discovery.contained_columns(spark, sf001))
