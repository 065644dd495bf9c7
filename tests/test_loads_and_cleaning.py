"""Laws of the loads, gates and cleaners."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F
from shiftwise.plans import checks, cleaning, profiling, rules
from shiftwise.functions import blank_looking
from shiftwise.runtime import run_folder
from shiftwise.sources import TableStore, read_table


def _store(spark):
    return TableStore(spark, run_folder(spark, f"test-{uuid.uuid4().hex[:8]}"))


def test_cleaning_recheck_reaches_zero_and_is_stable(spark, odd):
    store = _store(spark)
    staff, shifts, reviews = (read_table(spark, odd, n) for n in ("staff", "shifts", "identity_reviews"))
    clean_staff, clean_shifts = cleaning.clean_roster(staff, shifts, reviews, store)
    result = cleaning.recheck(
        checks.check_counts(staff, shifts, count_nulls=False), checks.check_counts(clean_staff, clean_shifts, count_nulls=False))
    assert result.count() == len(cleaning.RECHECKS)
    assert result.where("after != 0").count() == 0
    again_staff, again_shifts = cleaning.clean_roster(clean_staff, clean_shifts, reviews, _store(spark))
    assert again_staff.exceptAll(clean_staff).count() == 0 and clean_staff.exceptAll(again_staff).count() == 0
    assert again_shifts.exceptAll(clean_shifts).count() == 0 and clean_shifts.exceptAll(again_shifts).count() == 0
    removed = store.read("shifts_removed")
    assert removed.count() + clean_shifts.count() >= shifts.count() - 0
    assert removed.where(F.col("reason").isNull()).count() == 0


def test_report_agrees_with_named_checks(spark, odd):
    staff, shifts, sites = (read_table(spark, odd, name) for name in ("staff", "shifts", "sites"))
    report = {r.check_name: (r.rows, r.groups) for r in checks.findings(staff, shifts, sites=sites).collect()}
    assert set(report) == set(checks.CHECKS)
    assert report["invalid_overnight_flag"][0] == profiling.invalid_overnight_flag(spark, odd).count()
    assert report["shift_span_overrun"][0] == profiling.shift_span_overrun(spark, odd).count()
    assert report["overnight_flag_early_start"][0] == profiling.overnight_flag_early_start(spark, odd).count()
    assert report["day_flag_late_start"][0] == profiling.day_flag_late_start(spark, odd).count()
    assert report["orphan_shifts"][0] == profiling.orphan_shifts(spark, odd).first().orphan_rows
    dup = profiling.duplicate_shift_ids(spark, odd).agg(F.sum("times_seen"), F.count("*")).first()
    assert report["duplicate_shift_ids"] == (dup[0] or 0, dup[1])
    ranges = profiling.out_of_range_rows(spark, odd)
    assert report["hours_out_of_range"][0] == ranges.where("table_name = 'shifts'").count()
    assert report["rate_out_of_range"][0] == ranges.where("table_name = 'staff'").count()
    rows = checks.violating_rows(staff, shifts, sites).groupBy("check_name").count().collect()
    assert {r.check_name: r["count"] for r in rows if r["count"]} == {k: v[0] for k, v in report.items() if v[0]}
