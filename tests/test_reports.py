"""Report, verdict, preview and planted-defect audit on the stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from shiftwise.plans import analysis, audit, checks
from shiftwise.runtime import run_folder
from shiftwise.sources import SCHEMAS, TableStore, read_table


def test_preview_rows_come_from_the_table(spark, odd):
    shifts = read_table(spark, odd, "shifts")
    preview = analysis.shift_preview(spark, odd, n=25)
    assert preview.count() == 25
    assert preview.exceptAll(shifts).count() == 0
    tiny = spark.createDataFrame([(1, 2, "2025-01-01", "09:00", 8.0, 0)], SCHEMAS["shifts"])
    assert tiny.limit(20).count() == 1


def test_verdict_follows_the_findings(spark, odd):
    staff, shifts = read_table(spark, odd, "staff"), read_table(spark, odd, "shifts")
    report = checks.findings(staff, shifts)
    found = {r.check_name for r in report.where("rows > 0").collect()}
    verdict = {r.metric: r for r in checks.verdict(report).collect()}
    assert set(verdict) == set(checks.METRIC_BLOCKERS)
    for metric, blockers in checks.METRIC_BLOCKERS.items():
        expected = sorted(set(blockers) & found)
        assert verdict[metric].blocking_checks == expected
        assert verdict[metric].blockers == len(expected)
        assert verdict[metric].safe == (not expected)


def test_verdict_is_safe_on_clean_rows(spark):
    # Made-up clean roster rows: nothing should block.
    staff = spark.createDataFrame(
        [(1, "Ann", "Lee", "Cleaner", "Harrowgate", 30.0, "2024-01-01"),
         (2, "Bo", "Tan", "Cashier", "Harrowgate", 25.5, "2023-05-01")], SCHEMAS["staff"])
    shifts = spark.createDataFrame(
        [(10, 1, "2025-01-01", "09:00", 8.0, 0), (11, 2, "2025-01-01", "22:00", 7.5, 1)], SCHEMAS["shifts"])
    report = {r.check_name: r.rows for r in checks.findings(staff, shifts).collect()}
    assert all(v == 0 for v in report.values()), report
    assert all(r.safe for r in checks.verdict(checks.findings(staff, shifts)).collect())


def test_every_planted_defect_is_caught(spark, odd):
    result = audit.detection_audit(spark, odd, per_kind=3).collect()
    kinds = set(audit.STAFF_DEFECTS) | set(audit.SHIFT_DEFECTS)
    assert {r.defect for r in result} == kinds
    assert all(r.planted == 3 and r.caught == r.planted for r in result)


def test_planted_rows_use_fresh_ids(spark, sf001):
    staff, shifts = read_table(spark, sf001, "staff"), read_table(spark, sf001, "shifts")
    dirty_staff, dirty_shifts, manifest = audit.inject_defects(staff, shifts, per_kind=2)
    assert dirty_staff.count() == staff.count() + 2 * len(audit.STAFF_DEFECTS)
    assert dirty_shifts.count() == shifts.count() + 2 * len(audit.SHIFT_DEFECTS)
    max_shift = shifts.agg(F.max("shift_id")).first()[0]
    planted_shifts = manifest.where("table_name = 'shifts'")
    assert planted_shifts.where(F.col("row_id") <= max_shift).count() == 0
    max_staff = staff.agg(F.max("staff_id")).first()[0]
    fresh_staff = manifest.where("table_name = 'staff' AND defect != 'duplicate_staff_id'")
    assert fresh_staff.where(F.col("row_id") <= max_staff).count() == 0


def test_report_rows_match_counts(spark, odd):
    store = TableStore(spark, run_folder(spark, "report-rows"))
    report = {r.check_name: r.rows for r in checks.quality_report(spark, odd, store, with_rows=True).collect()}
    rows = store.read("finding_rows").groupBy("check_name").count().collect()
    assert {r.check_name: r["count"] for r in rows} == {k: v for k, v in report.items() if v}
