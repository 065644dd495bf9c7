"""A small practice roster whose answers were worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from shiftwise.operators.gates import foreign_key_outcome, not_null_gate
from shiftwise.plans import analysis, checks, cleaning, profiling
from shiftwise.runtime import run_folder
from shiftwise.sources import SCHEMAS, TableStore
from shiftwise.sources.tables import STAFF_COLUMNS

# A practice roster invented for these tests: two sites, four people with
# shifts and one without.
STAFF = [
    (501, "Ingrid", "Solberg", "Site Manager", "Fjordvik", 40.00, "2020-02-03"),
    (502, "Mateo", "Quispe", "Cashier", "Fjordvik", 25.50, "2021-06-14"),
    (503, "Yara", "Haddou", "Cashier", "Lindholm", 24.00, "2022-09-01"),
    (504, "Pavel", "Zima", "Shift Supervisor", "Lindholm", 31.00, "2019-11-25"),
    (505, "Wren", "Achterberg", "Cashier", "Lindholm", 24.00, "2025-03-10"),
]
SHIFTS = [
    (9001, 501, "2025-10-06", "08:00", 7.0, 0), (9002, 502, "2025-10-06", "23:00", 6.0, 1),
    (9003, 502, "2025-10-07", "23:00", 10.0, 1), (9004, 503, "2025-10-06", "12:30", 4.5, 0),
    (9005, 504, "2025-10-08", "22:30", 9.0, 1), (9006, 504, "2025-10-09", "07:00", 5.5, 0),
]


def _write(spark, staff):
    root = run_folder(spark, "small-roster")
    spark.createDataFrame(staff, SCHEMAS["staff"]).write.parquet(f"{root}/staff.parquet")
    spark.createDataFrame(SHIFTS, SCHEMAS["shifts"]).write.parquet(f"{root}/shifts.parquet")
    return root


@pytest.fixture(scope="module")
def clean(spark):
    return _write(spark, STAFF)


def test_totals_and_rates(spark, clean):
    assert analysis.total_hours(spark, clean).first()[0] == 42.0
    mean, cents = analysis.mean_hourly_rate(spark, clean).first()
    assert abs(mean - 28.9) < 1e-9 and cents == Decimal("28.90")
    assert tuple(analysis.rate_min_max(spark, clean).first()) == (24.0, 40.0)
    over = {r.staff_id: r.total_hours for r in analysis.staff_over_hours_threshold(spark, clean, 10.0).collect()}
    assert over == {502: 16.0, 504: 14.5}


def test_joins(spark, clean):
    assert analysis.distinct_staff_rostered(spark, clean).first()[0] == 4
    assert analysis.staff_shift_left_join(spark, clean).count() == 7
    assert sorted(r.staff_id for r in analysis.staff_never_overnight(spark, clean).collect()) == [501, 503, 505]
    assert {r.site: r.hours for r in analysis.hours_per_site(spark, clean).collect()} == {"Fjordvik": 23.0, "Lindholm": 19.0}
    cost = {r.site: r.wage_cost for r in analysis.wage_cost_by_site(spark, clean).collect()}
    assert cost == {"Fjordvik": 688.0, "Lindholm": 557.5}
    assert [r.site for r in analysis.top_wage_cost_sites(spark, clean).collect()] == ["Fjordvik"]


def test_subqueries(spark, clean):
    assert tuple(analysis.shift_type_counts(spark, clean).first()) == (6, 3, 3)
    assert analysis.mean_hours_per_working_staff(spark, clean).first()[0] == 10.5
    assert sorted(r.staff_id for r in analysis.staff_above_mean_hours(spark, clean).collect()) == [502, 504]
    bands = {r.staff_id: r.hours_band for r in analysis.staff_hours_band(spark, clean).collect()}
    assert len(bands) == 4 and {k for k, v in bands.items() if v == "Above average"} == {502, 504}


# Deliberate defects, invented for these tests: a second record for one person,
# case, space and placeholder site text, a null role, a rate ten times too low,
# a repeated shift, a negative length, an orphan, an unpadded time, a flag of 3.
PLANTED_STAFF = [
    (506, "Mateo", "Quispe", "Cashier", "Fjordvik", 25.50, "2025-07-01"),
    (507, "Bodil", "Krog", "Cashier", " fjordvik", 24.50, "2025-07-02"),
    (508, "Emeka", "Obi", "Cashier", "Unknown", 24.50, "2025-07-03"),
    (509, "Sanna", "Lahti", None, "Lindholm", 24.50, "2025-07-04"),
    (510, "Ravi", "Joshi", "Cashier", "Lindholm", 2.45, "2025-07-05"),
]
PLANTED_SHIFTS = [
    (9007, 502, "2025-10-06", "23:00", 6.0, 1), (9008, 501, "2025-10-13", "08:00", -2.0, 0),
    (9009, 77, "2025-10-13", "08:00", 8.0, 0), (9010, 503, "2025-10-14", "8:30", 4.0, 0),
    (9011, 504, "2025-10-15", "22:30", 7.0, 3),
]


@pytest.fixture(scope="module")
def dirty(spark):
    staff_batch = spark.createDataFrame(PLANTED_STAFF, SCHEMAS["staff"])
    gated = not_null_gate(staff_batch, STAFF_COLUMNS)
    assert [r.staff_id for r in gated.where("NOT accepted").collect()] == [509]
    staff = spark.createDataFrame(STAFF, SCHEMAS["staff"]).unionByName(
        gated.where("accepted").drop("accepted", "reason"))
    shift_batch = spark.createDataFrame(PLANTED_SHIFTS, SCHEMAS["shifts"])
    outcome = foreign_key_outcome(shift_batch, staff, "staff_id")
    assert [r.shift_id for r in outcome.where("outcome != 'accepted'").collect()] == [9009]
    shifts = spark.createDataFrame(SHIFTS, SCHEMAS["shifts"]).unionByName(
        outcome.where("outcome = 'accepted'").drop("outcome"))
    root = run_folder(spark, "small-roster-dirty")
    staff.write.parquet(f"{root}/staff.parquet")
    shifts.write.parquet(f"{root}/shifts.parquet")
    return root


def test_dirty_profile(spark, dirty):
    counts = {r.table_name: r.rows for r in profiling.roster_row_counts(spark, dirty).collect()}
    assert counts == {"staff": 9, "shifts": 10}
    people = profiling.duplicate_people(spark, dirty).collect()
    assert [(r.first_name, r.last_name, r.staff_ids) for r in people] == [("Mateo", "Quispe", [502, 506])]
    records = profiling.duplicate_shift_records(spark, dirty).collect()
    assert [(r.staff_id, r.shift_date, r.start_time, r.times_seen) for r in records] == [(502, "2025-10-06", "23:00", 2)]
    blank = {r.column_name: r.blank_looking for r in profiling.disguised_missing_text(spark, dirty).collect()}
    assert blank["site"] == 1
    assert tuple(profiling.site_spelling_variants(spark, dirty).first()) == (4, 3)
    bad = {(r.table_name, r.row_id) for r in profiling.out_of_range_rows(spark, dirty).collect()}
    assert bad == {("shifts", 9008), ("staff", 510)}
    flags = {r.value: r.times_seen for r in profiling.category_frequencies(spark, dirty).collect()
             if r.column_name == "is_overnight"}
    assert flags == {"0": 5, "1": 4, "3": 1}
    assert tuple(profiling.orphan_shifts(spark, dirty).first()) == (0, None)
    idle = sorted(r.staff_id for r in analysis.staff_without_shifts(spark, dirty).collect())
    assert idle == [505, 506, 507, 508, 510]
    lengths = {r.characters: r.times_seen for r in profiling.start_time_length_histogram(spark, dirty).collect()}
    assert lengths == {4: 1, 5: 9}
    assert profiling.overnight_flag_early_start(spark, dirty).count() == 0
    assert profiling.day_flag_late_start(spark, dirty).count() == 0
    assert sorted(r.shift_id for r in profiling.shift_span_overrun(spark, dirty).collect()) == [9003, 9005]


def test_dirty_report_verdict_and_cleaning(spark, dirty):
    staff = spark.read.parquet(f"{dirty}/staff.parquet")
    shifts = spark.read.parquet(f"{dirty}/shifts.parquet")
    report = {r.check_name: (r.rows, r.groups) for r in checks.findings(staff, shifts).collect()}
    assert report["duplicate_people"] == (2, 1) and report["duplicate_shift_records"] == (2, 1)
    assert report["hours_out_of_range"][0] == 1 and report["rate_out_of_range"][0] == 1
    assert report["site_spelling_variants"][0] == 1 and report["disguised_missing_text"][0] == 1
    assert report["start_time_format"][0] == 1 and report["invalid_overnight_flag"][0] == 1
    assert report["zero_hours"][0] == 0 and report["shift_span_overrun"][0] == 2
    assert report["orphan_shifts"][0] == 0 and report["null_required"][0] == 0
    verdict = {r.metric: (r.blockers, r.safe) for r in checks.verdict(checks.findings(staff, shifts)).collect()}
    assert verdict == {"hours": (2, False), "wage_cost": (4, False), "headcount": (1, False)}

    # Made-up review: HR confirmed that records 502 and 506 are one person.
    reviews = spark.createDataFrame(
        [(1, 506, 502, "same", "2025-11-03 10:00:00", "hr.test", None)],
        SCHEMAS["identity_reviews"].replace("timestamp_ntz", "string"),
    ).withColumn("reviewed_at", F.col("reviewed_at").cast("timestamp_ntz"))
    store = TableStore(spark, run_folder(spark, "small-roster-clean"))
    clean_staff, clean_shifts = cleaning.clean_roster(staff, shifts, reviews, store)
    after = checks.check_counts(clean_staff, clean_shifts, count_nulls=False)
    assert after.where(F.col("check_name").isin(*cleaning.RECHECKS) & (F.col("rows") > 0)).count() == 0
    assert sorted(r.staff_id for r in clean_staff.collect()) == [501, 502, 503, 504, 505, 507, 508]
    removed = {r.shift_id: r.reason for r in store.read("shifts_removed").collect()}
    assert removed == {9008: "hours outside (0, 16]", 9011: "invalid is_overnight", 9007: "repeated shift record"}
    assert clean_shifts.count() == 10 - len(removed)
    sites = {r.site for r in clean_staff.collect()}
    assert sites == {"FJORDVIK", "LINDHOLM", None}


def test_report_counts_by_hand(spark, dirty):
    """All 17 checks over the planted roster, one more record without a name
    or site, and a site list that lacks Lindholm."""
    staff = spark.read.parquet(f"{dirty}/staff.parquet").union(
        spark.createDataFrame([(511, None, "Berg", "Cashier", None, 24.0, "2025-07-06")], SCHEMAS["staff"]))
    sites = spark.createDataFrame([(1, "fjordvik ", "North", "2019-01-01", 9)], SCHEMAS["sites"])
    found = checks.findings(staff, spark.read.parquet(f"{dirty}/shifts.parquet"), sites=sites)
    assert {r.check_name: (r.rows, r.groups) for r in found.collect()} == {
        "duplicate_staff_ids": (0, 0), "duplicate_people": (2, 1), "site_spelling_variants": (1, 1), "unknown_site_names": (4, 4),
        "disguised_missing_text": (2, 2), "rate_out_of_range": (1, 1), "duplicate_shift_ids": (0, 0), "duplicate_shift_records": (2, 1),
        "hours_out_of_range": (1, 1), "zero_hours": (0, 0), "start_time_format": (1, 1), "invalid_overnight_flag": (1, 1),
        "overnight_flag_early_start": (0, 0), "day_flag_late_start": (0, 0), "shift_span_overrun": (2, 2), "orphan_shifts": (0, 0),
        "null_required": (1, 1)}
