"""Staffing jobs against their SQL statements, and the laws of their results."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from shiftwise.plans import staffing
from shiftwise.plans.sites import home_sites
from shiftwise.sources import SCHEMAS, TableStore, read_table
from tests.oracle import compare, duck


@pytest.mark.parametrize("name", ["site_coverage_profile", "staffing_cube"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    compare(getattr(staffing, name)(spark, data_dir), duck(data_dir), getattr(staffing, f"{name.upper()}_SQL"))


def _check_estimates(found, exact) -> None:
    assert set(found) == set(exact)
    assert all(abs(found[key] - people) <= 0.05 * people for key, people in exact.items())


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_estimates_are_close_however_shifts_arrive(spark, data_root, folder, tmp_path):
    data_dir = f"{data_root}/{folder}"
    exact = {row[:3]: row[3] for row in duck(data_dir).execute(staffing.STAFF_PER_PERIOD_SQL).fetchall()}
    store = TableStore(spark, str(tmp_path))
    homes = home_sites(read_table(spark, data_dir, "staff"), read_table(spark, data_dir, "sites")).select("staff_id", "site_name")
    # Two early batches, which the whole table then repeats.
    for part in range(2):
        staffing.add_staff_sketches(store, read_table(spark, data_dir, "shifts").where(F.col("shift_id") % 3 == part), homes)
    _check_estimates({tuple(r)[:3]: r[3] for r in staffing.merged_staff_sketches(spark, data_dir, store).collect()}, exact)
    year = {key[0]: people for key, people in exact.items() if key[1] == "year" and key[2].year == 2025}
    _check_estimates({r[0]: r[1] for r in staffing.people_between(store, "2025-01-01", "2025-12-31").collect()}, year)


def test_cover_groups_shifts_only_after_their_shuffle(spark):
    homes = spark.createDataFrame([(1, "North", "Quay")], "staff_id long, region string, site_name string")
    shifts = spark.createDataFrame([(i, i % 5, f"2025-01-{i % 9 + 1:02}", "09:00", 8.0, 0) for i in range(60)], SCHEMAS["shifts"])
    plan = staffing.hourly_cover(shifts, homes)._jdf.queryExecution().executedPlan().toString()
    scans = [part.split("Scan ")[0] for part in plan.split("REPARTITION_BY_COL")[1:]]
    assert scans and not any("Aggregate" in scan for scan in scans)
