"""Every job runs on empty tables and returns the documented empty answers."""

from __future__ import annotations

import pytest

from shiftwise.jobs import all_jobs
from shiftwise.runtime import run_folder
from shiftwise.sources import SCHEMAS

ROSTER = ("staff", "shifts", "sites", "shift_feed", "staff_feed", "identity_reviews")


@pytest.fixture(scope="module")
def empty_dir(spark):
    root = run_folder(spark, "empty-tables")
    for name in ROSTER:
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", sorted(all_jobs()))
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    df = all_jobs()[name](spark, empty_dir)
    df.collect()


def test_empty_aggregates(spark, empty_dir):
    jobs = all_jobs()
    assert tuple(jobs["shift_counts"](spark, empty_dir).first()) == (0, 0)
    assert jobs["total_hours"](spark, empty_dir).first()[0] is None
    assert tuple(jobs["mean_hourly_rate"](spark, empty_dir).first()) == (None, None)
    assert tuple(jobs["orphan_shifts"](spark, empty_dir).first()) == (0, None)
    assert tuple(jobs["join_reconciliation"](spark, empty_dir).first()) == (0, 0)
    assert all(r.violations == 0 for r in jobs["constraint_audit"](spark, empty_dir).collect())
