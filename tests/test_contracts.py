"""Generic table contracts agree with the roster loaders and audit."""

from __future__ import annotations

from pyspark.sql import functions as F

from shiftwise.operators.contracts import validate
from shiftwise.plans import rules
from shiftwise.sources import SCHEMAS


def _labels(df):
    key = ["batch_id", "received_at", "staff_id", "first_name", "last_name", "role", "site",
           "hourly_rate", "start_date", "status", "reason"]
    return sorted((tuple(r) for r in df.select(*key).collect()), key=repr)


def test_shift_contract_checks_parents_before_keys(spark):
    staff = spark.createDataFrame([(1, "A", "B", "R", "S", 30.0, "2024-01-01")], SCHEMAS["staff"])
    stored = spark.createDataFrame([(10, 1, "2025-01-01", "09:00", 8.0, 0)], SCHEMAS["shifts"])
    batch = spark.createDataFrame(
        [(10, 1, "2025-01-02", "09:00", 8.0, 0),    # id already stored
         (11, 2, "2025-01-02", "09:00", 8.0, 0),    # no such person
         (12, 1, None, "09:00", 8.0, 0),            # missing date
         (13, 1, "2025-01-03", "09:00", 8.0, 0),
         (13, 1, "2025-01-03", "09:00", 8.0, 0),    # exact copy
         (14, None, "2025-01-03", "09:00", 8.0, 0)],
        SCHEMAS["shifts"])
    out = validate(rules.SHIFTS_CONTRACT, batch, stored, {"staff": staff}, ["staff_id", "shift_date"])
    got = sorted(((r.shift_id, r.reason) for r in out.collect()), key=repr)
    assert got == sorted([(10, "duplicate_key"), (11, "orphan"), (12, "null:shift_date"),
                          (13, None), (13, "duplicate_key"), (14, "null:staff_id")], key=repr)
    assert out.where(F.col("status") == "accepted").count() == 1
