"""The command line lists every job and runs one."""

from __future__ import annotations

from shiftwise.__main__ import main
from shiftwise.runtime import run_folder
from shiftwise.sources import SCHEMAS
from tests.test_streaming import FIRST, SECOND, _lines


def test_run_prints_a_result(spark, sf001, capsys):
    assert main(["run", "total_hours", sf001, "--show", "1"]) == 0
    assert "total_hours" in capsys.readouterr().out


def test_ingest_command_resumes(spark):
    root = run_folder(spark, "cli-ingest")
    spark.createDataFrame([(1, "Ann", "Lee", "Cleaner", "Harrowgate", 30.0, "2024-01-01"),
                           (2, "Bo", "Tan", "Cashier", "Millbrook", 25.0, "2023-01-01")],
                          SCHEMAS["staff"]).write.parquet(f"{root}/data/staff.parquet")
    spark.createDataFrame([(1, 1, "2025-01-01", "09:00", 8.0, 0)], SCHEMAS["shifts"]).write.parquet(
        f"{root}/data/shifts.parquet")
    for rows in (FIRST, SECOND):
        _lines(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        assert main(["ingest", f"{root}/landing", f"{root}/data", f"{root}/state"]) == 0
    accepted = spark.read.parquet(f"{root}/state/tables/accepted")
    assert sorted(r.shift_id for r in accepted.collect()) == [101, 102, 105]
