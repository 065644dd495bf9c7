"""Loads that are stopped anywhere and run again."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter
from shiftwise.sources import SCHEMAS, TableStore
from shiftwise.sources.store import Run


class Stopped(Exception):
    pass


def _stop_at(monkeypatch, step: int) -> None:
    """Let the process die after ``step`` writes, the last one without its end."""
    left, write, publish = [step], Run.append, Run.publish

    def count(work, *given):
        left[0] -= 1
        if left[0] < 0:
            raise Stopped
        return work(*given)

    monkeypatch.setattr(Run, "append", lambda *given: count(write, *given))
    monkeypatch.setattr(Run, "publish", lambda *given: count(publish, *given))


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


# Made-up feeds of two quarters: a re-sent line, a person hired only later, a taken id, bad values.
STAFF = [(1, "Ann", "Lee", "Cleaner", "Harrowgate", 30.0, "2024-01-01")]
SHIFTS = [(100, 1, "2025-01-01", "09:00", 8.0, 0)]
STAFF_FEED = [
    (1, "2025-02-01 08:00:00", 2, "Bo", "Tan", "Cashier", "Millbrook", 25.0, "2025-02-01"),
    (1, "2025-02-01 08:00:00", 1, "Ann", "Lee", "Cleaner", "Harrowgate", 31.0, "2024-01-01"),
    (2, "2025-05-01 08:00:00", 3, "Cy", "Roe", "Cashier", "Millbrook", 25.0, "2025-05-01"),
    (2, "2025-05-01 08:00:00", 2, "Bo", "Tan", "Cashier", "Millbrook", 26.0, "2025-02-01"),
]
SHIFT_FEED = [
    (1, "2025-03-31 23:59:59", "a.csv", 2, "101", "2", "2025-03-30", "09:00", "8", "0", None),
    (1, "2025-03-31 23:59:59", "a.csv", 3, "102", "3", "2025-03-30", "09:00", "8", "0", None),
    (1, "2025-03-31 23:59:59", "a.csv", 4, "100", "1", "2025-03-30", "09:00", "8", "0", None),
    (2, "2025-04-01 00:00:00", "a.csv", 3, "102", "3", "2025-03-30", "09:00", "8", "0", None),
    (2, "2025-04-01 00:00:00", "b.csv", 2, "102", "3", "2025-03-31", "09:00", "8", "0", None),
    (2, "2025-04-01 00:00:00", "b.csv", 3, "101", "3", "2025-03-31", "10:00", "eight", "0", None),
]
LOG = [("2025-Q1", "shifts", 3, 1, 2, 2), ("2025-Q1", "staff", 2, 1, 1, 2), ("2025-Q2", "shifts", 2, 1, 1, 3), ("2025-Q2", "staff", 2, 1, 1, 3)]


@pytest.fixture
def small_feeds(spark, tmp_path) -> str:
    for name, rows in {"staff": STAFF, "shifts": SHIFTS, "staff_feed": STAFF_FEED, "shift_feed": SHIFT_FEED}.items():
        df = spark.createDataFrame(rows, SCHEMAS[name].replace("timestamp_ntz", "string"))
        if "received_at" in df.columns:
            df = df.withColumn("received_at", df.received_at.cast("timestamp_ntz"))
        df.coalesce(1).write.parquet(f"{tmp_path}/in/{name}.parquet")
    return f"{tmp_path}/in"


def test_appended_rows_go_with_the_version_they_were_added_to(spark, tmp_path):
    rows = spark.range(3)
    store = TableStore(spark, str(tmp_path))
    store.append("t", rows)
    store.append("t", rows)
    assert TableStore(spark, str(tmp_path)).read("t").count() == 6
    store.replace("t", rows)
    again = TableStore(spark, str(tmp_path))
    again.append("t", rows)
    again.replace("t", rows)
    assert again.read("t").count() == TableStore(spark, str(tmp_path)).read("t").count() == 3


def test_partitioned_tables_are_written_without_sorting_them(spark, tmp_path, monkeypatch):
    setting, during = "spark.sql.maxConcurrentOutputFileWriters", []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (during.append(int(spark.conf.get(setting))), write(self, path)))
    before = spark.conf.get(setting)
    store = TableStore(spark, str(tmp_path))
    store.replace("t", spark.range(100).selectExpr("id", "id % 20 as part"), partition_by=["part"])
    assert during[0] > 1 and spark.conf.get(setting) == before
    assert sorted((r.id, r.part) for r in store.read("t").collect()) == [(i, i % 20) for i in range(100)]
