"""Streaming ingest over hand-built export files, stopped and restarted."""

from __future__ import annotations

from pyspark.sql import functions as F
from shiftwise.runtime import run_folder
from shiftwise.sources import SCHEMAS, TableStore
from shiftwise.streaming.feed_ingest import ShiftFeedIngest
from shiftwise.streaming.stretches import StretchIngest

# Made-up export lines: a re-sent file, a repeated shift id, an orphan, a late line.
FIRST = [
    (1, "2026-01-01 08:00:00", "ex/a.csv", 2, "101", "1", "2026-01-01", "09:00", "8", "0", None),
    (1, "2026-01-01 08:00:00", "ex/a.csv", 3, "102", "1", "2026-01-01", "9:00", "7.5", "0", None),
    (1, "2026-01-01 08:00:00", "ex/a.csv", 3, "102", "1", "2026-01-01", "9:00", "7.5", "0", None),
    (2, "2026-01-02 08:00:00", "ex/b.csv", 2, "103", "99", "2026-01-01", "22:00", "6", "1", None),
]
SECOND = [
    (3, "2026-01-05 08:00:00", "ex/a.csv", 2, "101", "1", "2026-01-01", "09:00", "8", "0", None),
    (4, "2026-01-06 08:00:00", "ex/c.csv", 2, "102", "2", "2026-01-03", "10:00", "5", "0", None),
    (4, "2026-01-06 08:00:00", "ex/c.csv", 3, "104", "2", "2025-11-20", "10:00", "eight", "0", None),
    (4, "2026-01-06 08:00:00", "ex/c.csv", 4, "105", "2", "2025-11-20", "11:00", "4", "0", None),
]


def _lines(spark, rows):
    text_schema = SCHEMAS["shift_feed"].replace("timestamp_ntz", "string")
    return spark.createDataFrame(rows, text_schema).withColumn(
        "received_at", F.col("received_at").cast("timestamp_ntz"))


def test_replayed_micro_batch_is_not_applied_twice(spark):
    root = run_folder(spark, "stream-replay-test")
    staff = spark.createDataFrame([(1, "Ann", "Lee", "Cleaner", "Harrowgate", 30.0, "2024-01-01"),
                                   (2, "Bo", "Tan", "Cashier", "Millbrook", 25.0, "2023-01-01")], SCHEMAS["staff"])
    shifts = spark.createDataFrame([(1, 1, "2025-01-01", "09:00", 8.0, 0)], SCHEMAS["shifts"])
    ingest = ShiftFeedIngest(TableStore(spark, f"{root}/state"), staff, shifts)
    ingest.process(_lines(spark, FIRST), 0)
    ingest.process(_lines(spark, SECOND), 1)
    once = sorted(tuple(r) for r in ingest.accepted().collect())
    totals = sorted(tuple(r) for r in ingest.daily_totals().collect())
    # A crash after epoch 1's writes makes Spark run epoch 1 again with the same input.
    ingest.process(_lines(spark, SECOND), 1)
    assert sorted(tuple(r) for r in ingest.accepted().collect()) == once
    assert sorted(tuple(r) for r in ingest.daily_totals().collect()) == totals
    # Replaying the first epoch after the second one still sees only earlier state.
    ingest.process(_lines(spark, FIRST), 0)
    assert sorted(tuple(r) for r in ingest.accepted().collect()) == once


def test_micro_batch_writes_a_file_for_each_bucket(spark):
    """However many tasks a micro-batch has, the number of its files stays the same."""
    root = run_folder(spark, "stream-files-test")
    staff = spark.createDataFrame([(1, "Ann", "Lee", "Cleaner", "Harrowgate", 30.0, "2024-01-01")], SCHEMAS["staff"])
    # Made-up lines of two export files.
    lines = [(1, "2026-01-01 08:00:00", f"ex/{i % 2}.csv", i, str(i), "1", "2026-01-01", "09:00", "8", "0", None) for i in range(200)]
    ingest = ShiftFeedIngest(TableStore(spark, f"{root}/state"), staff, spark.createDataFrame([], SCHEMAS["shifts"]))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        ingest.process(_lines(spark, lines), 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    for name, buckets in (("lines", 2), ("accepted", 1)):
        stored = spark.read.parquet(f"{root}/state/{name}")
        assert stored.count() == 200 and len(stored.inputFiles()) == buckets


def test_micro_batch_reads_only_its_ranges_of_stored_ids(spark):
    """Ids far apart lie in different folders, and only one of them is scanned."""
    root = run_folder(spark, "stream-ranges-test")
    shifts = spark.createDataFrame(
        [(i, 1, "2025-01-01", "09:00", 8.0, 0) for i in (1, 2, 5_000_000, 9_000_000)], SCHEMAS["shifts"])
    ingest = ShiftFeedIngest(TableStore(spark, f"{root}/state"), spark.createDataFrame([], SCHEMAS["staff"]), shifts)
    stored = ingest.ids_stored_near(spark.createDataFrame([(5_000_001,), (None,)], "shift_id_v bigint"), 0)
    assert [r.shift_id for r in stored.collect()] == [5_000_000]
    assert len(stored.inputFiles()) == 3  # one a range
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan or "PartitionFilters: [(bucket" in plan


# Made-up lines of one person: two shifts that touch, one that a late line links to
# them, one received before it began, one after more than 30 days, one much later.
STRETCH_LINES = [
    [(1, "2026-01-02 08:00:00", "s/a.csv", 2, "1", "1", "2026-01-01", "06:00", "6", "0", None),
     (1, "2026-01-02 08:00:00", "s/a.csv", 3, "2", "1", "2026-01-01", "12:00", "4", "0", None),
     (1, "2026-01-02 08:00:00", "s/a.csv", 4, "3", "1", "2026-01-02", "00:00", "5", "0", None),
     (1, "2026-01-02 08:00:00", "s/a.csv", 5, "4", "1", "2026-01-02", "08:01", "5", "0", None)],
    [(2, "2026-01-30 08:00:00", "s/b.csv", 2, "5", "1", "2026-01-01", "15:00", "9", "0", None),
     (2, "2026-01-30 08:00:00", "s/a.csv", 2, "1", "1", "2026-01-01", "06:00", "6", "0", None)],
    [(3, "2026-02-09 08:00:00", "s/c.csv", 2, "6", "1", "2026-01-02", "05:00", "5", "0", None),
     (3, "2026-02-09 08:00:00", "s/c.csv", 3, "7", "1", "2026-02-08", "05:00", "17", "0", None),
     (3, "2026-02-09 08:00:00", "s/c.csv", 4, "8", "1", "2026-02-08", "9:30", "0.5", "0", None)],
]


def test_late_lines_join_stretches_and_finished_ones_leave_the_state(spark):
    root = run_folder(spark, "stretch-test")
    staff = spark.createDataFrame([(1, "Ann", "Lee", "Cleaner", "Harrowgate", 30.0, "2024-01-01")], SCHEMAS["staff"])
    none = spark.createDataFrame([], SCHEMAS["shifts"])
    assert StretchIngest(TableStore(spark, f"{root}/state"), staff, none).stretches().isEmpty()

    def after(epoch: int) -> list[tuple]:
        # Every micro-batch runs twice, as after a crash, in a new process.
        for _ in range(2):
            ingest = StretchIngest(TableStore(spark, f"{root}/state"), staff, none)
            ingest.process(_lines(spark, STRETCH_LINES[epoch]), epoch)
        return sorted((f"{r.stretch_start:%m-%d %H:%M}", f"{r.stretch_end:%m-%d %H:%M}", r.shifts, r.overlong) for r in ingest.stretches().collect())

    assert after(0) == [("01-01 06:00", "01-01 16:00", 2, False), ("01-02 00:00", "01-02 05:00", 1, False)]
    assert after(1) == [("01-01 06:00", "01-02 05:00", 4, True)]
    assert after(2) == [("01-01 06:00", "01-02 05:00", 4, True), ("02-08 09:30", "02-08 10:00", 1, False)]
    state = spark.read.parquet(f"{root}/state/open_stretches").where("epoch = 2")
    assert state.count() == 1
    aside = spark.read.parquet(f"{root}/state/lines_set_aside").select("shift_id", "reason").collect()
    assert sorted(map(tuple, aside)) == [(4, "too early"), (6, "too late")]
