"""Stretches of unbroken work, kept up to date as shift lines arrive.

Lines are accepted by the ingest's own rules. Each accepted shift that counts
then joins its person's open stretches. A line may be late by ``max_delay``
days; later ones, and those received before their shift began, are written
aside. Lines come in order of arrival, so once a stretch ended more than that
delay before the latest arrival, no line can touch it any more: it is written
to the finished stretches and leaves the state.

Tables, a partition for each micro-batch as in the ingest, so that a repeated
micro-batch replaces its own rows: ``open_stretches`` (the state after it),
``finished_stretches``, ``lines_set_aside`` and ``stretch_progress``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.plans.profiling import countable_shift_intervals
from shiftwise.sources import TableStore
from shiftwise.streaming.feed_ingest import ShiftFeedIngest

OVERLONG_HOURS = 16
_STRETCH = "staff_id bigint, start_minute bigint, end_minute double, shifts bigint"


def _minute(time: str) -> Column:
    """Minutes since 1970-01-01 of a time without a zone."""
    return F.expr(f"timestampdiff(MICROSECOND, timestamp_ntz '1970-01-01', {time}) / 6e7")


def _time(minute: str) -> Column:
    seconds = f"cast({minute} * 60 as decimal(18, 6))"
    return F.expr(f"timestamp_ntz '1970-01-01' + make_dt_interval(0, 0, 0, {seconds})")


def merge_stretches(pieces: DataFrame) -> DataFrame:
    """``pieces`` of work joined to stretches wherever they overlap or touch.

    Pieces of a person that start together are one before they meet, so no
    task holds more of one person than the open period has minutes.
    """
    starts = pieces.groupBy("staff_id", "start_minute").agg(F.max("end_minute").alias("end_minute"), F.sum("shifts").alias("shifts"))
    person = Window.partitionBy("staff_id").orderBy("start_minute")
    reach = F.max("end_minute").over(person.rowsBetween(Window.unboundedPreceding, -1))
    begins = starts.withColumn("_begins", F.coalesce(F.col("start_minute") > reach, F.lit(True)).cast("int"))
    return begins.withColumn("_n", F.sum("_begins").over(person)).groupBy("staff_id", "_n").agg(
        F.min("start_minute").alias("start_minute"), F.max("end_minute").alias("end_minute"), F.sum("shifts").alias("shifts")).drop("_n")


class StretchIngest(ShiftFeedIngest):
    """The ingest, which also follows each person's stretches of work."""

    def __init__(self, store: TableStore, staff: DataFrame, stored_shifts: DataFrame, max_delay: int = 30):
        super().__init__(store, staff, stored_shifts)
        self.delay = max_delay * 1440

    def process(self, batch: DataFrame, epoch: int) -> None:
        super().process(batch, epoch)
        lines = self._read_epoch("lines", epoch).where("status = 'accepted'").select(
            F.col("staff_id_v").alias("staff_id"), F.col("shift_id_v").alias("shift_id"), "shift_date", "start_time",
            F.col("hours_v").alias("hours"), "received_at")
        counted = countable_shift_intervals(lines.where(F.col("hours") <= OVERLONG_HOURS), "received_at").where("start_minute is not null")
        delay = _minute("received_at") - F.col("start_minute")
        in_time = delay.between(0, self.delay)
        self._write("lines_set_aside", counted.where(~in_time).withColumn("reason", F.when(delay < 0, "too early").otherwise("too late")), epoch)

        # What may still come started no earlier than this.
        horizon = batch.agg(F.max(_minute("received_at")).alias("m")).first().m
        horizon = float("-inf") if horizon is None else horizon - self.delay
        before = self._before("open_stretches", epoch, _STRETCH).where(F.col("epoch") == epoch - 1).drop("epoch")
        fresh = counted.where(in_time).select("staff_id", "start_minute", "end_minute", F.lit(1).cast("bigint").alias("shifts"))
        merged = merge_stretches(before.unionByName(fresh))
        self._write("finished_stretches", merged.where(F.col("end_minute") < horizon), epoch)
        self._write("open_stretches", merged.where(F.col("end_minute") >= horizon), epoch)
        self._write("stretch_progress", self.store.spark.range(1), epoch)

    def stretches(self) -> DataFrame:
        """Every stretch so far, those included that can still grow."""
        spark = self.store.spark
        if not self.store.exists("stretch_progress"):
            found = spark.createDataFrame([], _STRETCH)
        else:
            last = spark.read.parquet(self.store.path("stretch_progress")).agg(F.max("epoch")).first()[0] + 1
            finished = self._before("finished_stretches", last, _STRETCH).drop("epoch")
            found = finished.unionByName(self._before("open_stretches", last, _STRETCH).where(F.col("epoch") == last - 1).drop("epoch"))
        return found.select(
            "staff_id", _time("start_minute").alias("stretch_start"), _time("end_minute").alias("stretch_end"), "shifts",
            (F.col("end_minute") - F.col("start_minute") > OVERLONG_HOURS * 60).alias("overlong"))
