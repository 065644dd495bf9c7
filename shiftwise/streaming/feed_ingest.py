"""Continuous, restartable ingest of shift export lines.

The feed is read as a stream of files in arrival order. Each micro-batch is
validated by exactly the rules of the batch load (``plans.feed``) and its
results are written to tables partitioned by the micro-batch id (``epoch``):

* ``parsed``       - the micro-batch's new deliveries with typed columns;
* ``lines``        - every delivered line with status and reason, also
  partitioned by a hash bucket of source_file: a re-sent file keeps its
  path, so a micro-batch looks for earlier deliveries only in the buckets
  of its own files, not through the whole history;
* ``accepted``     - typed shift rows appended to the stored shifts, also
  partitioned by range of shift_id, as are the ids stored before the ingest
  began: a micro-batch looks for its ids only in the ranges they fall into;
* ``rejected``     - the quarantine, with reasons;
* ``daily_deltas`` - shifts and hours added per (site, shift_date).

Exactly once: a micro-batch reads only partitions of earlier epochs, so a
replay after a crash sees the same state and produces the same rows, and it
replaces only its own epoch partition (dynamic partition overwrite). Spark's
checkpoint records which epochs are done and which files each one read, so a
restart resumes where it stopped: nothing is lost and nothing is counted twice.
Late lines (shift_date long past) simply add to their date's totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftwise.plans import feed as feed_rules
from shiftwise.sources import SCHEMAS, TableStore

FILE_BUCKETS = 256
IDS_A_RANGE, ID_BUCKETS = 1_000_000, 1024


def file_bucket(source_file):
    """Hash bucket of an export file path (stable across runs)."""
    return F.pmod(F.xxhash64(source_file), F.lit(FILE_BUCKETS)).cast("int")


def id_bucket(shift_id):
    """Bucket of the id's range. Ids are given out in order, so those of one
    delivery share few ranges; the buckets repeat beyond ``ID_BUCKETS`` ranges."""
    return F.pmod(F.floor(shift_id / IDS_A_RANGE), F.lit(ID_BUCKETS)).cast("int")


class ShiftFeedIngest:
    """The per-micro-batch work of the ingest, usable with ``foreachBatch``."""

    def __init__(self, store: TableStore, staff: DataFrame, stored_shifts: DataFrame):
        self.store = store
        self.staff = staff
        self.stored_shifts = stored_shifts

    def _before(self, name: str, epoch: int, columns: str) -> DataFrame:
        """These columns of state table ``name``, of epochs before ``epoch``."""
        spark, schema = self.store.spark, columns + ", epoch bigint"
        if not self.store.exists(name):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.store.path(name)).where(F.col("epoch") < epoch)

    def _write(self, name: str, df: DataFrame, epoch: int, bucket: Column | None = None) -> None:
        parts = ["epoch"] if bucket is None else ["bucket", "epoch"]
        if bucket is not None:
            # Each bucket's rows meet in one task: otherwise every task writes a file for every bucket.
            df = df.withColumn("bucket", bucket).repartition("bucket")
        (
            df.withColumn("epoch", F.lit(epoch).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*parts)
            .parquet(self.store.path(name))
        )

    def ids_stored_near(self, parsed: DataFrame, epoch: int) -> DataFrame:
        """Shift ids stored before ``epoch`` in the ranges that the ids of
        ``parsed`` fall into; files of other ranges are not read."""
        if not self.store.has("ids_at_start"):
            ids = self.stored_shifts.select("shift_id").where(F.col("shift_id").isNotNull())
            self.store.replace(
                "ids_at_start", ids.repartitionByRange("shift_id").withColumn("bucket", id_bucket(F.col("shift_id"))), ["bucket"])
        bucket = id_bucket(F.col("shift_id_v"))
        # At most ID_BUCKETS small integers reach Spark's driver.
        touched = [r[0] for r in parsed.select(bucket).where(bucket.isNotNull()).distinct().collect()]
        at_start = self.store.read("ids_at_start", "shift_id bigint, bucket int")
        accepted = self._before("accepted", epoch, "shift_id bigint, bucket int")
        return at_start.unionByName(accepted.select("shift_id", "bucket")).where(F.col("bucket").isin(touched)).select("shift_id")

    def _read_epoch(self, name: str, epoch: int) -> DataFrame:
        return self.store.spark.read.parquet(self.store.path(name)).where(F.col("epoch") == epoch)

    def process(self, batch: DataFrame, epoch: int) -> None:
        first = feed_rules.earliest_deliveries(batch)
        # At most FILE_BUCKETS small integers reach Spark's driver.
        buckets = [r[0] for r in first.select(file_bucket(F.col("source_file"))).distinct().collect()]
        seen = self._before("lines", epoch, "source_file string, line_no int, bucket int")
        seen = seen.where(F.col("bucket").isin(buckets))
        resent = seen.select(*feed_rules.DELIVERY_KEY).join(
            first.select(*feed_rules.DELIVERY_KEY), list(feed_rules.DELIVERY_KEY), "left_semi"
        )
        fresh = first.join(resent, list(feed_rules.DELIVERY_KEY), "left_anti")
        self._write("parsed", feed_rules.parse_lines(fresh), epoch)
        parsed = self._read_epoch("parsed", epoch).drop("epoch")
        stored = self.ids_stored_near(parsed, epoch)
        self._write("lines", feed_rules.label_parsed(parsed, self.staff, stored), epoch, file_bucket(F.col("source_file")))
        lines = self._read_epoch("lines", epoch).drop("epoch", "bucket")
        accepted = feed_rules.accepted_shifts(lines)
        self._write("accepted", accepted, epoch, id_bucket(F.col("shift_id")))
        self._write("rejected", lines.where(F.col("status") == "rejected"), epoch)
        sites = self.staff.select("staff_id", "site")
        deltas = accepted.join(sites, "staff_id").groupBy("site", "shift_date").agg(
            F.count(F.lit(1)).alias("shifts"), F.sum("hours").alias("hours")
        )
        self._write("daily_deltas", deltas, epoch)

    def accepted(self) -> DataFrame:
        """All accepted rows so far, one per accepted line."""
        return self.store.spark.read.parquet(self.store.path("accepted")).drop("epoch", "bucket")

    def daily_totals(self) -> DataFrame:
        """Running shifts and hours per (site, shift_date) over every epoch."""
        deltas = self.store.spark.read.parquet(self.store.path("daily_deltas"))
        return deltas.groupBy("site", "shift_date").agg(
            F.sum("shifts").cast("bigint").alias("shifts"), F.sum("hours").alias("hours")
        )


def start_ingest(
    lines: DataFrame,
    ingest: ShiftFeedIngest,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest over a streaming DataFrame of raw feed lines.

    ``checkpoint`` holds the stream's progress; restarting with the same
    checkpoint resumes after the last finished micro-batch.
    """
    writer = lines.writeStream.foreachBatch(ingest.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_feed_stream(spark, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The landing folder of export files as a stream, oldest files first,
    read with the feed's explicit text schema."""
    return (
        spark.readStream.schema(SCHEMAS["shift_feed"])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing)
    )
