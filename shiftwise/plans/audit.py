"""Showing that every check can fire: plant known defects, then audit.

``inject_defects`` appends known-bad copies of existing staff and shift rows
under ids above the current maximum, one batch per defect kind, and returns
a manifest naming each planted row. Planted rows not meant as duplicates get
a fresh natural or business key (a made-up name, a date after the roster
span), so they trip only the rule they were built for. The fields a check
looks at are set explicitly, so whether a row is caught does not depend on
defects the template row already had.

``detection_audit`` runs the row-level check suite over the dirty tables and
counts, per defect kind, how many planted rows the matching check reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.operators.relational import attach_scalars, ranked_limit
from shiftwise.plans.checks import violating_rows
from shiftwise.runtime import run_folder
from shiftwise.sources import TableStore, read_table
from shiftwise.sources.tables import SHIFT_COLUMNS, STAFF_COLUMNS

# Defect kind -> the check that must report it.
STAFF_DEFECTS = {
    "duplicate_person": "duplicate_people",
    "site_case_space": "site_spelling_variants",
    "site_placeholder": "disguised_missing_text",
    "null_role": "null_required",
    "rate_out_of_range": "rate_out_of_range",
    "duplicate_staff_id": "duplicate_staff_ids",
}
SHIFT_DEFECTS = {
    "duplicate_shift_record": "duplicate_shift_records",
    "hours_out_of_range": "hours_out_of_range",
    "orphan_shift": "orphan_shifts",
    "unpadded_time": "start_time_format",
    "invalid_flag": "invalid_overnight_flag",
    "overnight_flag_early_start": "overnight_flag_early_start",
    "day_flag_late_start": "day_flag_late_start",
}
PLANTED_DATE = "2099-01-01"  # planted shifts fall after the roster span, one day each


def _kinds(spark: SparkSession, kinds: dict[str, str]) -> DataFrame:
    return spark.createDataFrame(
        [(i, k, c) for i, (k, c) in enumerate(kinds.items())],
        "kind_index int, defect string, check_name string",
    )


def _when_kind(default, **by_kind):
    out = default
    for kind, value in by_kind.items():
        out = F.when(F.col("defect") == kind, value).otherwise(out)
    return out


def inject_defects(staff: DataFrame, shifts: DataFrame, per_kind: int = 2):
    """(dirty staff, dirty shifts, manifest of defect, check_name, table_name, row_id)."""
    spark = staff.sparkSession
    k = per_kind
    bounds = staff.agg(
        F.max("staff_id").alias("max_staff"), F.min("staff_id").alias("min_staff")
    ).crossJoin(shifts.agg(F.max("shift_id").alias("max_shift")))
    top_site = ranked_limit(
        staff.where(F.col("site").isNotNull()).groupBy("site").agg(F.count(F.lit(1)).alias("n")),
        [F.col("n").desc(), F.col("site").asc()], 1, "_p",
    ).select(F.col("site").alias("top_site"))

    staff_templates = ranked_limit(
        staff.where(F.col("staff_id").isNotNull()), [F.col("staff_id").asc()], k, "pos"
    )
    s = attach_scalars(
        staff_templates.crossJoin(F.broadcast(_kinds(spark, STAFF_DEFECTS))), bounds.crossJoin(top_site)
    )
    fresh_staff = F.col("max_staff") + 1 + F.col("kind_index") * k + F.col("pos") - 1
    planted_staff = s.select(
        _when_kind(fresh_staff, duplicate_staff_id=F.col("max_staff") + 1 + F.col("kind_index") * k).alias("staff_id"),
        _when_kind(F.concat(F.lit("Planted"), fresh_staff.cast("string")),
                   duplicate_person=F.col("first_name")).alias("first_name"),
        _when_kind(F.col("defect"), duplicate_person=F.col("last_name")).alias("last_name"),
        _when_kind(F.col("role"), null_role=F.lit(None).cast("string")).alias("role"),
        _when_kind(F.col("site"),
                   site_case_space=F.concat(F.lower("top_site"), F.lit(" ")),
                   site_placeholder=F.lit("N/A")).alias("site"),
        _when_kind(F.col("hourly_rate"), rate_out_of_range=F.lit(285.0)).alias("hourly_rate"),
        "start_date",
        "defect",
        "check_name",
    )

    shift_templates = ranked_limit(
        shifts.where(F.col("shift_id").isNotNull()), [F.col("shift_id").asc()], k, "pos"
    )
    h = attach_scalars(shift_templates.crossJoin(F.broadcast(_kinds(spark, SHIFT_DEFECTS))), bounds)
    index = F.col("kind_index") * k + F.col("pos") - 1
    fresh_date = F.date_format(F.date_add(F.lit(PLANTED_DATE).cast("date"), index.cast("int")), "yyyy-MM-dd")
    missing_staff = F.col("max_staff") + 1 + len(STAFF_DEFECTS) * k + index
    planted_shifts = h.select(
        (F.col("max_shift") + 1 + index).alias("shift_id"),
        _when_kind(F.col("min_staff"), duplicate_shift_record=F.col("staff_id"),
                   orphan_shift=missing_staff).alias("staff_id"),
        _when_kind(fresh_date, duplicate_shift_record=F.col("shift_date")).alias("shift_date"),
        _when_kind(F.lit("10:00"), duplicate_shift_record=F.col("start_time"), unpadded_time=F.lit("9:00"),
                   overnight_flag_early_start=F.lit("09:00"),
                   day_flag_late_start=F.lit("23:00")).alias("start_time"),
        _when_kind(F.lit(8.0), hours_out_of_range=F.when(F.col("pos") % 2 == 1, 0.0).otherwise(26.0)).alias("hours"),
        _when_kind(F.lit(0), invalid_flag=F.lit(2), overnight_flag_early_start=F.lit(1)).cast("int").alias("is_overnight"),
        "defect",
        "check_name",
    )
    dirty_staff = staff.unionByName(planted_staff.select(*STAFF_COLUMNS))
    dirty_shifts = shifts.unionByName(planted_shifts.select(*SHIFT_COLUMNS))
    manifest = planted_staff.select(
        "defect", "check_name", F.lit("staff").alias("table_name"), F.col("staff_id").alias("row_id")
    ).unionByName(planted_shifts.select(
        "defect", "check_name", F.lit("shifts").alias("table_name"), F.col("shift_id").alias("row_id")
    ))
    return dirty_staff, dirty_shifts, manifest


def plant(store: TableStore, staff: DataFrame, shifts: DataFrame, per_kind: int = 2):
    """Write the dirty tables and the manifest; return them as read back."""
    dirty_staff, dirty_shifts, manifest = inject_defects(staff, shifts, per_kind)
    store.replace("defect_manifest", manifest)
    store.replace("staff_dirty", dirty_staff)
    store.replace("shifts_dirty", dirty_shifts)
    return store.read("staff_dirty"), store.read("shifts_dirty"), store.read("defect_manifest")


def defect_injection(spark: SparkSession, data_dir: str, per_kind: int = 2) -> DataFrame:
    """The manifest of planted rows: defect, check_name, table_name, row_id."""
    store = TableStore(spark, run_folder(spark, "defect_injection"))
    _, _, manifest = plant(store, read_table(spark, data_dir, "staff"), read_table(spark, data_dir, "shifts"), per_kind)
    return manifest


def audit(manifest: DataFrame, dirty_staff: DataFrame, dirty_shifts: DataFrame) -> DataFrame:
    """Per defect kind: rows planted and how many the matching check reported."""
    reported = violating_rows(dirty_staff, dirty_shifts).distinct().withColumn("_caught", F.lit(True))
    joined = manifest.join(reported, ["check_name", "table_name", "row_id"], "left")
    return joined.groupBy("defect").agg(
        F.count(F.lit(1)).alias("planted"),
        F.count_if(F.col("_caught").isNotNull()).alias("caught"),
    )


def detection_audit(spark: SparkSession, data_dir: str, per_kind: int = 2) -> DataFrame:
    store = TableStore(spark, run_folder(spark, "detection_audit"))
    dirty_staff, dirty_shifts, manifest = plant(
        store, read_table(spark, data_dir, "staff"), read_table(spark, data_dir, "shifts"), per_kind
    )
    return audit(manifest, dirty_staff, dirty_shifts)
