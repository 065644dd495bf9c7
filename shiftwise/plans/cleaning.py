"""Cleaning the roster: remedies for each finding of the check suite.

Each named job writes its outputs (kept rows, removed or quarantined rows
with reasons, maps) into a run store and returns a per-row label table, so a
reviewer can see exactly what moved. ``roster_cleaning`` chains them in the
order that cannot re-create a defect: text first, then ranges and flags,
then merging people, and dropping repeated shifts last.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.operators.cleaning import (
    pad_clock_text, recode_flag, recode_placeholders, repoint, standardise_text,
)
from shiftwise.operators.gates import mark_first_per_key
from shiftwise.operators.identity import connected_components, latest_decisions
from shiftwise.plans import rules
from shiftwise.plans.checks import check_counts
from shiftwise.runtime import run_folder
from shiftwise.sources import TableStore, read_table
from shiftwise.sources.tables import SHIFT_COLUMNS, STAFF_COLUMNS

STANDARDISED = ("site", "role")
DEDUPE_ORDER = ["shift_id", "hours", "is_overnight"]


def _store(spark: SparkSession, job: str) -> TableStore:
    return TableStore(spark, run_folder(spark, job))


def standardise_site_text(spark: SparkSession, data_dir: str) -> DataFrame:
    staff = read_table(spark, data_dir, "staff")
    return standardise_text(staff, STANDARDISED).select("staff_id", "site", "role")


STANDARDISE_SITE_TEXT_SQL = "SELECT staff_id, upper(trim(site)) AS site, upper(trim(role)) AS role FROM staff"


def recode_staff_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    staff = read_table(spark, data_dir, "staff")
    return recode_placeholders(staff, rules.TEXT_COLUMNS).select("staff_id", *rules.TEXT_COLUMNS)


RECODE_STAFF_PLACEHOLDERS_SQL = "SELECT staff_id, " + ", ".join(
    f"CASE WHEN {c} IS NULL OR upper(trim({c})) IN ('', 'N/A', 'NA', 'UNKNOWN', 'NULL', '-') THEN NULL ELSE {c} END AS {c}"
    for c in rules.TEXT_COLUMNS
) + " FROM staff"


def pad_start_times(spark: SparkSession, data_dir: str) -> DataFrame:
    shifts = read_table(spark, data_dir, "shifts")
    return pad_clock_text(shifts, "start_time").select("shift_id", "start_time")


PAD_START_TIMES_SQL = """
SELECT shift_id, CASE WHEN regexp_full_match(start_time, '[0-9]:[0-9]{2}') THEN '0' || start_time ELSE start_time END AS start_time
FROM shifts
"""


def quarantine_labels(staff: DataFrame, shifts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staff and shifts with ``quarantined`` and the violated bound as
    ``reason``; an unknown (null) outcome stays in."""
    staff_bad = rules.violated(rules.rate_out_of_range())
    shift_bad = rules.violated(rules.hours_out_of_range())
    return (
        staff.withColumn("quarantined", staff_bad).withColumn(
            "reason", F.when(staff_bad, F.lit("hourly_rate outside [20, 100]"))),
        shifts.withColumn("quarantined", shift_bad).withColumn(
            "reason", F.when(shift_bad, F.lit("hours outside (0, 16]"))),
    )


def quarantine_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every staff and shift row quarantined or kept; each table is
    written once, partitioned into its kept and quarantined rows."""
    store = _store(spark, "quarantine_out_of_range")
    staff, shifts = quarantine_labels(read_table(spark, data_dir, "staff"), read_table(spark, data_dir, "shifts"))
    store.replace("staff_checked", staff, partition_by=["quarantined"])
    store.replace("shifts_checked", shifts, partition_by=["quarantined"])
    return store.read("staff_checked").select(
        F.lit("staff").alias("table_name"), F.col("staff_id").alias("row_id"), "quarantined"
    ).unionByName(store.read("shifts_checked").select(
        F.lit("shifts").alias("table_name"), F.col("shift_id").alias("row_id"), "quarantined"
    ))


QUARANTINE_OUT_OF_RANGE_SQL = """
SELECT 'staff' AS table_name, staff_id AS row_id,
       coalesce(NOT (hourly_rate >= 20 AND hourly_rate <= 100), false) AS quarantined FROM staff
UNION ALL
SELECT 'shifts', shift_id, coalesce(NOT (hours > 0 AND hours <= 16), false) FROM shifts
"""


def recode_overnight_flag(
    spark: SparkSession, data_dir: str, mapping: Mapping[int, int] | None = None
) -> DataFrame:
    """Replace flag values by ``mapping`` and accept what is then 0 or 1; the
    table is written once, partitioned into its accepted and rejected rows."""
    store = _store(spark, "recode_overnight_flag")
    shifts = read_table(spark, data_dir, "shifts")
    recoded = recode_flag(shifts, "is_overnight", rules.VALID_FLAGS, mapping or {})
    store.replace("shifts_recoded", recoded, partition_by=["accepted"])
    return store.read("shifts_recoded").select("shift_id", "is_overnight", "accepted")


RECODE_OVERNIGHT_FLAG_SQL = """
SELECT shift_id, is_overnight, coalesce(is_overnight IN (0, 1), false) AS accepted FROM shifts
"""


def drop_duplicate_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first record per business key; write kept and removed rows.

    The rows are labelled once and written as one table partitioned by
    ``kept``, so the kept and removed sets come from a single pass.
    """
    store = _store(spark, "drop_duplicate_shifts")
    shifts = read_table(spark, data_dir, "shifts")
    marked = mark_first_per_key(shifts, list(rules.SHIFT_BUSINESS_KEY), DEDUPE_ORDER, "kept")
    store.replace("shifts_deduplicated", marked, partition_by=["kept"])
    return store.read("shifts_deduplicated").select("shift_id", "kept")


DROP_DUPLICATE_SHIFTS_SQL = """
SELECT shift_id, row_number() OVER (PARTITION BY staff_id, shift_date, start_time
                                    ORDER BY shift_id NULLS FIRST, hours NULLS FIRST, is_overnight NULLS FIRST) = 1 AS kept
FROM shifts
"""


# ---------------------------------------------------------------- identity

def survivor_map(staff: DataFrame, reviews: DataFrame) -> DataFrame:
    """staff_id, survivor_id, merged for every staff row.

    A pair's decision is its latest review's; 'same' pairs between existing
    staff ids are linked and each linked group survives as its lowest id.
    """
    ids = staff.select("staff_id").where("staff_id IS NOT NULL").distinct()
    decided = latest_decisions(
        reviews, "staff_id", "candidate_id", "decision", ["reviewed_at", "review_id"]
    )
    confirmed = (
        decided.where(F.col("decision") == "same")
        .join(ids.withColumnRenamed("staff_id", "a"), "a", "left_semi")
        .join(ids.withColumnRenamed("staff_id", "b"), "b", "left_semi")
    )
    components = connected_components(confirmed)
    return (
        staff.select("staff_id")
        .join(components.withColumnRenamed("vertex", "staff_id"), "staff_id", "left")
        .select(
            "staff_id",
            F.coalesce("component", "staff_id").alias("survivor_id"),
        )
        .withColumn("merged", F.col("survivor_id") != F.col("staff_id"))
    )


def merge_people(staff: DataFrame, shifts: DataFrame, id_map: DataFrame):
    """(staff without absorbed records, shifts re-pointed to survivors)."""
    absorbed = id_map.where("merged").select("staff_id")
    return staff.join(absorbed, "staff_id", "left_anti"), repoint(shifts, id_map, "staff_id")


def identity_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, "identity_merge")
    staff, shifts = read_table(spark, data_dir, "staff"), read_table(spark, data_dir, "shifts")
    reviews = read_table(spark, data_dir, "identity_reviews")
    store.replace("staff_id_map", survivor_map(staff, reviews))
    id_map = store.read("staff_id_map")
    merged_staff, repointed = merge_people(staff, shifts, id_map)
    store.replace("staff_merged", merged_staff)
    store.replace("shifts_repointed", repointed)
    return id_map


IDENTITY_MERGE_SQL = """
WITH RECURSIVE
latest AS (
  SELECT least(staff_id, candidate_id) AS a, greatest(staff_id, candidate_id) AS b,
         arg_max(decision, (reviewed_at, review_id)) AS decision
  FROM identity_reviews GROUP BY 1, 2),
e AS (
  SELECT a, b FROM latest
  WHERE decision = 'same' AND a IN (SELECT staff_id FROM staff) AND b IN (SELECT staff_id FROM staff)),
u AS (SELECT a AS x, b AS y FROM e UNION SELECT b, a FROM e),
reach(v, c) AS (
  SELECT staff_id, staff_id FROM staff
  UNION
  SELECT u.y, r.c FROM reach r JOIN u ON u.x = r.v)
SELECT staff_id, min(c) AS survivor_id, min(c) <> staff_id AS merged
FROM reach JOIN staff ON staff.staff_id = reach.v GROUP BY staff_id
"""


# ---------------------------------------------------------------- the whole pipeline

RECHECKS = (
    "site_spelling_variants", "disguised_missing_text", "start_time_format", "rate_out_of_range",
    "hours_out_of_range", "invalid_overnight_flag", "duplicate_shift_records", "duplicate_shift_ids",
)


def mark_repeated_shifts(shifts: DataFrame, staff: DataFrame) -> DataFrame:
    """All shifts with ``_kept``: the first of those that share a person, date and start."""
    return mark_first_per_key(shifts, list(rules.SHIFT_BUSINESS_KEY), DEDUPE_ORDER, "_kept")


def clean_roster(
    staff: DataFrame,
    shifts: DataFrame,
    reviews: DataFrame,
    store: TableStore,
    flag_mapping: Mapping[int, int] | None = None,
    mark_repeats: Callable[[DataFrame, DataFrame], DataFrame] = mark_repeated_shifts,
):
    """Clean staff and shifts; write every removed row with its reason.

    Order: standardise site/role, recode placeholders, pad clock text,
    quarantine out-of-range rates (with their people's shifts), hours and
    clock text that is still not HH:MM, recode flags and reject invalid
    ones, merge confirmed people, and last drop repeated shift records.

    Each stage labels rows with a ``reason`` (null = kept); removed rows are
    written with their reason and the kept rows flow on. ``mark_repeats`` adds
    ``_kept`` to shifts, given the people they belong to. Returns (clean
    staff, clean shifts) as read back from the store.
    """
    staff = recode_placeholders(standardise_text(staff, STANDARDISED), rules.TEXT_COLUMNS)
    staff_reason = F.when(rules.violated(rules.rate_out_of_range()), F.lit("hourly_rate outside [20, 100]"))
    store.replace("staff_stage", _labelled(staff.withColumn("reason", staff_reason)), partition_by=["kept"])
    staff_stage = store.read("staff_stage")
    staff_kept = staff_stage.where("kept").drop("kept", "reason")
    gone = staff_stage.where("NOT kept").select("staff_id").distinct().withColumn("_gone", F.lit(True))

    shifts = pad_clock_text(shifts, "start_time")
    recoded = recode_flag(shifts, "is_overnight", rules.VALID_FLAGS, flag_mapping or {})
    shift_reason = (
        F.when(F.col("_gone"), F.lit("staff quarantined"))
        .when(rules.violated(rules.hours_out_of_range()), F.lit("hours outside (0, 16]"))
        .when(rules.violated(rules.start_time_misformatted()), F.lit("start_time not HH:MM"))
        .when(~F.col("accepted"), F.lit("invalid is_overnight"))
    )
    # The shift labels are row-local plus a join with the (small) set of
    # quarantined people, so the kept side is recomputed from the scan rather
    # than written: only the removed rows are materialised here, and the
    # fact table is written once, after de-duplication.
    stage = recoded.join(gone, "staff_id", "left").withColumn("reason", shift_reason)
    stage = stage.select(*SHIFT_COLUMNS, "reason")
    store.replace("shifts_set_aside", stage.where(F.col("reason").isNotNull()))

    store.replace("staff_id_map", survivor_map(staff_kept, reviews))
    id_map = store.read("staff_id_map")
    kept_shifts = stage.where(F.col("reason").isNull()).select(*SHIFT_COLUMNS)
    merged_staff, repointed = merge_people(staff_kept, kept_shifts, id_map)
    store.replace("staff_clean", merged_staff.select(*STAFF_COLUMNS))
    marked = mark_repeats(repointed, merged_staff).withColumnRenamed("_kept", "kept")
    store.replace("shifts_deduplicated", marked, partition_by=["kept"])
    dedup = store.read("shifts_deduplicated")
    removed = store.read("shifts_set_aside").unionByName(
        dedup.where("NOT kept").select(*SHIFT_COLUMNS, F.lit("repeated shift record").alias("reason"))
    )
    store.replace("shifts_removed", removed)
    store.replace("staff_removed", staff_stage.where("NOT kept").select(*STAFF_COLUMNS, "reason"))
    return store.read("staff_clean"), dedup.where("kept").select(*SHIFT_COLUMNS)


def _labelled(df: DataFrame) -> DataFrame:
    return df.withColumn("kept", F.col("reason").isNull())


def recheck(before: DataFrame, after: DataFrame) -> DataFrame:
    b = before.where(F.col("check_name").isin(*RECHECKS)).select("check_name", F.col("rows").alias("before"))
    a = after.where(F.col("check_name").isin(*RECHECKS)).select("check_name", F.col("rows").alias("after"))
    return b.join(a, "check_name")


def roster_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, "roster_cleaning")
    staff, shifts = read_table(spark, data_dir, "staff"), read_table(spark, data_dir, "shifts")
    reviews = read_table(spark, data_dir, "identity_reviews")
    clean_staff, clean_shifts = clean_roster(staff, shifts, reviews, store)
    # Recoded placeholders are nulls, which are therefore not counted here.
    before = check_counts(staff, shifts, RECHECKS, count_nulls=False)
    after = check_counts(clean_staff, clean_shifts, RECHECKS, count_nulls=False)
    store.replace("rechecks", recheck(before, after))
    return store.read("rechecks")
