"""Profiling the stored roster: can the tables be trusted?

Checks for repeated keys and people, missing and disguised-missing values,
impossible ranges, broken relationships, contradictory fields and clock
formats. Each returns either a summary row, a frequency table or the
offending rows, and runs as a handful of scans with partial aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftwise.functions import blank_looking, day_minutes, is_finite, normalised_text
from shiftwise.operators.contracts import audit
from shiftwise.operators.gates import spread
from shiftwise.operators.intervals import overlapping_pair_counts
from shiftwise.operators.near_text import one_slip_pairs
from shiftwise.operators.profiling import (
    join_row_counts, key_summary, orphans, per_column_counts, repeated_keys, stack_tables,
    value_frequencies,
)
from shiftwise.plans import rules
from shiftwise.plans.analysis import HOUR_SQL
from shiftwise.sources import read_table
from shiftwise.sources.tables import SHIFT_COLUMNS, STAFF_COLUMNS


def _tables(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "staff"), read_table(spark, data_dir, "shifts")


# ---------------------------------------------------------------- counts and keys

def row_counts(tables: Mapping[str, DataFrame], expected: Mapping[str, int | None]) -> DataFrame:
    parts = {
        name: df.agg(F.count(F.lit(1)).alias("rows")).select(
            "rows", F.lit(expected.get(name)).cast("bigint").alias("expected")
        )
        for name, df in tables.items()
    }
    return stack_tables(parts).withColumn("matches", F.col("rows") == F.col("expected"))


def roster_row_counts(
    spark: SparkSession, data_dir: str, expected: Mapping[str, int | None] | None = None
) -> DataFrame:
    """Rows per roster table against caller-given expected counts."""
    staff, shifts = _tables(spark, data_dir)
    return row_counts({"staff": staff, "shifts": shifts}, expected or {})


ROSTER_ROW_COUNTS_SQL = """
SELECT 'staff' AS table_name, count(*) AS rows, CAST(NULL AS BIGINT) AS expected, CAST(NULL AS BOOLEAN) AS matches FROM staff
UNION ALL
SELECT 'shifts', count(*), NULL, NULL FROM shifts
"""


def key_uniqueness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    staff, shifts = _tables(spark, data_dir)
    parts = {
        "staff.staff_id": key_summary(staff, ["staff_id"]),
        "shifts.shift_id": key_summary(shifts, ["shift_id"]),
        "shifts.business_key": key_summary(shifts, list(rules.SHIFT_BUSINESS_KEY)),
    }
    return stack_tables(parts, label="key_name")


KEY_UNIQUENESS_SUMMARY_SQL = """
SELECT 'staff.staff_id' AS key_name, count(*) AS rows, count(DISTINCT staff_id) + max(CASE WHEN staff_id IS NULL THEN 1 ELSE 0 END) AS distinct_keys FROM staff
UNION ALL
SELECT 'shifts.shift_id', count(*), count(DISTINCT shift_id) + max(CASE WHEN shift_id IS NULL THEN 1 ELSE 0 END) FROM shifts
UNION ALL
SELECT 'shifts.business_key', count(*), (SELECT count(*) FROM (SELECT DISTINCT staff_id, shift_date, start_time FROM shifts)) FROM shifts
"""


def duplicate_shift_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    _, shifts = _tables(spark, data_dir)
    return repeated_keys(shifts, ["shift_id"])


DUPLICATE_SHIFT_IDS_SQL = (
    "SELECT shift_id, count(*) AS times_seen FROM shifts GROUP BY shift_id HAVING count(*) > 1"
)


def duplicate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name pairs (exact, null a value) held by more than one staff row."""
    staff, _ = _tables(spark, data_dir)
    return (
        staff.groupBy(*rules.PERSON_KEY)
        .agg(
            F.count(F.lit(1)).alias("times_seen"),
            F.sort_array(F.collect_list("staff_id")).alias("staff_ids"),
        )
        .where(F.col("times_seen") > 1)
    )


DUPLICATE_PEOPLE_SQL = """
SELECT first_name, last_name, count(*) AS times_seen, list_sort(list(staff_id)) AS staff_ids
FROM staff GROUP BY first_name, last_name HAVING count(*) > 1
"""


def duplicate_shift_records(spark: SparkSession, data_dir: str) -> DataFrame:
    _, shifts = _tables(spark, data_dir)
    return repeated_keys(shifts, list(rules.SHIFT_BUSINESS_KEY))


DUPLICATE_SHIFT_RECORDS_SQL = """
SELECT staff_id, shift_date, start_time, count(*) AS times_seen FROM shifts
GROUP BY staff_id, shift_date, start_time HAVING count(*) > 1
"""


# ---------------------------------------------------------------- missing values

def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of staff and shifts: table rows and non-null values."""
    staff, shifts = _tables(spark, data_dir)
    parts = []
    for name, df, cols in (("staff", staff, STAFF_COLUMNS), ("shifts", shifts, SHIFT_COLUMNS)):
        wide = df.agg(F.count(F.lit(1)).alias("rows"), *(F.count(c).alias(c) for c in cols))
        long = wide.unpivot(["rows"], list(cols), "column_name", "present")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name", "rows", "present"))
    return parts[0].unionByName(parts[1])


COLUMN_COMPLETENESS_SQL = " UNION ALL ".join(
    [f"SELECT 'staff' AS table_name, '{c}' AS column_name, count(*) AS rows, count({c}) AS present FROM staff"
     for c in STAFF_COLUMNS]
    + [f"SELECT 'shifts', '{c}', count(*), count({c}) FROM shifts" for c in SHIFT_COLUMNS]
)


def disguised_missing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text column of staff: values that are null or only look filled."""
    staff, _ = _tables(spark, data_dir)
    return per_column_counts(
        staff, rules.TEXT_COLUMNS, lambda c: F.count_if(blank_looking(c)), "blank_looking"
    )


DISGUISED_MISSING_TEXT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR upper(trim({c})) IN ('', 'N/A', 'NA', 'UNKNOWN', 'NULL', '-')) AS blank_looking FROM staff"
    for c in rules.TEXT_COLUMNS
)


def zero_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zeros that may stand for a missing number (-0.0 counts, NaN does not)."""
    staff, shifts = _tables(spark, data_dir)
    def zeros(c):
        return F.count_if(c == 0)

    return per_column_counts(staff, ["hourly_rate"], zeros, "zeros").select(
        F.concat(F.lit("staff."), "column_name").alias("column_name"), "zeros"
    ).unionByName(
        per_column_counts(shifts, ["hours", "is_overnight"], zeros, "zeros").select(
            F.concat(F.lit("shifts."), "column_name").alias("column_name"), "zeros"
        )
    )


ZERO_VALUES_SQL = """
SELECT 'staff.hourly_rate' AS column_name, count(*) FILTER (WHERE hourly_rate = 0) AS zeros FROM staff
UNION ALL SELECT 'shifts.hours', count(*) FILTER (WHERE hours = 0) FROM shifts
UNION ALL SELECT 'shifts.is_overnight', count(*) FILTER (WHERE is_overnight = 0) FROM shifts
"""


# ---------------------------------------------------------------- ranges

def _ranges(df: DataFrame, table: str, number: str, date: str) -> DataFrame:
    """One scan of ``df``: min/max/mean of a number and min/max of a date text."""
    n, d = F.col(number), F.col(date)
    agg = df.agg(
        F.min(n).alias("n_min"), F.max(n).alias("n_max"), F.avg(n).alias("n_mean"),
        F.min(d).alias("d_min"), F.max(d).alias("d_max"),
    )
    rows = F.array(
        F.struct(
            F.lit(f"{table}.{number}").alias("column_name"),
            F.col("n_min").cast("string").alias("min_value"),
            F.col("n_max").cast("string").alias("max_value"),
            F.col("n_mean").alias("mean_value"),
        ),
        F.struct(
            F.lit(f"{table}.{date}").alias("column_name"),
            F.col("d_min").alias("min_value"),
            F.col("d_max").alias("max_value"),
            F.lit(None).cast("double").alias("mean_value"),
        ),
    )
    return agg.select(F.inline(rows))


def value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max and mean of rates and hours; text min and max of the dates."""
    staff, shifts = _tables(spark, data_dir)
    return _ranges(staff, "staff", "hourly_rate", "start_date").unionByName(
        _ranges(shifts, "shifts", "hours", "shift_date")
    )


_NUM_TEXT = "CASE WHEN isnan({x}) THEN 'NaN' ELSE CAST({x} AS VARCHAR) END"
VALUE_RANGES_SQL = f"""
SELECT 'staff.hourly_rate' AS column_name, {_NUM_TEXT.format(x='min(hourly_rate)')} AS min_value,
       {_NUM_TEXT.format(x='max(hourly_rate)')} AS max_value, avg(hourly_rate) AS mean_value FROM staff
UNION ALL SELECT 'staff.start_date', min(start_date), max(start_date), NULL FROM staff
UNION ALL SELECT 'shifts.hours', {_NUM_TEXT.format(x='min(hours)')}, {_NUM_TEXT.format(x='max(hours)')}, avg(hours) FROM shifts
UNION ALL SELECT 'shifts.shift_date', min(shift_date), max(shift_date), NULL FROM shifts
"""


def out_of_range_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours outside (0, 16] and rates outside [20, 100], one row per violation."""
    staff, shifts = _tables(spark, data_dir)
    bad_hours = shifts.where(rules.hours_out_of_range()).select(
        F.lit("shifts").alias("table_name"), F.col("shift_id").alias("row_id"),
        F.lit("hours").alias("column_name"), F.col("hours").alias("value"),
    )
    bad_rates = staff.where(rules.rate_out_of_range()).select(
        F.lit("staff").alias("table_name"), F.col("staff_id").alias("row_id"),
        F.lit("hourly_rate").alias("column_name"), F.col("hourly_rate").alias("value"),
    )
    return bad_hours.unionByName(bad_rates)


OUT_OF_RANGE_ROWS_SQL = """
SELECT 'shifts' AS table_name, shift_id AS row_id, 'hours' AS column_name, hours AS value
FROM shifts WHERE NOT (hours > 0 AND hours <= 16)
UNION ALL
SELECT 'staff', staff_id, 'hourly_rate', hourly_rate FROM staff WHERE NOT (hourly_rate >= 20 AND hourly_rate <= 100)
"""


# ---------------------------------------------------------------- categories

def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every stored role, site and overnight flag value."""
    staff, shifts = _tables(spark, data_dir)
    parts = [
        value_frequencies(staff.select(F.col("role").alias("value")), "value").withColumn("column_name", F.lit("role")),
        value_frequencies(staff.select(F.col("site").alias("value")), "value").withColumn("column_name", F.lit("site")),
        value_frequencies(
            shifts.select(F.col("is_overnight").cast("string").alias("value")), "value"
        ).withColumn("column_name", F.lit("is_overnight")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("column_name", "value", "times_seen")


CATEGORY_FREQUENCIES_SQL = """
SELECT 'role' AS column_name, role AS value, count(*) AS times_seen FROM staff GROUP BY role
UNION ALL SELECT 'site', site, count(*) FROM staff GROUP BY site
UNION ALL SELECT 'is_overnight', CAST(is_overnight AS VARCHAR), count(*) FROM shifts GROUP BY is_overnight
"""


def spelling_variant_counts(df: DataFrame, column: str) -> DataFrame:
    """Distinct raw texts against distinct normalised texts of a column.

    The column is first reduced to its distinct values (one shuffle, partial
    aggregation), so the second distinct count runs over a small set.
    """
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    return values.agg(
        F.count(F.lit(1)).alias("raw_values"),
        F.count_distinct(normalised_text(F.col(column))).alias("normalised_values"),
    )


def site_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    staff, _ = _tables(spark, data_dir)
    return spelling_variant_counts(staff, "site")


SITE_SPELLING_VARIANTS_SQL = """
SELECT count(DISTINCT site) AS raw_values, count(DISTINCT upper(trim(site))) AS normalised_values FROM staff
"""


# ---------------------------------------------------------------- relationships

def orphan_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    staff, shifts = _tables(spark, data_dir)
    return orphans(shifts, staff, "staff_id").agg(
        F.count(F.lit(1)).alias("orphan_rows"), F.sum("hours").alias("orphan_hours")
    )


ORPHAN_SHIFTS_SQL = """
SELECT count(*) AS orphan_rows, CAST(sum(hours) AS DOUBLE) AS orphan_hours FROM shifts sh
WHERE sh.staff_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff st WHERE st.staff_id = sh.staff_id)
"""


def join_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    staff, shifts = _tables(spark, data_dir)
    return join_row_counts(shifts.select("staff_id"), staff.select("staff_id"), "staff_id")


JOIN_RECONCILIATION_SQL = """
SELECT (SELECT count(*) FROM shifts) AS before,
       (SELECT count(*) FROM shifts sh JOIN staff st ON sh.staff_id = st.staff_id) AS after
"""


# ---------------------------------------------------------------- formats and cross-field rules

def start_time_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    _, shifts = _tables(spark, data_dir)
    return shifts.groupBy(F.length("start_time").cast("int").alias("characters")).agg(
        F.count(F.lit(1)).alias("times_seen")
    )


START_TIME_LENGTH_HISTOGRAM_SQL = """
SELECT CAST(length(start_time) AS INTEGER) AS characters, count(*) AS times_seen FROM shifts GROUP BY 1
"""

_FLAG_COLUMNS = ("shift_id", "staff_id", "shift_date", "start_time", "is_overnight")


def overnight_flag_early_start(spark: SparkSession, data_dir: str) -> DataFrame:
    _, shifts = _tables(spark, data_dir)
    return shifts.where(rules.overnight_flag_early_start()).select(*_FLAG_COLUMNS)


OVERNIGHT_FLAG_EARLY_START_SQL = f"""
SELECT shift_id, staff_id, shift_date, start_time, is_overnight FROM shifts
WHERE is_overnight = 1 AND {HOUR_SQL.format(c='start_time')} < 12
"""


def day_flag_late_start(spark: SparkSession, data_dir: str) -> DataFrame:
    _, shifts = _tables(spark, data_dir)
    return shifts.where(rules.day_flag_late_start()).select(*_FLAG_COLUMNS)


DAY_FLAG_LATE_START_SQL = f"""
SELECT shift_id, staff_id, shift_date, start_time, is_overnight FROM shifts
WHERE is_overnight = 0 AND {HOUR_SQL.format(c='start_time')} >= 22
"""


def invalid_overnight_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    _, shifts = _tables(spark, data_dir)
    return shifts.where(rules.invalid_overnight_flag()).select("shift_id", "staff_id", "is_overnight")


INVALID_OVERNIGHT_FLAG_SQL = """
SELECT shift_id, staff_id, is_overnight FROM shifts WHERE is_overnight IS NOT NULL AND is_overnight NOT IN (0, 1)
"""


def shift_span_overrun(spark: SparkSession, data_dir: str) -> DataFrame:
    _, shifts = _tables(spark, data_dir)
    return shifts.where(rules.span_overrun()).select(
        "shift_id", "staff_id", "shift_date", "start_time", "hours"
    )


SHIFT_SPAN_OVERRUN_SQL = f"""
SELECT shift_id, staff_id, shift_date, start_time, hours FROM shifts
WHERE {HOUR_SQL.format(c='start_time')} + hours > 30
"""


# ---------------------------------------------------------------- constraints

def constraint_violations(staff: DataFrame, shifts: DataFrame) -> DataFrame:
    """Violations of every declared roster constraint, zero when none.

    Primary key: rows whose key is null or shared with another row. Not null:
    null cells (empty text and NaN are values). Foreign key: shifts with a
    non-null staff_id that no staff row holds.
    """
    parents = {"staff": staff}
    return audit(rules.STAFF_CONTRACT, staff, parents).unionByName(
        audit(rules.SHIFTS_CONTRACT, shifts, parents)
    )


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    staff, shifts = _tables(spark, data_dir)
    return constraint_violations(staff, shifts)


def _pk_sql(table: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, 'primary_key' AS constraint_type, '{key}' AS column_name, "
        f"CAST(coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) AS violations "
        f"FROM (SELECT {key} AS k, count(*) AS n FROM {table} GROUP BY {key})"
    )


CONSTRAINT_AUDIT_SQL = " UNION ALL ".join(
    [_pk_sql("staff", "staff_id")]
    + [f"SELECT 'staff', 'not_null', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM staff" for c in STAFF_COLUMNS[1:]]
    + [_pk_sql("shifts", "shift_id")]
    + [f"SELECT 'shifts', 'not_null', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM shifts" for c in SHIFT_COLUMNS[1:]]
    + ["SELECT 'shifts', 'foreign_key', 'staff_id', count(*) FROM shifts sh WHERE sh.staff_id IS NOT NULL "
       "AND NOT EXISTS (SELECT 1 FROM staff st WHERE st.staff_id = sh.staff_id)"]
)


# ---------------------------------------------------------------- overlaps

def _timed_shifts(shifts: DataFrame, *others: str) -> DataFrame:
    iso = F.col("shift_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    day = F.unix_date(F.when(iso, F.col("shift_date")).try_cast("date"))
    h = F.col("hours")
    start = day.cast("bigint") * 1440 + day_minutes(F.col("start_time"))
    return shifts.where(F.col("staff_id").isNotNull() & is_finite(h) & (h > 0)).select(
        "staff_id", "shift_id", *others, start.alias("start_minute"), h.alias("hours"))


def _once_each(timed: DataFrame) -> DataFrame:
    return timed.distinct().withColumn("end_minute", F.col("start_minute") + F.col("hours") * 60.0)


def countable_shift_intervals(shifts: DataFrame, *others: str) -> DataFrame:
    """One row per distinct shift id with a staff id and a finite, positive
    length: staff_id, shift_id, start and end in minutes since 1970-01-01, and
    ``others``, further columns to keep.
    The start (and so the end) is null unless the date is an ISO
    yyyy-mm-dd date and the clock text is a valid H:MM or HH:MM."""
    return _once_each(_timed_shifts(shifts, *others))


def intervals_by_person(shifts: DataFrame) -> list[DataFrame]:
    """``countable_shift_intervals`` in tables that share no person.

    Nearly every shift is distinct, so Spark would fill a task's memory with
    them before the shuffle, to no avail. Here people are shuffled first: the
    first table has each of them in one task, and what follows per person
    shuffles nothing. A second has people with very many shifts, if any.
    """
    return [_once_each(part) for part in spread(_timed_shifts(shifts), ["staff_id"]) if part is not None]


def overlapping_shifts_per_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person, the pairs of their shifts whose worked time overlaps."""
    _, shifts = _tables(spark, data_dir)
    counts = reduce(DataFrame.unionByName, [
        overlapping_pair_counts(part, "staff_id", "start_minute", "end_minute") for part in intervals_by_person(shifts)])
    return counts.where(F.col("overlapping_pairs") > 0).select(
        "staff_id", F.col("intervals").alias("shifts"), "overlapping_pairs"
    )


# Shifts with a known start (in minutes) and a positive length, once each.
COUNTED_SHIFTS_SQL = """
  SELECT DISTINCT staff_id, shift_id,
         (date_diff('day', DATE '1970-01-01', TRY_CAST(shift_date AS DATE)) * 1440
          + CAST(split_part(trim(start_time), ':', 1) AS BIGINT) * 60
          + CAST(split_part(trim(start_time), ':', 2) AS BIGINT)) AS s,
         hours
  FROM shifts
  WHERE staff_id IS NOT NULL AND regexp_full_match(shift_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_CAST(shift_date AS DATE) IS NOT NULL
    AND regexp_full_match(trim(start_time), '[0-9]{1,2}:[0-9]{2}')
    AND CAST(split_part(trim(start_time), ':', 1) AS INTEGER) <= 23
    AND CAST(split_part(trim(start_time), ':', 2) AS INTEGER) <= 59
    AND isfinite(hours) AND hours > 0"""

# Brute force: every pair of distinct counted shifts of one person.
OVERLAPPING_SHIFTS_PER_STAFF_SQL = """
WITH c AS (
""" + COUNTED_SHIFTS_SQL + """),
i AS (SELECT staff_id, shift_id, s, s + hours * 60.0 AS e FROM c),
n AS (SELECT staff_id, count(*) AS shifts FROM i GROUP BY staff_id),
p AS (SELECT a.staff_id, count(*) AS overlapping_pairs FROM i a JOIN i b
        ON a.staff_id = b.staff_id AND a.shift_id < b.shift_id AND a.s < b.e AND b.s < a.e
      GROUP BY a.staff_id)
SELECT n.staff_id, n.shifts, p.overlapping_pairs FROM n JOIN p ON n.staff_id = p.staff_id
"""


def short_rest_breaks(spark: SparkSession, data_dir: str, min_rest: float = 10.0) -> DataFrame:
    """People who start work less than ``min_rest`` hours after their last
    stretch of work ended.

    Shifts that overlap or touch form one stretch. Shifts over 16 hours are
    entry errors and do not count. Per person only the latest end of each
    distinct start time meets in one task, so copies add nothing to it.
    """
    _, shifts = _tables(spark, data_dir)
    starts = reduce(DataFrame.unionByName, [
        part.groupBy("staff_id", "start_minute").agg(F.max("end_minute").alias("end_minute"))
        for part in intervals_by_person(shifts.where(F.col("hours") <= 16))])
    before = Window.partitionBy("staff_id").orderBy("start_minute").rowsBetween(Window.unboundedPreceding, -1)
    rest = (F.col("start_minute") - F.max("end_minute").over(before)) / 60
    began = F.expr("timestamp_ntz '1970-01-01 00:00:00' + start_minute * interval '1' minute")
    return (
        starts.where(F.col("start_minute").isNotNull())
        .select("staff_id", began.alias("next_start"), rest.alias("rest_hours"))
        .where((F.col("rest_hours") > 0) & (F.col("rest_hours") < min_rest))
    )


# Brute force: a stretch begins where no earlier shift reaches.
SHORT_REST_BREAKS_SQL = """
WITH c AS (""" + COUNTED_SHIFTS_SQL + """ AND hours <= 16),
i AS (SELECT DISTINCT staff_id, s, s + hours * 60.0 AS e FROM c),
b AS (SELECT a.staff_id, a.s, max(p.e) AS reach FROM (SELECT DISTINCT staff_id, s FROM i) a
      JOIN i p ON p.staff_id = a.staff_id AND p.s < a.s GROUP BY a.staff_id, a.s)
SELECT staff_id, TIMESTAMP '1970-01-01' + to_minutes(s) AS next_start, (s - reach) / 60 AS rest_hours
FROM b WHERE reach < s AND (s - reach) / 60 < 10
"""


def near_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different names that one typing slip turns into each other,
    with the number of staff rows bearing each."""
    staff, _ = _tables(spark, data_dir)
    first, last = F.col("first_name"), F.col("last_name")
    names = (
        staff.where(~blank_looking(first) & ~blank_looking(last))
        .groupBy(F.concat_ws(" ", normalised_text(first), normalised_text(last)).alias("name"))
        .agg(F.count(F.lit(1)).alias("staff"))
    )
    # The names grow with the staff table, so they are shuffled, not broadcast.
    sides = [names.select(F.col("name").alias(f"name_{s}"), F.col("staff").alias(f"staff_{s}")).hint("merge") for s in "ab"]
    return one_slip_pairs(names, "name").join(sides[0], "name_a").join(sides[1], "name_b").select(
        "name_a", "name_b", "staff_a", "staff_b")
