"""Analyst questions over the roster: counts, totals, filters, joins,
subqueries, bands and rankings.

Every function reads the stored tables from ``data_dir`` and returns a lazy
DataFrame. Values are taken exactly as stored: text is compared byte for byte
(case and spaces matter), a null is a group of its own when grouping, and NaN
behaves as a number above every other (it sorts last ascending, passes ``>``
tests and turns any sum containing it into NaN). Money is summed exactly.

The ``*_SQL`` constants state each result in plain SQL over the same tables;
the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.functions import (
    above, clock_hour, exact_decimal, exact_mean, is_finite, round_half_away, wildcard_regex,
)
from shiftwise.operators.relational import attach_scalars, not_in, ranked_limit, rows_at_max
from shiftwise.sources import read_table

# SQL spelling of the start hour rule: whole number before the first ':'.
HOUR_SQL = (
    "CASE WHEN instr({c}, ':') > 0 AND regexp_full_match(trim(split_part({c}, ':', 1)), '[0-9]+') "
    "THEN TRY_CAST(trim(split_part({c}, ':', 1)) AS INTEGER) END"
)


def _staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff")


def _shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shifts")


def hours_by_staff(shifts: DataFrame) -> DataFrame:
    """Per staff_id on shifts (null key dropped): shifts, total hours (NaN
    makes NaN, null when none), exact decimal sum and count of finite hours.

    This is the pre-aggregate every per-person or per-site question starts
    from: it shrinks the fact table to one row per person before any join.
    """
    h = F.col("hours")
    return (
        shifts.where(F.col("staff_id").isNotNull())
        .groupBy("staff_id")
        .agg(
            F.count(F.lit(1)).alias("shifts"),
            F.sum(h).alias("total_hours"),
            F.sum(exact_decimal(h)).cast("decimal(20,6)").alias("finite_hours_exact"),
            F.count(exact_decimal(h)).alias("finite_rows"),
            F.sum(F.when(is_finite(h), h)).alias("finite_hours"),
        )
    )


# ---------------------------------------------------------------- aggregates

def shift_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All shift rows and rows with an hours value (NaN counts as present)."""
    return _shifts(spark, data_dir).agg(
        F.count(F.lit(1)).alias("all_rows"), F.count("hours").alias("with_hours")
    )


SHIFT_COUNTS_SQL = "SELECT count(*) AS all_rows, count(hours) AS with_hours FROM shifts"


def total_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of hours over every shift row; NaN anywhere makes it NaN."""
    return _shifts(spark, data_dir).agg(F.sum("hours").alias("total_hours"))


TOTAL_HOURS_SQL = "SELECT CAST(sum(hours) AS DOUBLE) AS total_hours FROM shifts"


def mean_hourly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rate as a double, and the exact mean rounded half away to cents."""
    r = F.col("hourly_rate")
    return _staff(spark, data_dir).agg(
        F.avg(r).alias("mean_rate"),
        exact_mean(r, 2, "decimal(12,2)").alias("mean_rate_cents"),
    )


# Exact mean in integer micro-units, rounded half away from zero to cents.
MEAN_HOURLY_RATE_SQL = """
WITH s AS (
  SELECT avg(hourly_rate) AS mean_rate,
         sum(CAST(round(hourly_rate * 1000000) AS HUGEINT)) FILTER (WHERE isfinite(hourly_rate)) AS total_micro,
         count(*) FILTER (WHERE isfinite(hourly_rate)) AS n
  FROM staff)
SELECT mean_rate,
       CAST(CAST(sign(total_micro) * ((2 * abs(total_micro) + n * 10000) // (2 * n * 10000)) AS DECIMAL(18,0))
            * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(12,2)) AS mean_rate_cents
FROM s
"""


def rate_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staff(spark, data_dir).agg(
        F.min("hourly_rate").alias("min_rate"), F.max("hourly_rate").alias("max_rate")
    )


RATE_MIN_MAX_SQL = "SELECT min(hourly_rate) AS min_rate, max(hourly_rate) AS max_rate FROM staff"


def distinct_staff_rostered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count of different non-null staff ids on shifts, orphans included."""
    return _shifts(spark, data_dir).agg(F.count_distinct("staff_id").alias("staff_rostered"))


DISTINCT_STAFF_ROSTERED_SQL = "SELECT count(DISTINCT staff_id) AS staff_rostered FROM shifts"


def staff_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staff(spark, data_dir).groupBy("site").agg(F.count(F.lit(1)).alias("staff_count"))


STAFF_PER_SITE_SQL = "SELECT site, count(*) AS staff_count FROM staff GROUP BY site"


def mean_rate_per_site(spark: SparkSession, data_dir: str, more_than: float | None = None) -> DataFrame:
    """Headcount and mean hourly rate per stored site value; with
    ``more_than``, only sites whose mean exceeds it. Rates that are null or
    not finite do not count towards the mean."""
    rate = F.when(is_finite(F.col("hourly_rate")), F.col("hourly_rate"))
    sites = _staff(spark, data_dir).groupBy("site").agg(F.count(F.lit(1)).alias("staff_count"), F.avg(rate).alias("mean_rate"))
    return sites if more_than is None else sites.where(F.col("mean_rate") > more_than)


MEAN_RATE_PER_SITE_SQL = """
SELECT site, count(*) AS staff_count, avg(hourly_rate) FILTER (WHERE isfinite(hourly_rate)) AS mean_rate
FROM staff GROUP BY site
"""


def staff_hours_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staff id on shifts (null is one group): shifts, total and mean hours."""
    return _shifts(spark, data_dir).groupBy("staff_id").agg(
        F.count(F.lit(1)).alias("shifts"),
        F.sum("hours").alias("total_hours"),
        F.avg("hours").alias("mean_hours"),
    )


STAFF_HOURS_SUMMARY_SQL = """
SELECT staff_id, count(*) AS shifts, CAST(sum(hours) AS DOUBLE) AS total_hours,
       avg(hours) AS mean_hours
FROM shifts GROUP BY staff_id
"""


def staff_per_site_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staff(spark, data_dir).groupBy("site", "role").agg(
        F.count(F.lit(1)).alias("staff_count")
    )


STAFF_PER_SITE_ROLE_SQL = (
    "SELECT site, role, count(*) AS staff_count FROM staff GROUP BY site, role"
)


def length_band(hours):
    """First true rule wins; null falls to the last band, NaN to the first."""
    return (
        F.when(hours >= 8.5, "Long").when(hours >= 6, "Standard").otherwise("Short")
    )


def shifts_per_length_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _shifts(spark, data_dir)
        .groupBy(length_band(F.col("hours")).alias("length_band"))
        .agg(F.count(F.lit(1)).alias("shifts"))
    )


SHIFTS_PER_LENGTH_BAND_SQL = """
SELECT CASE WHEN hours >= 8.5 THEN 'Long' WHEN hours >= 6 THEN 'Standard' ELSE 'Short' END AS length_band,
       count(*) AS shifts
FROM shifts GROUP BY 1
"""


def staff_over_hours_threshold(
    spark: SparkSession, data_dir: str, threshold: float = 300.0
) -> DataFrame:
    """Staff ids whose total hours exceed ``threshold`` (tested unrounded),
    reported rounded half away to one place."""
    totals = hours_by_staff(_shifts(spark, data_dir))
    return totals.where(F.col("total_hours") > threshold).select(
        "staff_id", F.round("total_hours", 1).alias("total_hours")
    )


STAFF_OVER_HOURS_THRESHOLD_SQL = """
SELECT staff_id,
       CASE WHEN isnan(total) THEN total
            ELSE CAST(round(CAST(total AS DECIMAL(38,10)), 1) AS DOUBLE) END AS total_hours
FROM (SELECT staff_id, sum(hours) AS total FROM shifts WHERE staff_id IS NOT NULL GROUP BY staff_id)
WHERE total > 300.0
"""


def overnight_hours_by_staff(
    spark: SparkSession, data_dir: str, min_shifts: int = 20
) -> DataFrame:
    return (
        _shifts(spark, data_dir)
        .where((F.col("is_overnight") == 1) & F.col("staff_id").isNotNull())
        .groupBy("staff_id")
        .agg(
            F.count(F.lit(1)).alias("overnight_shifts"),
            F.sum("hours").alias("overnight_hours"),
        )
        .where(F.col("overnight_shifts") > min_shifts)
    )


OVERNIGHT_HOURS_BY_STAFF_SQL = """
SELECT staff_id, count(*) AS overnight_shifts, CAST(sum(hours) AS DOUBLE) AS overnight_hours
FROM shifts WHERE is_overnight = 1 AND staff_id IS NOT NULL
GROUP BY staff_id HAVING count(*) > 20
"""


def hours_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifts and hours per stored home site of the person who worked them."""
    per_person = hours_by_staff(_shifts(spark, data_dir))
    return (
        per_person.join(_staff(spark, data_dir).select("staff_id", "site"), "staff_id")
        .groupBy("site")
        .agg(F.sum("shifts").alias("shifts"), F.sum("total_hours").alias("hours"))
    )


HOURS_PER_SITE_SQL = """
SELECT st.site, count(*) AS shifts, CAST(sum(sh.hours) AS DOUBLE) AS hours
FROM shifts sh JOIN staff st ON sh.staff_id = st.staff_id GROUP BY st.site
"""


def hours_per_staff_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total hours for every staff record; 0.0 when there are none."""
    totals = hours_by_staff(_shifts(spark, data_dir)).select("staff_id", "total_hours")
    return _staff(spark, data_dir).join(totals, "staff_id", "left").select(
        "staff_id",
        "first_name",
        "last_name",
        F.coalesce("total_hours", F.lit(0.0)).alias("total_hours"),
    )


HOURS_PER_STAFF_ZERO_FILL_SQL = """
SELECT st.staff_id, st.first_name, st.last_name, coalesce(t.total, 0.0) AS total_hours
FROM staff st LEFT JOIN (SELECT staff_id, sum(hours) AS total FROM shifts GROUP BY staff_id) t
  ON st.staff_id = t.staff_id
"""


def shift_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All, overnight and day counts in one pass; other flags count in all only."""
    flag = F.col("is_overnight")
    return _shifts(spark, data_dir).agg(
        F.count(F.lit(1)).alias("all_shifts"),
        F.count_if(flag == 1).alias("overnight"),
        F.count_if(flag == 0).alias("day_shifts"),
    )


SHIFT_TYPE_COUNTS_SQL = """
SELECT count(*) AS all_shifts, count(*) FILTER (WHERE is_overnight = 1) AS overnight,
       count(*) FILTER (WHERE is_overnight = 0) AS day_shifts
FROM shifts
"""


def site_shift_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per home site, how many overnight and day shifts its people worked."""
    per_person = _shifts(spark, data_dir).where(F.col("staff_id").isNotNull()).groupBy("staff_id").agg(
        F.count_if(F.col("is_overnight") == 1).alias("overnight"), F.count_if(F.col("is_overnight") == 0).alias("day"))
    return per_person.join(_staff(spark, data_dir).select("staff_id", "site"), "staff_id").groupBy("site").agg(
        F.sum("overnight").alias("overnight_shifts"), F.sum("day").alias("day_shifts"))


SITE_SHIFT_TYPE_COUNTS_SQL = """
SELECT st.site, count(*) FILTER (WHERE sh.is_overnight = 1) AS overnight_shifts,
       count(*) FILTER (WHERE sh.is_overnight = 0) AS day_shifts
FROM shifts sh JOIN staff st ON sh.staff_id = st.staff_id GROUP BY st.site
"""


def site_shift_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, overnight and day hours side by side (flags other than 0/1 ignored)."""
    per_person = (
        _shifts(spark, data_dir)
        .where(F.col("staff_id").isNotNull())
        .groupBy("staff_id")
        .pivot("is_overnight", [1, 0])
        .agg(F.sum("hours"))
        .withColumnsRenamed({"1": "overnight", "0": "day"})
    )
    return (
        per_person.join(_staff(spark, data_dir).select("staff_id", "site"), "staff_id")
        .groupBy("site")
        .agg(
            F.coalesce(F.sum("overnight"), F.lit(0.0)).alias("overnight_hours"),
            F.coalesce(F.sum("day"), F.lit(0.0)).alias("day_hours"),
        )
    )


SITE_SHIFT_TYPE_PIVOT_SQL = """
SELECT st.site,
       coalesce(sum(sh.hours) FILTER (WHERE sh.is_overnight = 1), 0.0) AS overnight_hours,
       coalesce(sum(sh.hours) FILTER (WHERE sh.is_overnight = 0), 0.0) AS day_hours
FROM shifts sh JOIN staff st ON sh.staff_id = st.staff_id GROUP BY st.site
"""


# ---------------------------------------------------------------- projections and filters

def staff_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staff(spark, data_dir).select("first_name", "last_name", "role")


STAFF_DIRECTORY_SQL = "SELECT first_name, last_name, role FROM staff"


def staff_pay_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report extract with renamed columns and a constant source label."""
    return _staff(spark, data_dir).select(
        "staff_id",
        F.col("first_name").alias("given_name"),
        F.col("last_name").alias("family_name"),
        F.col("hourly_rate").alias("pay_rate"),
        F.lit("staff").alias("source"),
    )


STAFF_PAY_LISTING_SQL = """
SELECT staff_id, first_name AS given_name, last_name AS family_name,
       hourly_rate AS pay_rate, 'staff' AS source FROM staff
"""


def staff_at_site(spark: SparkSession, data_dir: str, site_name: str = "Harrowgate") -> DataFrame:
    return (
        _staff(spark, data_dir)
        .where(F.col("site") == site_name)
        .select("staff_id", "first_name", "last_name", "site")
    )


STAFF_AT_SITE_SQL = (
    "SELECT staff_id, first_name, last_name, site FROM staff WHERE site = 'Harrowgate'"
)


def long_shifts(spark: SparkSession, data_dir: str, min_hours: float = 8.0) -> DataFrame:
    return (
        _shifts(spark, data_dir)
        .where(above(F.col("hours"), F.col("hours") > min_hours))
        .select("shift_id", "staff_id", "shift_date", "hours")
    )


LONG_SHIFTS_SQL = "SELECT shift_id, staff_id, shift_date, hours FROM shifts WHERE hours > 8.0"


def overnight_long_shifts(spark: SparkSession, data_dir: str, min_hours: float = 8.0) -> DataFrame:
    return (
        _shifts(spark, data_dir)
        .where((F.col("is_overnight") == 1) & above(F.col("hours"), F.col("hours") >= min_hours))
        .select("shift_id", "staff_id", "start_time", "hours", "is_overnight")
    )


OVERNIGHT_LONG_SHIFTS_SQL = """
SELECT shift_id, staff_id, start_time, hours, is_overnight FROM shifts
WHERE is_overnight = 1 AND hours >= 8
"""

SENIOR_ROLES = ("Shift Supervisor", "Site Manager")


def senior_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role equal to one of the senior titles, spelled exactly."""
    role = F.col("role")
    return (
        _staff(spark, data_dir)
        .where((role == SENIOR_ROLES[0]) | (role == SENIOR_ROLES[1]))
        .select("staff_id", "first_name", "last_name", "role")
    )


SENIOR_STAFF_SQL = """
SELECT staff_id, first_name, last_name, role FROM staff
WHERE role = 'Shift Supervisor' OR role = 'Site Manager'
"""


def staff_in_roles(
    spark: SparkSession, data_dir: str, roles: Sequence[str] = ("Cleaner", "Cashier")
) -> DataFrame:
    return _staff(spark, data_dir).where(F.col("role").isin(list(roles))).select("staff_id", "role")


STAFF_IN_ROLES_SQL = "SELECT staff_id, role FROM staff WHERE role IN ('Cleaner', 'Cashier')"


def staff_not_in_roles(
    spark: SparkSession, data_dir: str, roles: Sequence[str] = ("Console Operator", "Cashier")
) -> DataFrame:
    """Role outside the list; a null role is unknown, so it drops out as in SQL."""
    return (
        _staff(spark, data_dir)
        .where(~F.col("role").isin(list(roles)))
        .select("staff_id", "role")
    )


STAFF_NOT_IN_ROLES_SQL = (
    "SELECT staff_id, role FROM staff WHERE role NOT IN ('Console Operator', 'Cashier')"
)


def staff_rate_between(
    spark: SparkSession, data_dir: str, low: float = 27.0, high: float = 30.0
) -> DataFrame:
    return (
        _staff(spark, data_dir)
        .where(F.col("hourly_rate").between(low, high))
        .select("staff_id", "hourly_rate")
    )


STAFF_RATE_BETWEEN_SQL = (
    "SELECT staff_id, hourly_rate FROM staff WHERE hourly_rate BETWEEN 27.0 AND 30.0"
)


def staff_name_like(spark: SparkSession, data_dir: str, pattern: str = "mc%") -> DataFrame:
    """Whole last name matches the wildcard pattern, case ignored."""
    return (
        _staff(spark, data_dir)
        .where(F.col("last_name").rlike(wildcard_regex(pattern)))
        .select("staff_id", "last_name")
    )


STAFF_NAME_LIKE_SQL = "SELECT staff_id, last_name FROM staff WHERE last_name ILIKE 'mc%'"


def staff_missing_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role is null; empty or placeholder text is present, not missing."""
    return (
        _staff(spark, data_dir)
        .where(F.col("role").isNull())
        .select("staff_id", "first_name", "last_name")
    )


STAFF_MISSING_ROLE_SQL = "SELECT staff_id, first_name, last_name FROM staff WHERE role IS NULL"


def shifts_before_date(spark: SparkSession, data_dir: str, cutoff: str = "2025-07-01") -> DataFrame:
    """Date text before ``cutoff`` in binary text order, as the roster stores it.

    Kept as a plain string comparison so it is pushed into the Parquet scan.
    """
    return (
        _shifts(spark, data_dir)
        .where(F.col("shift_date") < cutoff)
        .select("shift_id", "shift_date")
    )


SHIFTS_BEFORE_DATE_SQL = "SELECT shift_id, shift_date FROM shifts WHERE shift_date < '2025-07-01'"


# ---------------------------------------------------------------- joins

def shift_with_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shift with its person's name and site; unmatched shifts drop out."""
    staff = _staff(spark, data_dir).select("staff_id", "first_name", "last_name", "site")
    return _shifts(spark, data_dir).join(staff, "staff_id").select(
        "shift_id", "staff_id", "first_name", "last_name", "site", "shift_date", "hours"
    )


SHIFT_WITH_STAFF_SQL = """
SELECT sh.shift_id, sh.staff_id, st.first_name, st.last_name, st.site, sh.shift_date, sh.hours
FROM shifts sh JOIN staff st ON sh.staff_id = st.staff_id
"""


def site_overnight_shifts(
    spark: SparkSession, data_dir: str, site_name: str = "Kestrel Park"
) -> DataFrame:
    """Overnight shifts of staff whose stored site is exactly ``site_name``.

    Both filters sit below the join, so each scan reads only qualifying rows.
    """
    staff = (
        _staff(spark, data_dir)
        .where(F.col("site") == site_name)
        .select("staff_id", "first_name", "last_name")
    )
    return (
        _shifts(spark, data_dir)
        .where(F.col("is_overnight") == 1)
        .join(staff, "staff_id")
        .select("shift_id", "first_name", "last_name", "shift_date", "start_time")
    )


SITE_OVERNIGHT_SHIFTS_SQL = """
SELECT sh.shift_id, st.first_name, st.last_name, sh.shift_date, sh.start_time
FROM shifts sh JOIN staff st ON sh.staff_id = st.staff_id
WHERE st.site = 'Kestrel Park' AND sh.is_overnight = 1
"""


def staff_shift_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staff record with each of its shifts, or one null row when none.

    Written as (shifts joined to staff) plus (staff without shifts) rather
    than staff LEFT JOIN shifts: the fact side, where a hot person's rows
    sit, is then on the side whose skewed partitions adaptive execution can
    split; the staff-without-shifts part probes distinct ids only.
    """
    staff = _staff(spark, data_dir).select("staff_id", "first_name")
    shifts = _shifts(spark, data_dir).select("staff_id", "shift_id", "shift_date", "hours")
    matched = shifts.join(staff, "staff_id")
    idle = staff.join(shifts.select("staff_id").distinct(), "staff_id", "left_anti").select(
        "staff_id", "first_name",
        F.lit(None).cast("bigint").alias("shift_id"),
        F.lit(None).cast("string").alias("shift_date"),
        F.lit(None).cast("double").alias("hours"),
    )
    return matched.select("staff_id", "first_name", "shift_id", "shift_date", "hours").unionByName(idle)


STAFF_SHIFT_LEFT_JOIN_SQL = """
SELECT st.staff_id, st.first_name, sh.shift_id, sh.shift_date, sh.hours
FROM staff st LEFT JOIN shifts sh ON st.staff_id = sh.staff_id
"""


def staff_without_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Childless parents: staff with no shift (anti join, not outer join + IS NULL)."""
    return (
        _staff(spark, data_dir)
        .join(_shifts(spark, data_dir).select("staff_id").distinct(), "staff_id", "left_anti")
        .select("staff_id", "first_name", "last_name", "site")
    )


STAFF_WITHOUT_SHIFTS_SQL = """
SELECT staff_id, first_name, last_name, site FROM staff st
WHERE NOT EXISTS (SELECT 1 FROM shifts sh WHERE sh.staff_id = st.staff_id)
"""


def _overnight_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct staff ids of overnight shifts (a hot person collapses map-side)."""
    return _shifts(spark, data_dir).where(F.col("is_overnight") == 1).select("staff_id").distinct()


def staff_never_overnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff with no overnight shift, including staff with no shifts at all."""
    return (
        _staff(spark, data_dir)
        .join(_overnight_ids(spark, data_dir), "staff_id", "left_anti")
        .select("staff_id", "first_name", "last_name")
    )


STAFF_NEVER_OVERNIGHT_SQL = """
SELECT staff_id, first_name, last_name FROM staff st
WHERE NOT EXISTS (SELECT 1 FROM shifts sh WHERE sh.staff_id = st.staff_id AND sh.is_overnight = 1)
"""


def staff_with_overnight_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff with at least one overnight shift, each once (semi join)."""
    return (
        _staff(spark, data_dir)
        .join(_overnight_ids(spark, data_dir), "staff_id", "left_semi")
        .select("staff_id", "first_name", "last_name")
    )


STAFF_WITH_OVERNIGHT_SHIFT_SQL = """
SELECT staff_id, first_name, last_name FROM staff
WHERE staff_id IN (SELECT staff_id FROM shifts WHERE is_overnight = 1)
"""


def staff_not_in_overnight_list(
    spark: SparkSession, data_dir: str, guarded: bool = True
) -> DataFrame:
    """Staff ids NOT IN the overnight shift ids; ``guarded`` drops inner nulls."""
    staff = _staff(spark, data_dir).select("staff_id", "first_name")
    return not_in(staff, "staff_id", _overnight_ids(spark, data_dir), "staff_id", guarded)


STAFF_NOT_IN_OVERNIGHT_LIST_SQL = """
SELECT staff_id, first_name FROM staff
WHERE staff_id NOT IN (SELECT staff_id FROM shifts WHERE is_overnight = 1 AND staff_id IS NOT NULL)
"""


def shift_share_of_total_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shift beside the table's total of non-null, non-NaN hours and its share."""
    shifts = _shifts(spark, data_dir)
    h = F.col("hours")
    total = shifts.agg(F.sum(F.when(~F.isnan(h), h)).alias("total_hours"))
    return attach_scalars(shifts.select("shift_id", "hours"), total).select(
        "shift_id", "hours", "total_hours", F.try_divide(h, F.col("total_hours")).alias("share")
    )


SHIFT_SHARE_OF_TOTAL_HOURS_SQL = """
WITH t AS (SELECT CAST(sum(hours) FILTER (WHERE NOT isnan(hours)) AS DOUBLE) AS total_hours FROM shifts)
SELECT shift_id, hours, total_hours, hours / total_hours AS share FROM shifts, t
"""


# ---------------------------------------------------------------- exact money

def wage_cost_per_site(shifts: DataFrame, staff: DataFrame) -> DataFrame:
    """Per stored site: joined shift rows and the exact wage cost in cents.

    hours * rate over rows with both finite is summed as decimals. Because
    sum(h_i * r) = r * sum(h_i) exactly, hours are summed per person first
    and only one row per person meets the staff table.
    """
    per_person = hours_by_staff(shifts)
    rate = exact_decimal(F.col("hourly_rate"), "decimal(17,6)")
    cost = F.when(F.col("finite_rows") > 0, F.col("finite_hours_exact") * rate)
    return (
        per_person.join(staff.select("staff_id", "site", "hourly_rate"), "staff_id")
        .groupBy("site")
        .agg(
            F.sum("shifts").alias("shifts"),
            round_half_away(F.sum(cost), 2).cast("double").alias("wage_cost"),
        )
    )


def wage_cost_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return wage_cost_per_site(_shifts(spark, data_dir), _staff(spark, data_dir))


WAGE_COST_BY_SITE_SQL = """
SELECT st.site, count(*) AS shifts,
       CAST(round(sum(CASE WHEN isfinite(sh.hours) AND isfinite(st.hourly_rate)
                           THEN CAST(sh.hours AS DECIMAL(18,6)) * CAST(st.hourly_rate AS DECIMAL(18,6)) END), 2)
            AS DOUBLE) AS wage_cost
FROM shifts sh JOIN staff st ON sh.staff_id = st.staff_id GROUP BY st.site
"""


def top_wage_cost_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site tied for the highest cost after rounding to cents."""
    costs = wage_cost_by_site(spark, data_dir).where(F.col("wage_cost").isNotNull())
    return rows_at_max(costs.select("site", "wage_cost"), "wage_cost")


TOP_WAGE_COST_SITES_SQL = f"""
WITH c AS ({WAGE_COST_BY_SITE_SQL})
SELECT site, wage_cost FROM c WHERE wage_cost = (SELECT max(wage_cost) FROM c)
"""


def _rate_sum(staff: DataFrame) -> DataFrame:
    """One row: exact sum and count of finite rates."""
    d = exact_decimal(F.col("hourly_rate"))
    return staff.agg(F.sum(d).alias("_rate_sum"), F.count(d).alias("_rate_n"))


def staff_above_mean_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate strictly above the all-staff mean, compared exactly (rate * n > sum)."""
    staff = _staff(spark, data_dir)
    above = exact_decimal(F.col("hourly_rate")) * F.col("_rate_n") > F.col("_rate_sum")
    return (
        attach_scalars(staff, _rate_sum(staff))
        .where(above)
        .select("staff_id", "first_name", "last_name", "hourly_rate")
    )


STAFF_ABOVE_MEAN_RATE_SQL = """
WITH m AS (SELECT sum(CAST(hourly_rate AS DECIMAL(18,6))) AS s, count(hourly_rate) AS n FROM staff WHERE isfinite(hourly_rate))
SELECT staff_id, first_name, last_name, hourly_rate FROM staff, m
WHERE isfinite(hourly_rate) AND CAST(hourly_rate AS DECIMAL(18,6)) * n > s
"""


def rate_gap_from_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate minus the all-staff mean, exact, rounded half away to cents."""
    staff = _staff(spark, data_dir)
    mean = F.try_divide(F.col("_rate_sum"), F.col("_rate_n"))
    gap = round_half_away(exact_decimal(F.col("hourly_rate")) - mean, 2).cast("decimal(12,2)")
    return attach_scalars(staff, _rate_sum(staff)).select(
        "staff_id", "hourly_rate", gap.alias("gap")
    )


RATE_GAP_FROM_MEAN_SQL = """
WITH m AS (SELECT sum(CAST(round(hourly_rate * 1000000) AS HUGEINT)) AS s, count(*) AS n
           FROM staff WHERE isfinite(hourly_rate)),
g AS (SELECT staff_id, hourly_rate,
             CASE WHEN isfinite(hourly_rate) THEN CAST(round(hourly_rate * 1000000) AS HUGEINT) * n - s END AS d, n
      FROM staff, m)
SELECT staff_id, hourly_rate,
       CAST(CAST(sign(d) * ((2 * abs(d) + n * 10000) // (2 * n * 10000)) AS DECIMAL(18,0))
            * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(12,2)) AS gap
FROM g
"""


# ---------------------------------------------------------------- subqueries over totals

def _working_totals(shifts: DataFrame) -> DataFrame:
    """Per non-null staff id: total hours, 0 when all are null, NaN kept."""
    return hours_by_staff(shifts).withColumn(
        "total_hours", F.coalesce("total_hours", F.lit(0.0))
    )


def mean_hours_per_working_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of per-person totals over staff ids that appear on shifts."""
    return _working_totals(_shifts(spark, data_dir)).agg(
        F.avg("total_hours").alias("mean_total_hours")
    )


MEAN_HOURS_PER_WORKING_STAFF_SQL = """
SELECT avg(total) AS mean_total_hours
FROM (SELECT staff_id, coalesce(sum(hours), 0.0) AS total FROM shifts
      WHERE staff_id IS NOT NULL GROUP BY staff_id)
"""


def heavy_staff_details(spark: SparkSession, data_dir: str, threshold: float = 400.0) -> DataFrame:
    """Named aggregate of totals above ``threshold`` joined to staff details."""
    heavy = hours_by_staff(_shifts(spark, data_dir)).where(F.col("total_hours") > threshold)
    return heavy.join(_staff(spark, data_dir), "staff_id").select(
        "staff_id", "first_name", "last_name", "site", "total_hours"
    )


HEAVY_STAFF_DETAILS_SQL = """
WITH totals AS (SELECT staff_id, sum(hours) AS total_hours FROM shifts
                WHERE staff_id IS NOT NULL GROUP BY staff_id)
SELECT st.staff_id, st.first_name, st.last_name, st.site, t.total_hours
FROM totals t JOIN staff st ON t.staff_id = st.staff_id WHERE t.total_hours > 400.0
"""


def _totals_against_mean(shifts: DataFrame, zero_when_empty: bool) -> DataFrame:
    """Per-person totals with a flag for strictly above the mean of finite totals.

    The comparison is exact: total * n > sum of totals, all as decimals.
    """
    totals = hours_by_staff(shifts)
    if zero_when_empty:
        totals = totals.withColumn("total_hours", F.coalesce("total_hours", F.lit(0.0)))
    finite = is_finite(F.col("total_hours"))
    exact_total = F.when(finite, F.coalesce("finite_hours_exact", F.lit(0).cast("decimal(24,6)")))
    totals = totals.withColumn("_exact_total", exact_total)
    mean = totals.agg(F.sum("_exact_total").alias("_s"), F.count("_exact_total").alias("_n"))
    above = F.coalesce(F.col("_exact_total") * F.col("_n") > F.col("_s"), F.lit(False))
    return attach_scalars(totals, mean).withColumn("above_mean", above)


def staff_above_mean_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff whose finite total beats the mean total over working staff."""
    totals = _totals_against_mean(_shifts(spark, data_dir), zero_when_empty=True)
    return (
        totals.where("above_mean")
        .join(_staff(spark, data_dir), "staff_id")
        .select("staff_id", "first_name", "last_name", "total_hours")
    )


STAFF_ABOVE_MEAN_HOURS_SQL = """
WITH totals AS (SELECT staff_id, coalesce(sum(hours), 0.0) AS total FROM shifts
                WHERE staff_id IS NOT NULL GROUP BY staff_id),
m AS (SELECT avg(total) AS mean_total FROM totals WHERE isfinite(total))
SELECT st.staff_id, st.first_name, st.last_name, t.total AS total_hours
FROM totals t JOIN staff st ON t.staff_id = st.staff_id, m
WHERE isfinite(t.total) AND t.total > m.mean_total
"""


def staff_hours_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Above or below the mean total; an exact tie and a NaN total are below."""
    totals = _totals_against_mean(_shifts(spark, data_dir), zero_when_empty=False)
    band = F.when(F.col("above_mean"), "Above average").otherwise("Below average")
    return totals.join(_staff(spark, data_dir).select("staff_id"), "staff_id").select(
        "staff_id", "total_hours", band.alias("hours_band")
    )


STAFF_HOURS_BAND_SQL = """
WITH totals AS (SELECT staff_id, sum(hours) AS total FROM shifts
                WHERE staff_id IS NOT NULL GROUP BY staff_id),
m AS (SELECT avg(total) AS mean_total FROM totals WHERE isfinite(total))
SELECT t.staff_id, t.total AS total_hours,
       CASE WHEN isfinite(t.total) AND t.total > m.mean_total THEN 'Above average' ELSE 'Below average' END AS hours_band
FROM totals t JOIN staff st ON t.staff_id = st.staff_id, m
"""


# ---------------------------------------------------------------- ordering and limits

def shifts_sorted_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _shifts(spark, data_dir)
        .select("shift_id", "shift_date", "start_time", "hours")
        .orderBy(F.col("shift_date").desc_nulls_last(), F.col("shift_id").asc())
    )


SHIFTS_SORTED_BY_DATE_SQL = """
SELECT shift_id, shift_date, start_time, hours FROM shifts
ORDER BY shift_date DESC NULLS LAST, shift_id ASC
"""


def staff_sorted_by_site_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _staff(spark, data_dir)
        .select("staff_id", "site", "hourly_rate")
        .orderBy(
            F.col("site").asc_nulls_first(),
            F.col("hourly_rate").desc_nulls_last(),
            F.col("staff_id").asc(),
        )
    )


STAFF_SORTED_BY_SITE_RATE_SQL = """
SELECT staff_id, site, hourly_rate FROM staff
ORDER BY site ASC NULLS FIRST, hourly_rate DESC NULLS LAST, staff_id ASC
"""

# Business order of roles; anything else ranks after them.
ROLE_RANKS = {"Site Manager": 1, "Shift Supervisor": 2, "Console Operator": 3}
ROLE_RANK_OTHER = 4


def role_rank(role):
    rank = F.lit(ROLE_RANK_OTHER)
    for name, r in reversed(list(ROLE_RANKS.items())):
        rank = F.when(role == name, r).otherwise(rank)
    return rank.cast("int")


def staff_by_role_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _staff(spark, data_dir)
        .select("staff_id", "first_name", "role", role_rank(F.col("role")).alias("role_rank"))
        .orderBy("role_rank", "staff_id")
    )


STAFF_BY_ROLE_RANK_SQL = """
SELECT staff_id, first_name, role,
       CAST(CASE role WHEN 'Site Manager' THEN 1 WHEN 'Shift Supervisor' THEN 2
                      WHEN 'Console Operator' THEN 3 ELSE 4 END AS INTEGER) AS role_rank
FROM staff ORDER BY role_rank, staff_id
"""


def shift_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Any ``n`` shift rows as stored; Spark stops reading once it has them."""
    return _shifts(spark, data_dir).limit(n)


def top_paid_staff(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    rate = F.col("hourly_rate")
    ranked = ranked_limit(
        _staff(spark, data_dir).where(rate.isNotNull()),
        [rate.desc(), F.col("staff_id").asc()],
        k,
        "position",
    )
    return ranked.select("staff_id", "first_name", "last_name", "hourly_rate", "position")


TOP_PAID_STAFF_SQL = """
SELECT staff_id, first_name, last_name, hourly_rate,
       CAST(row_number() OVER (ORDER BY hourly_rate DESC, staff_id) AS INTEGER) AS position
FROM staff WHERE hourly_rate IS NOT NULL ORDER BY hourly_rate DESC, staff_id LIMIT 10
"""


def top_staff_by_hours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k people with most finite hours; totals are built before the join."""
    totals = hours_by_staff(_shifts(spark, data_dir)).select(
        "staff_id", F.col("finite_hours").alias("total_hours")
    )
    joined = totals.join(
        _staff(spark, data_dir).select("staff_id", "first_name", "last_name"), "staff_id"
    )
    ranked = ranked_limit(
        joined, [F.col("total_hours").desc_nulls_last(), F.col("staff_id").asc()], k, "position"
    )
    return ranked.select("position", "staff_id", "first_name", "last_name", "total_hours")


TOP_STAFF_BY_HOURS_SQL = """
WITH t AS (SELECT sh.staff_id, st.first_name, st.last_name,
                  CAST(sum(sh.hours) FILTER (WHERE isfinite(sh.hours)) AS DOUBLE) AS total_hours
           FROM shifts sh JOIN staff st ON sh.staff_id = st.staff_id
           GROUP BY sh.staff_id, st.first_name, st.last_name)
SELECT CAST(row_number() OVER (ORDER BY total_hours DESC NULLS LAST, staff_id) AS INTEGER) AS position,
       staff_id, first_name, last_name, total_hours
FROM t ORDER BY total_hours DESC NULLS LAST, staff_id LIMIT 10
"""


# ---------------------------------------------------------------- CASE labels

def staff_pay_band(spark: SparkSession, data_dir: str) -> DataFrame:
    rate = F.col("hourly_rate")
    return _staff(spark, data_dir).select(
        "staff_id", "hourly_rate", F.when(rate >= 34, "High").otherwise("Standard").alias("pay_band")
    )


STAFF_PAY_BAND_SQL = """
SELECT staff_id, hourly_rate, CASE WHEN hourly_rate >= 34 THEN 'High' ELSE 'Standard' END AS pay_band
FROM staff
"""


def senior_rate_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Senior rate' from 34 up; every other row, null included, gets null."""
    return _staff(spark, data_dir).select(
        "staff_id", F.when(F.col("hourly_rate") >= 34, "Senior rate").alias("band")
    )


SENIOR_RATE_BAND_SQL = (
    "SELECT staff_id, CASE WHEN hourly_rate >= 34 THEN 'Senior rate' END AS band FROM staff"
)

# Short codes of the listed roles; every other value gets the default.
ROLE_CODES = {"Site Manager": "SM", "Shift Supervisor": "SS", "Console Operator": "CO"}
ROLE_CODE_OTHER = "OT"


def role_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    role = F.col("role")
    code = F.lit(ROLE_CODE_OTHER)
    for name, c in reversed(list(ROLE_CODES.items())):
        code = F.when(role == name, c).otherwise(code)
    return _staff(spark, data_dir).select("staff_id", "role", code.alias("role_code"))


ROLE_CODES_SQL = """
SELECT staff_id, role, CASE role WHEN 'Site Manager' THEN 'SM' WHEN 'Shift Supervisor' THEN 'SS'
                                 WHEN 'Console Operator' THEN 'CO' ELSE 'OT' END AS role_code
FROM staff
"""


def shift_period_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Morning before 12:00, Afternoon/Night from 12:00; unreadable clock text gets null."""
    hour = clock_hour(F.col("start_time"))
    period = F.when(hour < 12, "Morning").when(hour >= 12, "Afternoon/Night")
    return _shifts(spark, data_dir).select(
        "shift_id", "start_time", hour.alias("start_hour"), period.alias("shift_period")
    )


SHIFT_PERIOD_LABEL_SQL = f"""
SELECT shift_id, start_time, h AS start_hour,
       CASE WHEN h < 12 THEN 'Morning' WHEN h >= 12 THEN 'Afternoon/Night' END AS shift_period
FROM (SELECT *, {HOUR_SQL.format(c='start_time')} AS h FROM shifts)
"""


def shift_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored shift row and column, unchanged."""
    return _shifts(spark, data_dir)


SHIFT_TABLE_SCAN_SQL = "SELECT * FROM shifts"


# ---------------------------------------------------------------- sketches

def approx_distinct_staff_per_site(
    spark: SparkSession, data_dir: str, relative_error: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct staff per site.

    Each task sketches the ids of the shifts it joins, so only small sketches
    are shuffled per site. A 1% standard error keeps estimates well inside a
    5% tolerance.
    """
    staff = _staff(spark, data_dir).select("staff_id", "site")
    return _shifts(spark, data_dir).select("staff_id").join(staff, "staff_id").groupBy("site").agg(
        F.approx_count_distinct("staff_id", relative_error).cast("double").alias("staff_estimate")
    )


def approx_hours_quantiles_by_site(
    spark: SparkSession, data_dir: str, accuracy: int = 1000
) -> DataFrame:
    """Greenwald-Khanna quartiles of finite hours per site.

    ``accuracy`` 1000 bounds the rank error to 0.1% of the group size; each
    returned value is one of the group's values.
    """
    staff = _staff(spark, data_dir).select("staff_id", "site")
    shifts = _shifts(spark, data_dir).where(is_finite(F.col("hours"))).select("staff_id", "hours")
    q = F.percentile_approx("hours", [0.25, 0.5, 0.75], accuracy)
    return (
        shifts.join(staff, "staff_id").groupBy("site")
        .agg(q.alias("_q"))
        .select("site", *(F.col("_q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75"))))
    )


# ---------------------------------------------------------------- weekly load

def weekly_hours_over_limit(spark: SparkSession, data_dir: str, limit: float = 48.0) -> DataFrame:
    """Per person and ISO week (Monday start): shifts and hours, kept when the
    week's hours exceed ``limit``. Only ISO-dated shifts with a staff id
    count; NaN hours make the week NaN, which exceeds every limit."""
    iso = F.col("shift_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    day = F.when(iso, F.col("shift_date")).try_cast("date")
    week = F.date_format(F.date_trunc("week", day), "yyyy-MM-dd")
    return (
        _shifts(spark, data_dir)
        .where(F.col("staff_id").isNotNull())
        .select("staff_id", week.alias("week_start"), "hours")
        .where(F.col("week_start").isNotNull())
        .groupBy("staff_id", "week_start")
        .agg(F.count(F.lit(1)).alias("shifts"), F.sum("hours").alias("hours"))
        .where(F.col("hours") > limit)
    )


WEEKLY_HOURS_OVER_LIMIT_SQL = """
SELECT staff_id, strftime(date_trunc('week', TRY_CAST(shift_date AS DATE)), '%Y-%m-%d') AS week_start,
       count(*) AS shifts, CAST(sum(hours) AS DOUBLE) AS hours
FROM shifts
WHERE staff_id IS NOT NULL AND regexp_full_match(shift_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND TRY_CAST(shift_date AS DATE) IS NOT NULL
GROUP BY 1, 2 HAVING sum(hours) > 48.0
"""
