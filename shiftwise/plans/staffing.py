"""How sites are staffed: cover by the hour, costs from every angle, and people
counted from small stored summaries."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftwise.functions import blank_looking, calendar_date, exact_decimal, normalised_text
from shiftwise.plans.payroll import MONTHLY_PAYROLL_SQL, monthly_payroll
from shiftwise.plans.profiling import COUNTED_SHIFTS_SQL, intervals_by_person
from shiftwise.plans.sites import home_sites
from shiftwise.runtime import run_folder
from shiftwise.sources import TableStore, read_table

# ---------------------------------------------------------------- cover by the hour

def hourly_cover(shifts: DataFrame, homes: DataFrame) -> DataFrame:
    """site_name, hour (whole hours since 1970-01-01) and on_duty for every
    hour of each site's span of dates, hours without anyone included.

    Every shift adds one where its first hour begins and takes one away after
    its last, and a running sum over the calendar tells how many are on duty.
    Per site that sum sees one row an hour, however many shifts there are.
    """
    edges = F.explode(F.array(
        F.struct(F.expr("start_minute div 60").alias("hour"), F.lit(1).alias("change")),
        F.struct(F.ceil(F.col("end_minute") / 60).alias("hour"), F.lit(-1).alias("change"))))
    # A person's equal edges are added up before they meet the site.
    per_person = [
        part.where(F.col("start_minute").isNotNull()).select("staff_id", F.expr("start_minute div 1440").alias("day"), edges.alias("e"))
        .groupBy("staff_id", "e.hour").agg(F.sum("e.change").alias("change"), F.min("day").alias("first"), F.max("day").alias("last"))
        for part in intervals_by_person(shifts.where(F.col("hours") <= 16))]
    # Hashing the few people spares sorting and shuffling the edges.
    known = homes.where("site_name is not null").hint("shuffle_hash")
    located = reduce(DataFrame.unionByName, [part.join(known, "staff_id") for part in per_person])
    changes = located.groupBy("site_name", "hour").agg(F.sum("change").alias("change"))
    calendar = located.groupBy("site_name").agg(F.min("first").alias("first"), F.max("last").alias("last")).select(
        "site_name", F.explode(F.expr("sequence(first * 24, last * 24 + 23)")).alias("hour"))
    so_far = Window.partitionBy("site_name").orderBy("hour")
    return calendar.join(changes, ["site_name", "hour"], "left").select(
        "site_name", "hour", F.coalesce(F.sum("change").over(so_far), F.lit(0)).alias("on_duty"))


def site_coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, weekday and hour of the day: how many are on duty on average,
    and on how many dates nobody is."""
    homes = home_sites(read_table(spark, data_dir, "staff"), read_table(spark, data_dir, "sites"))
    weekday = F.expr("cast(pmod(hour div 24 + 3, 7) + 1 as int)")  # 1970-01-01 was a Thursday
    return (
        hourly_cover(read_table(spark, data_dir, "shifts"), homes)
        .groupBy("site_name", weekday.alias("weekday"), F.expr("cast(pmod(hour, 24) as int)").alias("hour"))
        .agg(F.count("*").alias("dates"), F.count_if(F.col("on_duty") == 0).alias("uncovered"),
             (F.sum("on_duty") / F.count("*")).alias("mean_on_duty"))
    )


# Brute force: every hour of the calendar against every shift that covers it.
SITE_COVERAGE_PROFILE_SQL = """
WITH c AS (""" + COUNTED_SHIFTS_SQL + """ AND hours <= 16),
located AS (SELECT si.site_name, s // 1440 AS day, s // 60 AS since, ceil((s + hours * 60.0) / 60) - 1 AS until
            FROM c JOIN staff USING (staff_id) JOIN sites si ON upper(trim(site, ' ')) = upper(trim(site_name, ' '))),
calendar AS (SELECT site_name, unnest(range(min(day) * 24, max(day) * 24 + 24)) AS h FROM located GROUP BY site_name),
covered AS (SELECT site_name, unnest(range(since, CAST(until AS BIGINT) + 1)) AS h FROM located),
on_duty AS (SELECT ca.site_name, ca.h, count(co.h) AS n FROM calendar ca LEFT JOIN covered co USING (site_name, h) GROUP BY ALL)
SELECT site_name, CAST((h // 24 + 3) % 7 + 1 AS INTEGER) AS weekday, CAST(h % 24 AS INTEGER) AS hour, count(*) AS dates,
       count(*) FILTER (WHERE n = 0) AS uncovered, avg(n) AS mean_on_duty
FROM on_duty GROUP BY ALL
"""


# ---------------------------------------------------------------- costs from every angle

CUBE = ("region", "site_name", "role", "month")
#: By no place, by region, or by region and site; each with or without role and month.
CUBE_LEVELS = [
    [*place, *role, *month] for place, role, month in product(([], ["region"], ["region", "site_name"]), ([], ["role"]), ([], ["month"]))]


def payroll_cube(payroll: DataFrame, staff: DataFrame, sites: DataFrame) -> DataFrame:
    """All subtotals of ``payroll`` (a row per person and month).

    Payroll is added up once, into cells of site, role and month; subtotals are
    taken from those few cells. A person counts in every month with a paid
    shift, but once in levels without months: in the first such month.
    """
    role = F.when(~blank_looking(F.col("role")), normalised_text(F.col("role")))
    places = home_sites(staff, sites).join(staff.select("staff_id", role.alias("role")), "staff_id")
    paid = F.col("paid_shifts") > 0
    first_paid = F.min(F.when(paid, F.col("month"))).over(Window.partitionBy("staff_id"))
    cells = (
        payroll.withColumn("_first", first_paid).join(places, "staff_id").groupBy(*CUBE).agg(
            F.count_if(paid).alias("in_month"), F.count_if(paid & (F.col("month") == F.col("_first"))).alias("ever"),
            F.sum("paid_shifts").alias("paid_shifts"), F.sum(exact_decimal(F.col("hours"))).alias("hours"),
            F.sum(exact_decimal(F.col("pay"))).alias("pay"), F.sum("held_shifts").alias("held_shifts"))
    )
    by_month = F.grouping("month") == 0
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE])
    summed = cells.groupingSets([[F.col(c) for c in cols] for cols in CUBE_LEVELS], *CUBE).agg(
        level.alias("level"), F.when(by_month, F.sum("in_month")).otherwise(F.sum("ever")).alias("people"),
        F.sum("paid_shifts").alias("paid_shifts"), F.sum("hours").cast("double").alias("hours"),
        F.sum("pay").cast("double").alias("pay"), F.sum("held_shifts").alias("held_shifts"))
    # Without any payroll the grand total would be a row of nulls.
    return summed.where("paid_shifts is not null").select("level", *CUBE, "people", "paid_shifts", "hours", "pay", "held_shifts")


def staffing_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll by region, site, role and month, with every subtotal."""
    return payroll_cube(monthly_payroll(spark, data_dir), read_table(spark, data_dir, "staff"), read_table(spark, data_dir, "sites"))


STAFFING_CUBE_SQL = f"""
WITH homes AS (
  SELECT staff_id, region, site_name,
         CASE WHEN upper(trim(role, ' ')) NOT IN ('', 'N/A', 'NA', 'UNKNOWN', 'NULL', '-') THEN upper(trim(role, ' ')) END AS role
  FROM staff LEFT JOIN sites ON upper(trim(site, ' ')) = upper(trim(site_name, ' '))),
p AS (SELECT * FROM ({MONTHLY_PAYROLL_SQL}) JOIN homes USING (staff_id))
SELECT concat_ws(',', CASE WHEN grouping(region) = 0 THEN 'region' END, CASE WHEN grouping(site_name) = 0 THEN 'site_name' END,
                 CASE WHEN grouping(role) = 0 THEN 'role' END, CASE WHEN grouping(month) = 0 THEN 'month' END) AS level,
       region, site_name, role, month, count(DISTINCT staff_id) FILTER (WHERE paid_shifts > 0) AS people,
       CAST(sum(paid_shifts) AS BIGINT) AS paid_shifts, CAST(sum(CAST(hours AS DECIMAL(18, 6))) AS DOUBLE) AS hours,
       CAST(sum(CAST(pay AS DECIMAL(18, 2))) AS DOUBLE) AS pay, CAST(sum(held_shifts) AS BIGINT) AS held_shifts
FROM p GROUP BY GROUPING SETS ({", ".join(f"({', '.join(cols)})" for cols in CUBE_LEVELS)})
"""


# ---------------------------------------------------------------- people, from summaries

#: Sketches of 2**14 registers: 8 KB at most, and a standard error of 0.8%.
SKETCH_BITS = 14
PERIODS = ("week", "month", "quarter", "year")
_SKETCHES = "site_name string, day date, people binary"


def add_staff_sketches(store: TableStore, shifts: DataFrame, homes: DataFrame) -> None:
    """Store a summary of who worked at each site on each date of a batch of
    shifts. Batches may overlap in dates and repeat shifts; earlier ones are
    not read."""
    dated = shifts.select("staff_id", calendar_date(F.col("shift_date")).alias("day")).where("day is not null")
    store.append("staff_sketches", dated.join(homes, "staff_id").groupBy("site_name", "day").agg(
        F.hll_sketch_agg("staff_id", F.lit(SKETCH_BITS)).alias("people")))


def people_between(store: TableStore, first: str, last: str) -> DataFrame:
    """Estimated different people per site from date ``first`` to ``last``."""
    days = store.read("staff_sketches", _SKETCHES).where(F.col("day").between(first, last))
    return days.groupBy("site_name").agg(_estimate())


def _estimate() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("people")).cast("double").alias("staff_estimate")


def merged_staff_sketches(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Estimated different people per site and week, month, quarter and year,
    merged from daily summaries."""
    store = store or TableStore(spark, run_folder(spark, "merged_staff_sketches"))
    homes = home_sites(read_table(spark, data_dir, "staff"), read_table(spark, data_dir, "sites")).select("staff_id", "site_name")
    add_staff_sketches(store, read_table(spark, data_dir, "shifts"), homes)
    starts = F.explode(F.array(*[
        F.struct(F.lit(p).alias("period"), F.date_trunc(p, "day").cast("date").alias("period_start")) for p in PERIODS]))
    return (
        store.read("staff_sketches", _SKETCHES).select("site_name", starts.alias("p"), "people")
        .groupBy("site_name", "p.period", "p.period_start").agg(_estimate())
    )


# The exact counts that the estimates stand for.
STAFF_PER_PERIOD_SQL = """
WITH d AS (
  SELECT staff_id, site_name, TRY_CAST(replace(shift_date, '/', '-') AS DATE) AS day
  FROM shifts JOIN staff USING (staff_id) LEFT JOIN sites ON upper(trim(site, ' ')) = upper(trim(site_name, ' '))
  WHERE regexp_full_match(shift_date, '[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}'))
SELECT site_name, period, CAST(date_trunc(period, day) AS DATE) AS period_start, count(DISTINCT staff_id) AS people
FROM d, (VALUES ('week'), ('month'), ('quarter'), ('year')) p(period) WHERE day IS NOT NULL GROUP BY ALL
"""
