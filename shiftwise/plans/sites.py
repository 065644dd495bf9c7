"""Checks against the canonical site list and the feed's arrival times.

``sites`` is the canonical list of site names; ``staff.site`` is free text
that should match one of them. Matching is on the normalised text (outer
spaces removed, upper-cased), so case and spacing variants still find their
site, while names that match nothing are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.functions import blank_looking, normalised_text
from shiftwise.plans import feed as feed_rules
from shiftwise.sources import read_table


def _canonical(sites: DataFrame) -> DataFrame:
    return sites.select(
        "site_id", "site_name", "opened_on", "headcount_cap",
        normalised_text(F.col("site_name")).alias("_norm"),
    )


def home_sites(staff: DataFrame, sites: DataFrame) -> DataFrame:
    """staff_id with the region and site_name of the person's site, null where
    the text names none; of sites with one name that of the lowest id counts."""
    named = sites.groupBy(normalised_text(F.col("site_name")).alias("_norm")).agg(
        F.min_by(F.struct("region", "site_name"), "site_id").alias("_site"))
    return staff.select("staff_id", normalised_text(F.col("site")).alias("_norm")).join(named, "_norm", "left").select(
        "staff_id", F.col("_site.region").alias("region"), F.col("_site.site_name").alias("site_name"))


def staff_at_unknown_sites(staff: DataFrame, sites: DataFrame) -> DataFrame:
    """Staff whose site is filled but matches no canonical site, even after
    normalising case and outer spaces."""
    site = F.col("site")
    return (
        staff.where(~blank_looking(site))
        .withColumn("_norm", normalised_text(site))
        .join(_canonical(sites).select("_norm"), "_norm", "left_anti")
        .select("staff_id", "site")
    )


def unknown_site_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff_at_unknown_sites(read_table(spark, data_dir, "staff"), read_table(spark, data_dir, "sites"))


UNKNOWN_SITE_NAMES_SQL = """
SELECT staff_id, site FROM staff
WHERE NOT (site IS NULL OR upper(trim(site)) IN ('', 'N/A', 'NA', 'UNKNOWN', 'NULL', '-'))
  AND upper(trim(site)) NOT IN (SELECT upper(trim(site_name)) FROM sites)
"""


def site_headcount_vs_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per canonical site: staff records whose normalised site is that site,
    against the planned headcount."""
    staff = read_table(spark, data_dir, "staff")
    per_name = staff.groupBy(normalised_text(F.col("site")).alias("_norm")).agg(
        F.count(F.lit(1)).alias("staff_count")
    )
    return (
        _canonical(read_table(spark, data_dir, "sites"))
        .join(per_name, "_norm", "left")
        .select(
            "site_id", "site_name", "headcount_cap",
            F.coalesce("staff_count", F.lit(0)).cast("bigint").alias("staff_count"),
        )
        .withColumn("over_cap", F.col("staff_count") > F.col("headcount_cap"))
    )


SITE_HEADCOUNT_VS_CAP_SQL = """
SELECT s.site_id, s.site_name, s.headcount_cap, coalesce(c.n, 0) AS staff_count,
       coalesce(c.n, 0) > s.headcount_cap AS over_cap
FROM sites s LEFT JOIN (SELECT upper(trim(site)) AS k, count(*) AS n FROM staff GROUP BY 1) c
  ON upper(trim(s.site_name)) = c.k
"""


def shifts_before_site_opened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifts dated before the person's home site opened (ISO dates only).

    The opening date is attached per person first, so the fact table meets
    one small row per person rather than the site list per shift.
    """
    staff = read_table(spark, data_dir, "staff").withColumn("_norm", normalised_text(F.col("site")))
    opened = staff.join(
        _canonical(read_table(spark, data_dir, "sites")).select("_norm", "site_name", "opened_on"), "_norm"
    ).select("staff_id", "site_name", "opened_on")
    iso = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
    return (
        read_table(spark, data_dir, "shifts")
        .where(F.col("shift_date").rlike(iso))
        # Hashing the people spares sorting the shifts, of which one record may have very many.
        .join(opened.hint("shuffle_hash"), "staff_id")
        .where(F.col("shift_date") < F.col("opened_on"))
        .select("shift_id", "staff_id", "site_name", "shift_date", "opened_on")
    )


SHIFTS_BEFORE_SITE_OPENED_SQL = """
SELECT sh.shift_id, sh.staff_id, s.site_name, sh.shift_date, s.opened_on
FROM shifts sh JOIN staff st ON sh.staff_id = st.staff_id
JOIN sites s ON upper(trim(st.site)) = upper(trim(s.site_name))
WHERE regexp_full_match(sh.shift_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND sh.shift_date < s.opened_on
"""


def feed_arrival_lag(spark: SparkSession, data_dir: str, late_days: int = 7) -> DataFrame:
    """Per export folder: delivered lines, lines received more than
    ``late_days`` after their shift date, and the longest lag in days. Lines
    without an ISO date count as delivered but have no lag."""
    lines = feed_rules.earliest_deliveries(read_table(spark, data_dir, "shift_feed"))
    day = F.try_to_date(F.col("shift_date"), "yyyy-MM-dd")
    lag = F.datediff(F.to_date("received_at"), day)
    iso = F.col("shift_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    folder = F.regexp_extract("source_file", r"^(.*)/[^/]*$", 1)
    return (
        lines.select(folder.alias("export_folder"), F.when(iso, lag).alias("lag_days"))
        .groupBy("export_folder")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("lag_days") > late_days).alias("late_lines"),
            F.max("lag_days").alias("max_lag_days"),
        )
    )


FEED_ARRIVAL_LAG_SQL = """
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY received_at, batch_id) AS rn
                 FROM shift_feed) WHERE rn = 1),
l AS (SELECT regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS export_folder,
             CASE WHEN regexp_full_match(shift_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(date_diff('day', TRY_CAST(shift_date AS DATE), CAST(received_at AS DATE)) AS INTEGER) END AS lag_days
      FROM d)
SELECT export_folder, count(*) AS lines, count(*) FILTER (WHERE lag_days > 7) AS late_lines, max(lag_days) AS max_lag_days
FROM l GROUP BY export_folder
"""
