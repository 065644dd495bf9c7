"""The roster check suite: what each check flags, and the findings report.

Row rules are fused: all rules of a table are evaluated in one scan, either
as one aggregate of ``count_if`` columns (for the report) or as one exploded
array of failing rule names (for row-level findings). Key checks group once
per key with partial aggregation. The suite's definitions are shared by the
report, the fitness verdict, the detection audit and the cleaning recheck.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.functions import blank_looking, normalised_text
from shiftwise.operators.profiling import orphans, repeated_keys, rows_in_repeated_groups
from shiftwise.plans import rules
from shiftwise.plans.sites import UNKNOWN_SITE_NAMES_SQL, staff_at_unknown_sites
from shiftwise.runtime import run_folder
from shiftwise.sources import TableStore, read_table
from shiftwise.sources.tables import SHIFT_COLUMNS, STAFF_COLUMNS

BLOCKING = (
    "duplicate_people", "duplicate_shift_records", "duplicate_shift_ids",
    "hours_out_of_range", "rate_out_of_range",
)

# Check name -> (table, suggested action), in report order.
CHECKS = {
    "duplicate_staff_ids": ("staff", "Reject the later record at load; keep the first per id."),
    "duplicate_people": ("staff", "Confirm with HR, then merge onto the lowest id and re-point shifts."),
    "duplicate_shift_ids": ("shifts", "Keep one copy per shift id; fix the loader that appended twice."),
    "duplicate_shift_records": ("shifts", "Keep the first record per person, date and start time."),
    "site_spelling_variants": ("staff", "Standardise case and outer spaces onto one spelling."),
    "unknown_site_names": ("staff", "Correct the site, or add it to the list of sites."),
    "disguised_missing_text": ("staff", "Recode blanks and placeholder tokens to null."),
    "rate_out_of_range": ("staff", "Quarantine and confirm the rate with payroll."),
    "hours_out_of_range": ("shifts", "Quarantine and confirm the length with the site."),
    "zero_hours": ("shifts", "Confirm whether zero means missing; recode or quarantine."),
    "start_time_format": ("shifts", "Pad H:MM to HH:MM; send other formats back to the site."),
    "invalid_overnight_flag": ("shifts", "Recode by an agreed map; reject what stays invalid."),
    "overnight_flag_early_start": ("shifts", "Review the flag against the start time."),
    "day_flag_late_start": ("shifts", "Review the flag against the start time."),
    "shift_span_overrun": ("shifts", "Check the start time and length; shifts should end by 06:00."),
    "orphan_shifts": ("shifts", "Find the missing staff record or quarantine the shifts."),
    "null_required": ("staff,shifts", "Reject at load under the not-null rule."),
}


def staff_row_rules(count_nulls: bool = True) -> dict[str, Column]:
    """Without ``count_nulls`` only text that is there can be disguised."""
    return {
        "rate_out_of_range": rules.rate_out_of_range(),
        "disguised_missing_text": F.exists(
            F.array(*[F.col(c) for c in rules.TEXT_COLUMNS]),
            lambda v: blank_looking(v) if count_nulls else v.isNotNull() & blank_looking(v),
        ),
        "null_required": F.exists(F.array(*[F.col(c).isNull() for c in STAFF_COLUMNS]), lambda v: v),
    }


def shift_row_rules() -> dict[str, Column]:
    return {
        "hours_out_of_range": rules.hours_out_of_range(),
        "zero_hours": rules.zero_hours(),
        "start_time_format": rules.start_time_misformatted(),
        "invalid_overnight_flag": rules.invalid_overnight_flag(),
        "overnight_flag_early_start": rules.overnight_flag_early_start(),
        "day_flag_late_start": rules.day_flag_late_start(),
        "shift_span_overrun": rules.span_overrun(),
        "null_required": F.exists(F.array(*[F.col(c).isNull() for c in SHIFT_COLUMNS]), lambda v: v),
    }


KEY_CHECKS = {
    "duplicate_staff_ids": ("staff", ["staff_id"]),
    "duplicate_people": ("staff", list(rules.PERSON_KEY)),
    "duplicate_shift_ids": ("shifts", ["shift_id"]),
    "duplicate_shift_records": ("shifts", list(rules.SHIFT_BUSINESS_KEY)),
}


def preferred_spellings(staff: DataFrame, column: str = "site") -> DataFrame:
    """Per normalised value, the commonest stored spelling (ties to the lowest
    text): column, preferred. Runs over distinct spellings only."""
    counts = staff.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    ranked = counts.withColumn("_norm", normalised_text(F.col(column)))
    top = ranked.groupBy("_norm").agg(F.max("_n").alias("_top"))
    winners = (
        ranked.join(top, "_norm").where(F.col("_n") == F.col("_top"))
        .groupBy("_norm").agg(F.min(column).alias("preferred"))
    )
    return ranked.join(winners, "_norm").select(column, "preferred")


def misspelled_rows(column: str = "site") -> Column:
    """Predicate for rows joined to ``preferred_spellings``: not the preferred spelling."""
    return F.col(column).isNotNull() & (F.col(column) != F.col("preferred"))


# ---------------------------------------------------------------- counts for the report

def check_counts(
    staff: DataFrame, shifts: DataFrame, only: Sequence[str] | None = None, sites: DataFrame | None = None, count_nulls: bool = True,
) -> DataFrame:
    """check_name, rows, groups for every check of the suite, or for the
    checks named in ``only`` (the others are not computed at all). Site names
    can be checked only against ``sites``."""
    wanted = set(CHECKS if only is None else only)
    parts: list[DataFrame] = []

    def fused(df: DataFrame, rs: dict[str, Column]) -> DataFrame | None:
        rs = {n: p for n, p in rs.items() if n in wanted}
        if not rs:
            return None
        wide = df.agg(*(F.count_if(rules.violated(p)).alias(n) for n, p in rs.items()))
        return wide.unpivot([], list(rs), "check_name", "rows")

    row_parts = [p for p in (fused(staff, staff_row_rules(count_nulls)), fused(shifts, shift_row_rules())) if p is not None]
    if row_parts:
        rows = row_parts[0] if len(row_parts) == 1 else row_parts[0].unionByName(row_parts[1])
        parts.append(
            rows.groupBy("check_name").agg(F.sum("rows").cast("bigint").alias("rows"))
            .withColumn("groups", F.col("rows"))
        )
    tables = {"staff": staff, "shifts": shifts}
    for name, (table, key) in KEY_CHECKS.items():
        if name in wanted:
            parts.append(
                rows_in_repeated_groups(tables[table], key).select(F.lit(name).alias("check_name"), "rows", "groups")
            )
    if "site_spelling_variants" in wanted:
        spelled = staff.select("site").join(preferred_spellings(staff), "site")
        variants = spelled.agg(F.count_if(misspelled_rows()).cast("bigint").alias("rows"))
        parts.append(variants.select(F.lit("site_spelling_variants").alias("check_name"), "rows",
                                     F.col("rows").alias("groups")))
    unmatched = {"orphan_shifts": orphans(shifts, staff, "staff_id")}
    if sites is not None:
        unmatched["unknown_site_names"] = staff_at_unknown_sites(staff, sites)
    for name, found in unmatched.items():
        if name in wanted:
            parts.append(found.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("check_name"), "rows", F.col("rows").alias("groups")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def findings(
    staff: DataFrame, shifts: DataFrame, only: Sequence[str] | None = None, sites: DataFrame | None = None,
) -> DataFrame:
    """The findings report: table_name, check_name, severity, rows, groups,
    action; of all checks, or of those named in ``only``."""
    spark = staff.sparkSession
    meta = spark.createDataFrame(
        [(name, table, "blocking" if name in BLOCKING else "warning", action)
         for name, (table, action) in CHECKS.items()],
        "check_name string, table_name string, severity string, action string",
    )
    return meta.join(check_counts(staff, shifts, only, sites), "check_name").select(
        "table_name", "check_name", "severity", "rows", "groups", "action"
    )


def quality_report(
    spark: SparkSession, data_dir: str, store: TableStore | None = None, with_rows: bool = False
) -> DataFrame:
    """Run the suite over stored staff, shifts and sites and write the findings table.

    ``with_rows`` also writes ``finding_rows`` (check_name, table_name,
    row_id for every reported row), partitioned by check, for reviewers who
    need the offending records rather than their counts.
    """
    store = store or TableStore(spark, run_folder(spark, "quality_report"))
    staff, shifts, sites = (read_table(spark, data_dir, name) for name in ("staff", "shifts", "sites"))
    store.replace("findings", findings(staff, shifts, sites=sites))
    if with_rows:
        store.replace("finding_rows", violating_rows(staff, shifts, sites), partition_by=["check_name"])
    return store.read("findings")


# Which blocking checks make a metric unsafe to report.
METRIC_BLOCKERS = {
    "hours": ("duplicate_shift_ids", "duplicate_shift_records", "hours_out_of_range"),
    "wage_cost": ("duplicate_shift_ids", "duplicate_shift_records", "hours_out_of_range",
                  "duplicate_people", "rate_out_of_range"),
    "headcount": ("duplicate_people", "duplicate_staff_ids"),
}


def verdict(report: DataFrame) -> DataFrame:
    """Per metric: how many of its blocking checks found rows, which, and
    whether the metric is safe to report."""
    spark = report.sparkSession
    mapping = spark.createDataFrame(
        [(m, c) for m, cs in METRIC_BLOCKERS.items() for c in cs], "metric string, check_name string"
    )
    found = report.where(F.col("rows") > 0).select("check_name")
    joined = mapping.join(found.withColumn("_found", F.lit(True)), "check_name", "left")
    return joined.groupBy("metric").agg(
        F.count_if(F.col("_found")).cast("int").alias("blockers"),
        F.sort_array(F.collect_list(F.when(F.col("_found"), F.col("check_name")))).alias("blocking_checks"),
    ).withColumn("safe", F.col("blockers") == 0)


def fitness_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    staff, shifts = read_table(spark, data_dir, "staff"), read_table(spark, data_dir, "shifts")
    needed = {check for checks in METRIC_BLOCKERS.values() for check in checks}
    return verdict(findings(staff, shifts, sorted(needed)))


# ---------------------------------------------------------------- row-level findings

def violating_rows(staff: DataFrame, shifts: DataFrame, sites: DataFrame | None = None) -> DataFrame:
    """check_name, table_name, row_id for every row each check reports;
    repeated rows appear once per copy."""

    def exploded(df: DataFrame, table: str, id_col: str, rs: dict[str, Column]) -> DataFrame:
        names = F.array(*[F.when(rules.violated(p), F.lit(n)) for n, p in rs.items()])
        return df.select(
            F.explode(F.filter(names, lambda x: x.isNotNull())).alias("check_name"),
            F.lit(table).alias("table_name"),
            F.col(id_col).alias("row_id"),
        )

    parts = [
        exploded(staff, "staff", "staff_id", staff_row_rules()),
        exploded(shifts, "shifts", "shift_id", shift_row_rules()),
    ]
    tables = {"staff": (staff, "staff_id"), "shifts": (shifts, "shift_id")}
    for name, (table, key) in KEY_CHECKS.items():
        df, id_col = tables[table]
        rep = repeated_keys(df, key, "_n").drop("_n")
        cond = None
        for k in key:
            eq = df[k].eqNullSafe(rep[k])
            cond = eq if cond is None else cond & eq
        parts.append(
            df.join(rep, cond, "left_semi").select(
                F.lit(name).alias("check_name"), F.lit(table).alias("table_name"), F.col(id_col).alias("row_id")
            )
        )
    spelled = staff.join(preferred_spellings(staff), "site").where(misspelled_rows())
    parts.append(spelled.select(F.lit("site_spelling_variants").alias("check_name"),
                                F.lit("staff").alias("table_name"), F.col("staff_id").alias("row_id")))
    parts.append(orphans(shifts, staff, "staff_id").select(
        F.lit("orphan_shifts").alias("check_name"), F.lit("shifts").alias("table_name"),
        F.col("shift_id").alias("row_id")))
    if sites is not None:
        parts.append(staff_at_unknown_sites(staff, sites).select(
            F.lit("unknown_site_names").alias("check_name"), F.lit("staff").alias("table_name"), F.col("staff_id").alias("row_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _quality_report_sql() -> str:
    """The findings report in plain SQL over staff, shifts and sites."""
    hour = (
        "CASE WHEN instr(start_time, ':') > 0 AND regexp_full_match(trim(split_part(start_time, ':', 1)), '[0-9]+') "
        "THEN TRY_CAST(trim(split_part(start_time, ':', 1)) AS INTEGER) END"
    )
    blank = " OR ".join(
        f"({c} IS NULL OR upper(trim({c})) IN ('', 'N/A', 'NA', 'UNKNOWN', 'NULL', '-'))"
        for c in rules.TEXT_COLUMNS
    )
    staff_nulls = " OR ".join(f"{c} IS NULL" for c in STAFF_COLUMNS)
    shift_nulls = " OR ".join(f"{c} IS NULL" for c in SHIFT_COLUMNS)
    counts = {
        "duplicate_staff_ids": "SELECT coalesce(sum(n), 0) AS r, count(*) AS g FROM (SELECT count(*) n FROM staff GROUP BY staff_id HAVING count(*) > 1)",
        "duplicate_people": "SELECT coalesce(sum(n), 0) AS r, count(*) AS g FROM (SELECT count(*) n FROM staff GROUP BY first_name, last_name HAVING count(*) > 1)",
        "duplicate_shift_ids": "SELECT coalesce(sum(n), 0) AS r, count(*) AS g FROM (SELECT count(*) n FROM shifts GROUP BY shift_id HAVING count(*) > 1)",
        "duplicate_shift_records": "SELECT coalesce(sum(n), 0) AS r, count(*) AS g FROM (SELECT count(*) n FROM shifts GROUP BY staff_id, shift_date, start_time HAVING count(*) > 1)",
        "site_spelling_variants": (
            "SELECT count(*) AS r, count(*) AS g FROM staff s JOIN ("
            " SELECT k, min(site) AS preferred FROM ("
            "  SELECT site, upper(trim(site)) AS k, count(*) AS n, max(count(*)) OVER (PARTITION BY upper(trim(site))) AS top"
            "  FROM staff WHERE site IS NOT NULL GROUP BY site) WHERE n = top GROUP BY k) p"
            " ON upper(trim(s.site)) = p.k WHERE s.site <> p.preferred"
        ),
        "unknown_site_names": f"SELECT count(*) AS r, count(*) AS g FROM ({UNKNOWN_SITE_NAMES_SQL})",
        "disguised_missing_text": f"SELECT count(*) AS r, count(*) AS g FROM staff WHERE {blank}",
        "rate_out_of_range": "SELECT count(*) AS r, count(*) AS g FROM staff WHERE NOT (hourly_rate >= 20 AND hourly_rate <= 100)",
        "hours_out_of_range": "SELECT count(*) AS r, count(*) AS g FROM shifts WHERE NOT (hours > 0 AND hours <= 16)",
        "zero_hours": "SELECT count(*) AS r, count(*) AS g FROM shifts WHERE hours = 0",
        "start_time_format": "SELECT count(*) AS r, count(*) AS g FROM shifts WHERE NOT regexp_full_match(start_time, '[0-9]{2}:[0-9]{2}')",
        "invalid_overnight_flag": "SELECT count(*) AS r, count(*) AS g FROM shifts WHERE is_overnight IS NOT NULL AND is_overnight NOT IN (0, 1)",
        "overnight_flag_early_start": f"SELECT count(*) AS r, count(*) AS g FROM shifts WHERE is_overnight = 1 AND {hour} < 12",
        "day_flag_late_start": f"SELECT count(*) AS r, count(*) AS g FROM shifts WHERE is_overnight = 0 AND {hour} >= 22",
        "shift_span_overrun": f"SELECT count(*) AS r, count(*) AS g FROM shifts WHERE {hour} + hours > 30",
        "orphan_shifts": (
            "SELECT count(*) AS r, count(*) AS g FROM shifts sh WHERE sh.staff_id IS NOT NULL"
            " AND NOT EXISTS (SELECT 1 FROM staff st WHERE st.staff_id = sh.staff_id)"
        ),
        "null_required": (
            f"SELECT a + b AS r, a + b AS g FROM (SELECT (SELECT count(*) FROM staff WHERE {staff_nulls}) AS a,"
            f" (SELECT count(*) FROM shifts WHERE {shift_nulls}) AS b)"
        ),
    }
    parts = []
    for name, (table, action) in CHECKS.items():
        severity = "blocking" if name in BLOCKING else "warning"
        action_sql = action.replace("'", "''")
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS check_name, '{severity}' AS severity, "
            f"CAST(r AS BIGINT) AS rows, CAST(g AS BIGINT) AS groups, '{action_sql}' AS action "
            f"FROM ({counts[name]})"
        )
    return "\nUNION ALL\n".join(parts)


QUALITY_REPORT_SQL = _quality_report_sql()

FITNESS_VERDICT_SQL = f"""
WITH r AS ({QUALITY_REPORT_SQL}),
m(metric, check_name) AS (VALUES {", ".join(f"('{m}', '{c}')" for m, cs in METRIC_BLOCKERS.items() for c in cs)}),
j AS (SELECT m.metric, m.check_name, r.rows > 0 AS found FROM m JOIN r USING (check_name))
SELECT metric, CAST(count(*) FILTER (WHERE found) AS INTEGER) AS blockers,
       coalesce(list_sort(list(check_name) FILTER (WHERE found)), []) AS blocking_checks,
       count(*) FILTER (WHERE found) = 0 AS safe
FROM j GROUP BY metric
"""
