"""Declared schemas of the roster tables and how to read them.

Every table is read with its declared schema, never inferred, so a file whose
types drift fails loudly instead of silently changing a result. Timestamps
carry no time zone (``timestamp_ntz``): the roster exports are wall-clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STAFF_COLUMNS = (
    "staff_id", "first_name", "last_name", "role", "site", "hourly_rate", "start_date",
)
SHIFT_COLUMNS = (
    "shift_id", "staff_id", "shift_date", "start_time", "hours", "is_overnight",
)

_STAFF = (
    "staff_id bigint, first_name string, last_name string, role string, "
    "site string, hourly_rate double, start_date string"
)
_SHIFTS = (
    "shift_id bigint, staff_id bigint, shift_date string, start_time string, "
    "hours double, is_overnight int"
)

# DDL text; Spark's readers and createDataFrame accept it directly.
SCHEMAS: dict[str, str] = {
    name: ddl
    for name, ddl in {
        "staff": _STAFF,
        "shifts": _SHIFTS,
        "sites": "site_id bigint, site_name string, region string, opened_on string, "
        "headcount_cap int",
        # Every value of a raw export line is text; parsing is the loader's job.
        "shift_feed": "batch_id bigint, received_at timestamp_ntz, source_file string, "
        "line_no int, shift_id string, staff_id string, shift_date string, "
        "start_time string, hours string, is_overnight string, note string",
        "staff_feed": "batch_id bigint, received_at timestamp_ntz, " + _STAFF,
        "identity_reviews": "review_id bigint, staff_id bigint, candidate_id bigint, "
        "decision string, reviewed_at timestamp_ntz, reviewer string, note string",
    }.items()
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one roster table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
