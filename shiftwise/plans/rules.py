"""The roster's row rules, stated once and shared by checks, report and cleaners.

Each rule is a Column predicate that is true for a violating row. A null
predicate means "unknown" and is never a violation; the completeness checks
report nulls instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftwise.functions import above, clock_hour, is_padded_clock
from shiftwise.operators.contracts import ForeignKey, TableContract
from shiftwise.sources.tables import SHIFT_COLUMNS, STAFF_COLUMNS

# Plausible values: hours in (0, 16], hourly rate in [20, 100].
HOURS_LOW, HOURS_HIGH = 0.0, 16.0
RATE_LOW, RATE_HIGH = 20.0, 100.0
# A shift may run until 06:00 the next day: start hour + hours <= 30.
SPAN_LIMIT = 30
# Overnight shifts start from noon; day shifts start before 22:00.
OVERNIGHT_EARLIEST_HOUR = 12
DAY_LATEST_HOUR = 22
VALID_FLAGS = (0, 1)

STAFF_REQUIRED = STAFF_COLUMNS
SHIFT_REQUIRED = SHIFT_COLUMNS

# The declared rules of the stored roster tables.
STAFF_CONTRACT = TableContract("staff", STAFF_COLUMNS, "staff_id")
SHIFTS_CONTRACT = TableContract(
    "shifts", SHIFT_COLUMNS, "shift_id", (ForeignKey("staff_id", "staff", "staff_id"),)
)
TEXT_COLUMNS = ("first_name", "last_name", "role", "site", "start_date")
SHIFT_BUSINESS_KEY = ("staff_id", "shift_date", "start_time")
PERSON_KEY = ("first_name", "last_name")


def _c(name: str) -> Column:
    return F.col(name)


def hours_out_of_range(hours: Column | None = None) -> Column:
    """Outside (0, 16]; NaN violates (it compares above every number)."""
    h = _c("hours") if hours is None else hours
    return above(h, ~((h > HOURS_LOW) & (h <= HOURS_HIGH)))


def rate_out_of_range(rate: Column | None = None) -> Column:
    """Outside [20, 100]; NaN violates."""
    r = _c("hourly_rate") if rate is None else rate
    return above(r, ~((r >= RATE_LOW) & (r <= RATE_HIGH)))


def start_hour() -> Column:
    return clock_hour(_c("start_time"))


def overnight_flag_early_start() -> Column:
    return (_c("is_overnight") == 1) & (start_hour() < OVERNIGHT_EARLIEST_HOUR)


def day_flag_late_start() -> Column:
    return (_c("is_overnight") == 0) & (start_hour() >= DAY_LATEST_HOUR)


def invalid_overnight_flag() -> Column:
    return _c("is_overnight").isNotNull() & ~_c("is_overnight").isin(*VALID_FLAGS)


def span_overrun() -> Column:
    return start_hour() + _c("hours") > SPAN_LIMIT


def start_time_misformatted() -> Column:
    """Not exactly HH:MM; null is not reported."""
    return ~is_padded_clock(_c("start_time"))


def zero_hours() -> Column:
    return _c("hours") == 0


def violated(pred: Column) -> Column:
    """A rule's outcome with unknown (null) read as 'not violated'."""
    return F.coalesce(pred, F.lit(False))
