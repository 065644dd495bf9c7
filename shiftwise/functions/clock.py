"""Clock text (``HH:MM`` as the roster stores it) read without trusting it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PADDED_CLOCK = r"^[0-9]{2}:[0-9]{2}\z"
UNPADDED_CLOCK = r"^[0-9]:[0-9]{2}\z"
CLOCK_WITH_MINUTES = r"^([0-9]{1,2}):([0-9]{2})\z"


def clock_hour(c: Column) -> Column:
    """Whole hour before the first ':' with outer spaces removed, else null.

    '9:00' -> 9, '22:00:00' -> 22, ' 22:00 ' -> 22; '0900', '' and 'late' -> null.
    Minutes are ignored. Malformed text gives null rather than an error.
    """
    head = F.trim(F.substring_index(c, ":", 1))
    return F.when(
        (F.instr(c, ":") > 0) & head.rlike(r"^[0-9]+\z"), head.try_cast("int")
    )


def is_padded_clock(c: Column) -> Column:
    """Exactly two digits, a colon and two digits; null for null input."""
    return c.rlike(PADDED_CLOCK)


def pad_clock(c: Column) -> Column:
    """'9:00' -> '09:00'; every other value, including junk, is left as it is.

    A plain ``lpad`` would also pad junk and cut longer text, so only the
    exact one-digit form is touched. Idempotent.
    """
    return F.when(c.rlike(UNPADDED_CLOCK), F.concat(F.lit("0"), c)).otherwise(c)


def day_minutes(c: Column) -> Column:
    """Minutes since midnight of trimmed 'H:MM' / 'HH:MM' text with a valid hour
    (0-23) and minute (0-59); null for anything else."""
    t = F.trim(c)
    hi = F.substring_index(t, ":", 1).try_cast("int")
    mi = F.substring_index(t, ":", -1).try_cast("int")
    return F.when(t.rlike(CLOCK_WITH_MINUTES) & (hi <= 23) & (mi <= 59), hi * 60 + mi)


def calendar_date(c: Column) -> Column:
    """The date that text such as 2025-03-09 or 2025/3/9 names, else null."""
    written = c.rlike(r"^[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}\z")
    return F.when(written, F.try_to_date(F.translate(c, "/", "-"), "yyyy-M-d"))
