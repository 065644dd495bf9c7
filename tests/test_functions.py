"""Column helpers on small hand-built rows, including odd ones."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from shiftwise.functions import blank_looking, clock_hour, day_minutes, exact_mean, pad_clock


def _one(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clock_hour(spark):
    values = ["9:00", "22:00:00", " 22:00 ", "0900", "", "late", None, "7:05:30", "12:", ":30", "x9:00"]
    assert _one(spark, values, clock_hour) == [9, 22, 22, None, None, None, None, 7, 12, None, None]


def test_day_minutes(spark):
    values = ["7:05", "07:05", "0705", "07:05:30", "", None, "24:00", "23:60", " 23:59 "]
    assert _one(spark, values, day_minutes) == [425, 425, None, None, None, None, None, None, 1439]


def test_pad_clock_only_touches_one_digit_hours(spark):
    values = ["9:00", "09:00", "0900", "22:00:00", " 22:00 ", "", "late", None, " 9:00"]
    padded = _one(spark, values, pad_clock)
    assert padded == ["09:00", "09:00", "0900", "22:00:00", " 22:00 ", "", "late", None, " 9:00"]
    assert _one(spark, padded, pad_clock) == padded


def test_blank_looking(spark):
    # Placeholder spellings as a roster export might hold them.
    values = ["n/a", " Na ", "unknown", "NULL", " - ", "", "   ", "\t", "tbc", "Nash", None]
    assert _one(spark, values, blank_looking) == [True] * 7 + [False, False, False, True]


def test_trailing_newline_is_not_clock_text(spark):
    # A made-up export value with a line break left in it.
    assert _one(spark, ["9\n:00", "09:00\n"], clock_hour) == [None, 9]
    assert _one(spark, ["9:00\n"], pad_clock) == ["9:00\n"]
    assert _one(spark, ["07:05\n"], day_minutes) == [None]


def test_exact_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(30.43,), (30.44,), (None,), (float("nan"),)], "r double")
    assert df.agg(exact_mean(F.col("r"), 2, "decimal(12,2)")).first()[0] == Decimal("30.44")
    neg = spark.createDataFrame([(-30.43,), (-30.44,)], "r double")
    assert neg.agg(exact_mean(F.col("r"), 2, "decimal(12,2)")).first()[0] == Decimal("-30.44")
    empty = spark.createDataFrame([(None,)], "r double")
    assert empty.agg(exact_mean(F.col("r"), 2, "decimal(12,2)")).first()[0] is None
