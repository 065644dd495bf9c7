"""Exact money and hours arithmetic.

Float sums depend on the order rows arrive in, and engines round doubles
differently (1.005 is not representable). Money is therefore summed as
decimals built from each double's shortest text, and rounded once, half away
from zero, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_TYPE = "decimal(18,6)"


def is_finite(c: Column) -> Column:
    """Not null, not NaN and not infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def above(c: Column, exceeds: Column) -> Column:
    """``exceeds``, or NaN, which counts as greater than every number. Naming
    NaN keeps file statistics, which leave it out, from skipping its rows."""
    return F.isnan(c) | exceeds


def exact_decimal(c: Column, type_: str = EXACT_TYPE) -> Column:
    """The double as an exact decimal; null unless finite. A finite number
    that does not fit raises an error rather than vanish from a sum."""
    too_large = F.raise_error(F.concat(F.lit("does not fit " + type_ + ": "), c.cast("string"))).cast(type_)
    return F.when(is_finite(c), F.coalesce(c.try_cast(type_), too_large))


def round_half_away(c: Column, places: int) -> Column:
    """Round a decimal half away from zero (Spark's HALF_UP on decimals)."""
    return F.round(c, places)


def exact_mean(c: Column, places: int, result_type: str) -> Column:
    """Aggregate: mean of the finite values of ``c``, exact, rounded once.

    The sum is exact; the quotient is carried to at least 16 decimal places
    before the single rounding, which is exact for fewer than 2e10 values.
    Null when there is no value.
    """
    d = exact_decimal(c)
    return round_half_away(F.try_divide(F.sum(d), F.count(d)), places).cast(result_type)
