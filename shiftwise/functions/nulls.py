"""Null reasons for row-level gates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_null(columns: Iterable[str]) -> Column:
    """'null:<column>' for the first null column in the given order, else null."""
    reason = F.lit(None).cast("string")
    for name in reversed(list(columns)):
        reason = F.when(F.col(name).isNull(), F.lit(f"null:{name}")).otherwise(reason)
    return reason
