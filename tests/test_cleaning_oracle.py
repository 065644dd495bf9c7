"""Cleaners and the identity merge against their SQL statements, run by DuckDB."""

from __future__ import annotations

import pytest

from shiftwise.plans import cleaning
from tests.oracle import compare, duck

PAIRS = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(cleaning)
    if name.endswith("_SQL") and callable(getattr(cleaning, name[: -len("_SQL")].lower(), None))
)


@pytest.mark.parametrize("name", PAIRS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    df = getattr(cleaning, name)(spark, data_dir)
    compare(df, duck(data_dir), getattr(cleaning, name.upper() + "_SQL"))
