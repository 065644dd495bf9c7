"""Every profiling check against its SQL statement, run by DuckDB."""

from __future__ import annotations

import pytest

from shiftwise.plans import profiling
from tests.oracle import compare, duck

PAIRS = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(profiling)
    if name.endswith("_SQL") and callable(getattr(profiling, name[: -len("_SQL")].lower(), None))
)


@pytest.mark.parametrize("name", PAIRS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    df = getattr(profiling, name)(spark, data_dir)
    compare(df, duck(data_dir), getattr(profiling, name.upper() + "_SQL"))
