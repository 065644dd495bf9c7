"""Every analyst question against its SQL statement, run by DuckDB."""

from __future__ import annotations

import pytest

from shiftwise.plans import analysis
from tests.oracle import compare, duck

ORDERED = {"shifts_sorted_by_date", "staff_sorted_by_site_rate", "staff_by_role_rank",
           "top_paid_staff", "top_staff_by_hours"}

PAIRS = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(analysis)
    if name.endswith("_SQL") and callable(getattr(analysis, name[: -len("_SQL")].lower(), None))
)


@pytest.mark.parametrize("name", PAIRS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    df = getattr(analysis, name)(spark, data_dir)
    compare(df, duck(data_dir), getattr(analysis, name.upper() + "_SQL"), ordered=name in ORDERED)
