"""Site-list checks and feed lateness against their SQL statements, run by DuckDB."""

from __future__ import annotations

import pytest

from shiftwise.plans import sites
from tests.oracle import compare, duck

PAIRS = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(sites)
    if name.endswith("_SQL") and callable(getattr(sites, name[: -len("_SQL")].lower(), None))
)


@pytest.mark.parametrize("name", PAIRS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    compare(getattr(sites, name)(spark, data_dir), duck(data_dir), getattr(sites, name.upper() + "_SQL"))
