"""The findings report and the verdict against their SQL statements, run by DuckDB."""

from __future__ import annotations

import pytest

from shiftwise.plans import checks
from tests.oracle import compare, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    compare(checks.quality_report(spark, data_dir), duck(data_dir), checks.QUALITY_REPORT_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_verdict_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    compare(checks.fitness_verdict(spark, data_dir), duck(data_dir), checks.FITNESS_VERDICT_SQL)
