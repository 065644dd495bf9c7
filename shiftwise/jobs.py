"""Every named job of the library, by name, for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shiftwise.plans import (
    analysis, audit, checks, cleaning, discovery, loading, pair_model, payroll, profiling, release, site_figures, sites, staffing,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (analysis, profiling, loading, checks, cleaning, audit, pair_model, payroll, sites, site_figures, staffing, discovery, release)


def _is_job(fn: object, module: str) -> bool:
    """Jobs are the public functions of a module that start from a session and
    a data folder and need nothing else."""
    if not inspect.isfunction(fn) or fn.__module__ != module or fn.__name__.startswith("_"):
        return False
    given = list(inspect.signature(fn).parameters.values())
    return [p.name for p in given[:2]] == ["spark", "data_dir"] and all(p.default is not p.empty for p in given[2:])


def all_jobs() -> dict[str, Job]:
    return {
        name: fn for module in _MODULES for name, fn in vars(module).items() if _is_job(fn, module.__name__)
    }
