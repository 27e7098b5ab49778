"""Predefined job runs over a data directory. Each plan is ``(spark, data_dir) -> DataFrame``.

The data directory is treated as read-only: any writes go to a scratch store, so a plan is a safe
dry run of its job. Most plans have an equivalent DuckDB query alongside them for use in tests.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallydock.plans import (
    audits,
    deliveries,
    loads,
    maintenance,
    models,
    reports,
    steps,
)

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return the public functions defined in this package's plan modules, keyed by name."""
    return {
        name: function
        for module in (deliveries, loads, maintenance, audits, reports, models, steps)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
