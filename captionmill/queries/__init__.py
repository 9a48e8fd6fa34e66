"""Predefined queries over a directory of the service's tables, each a function of ``(spark, data_dir)``.

Each ``<area>_sql`` module provides DuckDB reference SQL for the queries in ``<area>`` and is not designed to scale.
The tests compare the Spark results against these reference queries.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "pool",
    "cache",
    "images",
    "bulk",
    "runs",
    "diagnostics",
    "uploads",
    "jobs",
    "metrics",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the area modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
