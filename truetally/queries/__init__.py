"""Named queries for every job and report, each taking a SparkSession and a data directory.

Queries that write take an `output_dir`, by default a new directory under the shared checkpoint
directory, and return the written data. Where a query can be expressed in SQL, the adjacent
`<NAME>_SQL` constant is a simple DuckDB reference implementation that the tests compare it against.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "landing",
    "values",
    "profiling",
    "loads",
    "reconciliation",
    "deliveries",
    "merges",
    "quality_log",
    "quality_report",
    "audits",
    "channel_reports",
    "alerts",
    "campaigns",
    "customers",
    "orders",
    "estimates",
)


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{submodule}")
        for submodule in _QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
