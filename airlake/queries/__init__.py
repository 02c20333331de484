"""Predefined queries over a directory of Parquet tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job
write its output to a new scratch directory and read it back.

The ``*_SQL`` constant next to each query is its DuckDB SQL equivalent. Tests use it as an
independent reference implementation; the library never runs it.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every query in this package, keyed by function name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_local_public = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_local_public and "data_dir" in inspect.signature(function).parameters:
                queries[name] = function
    return queries
