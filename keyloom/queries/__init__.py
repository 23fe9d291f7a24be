"""Predefined queries on a warehouse of shop orders and CRM persons, configured in ``shop``.

Each query takes a SparkSession and the input table directory, and returns a DataFrame. Queries that
write use a new directory under ``spark.checkpoint.dir`` and return the written data. Each module has a
companion ``<module>_sql`` with equivalent DuckDB SQL, which the tests use for expected results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keyloom.queries import (
    documents,
    graphs,
    history,
    hub_checks,
    hub_loads,
    logs,
    mappings,
    staging,
    streams,
)

MODULES = (
    hub_loads,
    hub_checks,
    mappings,
    history,
    staging,
    documents,
    logs,
    graphs,
    streams,
)


def get_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
