"""Predefined queries over a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a
new warehouse in the session's scratch space. Each module has a companion ``*_sql`` module with
equivalent DuckDB SQL, which the tests use as a reference.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
        if module_info.name != "common" and not module_info.name.endswith("_sql")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
