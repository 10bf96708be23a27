"""Batch jobs. Each job takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a directory of Parquet tables or a store. Keyword arguments override a job's default
parameters. For jobs that can be expressed in SQL, ``sql/`` holds the DuckDB reference queries used by the tests.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in this package, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if inspect.getfullargspec(function).args == ["spark", "data_dir"]
    }
