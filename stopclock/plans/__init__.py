"""Named queries: each takes a SparkSession and a folder of input tables, and returns a DataFrame.

A query that wraps a job runs it against a new store in the shared scratch folder and reads back the
output. The input folder is never modified. Each subpackage includes reference SQL that specifies the
expected query results; see `definitions`.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in all subpackages, keyed by name."""
    package_names = [
        info.name
        for info in pkgutil.iter_modules(__path__, f"{__name__}.")
        if info.ispkg
    ]
    return {
        name: function
        for package in map(importlib.import_module, package_names)
        for name, function in inspect.getmembers(package, inspect.isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }
