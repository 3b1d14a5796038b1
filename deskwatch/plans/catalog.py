"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from deskwatch.plans import (
    breach_log,
    estimates,
    limits,
    loading,
    performance,
    quality,
    reports,
    risk,
    streams,
    surveillance,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    loading,
    risk,
    reports,
    limits,
    breach_log,
    quality,
    surveillance,
    performance,
    streams,
    estimates,
)


def discover_queries() -> dict[str, Query]:
    """Return every public function in the query modules that takes ``(spark, data_dir)``."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
