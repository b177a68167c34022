"""Discovery of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans.extraction",
    "plans.loading",
    "plans.quality",
    "plans.features",
    "plans.market",
    "plans.training",
    "plans.scoring",
    "plans.monitoring",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions in the `queries` modules that have a `data_dir` parameter."""
    modules = (import_module(f"wattloom.{package}.queries") for package in _PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
