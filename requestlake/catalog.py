"""Query lookup by name for the CLI."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "plans.queries",
    "plans.drills",
    "sources.queries",
    "reports.queries",
    "models.queries",
    "streaming.queries",
    "operators.queries",
    "storage.queries",
    "functions.queries",
)


def all_queries() -> dict[str, Query]:
    """Return all public query functions by name. Each takes a session and a data directory."""
    modules = [import_module(f"requestlake.{name}") for name in _MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
