"""Every named query: a function of a session and a directory of input tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

type Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "bookings",
    "documents",
    "metrics",
    "quality",
    "sqlguard",
    "telemetry",
    "insights",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """The public functions of each package's ``queries`` module."""
    modules = [
        import_module(f"wayledger.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
