"""Catalog of built-in queries: the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = ("streaming", "plans", "warehouse", "quality", "analytics", "learning")


def get_all_queries() -> dict[str, Query]:
    """Return all queries keyed by name. Each takes a SparkSession and a dataset directory."""
    modules = [
        import_module(f"aisleflow.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
