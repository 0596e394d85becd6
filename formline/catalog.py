"""Registry of named queries: functions that take a session and data folder and return a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# Packages that have a `queries` module, in pipeline order.
QUERY_PACKAGES = (
    "plans",
    "ingest",
    "matches",
    "quality",
    "features",
    "models",
    "forecasts",
    "league",
    "updates",
    "streaming",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions defined in a package's `queries` module, keyed by name."""
    module = import_module(f"formline.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_named_queries() -> dict[str, Query]:
    """Return the queries of all packages, keyed by name."""
    return {
        name: query
        for package in QUERY_PACKAGES
        for name, query in get_package_queries(package).items()
    }


def get_query_description(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
