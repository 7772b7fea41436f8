"""Discover the library's queries: public ``(spark, location)`` functions that return a DataFrame."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_QUERY_PACKAGES = (
    "sources",
    "plans",
    "jobs",
    "audits",
    "analytics",
    "models",
    "streaming",
)


def _is_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "location"]


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    queries = {}
    for package in (import_module(f"flightfold.{name}") for name in _QUERY_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                if (
                    function.__module__ == module_info.name
                    and name[0] != "_"
                    and _is_query(function)
                ):
                    queries[name] = function
    return queries
