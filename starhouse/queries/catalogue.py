"""Query discovery for the CLI and the tests."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

import starhouse.queries

HELPER_MODULES = ("catalogue", "inputs", "sql_fragments")


class Query(NamedTuple):
    """A query function and its reference SQL, if the result can be expressed in SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions by name, each paired with its ``<NAME>_SQL`` constant, if any."""
    queries = {}
    for module_info in pkgutil.iter_modules(starhouse.queries.__path__):
        if module_info.name in HELPER_MODULES:
            continue
        module = importlib.import_module(
            f"{starhouse.queries.__name__}.{module_info.name}"
        )
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = Query(
                    function, getattr(module, f"{name.upper()}_SQL", None)
                )
    return queries
