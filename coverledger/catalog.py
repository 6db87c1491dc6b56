"""Catalog of the library's queries, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from coverledger import plans


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each ``plans`` subpackage's ``queries`` module, keyed by name."""
    queries = {}
    for subpackage in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{subpackage.name}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def get_query_description(query: Callable[..., DataFrame]) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
