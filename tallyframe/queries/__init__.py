"""Predefined queries over a folder of crime records (see :mod:`tallyframe.sources.crime_tables`).

Each query is a function of ``(spark, data_dir)``. Queries that write data also accept an output ``folder``;
by default they use a scratch folder that is removed when the application exits.

Queries that can be expressed in SQL are followed by a ``*_SQL`` reference query. It is written for DuckDB,
using a different approach where possible, and the tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(__path__, prefix=f"{__name__}."):
        for name, member in vars(importlib.import_module(module.name)).items():
            is_candidate = (
                inspect.isfunction(member)
                and member.__module__ == module.name
                and not name.startswith("_")
            )
            if is_candidate and "data_dir" in inspect.signature(member).parameters:
                queries[name] = member
    return queries


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
