"""Registry of the named queries and their SQL equivalents."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickwarden.plans import (
    alarms,
    feeds,
    ingest,
    learning,
    live,
    monitor,
    peers,
    prices,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        ingest,
        monitor,
        live,
        upkeep,
        alarms,
        feeds,
        prices,
        peers,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_sql_statement(name: str) -> str | None:
    """Return the DuckDB statement equivalent to the named query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
