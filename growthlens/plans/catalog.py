"""Registry of predefined queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from growthlens.plans import (
    audiences,
    dashboards,
    engagement,
    estimates,
    experiments,
    export,
    features,
    funnels,
    loading,
    merges,
    preparation,
    quality,
    retention,
    revenue,
    streams,
)

_QUERY_MODULES = (
    funnels,
    retention,
    engagement,
    experiments,
    features,
    revenue,
    dashboards,
    audiences,
    loading,
    preparation,
    quality,
    merges,
    export,
    streams,
    estimates,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
