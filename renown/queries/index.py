"""Registry of the predefined queries."""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmembers, getmodule, isfunction

from pyspark.sql import DataFrame, SparkSession

from renown.queries import (
    catalog,
    collection,
    dashboard,
    store,
    streams,
    topic,
    training,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (catalog, collection, topic, store, dashboard, training, streams)
        for name, query in getmembers(module, isfunction)
        if getmodule(query) is module and not name.startswith("_")
    }
