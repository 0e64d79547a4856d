"""Helpers that prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer, struct, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used in several branches."""
    return transform(array(value), func)[0]


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that downstream filters can reference without re-evaluating them.

    Predicate pushdown inlines a projected column's expression into each filter, which would
    parse the same JSON several times. Spark does not inline expressions wrapped in a generator.
    """
    fields = [value.alias(name) for name, value in columns.items()]
    return df.select("*", inline_outer(array(struct(*fields))))
