"""General-purpose column helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once per row, regardless of how often it is referenced downstream.

    Predicate pushdown inlines a projected expression into each filter, which would parse a
    document once per reference. Wrapping it in a generator acts as an optimization barrier.
    """
    return F.explode(F.array(value))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate pre-counted values to their non-null mode, breaking ties by smallest value."""
    sort_key = F.struct((-count).alias("rank"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]
