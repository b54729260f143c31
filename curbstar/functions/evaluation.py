"""Helpers that prevent Spark from re-evaluating an expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once per row, even when downstream filters reference it.

    Predicate pushdown inlines a projected expression into the filter, which repeats expensive parsing.
    Spark does not inline generators, so the value is exploded from a single-element array.
    """
    return explode(array(value))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it multiple times."""
    return transform(array(value), func)[0]
