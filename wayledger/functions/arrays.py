"""Helpers for processing array columns without an explode and shuffle."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Pass ``value`` to ``func``, evaluating it once no matter how often it is referenced."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap a top-level column so it is evaluated once per row.

    Catalyst inlines a plain expression into every filter that uses it, but does not inline
    generator output.
    """
    return F.explode(F.array(value))


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, preserving input order."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )


def melt(columns: Mapping[str, Column], var_name: str, value_name: str) -> Column:
    """Return a generator expression that unpivots columns into ``(var_name, value_name)`` rows."""
    entries = F.map_from_arrays(F.lit(list(columns)), F.array(*columns.values()))
    return F.explode(entries).alias(var_name, value_name)
