"""Helpers to avoid building or evaluating an expensive expression more than once."""

from collections.abc import Callable, Hashable
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cached_column(
    function: Callable[..., Column], name: str, *arguments: Hashable
) -> Column:
    """Apply ``function`` to the named column, memoized to avoid rebuilding it per micro-batch."""
    return _build_cached_column(SparkContext.getOrCreate(), function, name, *arguments)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.get(F.transform(F.array(value), body), 0)


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column and block predicate pushdown so that downstream filters don't recompute it.

    Spark pushes a filter through a projection by inlining the projected expression. It can't do
    that through a generator, so the column is produced by exploding a single-element array.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


@lru_cache
def _build_cached_column(
    context: SparkContext,
    function: Callable[..., Column],
    name: str,
    *arguments: Hashable,
) -> Column:
    """Build the column. ``context`` is in the cache key because a column must not outlive it."""
    return function(F.col(name), *arguments)
