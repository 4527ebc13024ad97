"""Helpers that control how often Spark evaluates an expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, transform


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to prevent repeated evaluation.

    Spark inlines a column's expression into every filter that references it. Those filters cannot be pushed below
    the generator, so an expensive expression selected this way is evaluated once per row.
    """
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row.

    Otherwise, an outer expression inside an array function's lambda is evaluated or copied once per element.
    """
    return transform(array(value), lambda x: body(x))[0]


def with_shared_value(
    df: DataFrame, name: str, scalar_df: DataFrame, body: Callable[[Column], Column]
) -> DataFrame:
    """Add ``body(value)`` as column ``name``, where ``value`` is the single, possibly large, value in ``scalar_df``.

    Spark rejects subqueries inside array functions, so the subquery is added as a column that the optimizer inlines.
    The generator prevents it from collapsing into earlier projections, where it would be copied into every row.
    """
    with_barrier = df.withColumn(name, evaluate_once(lit(0)))
    return with_barrier.withColumn(name, scalar_df.scalar()).withColumn(
        name, let(col(name), body)
    )
