"""Shared helpers for building column expressions."""

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(value: Column) -> Column:
    """Evaluate an expensive expression once per row. Use only at the top level of a projection.

    Predicate pushdown inlines a regular column's expression into every pushed filter, even
    inside higher-order array functions. Wrapping it in a generator blocks that pushdown.
    """
    return F.explode(F.array(value))


def first_match(rules: Iterable[tuple[Column, Any]], default: Any) -> Column:
    """Return the value of the first matching `(condition, value)` rule, or `default`."""
    case_expr = None
    for condition, value in rules:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def zero_if_null(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def at_least_zero(value: ColumnOrName) -> Column:
    """Replace null and negative values with 0."""
    return F.greatest(value, F.lit(0))


def clamp(value: ColumnOrName, low: Any, high: Any) -> Column:
    """Clamp a value to a range. Unlike `greatest` and `least`, this preserves nulls."""
    value = as_column(value)
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
