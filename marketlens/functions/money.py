"""Exact money arithmetic.

Amounts stay decimal from input to output, so totals do not depend on aggregation order
across tasks. They are rounded once, to cents, with ties rounded away from zero.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.columns import ColumnOrName, as_column, zero_if_null

MONEY = "decimal(18,2)"
CENT = Decimal("0.01")


def round_money(amount: ColumnOrName) -> Column:
    """Round to cents."""
    return as_column(amount).cast(MONEY)


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate to an exact sum rounded to cents, or 0 if there are no non-null values."""
    return round_money(zero_if_null(F.sum(amount)))


def truncated_quotient(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the exact quotient of two decimals or integers, truncated toward zero."""
    return F.call_function("div", as_column(numerator), as_column(denominator))


def rounded_quotient(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the exact quotient rounded to two decimal places, or null if the denominator is 0.

    Decimal division already rounds, and double rounding can push a value across a half-cent
    boundary. Truncating to thousandths first keeps it on the same side of that boundary.
    """
    thousandths = truncated_quotient(
        as_column(numerator) * 1000, F.nullif(as_column(denominator), F.lit(0))
    )
    return round_money(thousandths * Decimal("0.001"))
