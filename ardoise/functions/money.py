"""Expressions for monetary amounts. Decimals are used throughout so comparisons are cent-exact."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
MONEY_SUM_TYPE = "decimal(28,2)"

# Maximum difference at which two balances are still considered to match.
TOLERANCE = Decimal("0.01")


def money_sum(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum the amounts, optionally filtered by a condition; 0 if there is nothing to sum."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    filtered_amount = amount if condition is None else F.when(condition, amount)
    return F.coalesce(F.sum(filtered_amount), F.lit(0)).cast(MONEY_SUM_TYPE)


def is_negligible(amount: Column) -> Column:
    """Check whether the amount is within ``TOLERANCE`` of zero."""
    return F.abs(amount) <= TOLERANCE


def positive_part(amount: Column | str) -> Column:
    """Return the amount if it is positive, otherwise 0."""
    return F.greatest(amount, F.lit(0))


def negative_part(amount: Column | str) -> Column:
    """Return the signed amount if it is negative, otherwise 0."""
    return F.least(amount, F.lit(0))
