"""Exact aggregation of monetary amounts.

Dollar amounts such as 0.10 are not exactly representable as doubles, so sums would depend on task completion
order and equal revenues would not compare equal. Whole cents are representable and sum exactly up to 2**53 cents.
Storing them as doubles keeps the aggregate on primitive types, unlike decimals, and avoids integer overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, try_divide, when


def cents(amount: str) -> Column:
    """Convert a dollar column to cents, preserving fractional cents."""
    rounded_cents = f"rint({amount} * 100)"
    return expr(
        f"if({rounded_cents} / 100 = {amount}, {rounded_cents}, {amount} * 100)"
    )


def money_sum(amount: str, where: Column | None = None) -> Column:
    """Return the sum in dollars, or 0 if there are no rows."""
    amount_cents = cents(amount) if where is None else when(where, cents(amount))
    return coalesce(F.sum(amount_cents), lit(0.0)) / 100


def money_mean(amount: str) -> Column:
    """Return the mean in dollars, or null if there are no rows."""
    return try_divide(F.sum(cents(amount)), count(amount) * 100)
