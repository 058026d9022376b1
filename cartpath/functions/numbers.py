"""Division and rounding helpers shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

ColumnOrName = Column | str

# For every value we round, digits beyond this decimal place are floating-point noise.
_NOISE_DIGITS = 10


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator`, or null if the denominator is zero."""
    return try_divide(numerator, denominator)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if the denominator is zero."""
    return try_divide(column(numerator) * 100.0, denominator)


def round_half_up(value: ColumnOrName, digits: int = 2) -> Column:
    """Round ties away from zero, including ties obscured by floating-point error, such as 1.00499999999999."""
    return F.round(F.round(value, _NOISE_DIGITS), digits)


def rate_as_percent(rate: ColumnOrName) -> Column:
    """Convert a fraction to a percentage rounded to two decimal places for reporting."""
    return round_half_up(column(rate) * 100)


def total(count: ColumnOrName) -> Column:
    """Return the sum of a count column, or 0 if there are no rows."""
    return coalesce(F.sum(count), lit(0))
