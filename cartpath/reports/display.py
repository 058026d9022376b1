"""Formatting helpers shared by the product, category, brand and price band rollup reports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from cartpath.functions.labels import brand_label, category_label
from cartpath.functions.numbers import rate_as_percent, round_half_up

_SHARE_COLUMNS = ("pct_of_total_views", "pct_of_total_revenue")
_MONEY_COLUMNS = ("revenue", "avg_price")


def select_for_display(rollup: DataFrame, *columns: str | Column) -> DataFrame:
    """Select columns from a rollup and format them for display.

    `x_pct` is the stored `x_rate` as a percentage, and shares are also converted to percentages. Percentages and
    monetary values are rounded to two decimals. Missing categories and brands get a placeholder label.
    Column expressions are passed through unchanged.
    """
    return rollup.select(
        *(
            _format_column(column) if isinstance(column, str) else column
            for column in columns
        )
    )


def resolve_sort_column(sort_columns: Mapping[str, str], by: str) -> str:
    """Return the column name for the sort metric `by`, raising ValueError if the metric is unknown."""
    if by not in sort_columns:
        raise ValueError(f"by must be one of {', '.join(sort_columns)}, not {by!r}")
    return sort_columns[by]


def _format_column(name: str) -> Column | str:
    if name.endswith("_pct"):
        return rate_as_percent(f"{name.removesuffix('_pct')}_rate").alias(name)
    if name in _SHARE_COLUMNS:
        return rate_as_percent(name).alias(name)
    if name in _MONEY_COLUMNS:
        return round_half_up(name).alias(name)
    if name == "category_code":
        return category_label()
    return brand_label() if name == "brand" else name
