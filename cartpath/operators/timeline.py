"""Skew-tolerant forward and backward window lookups within a key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, least

from cartpath.functions.calendar import hour_of


def with_neighbour_minima(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *,
    later: Mapping[str, Column] | None = None,
    earlier: Mapping[str, Column] | None = None,
    small_keys: bool = False,
) -> DataFrame:
    """Add the minimum of each expression over the following (`later`) or preceding (`earlier`) rows of the same key.

    `order_cols` must start with a timestamp column, and `key_cols` must be non-null. For an as-of lookup of the
    next matching row, pass an expression that sorts like `order_cols` and is null on non-matching rows.

    Partitioning by the key alone would sort a skewed key, such as a crawler session, in a single task. Instead,
    each key is bucketed by hour: a window covers the current hour, and hourly aggregates cover the rest.
    Set `small_keys` when all keys are known to be small, to skip the bucketing and its extra shuffles.
    """
    lookups = [(name, expr, desc) for name, expr in (later or {}).items()]
    lookups += [(name, expr, asc) for name, expr in (earlier or {}).items()]
    if small_keys:
        return df.withColumns(
            {
                name: F.min(expr).over(
                    _preceding_rows_window(key_cols, order_cols, direction)
                )
                for name, expr, direction in lookups
            }
        )
    bucket_cols = [*key_cols, "_hour"]
    df = df.withColumn("_hour", hour_of(order_cols[0]))

    hourly_minima = df.groupBy(*bucket_cols).agg(
        *(F.min(expr).alias(name) for name, expr, _ in lookups)
    )
    running_minima = hourly_minima.select(
        *bucket_cols,
        *(
            F.min(name)
            .over(_preceding_rows_window(key_cols, ["_hour"], direction))
            .alias(f"_carried_{name}")
            for name, _, direction in lookups
        ),
    )
    minima = {
        name: least(
            F.min(expr).over(
                _preceding_rows_window(bucket_cols, order_cols, direction)
            ),
            f"_carried_{name}",
        )
        for name, expr, direction in lookups
    }
    return (
        df.join(running_minima, bucket_cols)
        .withColumns(minima)
        .drop("_hour", *(f"_carried_{name}" for name in minima))
    )


def _preceding_rows_window(
    partition_cols: Sequence[str], order_cols: Sequence[str], direction
) -> WindowSpec:
    """Return a window over all preceding rows in the sort direction. The frame only grows, so it costs O(1) per row."""
    window = Window.partitionBy(*partition_cols).orderBy(
        *(direction(name) for name in order_cols)
    )
    return window.rowsBetween(Window.unboundedPreceding, -1)
