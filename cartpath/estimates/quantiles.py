"""Approximate quantiles that avoid a global sort. Every returned value occurs in the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
)

from cartpath.functions.calendar import seconds_between
from cartpath.functions.money import money_sum
from cartpath.functions.steps import CONVERSIONS, PURCHASE, is_step
from cartpath.plans.tables import Tables

# The relative rank error is at most 1 / ACCURACY.
ACCURACY = 5000

DECILES = (10, 20, 30, 40, 50, 60, 70, 80, 90)
QUINTILES = (20, 40, 60, 80)
DELAY_PERCENTILES = (50, 90, 99)


def user_cut_points(tables: Tables) -> DataFrame:
    """Estimate cut points for engagement deciles and for purchasers' recency, frequency and monetary quintiles."""
    purchase_day = when(is_step(PURCHASE), col("event_date")).alias("purchase_day")
    user_days_df = tables.facts.groupBy("user_id", purchase_day).agg(
        count("*").alias("events"),
        money_sum("price", where=is_step(PURCHASE)).alias("spent"),
    )
    users_df = user_days_df.groupBy("user_id").agg(
        F.sum("events").alias("events"),
        F.max("purchase_day").alias("last_purchase"),
        count("purchase_day").alias("purchase_days"),
        money_sum("spent").alias("spent"),
    )
    max_event_date = tables.events.agg(F.max("event_date")).scalar()
    is_purchaser = col("purchase_days") > 0
    measures = {
        "events": (col("events"), DECILES),
        "recency": (datediff(max_event_date, "last_purchase"), QUINTILES),
        "frequency": (when(is_purchaser, col("purchase_days")), QUINTILES),
        "monetary": (when(is_purchaser, col("spent")), QUINTILES),
    }
    measures_df = users_df.select(
        *(expr.cast("double").alias(name) for name, (expr, _) in measures.items())
    )
    summaries = (
        struct(
            lit(name).alias("measure"),
            count(name).alias("n_users"),
            map_from_arrays(
                lit(list(percentiles)), _approx_percentiles(name, percentiles)
            ).alias("cuts"),
        )
        for name, (_, percentiles) in measures.items()
    )
    return (
        measures_df.agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select("measure", "n_users", explode("cuts").alias("pct", "cut_point"))
        .select("measure", "pct", "n_users", "cut_point")
    )


def step_delay_quantiles(tables: Tables) -> DataFrame:
    """Estimate percentiles of the seconds between funnel steps for session-product pairs, by price band."""
    delay_cols = (
        when(col(step), seconds_between(*time_cols)).alias(step)
        for step, time_cols in CONVERSIONS.items()
    )
    delays_df = tables.pairs.select("price_band", *delay_cols).unpivot(
        "price_band", list(CONVERSIONS), "step", "delay"
    )
    quantiles_df = (
        delays_df.filter(col("delay").isNotNull())
        .groupBy("step", "price_band")
        .agg(
            count("*").alias("n_pairs"),
            _approx_percentiles("delay", DELAY_PERCENTILES).alias("delays"),
        )
    )
    percentile_cols = {
        f"p{percentile}_s": col("delays")[index]
        for index, percentile in enumerate(DELAY_PERCENTILES)
    }
    return quantiles_df.withColumns(percentile_cols).drop("delays")


def _approx_percentiles(col_name: str, percentiles: Sequence[int]) -> Column:
    return percentile_approx(
        col_name, [percentile / 100 for percentile in percentiles], ACCURACY
    )
