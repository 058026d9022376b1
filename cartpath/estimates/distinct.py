"""Approximate distinct counts using HyperLogLog sketches.

A single scan builds one sketch per period, and only the sketches are shuffled. Unlike distinct counts,
sketches can be merged, so longer periods can be estimated without rescanning the log.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    unix_date,
)

from cartpath.functions.calendar import day_of, month_of
from cartpath.functions.numbers import total
from cartpath.operators.facts import normalize_missing_values
from cartpath.operators.joins import union_by_name
from cartpath.sources.literals import create_local_dataframe

# 2**14 registers give a standard error of 0.8% in about 8 KB.
LOG2_REGISTERS = 14

PROFILED_COLUMNS = (
    "user_id",
    "user_session",
    "product_id",
    "category_id",
    "category_code",
    "brand",
)
OVERALL_PERIOD = "all"


def cardinality_profile(raw_df: DataFrame) -> DataFrame:
    """Return non-null and approximate distinct counts for each profiled column, per month and overall."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("n_rows"),
            _hll_sketch(name).alias("sketch"),
        )
        for name in PROFILED_COLUMNS
    ]
    monthly_df = (
        normalize_missing_values(raw_df)
        .groupBy(month_of("event_time").alias("month"))
        .agg(array(column_stats).alias("columns"))
    )
    periods = explode(array(date_format("month", "yyyy-MM"), lit(OVERALL_PERIOD)))
    sketches_df = monthly_df.withColumn("period", periods).select(
        "period", inline("columns")
    )
    placeholder_rows = [(OVERALL_PERIOD, name) for name in PROFILED_COLUMNS]
    return (
        union_by_name(
            (
                sketches_df,
                create_local_dataframe(
                    raw_df.sparkSession,
                    placeholder_rows,
                    "period string, column_name string",
                ),
            )
        )
        .groupBy("period", "column_name")
        .agg(
            total("n_rows").alias("non_null_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def active_users(raw_df: DataFrame) -> DataFrame:
    """Estimate daily users and sessions, users over the trailing seven calendar days, and cumulative users."""
    daily_df = raw_df.groupBy(day_of("event_time").alias("event_date")).agg(
        count("*").alias("n_rows"),
        _hll_sketch("user_id").alias("users"),
        _hll_sketch("user_session").alias("sessions"),
    )
    cumulative_window = Window.orderBy(unix_date("event_date"))
    rolling_7d_window = cumulative_window.rangeBetween(-6, Window.currentRow)
    return daily_df.select(
        "event_date",
        "n_rows",
        hll_sketch_estimate("users").alias("users_1d"),
        hll_sketch_estimate("sessions").alias("sessions_1d"),
        hll_sketch_estimate(hll_union_agg("users").over(rolling_7d_window)).alias(
            "users_7d"
        ),
        hll_sketch_estimate(hll_union_agg("users").over(cumulative_window)).alias(
            "users_to_date"
        ),
    )


def _hll_sketch(col_name: str) -> Column:
    return hll_sketch_agg(col_name, LOG2_REGISTERS)
