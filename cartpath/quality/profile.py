"""Exact profiles of the raw log, including duplicates. An empty category or brand is treated as null."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from cartpath.functions.calendar import day_of
from cartpath.functions.money import cents
from cartpath.functions.numbers import percent, ratio, round_half_up, total
from cartpath.functions.steps import STEPS
from cartpath.operators.facts import deduplicate_events, normalize_missing_values
from cartpath.operators.joins import merge_on_key, union_by_name
from cartpath.operators.sessions import session_flags
from cartpath.schema import EVENT_COLUMNS, EVENT_FIELDS

# Columns whose distinct counts appear in the summary, mapped to their output aliases.
_DISTINCT_COUNT_ALIASES = {
    "user_id": "distinct_users",
    "user_session": "distinct_sessions",
    "product_id": "distinct_products",
    "category_id": "distinct_category_ids",
    "category_code": "distinct_category_codes",
    "brand": "distinct_brands",
    "event_type": "distinct_event_types",
}


def column_profile(raw: DataFrame) -> DataFrame:
    """Return the data type, null count and percentage, and distinct count of each column.

    Each column is scanned and grouped separately. With a columnar format this reads no more data than one full
    scan, and avoids the 9x row expansion caused by nine distinct counts in a single aggregation.
    """
    events = normalize_missing_values(raw)

    def profile_column(ordinal: int, name: str, type_name: str) -> DataFrame:
        null_rows = total(when(col(name).isNull(), col("count")))
        value_counts = events.groupBy(name).count()
        return value_counts.agg(
            lit(name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(type_name).alias("data_type"),
            null_rows.alias("null_rows"),
            round_half_up(percent(null_rows, F.sum("count")), 4).alias("null_pct"),
            count(name).alias("distinct_values"),
        )

    return union_by_name(
        profile_column(ordinal, field.name, field.type)
        for ordinal, field in enumerate(EVENT_FIELDS, start=1)
    )


def event_type_profile(raw: DataFrame) -> DataFrame:
    """Count rows per raw event type, flagging types that are not funnel steps."""
    type_counts = raw.groupBy("event_type").agg(count("*").alias("n_rows"))
    total_rows = type_counts.agg(F.sum("n_rows")).scalar()
    derived_cols = {
        "pct": round_half_up(percent("n_rows", total_rows), 3),
        "is_expected": col("event_type").isin(*STEPS),
    }
    return type_counts.withColumns(derived_cols).orderBy(desc("n_rows"), "event_type")


def daily_continuity(raw: DataFrame) -> DataFrame:
    """Count rows for every calendar day in the log's date range, flagging days with no rows."""
    daily_counts = raw.groupBy(day_of("event_time").alias("day")).count()
    range_end = coalesce(date_sub(lead("day").over(Window.orderBy("day")), 1), "day")
    date_spine = daily_counts.withColumn("until", range_end).withColumn(
        "event_date", explode(sequence("day", "until"))
    )
    is_gap = col("event_date") > col("day")
    n_rows = when(is_gap, 0).otherwise(col("count"))
    return date_spine.select(
        "event_date", n_rows.alias("n_rows"), is_gap.alias("is_gap")
    )


def category_sample(raw: DataFrame, *, limit: int = 20) -> DataFrame:
    """Return the first `limit` distinct category codes in lexicographic order, as a sample of the taxonomy."""
    return (
        normalize_missing_values(raw)
        .select("category_code")
        .dropna()
        .distinct()
        .orderBy("category_code")
        .limit(limit)
    )


def row_profile(raw: DataFrame) -> DataFrame:
    """Return one row with total and distinct row counts, time range, price and daily stats, and shared session count.

    The distinct row count ignores `category_code`, which is only a label for `category_id`.
    """
    events = normalize_missing_values(raw)
    dedup_input = events.select(*EVENT_COLUMNS).drop("category_code")
    distinct_count = deduplicate_events(dedup_input).agg(
        count("*").alias("different_rows")
    )
    shared_count = session_flags(events).agg(
        count_if(~col("is_valid_session")).alias("sessions_with_multiple_users")
    )
    return merge_on_key(_volume_and_price_stats(events), distinct_count, shared_count)


def log_summary(row_stats: DataFrame, column_stats: DataFrame) -> DataFrame:
    """Combine a log's `row_profile` and the main statistics from its `column_profile` into one row."""

    def get_column_stat(column: str, stat_name: str) -> Column:
        return F.max(when(col("column_name") == column, col(stat_name)))

    pivoted_stats = column_stats.agg(
        *(
            get_column_stat(column, "distinct_values").alias(name)
            for column, name in _DISTINCT_COUNT_ALIASES.items()
        ),
        *(
            get_column_stat(column, "null_rows").alias(f"null_{column}")
            for column in ("category_code", "brand")
        ),
    )
    return merge_on_key(row_stats, pivoted_stats).select(
        "total_rows",
        "min_event_time",
        "max_event_time",
        *pivoted_stats.columns,
        (col("total_rows") - col("different_rows")).alias("duplicate_rows"),
        "min_price",
        "max_price",
        "avg_price",
        "negative_price_rows",
        "zero_price_rows",
        "sessions_with_multiple_users",
        "n_days",
        "min_events_per_day",
        "max_events_per_day",
    )


def _volume_and_price_stats(events: DataFrame) -> DataFrame:
    min_max_cols = ("event_time", "price")
    daily_stats = events.groupBy(day_of("event_time")).agg(
        count("*").alias("n_rows"),
        *(F.min(name).alias(f"min_{name}") for name in min_max_cols),
        *(F.max(name).alias(f"max_{name}") for name in min_max_cols),
        F.sum(cents("price")).alias("price_cents"),
        count_if(col("price") < 0).alias("negative_price_rows"),
        count_if(col("price") == 0).alias("zero_price_rows"),
    )
    return daily_stats.agg(
        total("n_rows").alias("total_rows"),
        *(F.min(f"min_{name}").alias(f"min_{name}") for name in min_max_cols),
        *(F.max(f"max_{name}").alias(f"max_{name}") for name in min_max_cols),
        ratio(F.sum("price_cents"), F.sum("n_rows") * 100).alias("avg_price"),
        *(
            total(name).alias(name)
            for name in ("negative_price_rows", "zero_price_rows")
        ),
        count("*").alias("n_days"),
        F.min("n_rows").alias("min_events_per_day"),
        F.max("n_rows").alias("max_events_per_day"),
    )
