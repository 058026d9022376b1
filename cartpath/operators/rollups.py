"""The six rollup tables that reports read instead of scanning events.

Three attribution rules apply. Traffic and revenue use each event's own category, brand and price band;
conversion uses the first values seen for the session-product pair; products use their canonical values.

Both sides of every join here are already one row per key, so partial aggregation has removed any skew
from a hot product, category or user before the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cartpath.functions.calendar import weekday_name
from cartpath.functions.labels import activity_segment, band_order
from cartpath.functions.money import money_sum
from cartpath.functions.numbers import ratio
from cartpath.functions.steps import STEP_COUNTS, STEP_EVENT_COUNTS, conversion_rates
from cartpath.operators.joins import union_by_name
from cartpath.operators.measures import aggregate_funnel, aggregate_traffic
from cartpath.schema import (
    BRAND_METRICS,
    CATEGORY_METRICS,
    DAILY_FUNNEL,
    PRICE_BAND_METRICS,
    PRODUCT_METRICS,
    USER_METRICS,
)

USER_STEP_COUNTS = ("total_views", "total_carts", "total_purchases")


def daily_funnel(
    traffic: DataFrame, events: DataFrame, session_days: DataFrame
) -> DataFrame:
    """Return one row per day with events. `session_days` has one row per session and active day."""
    sessions = session_days.groupBy("event_date").agg(
        F.count("user_session").alias("n_sessions")
    )
    daily_totals = (
        aggregate_traffic(traffic, "event_date")
        .withColumnsRenamed(dict(zip(STEP_EVENT_COUNTS, STEP_COUNTS, strict=True)))
        .join(sessions, "event_date", "left")
        .join(
            _distinct_count(events, "user_id", per="event_date", name="n_users"),
            "event_date",
            "left",
        )
    )
    return DAILY_FUNNEL.select(
        daily_totals.withColumn("day_of_week", weekday_name("event_date"))
    )


def product_metrics(products: DataFrame, funnel: DataFrame) -> DataFrame:
    """Return one row per product. `products` holds its canonical attributes, mean price and traffic."""
    return PRODUCT_METRICS.select(_with_conversion(products, funnel, "product_id"))


def category_metrics(traffic: DataFrame, funnel: DataFrame) -> DataFrame:
    """Return one row per non-null category. Shares are relative to categorised traffic, not all traffic."""
    categories = _aggregate_non_null_traffic(traffic, "category_code")
    # Sum all of the table's measure columns so the totals reuse its shuffle instead of scanning again.
    sums = (f"sum({name}) as {name}" for name in (*STEP_EVENT_COUNTS, "revenue_cents"))
    totals = categories.selectExpr(f"struct({', '.join(sums)})").scalar()
    shares = {
        "pct_of_total_views": ratio("view_events", "totals.view_events"),
        "pct_of_total_revenue": ratio("revenue_cents", "totals.revenue_cents"),
    }
    categories = _with_conversion(
        categories, funnel, "category_code", n_products="product_id"
    )
    return CATEGORY_METRICS.select(
        categories.withColumn("totals", totals).withColumns(shares)
    )


def brand_metrics(traffic: DataFrame, funnel: DataFrame) -> DataFrame:
    """Return one row per non-null brand. Spelling variants are not normalized."""
    brands = _with_conversion(
        _aggregate_non_null_traffic(traffic, "brand"),
        funnel,
        "brand",
        n_products="product_id",
    )
    return BRAND_METRICS.select(brands)


def price_band_metrics(traffic: DataFrame, funnel: DataFrame) -> DataFrame:
    """Return one row per price band with events. A product is counted in every band its price has been in."""
    bands = _with_conversion(
        aggregate_traffic(traffic, "price_band", n_products="product_id"),
        funnel,
        "price_band",
    )
    derived_cols = {
        "band_order": band_order(),
        "cart_abandonment_rate": expr("1 - cart_to_purchase_rate"),
    }
    return PRICE_BAND_METRICS.select(bands.withColumns(derived_cols))


def user_metrics(traffic: DataFrame, events: DataFrame, visits: DataFrame) -> DataFrame:
    """Return one row per user, with activity, spending and segment. `visits` has one row per user and session."""
    purchase_filter = "filter (where purchase_events > 0)"
    users = traffic.groupBy("user_id").agg(
        expr("min(event_date) as first_seen_date"),
        expr("max(event_date) as last_seen_date"),
        expr("sum(n_events) as total_events"),
        *(
            expr(f"sum({count}) as {name}")
            for count, name in zip(STEP_EVENT_COUNTS, USER_STEP_COUNTS, strict=True)
        ),
        expr("sum(revenue_cents) / 100 as total_revenue"),
        expr("sum(purchase_events) > 0 as is_purchaser"),
        expr(
            f"(min(event_date) {purchase_filter} < max(event_date) {purchase_filter}) is true as is_repeat_purchaser"
        ),
    )
    active_days = _distinct_count(
        events, "event_date", per="user_id", name="active_days"
    )
    sessions = visits.groupBy("user_id").agg(F.count("*").alias("total_sessions"))
    users = users.join(active_days, "user_id", "left").join(sessions, "user_id", "left")
    return USER_METRICS.select(users.withColumn("activity_segment", activity_segment()))


def merge_user_metrics(
    stored: DataFrame,
    daily_traffic: DataFrame,
    new_visits: DataFrame,
    *extra_aggs: Column,
) -> DataFrame:
    """Incrementally merge new events into the `stored` rows of the user rollup.

    `daily_traffic` is the new traffic by user and date. Its `earlier_purchases` counts the user's existing purchases on
    that date, and is null if the user had no events on it. `new_visits` has the user-session pairs not seen before.
    """
    existing = stored.withColumn(
        "purchase_days", expr("int(is_purchaser) + int(is_repeat_purchaser)")
    )
    updates = daily_traffic.withColumnsRenamed(
        dict(zip(STEP_EVENT_COUNTS, USER_STEP_COUNTS, strict=True))
    ).selectExpr(
        "user_id",
        "event_date as first_seen_date",
        "event_date as last_seen_date",
        "int(earlier_purchases is null) as active_days",
        "int(total_purchases > 0 and ifnull(earlier_purchases, 0) = 0) as purchase_days",
        "n_events as total_events",
        *USER_STEP_COUNTS,
        "revenue as total_revenue",
    )
    partials = union_by_name(
        (existing, updates, new_visits.selectExpr("user_id", "1 as total_sessions"))
    )
    users = partials.groupBy("user_id").agg(
        F.min("first_seen_date").alias("first_seen_date"),
        F.max("last_seen_date").alias("last_seen_date"),
        *(
            F.sum(name).alias(name)
            for name in (
                "active_days",
                "total_sessions",
                "total_events",
                *USER_STEP_COUNTS,
            )
        ),
        money_sum("total_revenue").alias("total_revenue"),
        expr("sum(purchase_days) > 0 as is_purchaser"),
        expr("sum(purchase_days) > 1 as is_repeat_purchaser"),
        *extra_aggs,
    )
    return users.withColumn("activity_segment", activity_segment())


def _aggregate_non_null_traffic(traffic: DataFrame, key: str) -> DataFrame:
    return aggregate_traffic(traffic.filter(f"{key} is not null"), key)


def _with_conversion(
    df: DataFrame, funnel: DataFrame, key: str, **distinct: str
) -> DataFrame:
    """Add funnel counts and conversion rates per key. Keys with events but no session-product pair get zero counts."""
    counts = aggregate_funnel(funnel, key, **distinct)
    return (
        df.join(counts, key, "left")
        .fillna(0, counts.columns[1:])
        .withColumns(conversion_rates())
    )


def _distinct_count(
    events: DataFrame, column: str, *, per: str, name: str
) -> DataFrame:
    """Count the distinct values of `column`, grouped by `per`.

    Each count gets its own two-column scan; several in one aggregation would replicate every input row.
    """
    return (
        events.select(per, column)
        .distinct()
        .groupBy(per)
        .agg(F.count(column).alias(name))
    )
