"""Funnel conversion, drop-off and cart abandonment reports.

There are two funnels. The *session funnel* checks whether a session viewed, carted and purchased any product, in
any order; it excludes sessions with multiple users. The *product funnel* tracks one product within one
session and requires the steps to occur in chronological order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
)

from cartpath.functions.labels import band_order, bucketize, category_label, label_index
from cartpath.functions.money import money_sum
from cartpath.functions.numbers import ColumnOrName, percent, round_half_up, total
from cartpath.functions.steps import conversion_percents
from cartpath.operators.joins import merge_on_key
from cartpath.operators.measures import aggregate_funnel
from cartpath.operators.ranking import top_n, add_rank
from cartpath.plans.tables import Tables
from cartpath.schema import DAILY_FUNNEL
from cartpath.sources.scratch import materialize

# Maps each session funnel stage to its count column.
STAGES = {
    "View": "viewing_sessions",
    "Cart": "cart_sessions",
    "Purchase": "purchase_sessions",
}

# Session depth buckets as (label, inclusive upper bound on products viewed).
DEPTH_BUCKETS = (
    ("1 product", 1),
    ("2-3 products", 3),
    ("4-6 products", 6),
    ("7-10 products", 10),
    ("11+ products", None),
)


def overview_kpis(tables: Tables) -> DataFrame:
    """Return a single row of KPIs: users, traffic, revenue, session funnel and cart abandonment."""
    users = tables.user_ids.agg(count("*").alias("total_users"))
    traffic = tables[DAILY_FUNNEL].agg(
        total("n_views").alias("total_views"),
        total("n_carts").alias("total_carts"),
        total("n_purchases").alias("total_purchases"),
        money_sum("revenue").alias("total_revenue"),
        F.min("event_date").alias("start_date"),
        F.max("event_date").alias("end_date"),
    )
    return merge_on_key(
        users,
        traffic,
        _session_counts(tables),
        _aggregate_abandonment(tables.checkout_funnel),
    ).select(
        "total_users",
        "total_sessions",
        *traffic.columns,
        *STAGES.values(),
        col("carting_session_products").alias("carting_sp"),
        col("abandoned_session_products").alias("abandoned_sp"),
        *(pct.alias(f"session_{name}") for name, pct in _session_percents().items()),
        "cart_abandonment_pct",
    )


def macro_funnel(tables: Tables) -> DataFrame:
    """Return the session funnel as a single row."""
    pct_columns = (
        round_half_up(pct).alias(name) for name, pct in _session_percents().items()
    )
    return _session_counts(tables).select(*STAGES.values(), *pct_columns)


def funnel_stages(tables: Tables) -> DataFrame:
    """Return the session funnel as one row per stage, with the drop-off from the previous stage."""
    counts = [col(name) for name in STAGES.values()]
    stages = (
        struct(
            lit(stage_order).alias("stage_order"),
            lit(stage).alias("stage"),
            sessions.alias("sessions"),
            prev_sessions.alias("prev_stage_sessions"),
        )
        for stage_order, (stage, sessions, prev_sessions) in enumerate(
            zip(STAGES, counts, [lit(None), *counts]), start=1
        )
    )
    drop_off = col("prev_stage_sessions") - col("sessions")
    pct_columns = {
        "pct_of_top_of_funnel": round_half_up(percent("sessions", "top")),
        "pct_of_previous_stage": round_half_up(
            percent("sessions", "prev_stage_sessions")
        ),
        "drop_off_pct": round_half_up(percent(drop_off, "prev_stage_sessions")),
    }
    stage_rows = _session_counts(tables).select(
        counts[0].alias("top"), inline(array(*stages))
    )
    return stage_rows.withColumns(pct_columns).drop("top")


def product_funnel(tables: Tables) -> DataFrame:
    """Return the product funnel for the entire event log as a single row."""
    count_prefixes = ("viewing", "view_to_cart", "cart_to_purchase", "view_to_purchase")
    return aggregate_funnel(tables.product_funnel).select(
        *(
            col(f"{prefix}_sessions").alias(f"{prefix}_session_products")
            for prefix in count_prefixes
        ),
        *(
            round_half_up(pct).alias(name)
            for name, pct in conversion_percents().items()
        ),
    )


def cart_abandonment(tables: Tables) -> DataFrame:
    """Return the count and percentage of carted products not subsequently purchased in the same session."""
    return _aggregate_abandonment(tables.checkout_funnel).transform(_round_abandonment)


def cart_abandonment_by_price_band(tables: Tables) -> DataFrame:
    """Compute cart abandonment by price band, using the first observed price of each session-product pair."""
    return (
        _aggregate_abandonment(tables.product_funnel, "price_band")
        .orderBy(band_order())
        .transform(_round_abandonment)
    )


def cart_abandonment_by_category(
    tables: Tables, *, min_carts: int = 500, limit: int | None = 20
) -> DataFrame:
    """Rank the categories with at least `min_carts` carted pairs by cart abandonment rate, highest first."""
    sort_order = desc("cart_abandonment_pct")
    categories = _aggregate_abandonment(tables.product_funnel, category_label())
    categories = categories.filter(col("carting_session_products") >= min_carts)
    if limit is None:
        ranked = add_rank(
            materialize(categories),
            "cart_abandonment_pct",
            descending=True,
            name="abandonment_rank",
        )
    else:
        # The top N includes every higher-ranked category, so ranking after the limit still gives global ranks.
        rank = F.rank().over(Window.orderBy(sort_order)).cast("bigint")
        ranked = top_n(categories, (sort_order, "category_code"), limit).withColumn(
            "abandonment_rank", rank
        )
    return ranked.orderBy("abandonment_rank", "category_code").transform(
        _round_abandonment
    )


def session_depth(tables: Tables) -> DataFrame:
    """Compute the percentage of sessions that purchase a viewed product, bucketed by number of products viewed."""
    viewed_pairs = tables.pairs.filter("viewed")
    sessions = viewed_pairs.groupBy("user_session").agg(
        count("*").alias("depth"), bool_or("purchased").alias("bought")
    )
    return (
        sessions.groupBy(
            bucketize("depth", DEPTH_BUCKETS).alias("session_depth_bucket")
        )
        .agg(
            count("*").alias("n_sessions"),
            round_half_up(percent(count_if("bought"), count("*"))).alias(
                "purchase_rate_pct"
            ),
        )
        .orderBy(
            label_index([label for label, _ in DEPTH_BUCKETS], "session_depth_bucket")
        )
    )


def _session_counts(tables: Tables) -> DataFrame:
    viewed = col("is_valid_session") & col("has_view")
    carted = viewed & col("has_cart")
    purchased = carted & col("has_purchase")
    stage_counts = (
        count_if(condition).alias(name)
        for condition, name in zip((viewed, carted, purchased), STAGES.values())
    )
    return tables.session_flags.agg(
        count("user_session").alias("total_sessions"), *stage_counts
    )


def _session_percents() -> dict[str, Column]:
    viewed, carted, purchased = STAGES.values()
    return {
        "view_to_cart_pct": percent(carted, viewed),
        "cart_to_purchase_pct": percent(purchased, carted),
        "overall_conversion_pct": percent(purchased, viewed),
    }


def _aggregate_abandonment(funnel: DataFrame, *keys: ColumnOrName) -> DataFrame:
    counts = aggregate_funnel(funnel, *keys)
    abandoned = col("carting_sessions") - col("cart_to_purchase_sessions")
    return counts.select(
        *counts.columns[: len(keys)],
        col("carting_sessions").alias("carting_session_products"),
        abandoned.alias("abandoned_session_products"),
        percent(abandoned, "carting_sessions").alias("cart_abandonment_pct"),
    )


def _round_abandonment(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "cart_abandonment_pct", round_half_up("cart_abandonment_pct")
    )
