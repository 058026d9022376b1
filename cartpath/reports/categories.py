"""Category performance reports. Shares are based on categorised traffic and exclude events without a category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc, lit, rank, when

from cartpath.functions.labels import category_label
from cartpath.functions.money import cents
from cartpath.functions.numbers import (
    percent,
    rate_as_percent,
    ratio,
    round_half_up,
    total,
)
from cartpath.functions.steps import RATES, STEP_EVENT_COUNTS, conversion_rates
from cartpath.operators.joins import union_by_name
from cartpath.operators.measures import aggregate_funnel
from cartpath.operators.ranking import top_n, top_n_with_row_number, add_rank
from cartpath.plans.tables import Tables
from cartpath.reports.display import resolve_sort_column, select_for_display
from cartpath.schema import CATEGORY_METRICS
from cartpath.sources.scratch import materialize, materialize_with_totals

SORT_COLUMNS = {
    "revenue": "revenue",
    "views": "view_events",
    "conversion": "overall_conversion_rate",
}

# Labels for how a category's share of views compares with its share of revenue.
TRAFFIC_HEAVY = "Traffic-heavy, revenue-light"
REVENUE_HEAVY = "Revenue-heavy, traffic-light"
BALANCED = "Balanced"

# Labels for the funnel step at which a category has one of the lowest conversion rates.
AT_DISCOVERY = "Discovery-stage friction"
AT_CHECKOUT = "Checkout-stage friction"
AT_NEITHER = "Not a top-{} outlier"


def category_metrics(tables: Tables, *, min_views: int = 500) -> DataFrame:
    """Return the full rollup rows for categories with at least `min_views` views, most viewed first."""
    return _get_high_traffic_categories(tables, min_views).orderBy(
        desc("view_events"), "category_code"
    )


def category_performance(tables: Tables, *, min_views: int = 1000) -> DataFrame:
    """Return traffic, funnel rates, revenue and shares for each category with at least `min_views` views."""
    return select_for_display(
        category_metrics(tables, min_views=min_views),
        "category_code",
        "n_products",
        *STEP_EVENT_COUNTS,
        *(f"{name}_pct" for name in RATES),
        "revenue",
        "pct_of_total_views",
        "pct_of_total_revenue",
    )


def category_scorecard(
    tables: Tables, *, min_views: int = 1000, imbalance: float = 1.5
) -> DataFrame:
    """Label each category by whether its view share or revenue share exceeds `imbalance` times the other."""
    view_share = col("pct_of_total_views")
    revenue_share = col("pct_of_total_revenue")
    profile = (
        when(view_share > revenue_share * imbalance, TRAFFIC_HEAVY)
        .when(revenue_share > view_share * imbalance, REVENUE_HEAVY)
        .otherwise(BALANCED)
    )
    return select_for_display(
        category_metrics(tables, min_views=min_views),
        "category_code",
        "n_products",
        "view_events",
        "overall_conversion_pct",
        "revenue",
        "pct_of_total_views",
        "pct_of_total_revenue",
        profile.alias("traffic_revenue_profile"),
    )


def top_categories(
    tables: Tables, *, by: str | None = None, limit: int = 10, min_views: int = 500
) -> DataFrame:
    """Return the top categories for one metric in `SORT_COLUMNS`, or for each metric if `by` is omitted."""
    categories = _get_high_traffic_categories(tables, min_views).select(
        "category_code",
        "n_products",
        *STEP_EVENT_COUNTS,
        "overall_conversion_rate",
        "revenue",
    )
    if by is None and not tables.is_stored(CATEGORY_METRICS):
        categories = materialize(categories)

    def rank_by(metric: str) -> DataFrame:
        top_rows = top_n_with_row_number(
            categories,
            (desc(resolve_sort_column(SORT_COLUMNS, metric)), "category_code"),
            limit,
        )
        return top_rows.select(
            lit(metric).alias("ranking"), "place", *categories.columns
        )

    return union_by_name(rank_by(metric) for metric in ([by] if by else SORT_COLUMNS))


def category_share_gap(
    tables: Tables, *, min_views: int = 1000, limit: int = 15
) -> DataFrame:
    """Return the categories whose share of views most exceeds their share of revenue."""
    gap = col("pct_of_total_views") - col("pct_of_total_revenue")
    return select_for_display(
        top_n(
            _get_high_traffic_categories(tables, min_views),
            (gap.desc(), "category_code"),
            limit,
        ),
        "category_code",
        "view_events",
        "pct_of_total_views",
        "pct_of_total_revenue",
        rate_as_percent(gap).alias("views_minus_revenue_share_gap"),
        "overall_conversion_pct",
    )


def category_revenue_contribution(tables: Tables) -> DataFrame:
    """Rank all categories by revenue, with individual and cumulative revenue shares."""
    categories, totals = materialize_with_totals(
        tables[CATEGORY_METRICS].select("category_code", "revenue"),
        cents=total(cents("revenue")),
    )
    ranked = add_rank(
        categories,
        "revenue",
        descending=True,
        name="revenue_rank",
        cents_so_far=cents("revenue"),
    )
    return select_for_display(
        ranked.orderBy("revenue_rank", "category_code"),
        "revenue_rank",
        *categories.columns,
        round_half_up(percent(cents("revenue"), lit(totals["cents"]))).alias(
            "pct_of_total_revenue"
        ),
        round_half_up(percent("cents_so_far", lit(totals["cents"]))).alias(
            "cumulative_revenue_pct"
        ),
    )


def category_engagement_depth(
    tables: Tables, *, min_sessions: int = 1000, limit: int = 20
) -> DataFrame:
    """Return the categories with the most products browsed per session, along with their conversion rates."""
    categories = aggregate_funnel(
        tables.funnel, category_label(), distinct_sessions="user_session"
    )
    depth = ratio("n_pairs", "distinct_sessions")
    categories = categories.filter(col("viewing_sessions") >= min_sessions)
    return select_for_display(
        top_n(categories, (depth.desc(), "category_code"), limit).withColumns(
            conversion_rates()
        ),
        "category_code",
        col("n_pairs").alias("session_product_rows"),
        "distinct_sessions",
        round_half_up(depth).alias("avg_products_viewed_per_session"),
        "overall_conversion_pct",
    )


def funnel_weakness(
    tables: Tables, *, min_views: int = 1000, outliers: int = 10, limit: int = 15
) -> DataFrame:
    """Label the lowest view-to-cart categories by drop-off stage: discovery (pre-cart) or checkout (post-cart)."""
    categories = _get_high_traffic_categories(tables, min_views).select(
        "category_code", "view_to_cart_rate", "cart_to_purchase_rate"
    )
    categories = add_rank(
        materialize(categories),
        "cart_to_purchase_rate",
        descending=False,
        name="weakest_at_checkout_rank",
    )
    sort_order = asc_nulls_last("view_to_cart_rate")
    lowest_converting = top_n(
        categories, (sort_order, "category_code"), limit
    ).withColumn(
        "weakest_at_discovery_rank",
        rank().over(Window.orderBy(sort_order)).cast("bigint"),
    )
    diagnosis = (
        when(col("weakest_at_discovery_rank") <= outliers, AT_DISCOVERY)
        .when(col("weakest_at_checkout_rank") <= outliers, AT_CHECKOUT)
        .otherwise(AT_NEITHER.format(outliers))
    )
    return select_for_display(
        lowest_converting,
        "category_code",
        "view_to_cart_pct",
        "cart_to_purchase_pct",
        "weakest_at_discovery_rank",
        "weakest_at_checkout_rank",
        diagnosis.alias("diagnosis"),
    )


def _get_high_traffic_categories(tables: Tables, min_views: int) -> DataFrame:
    return tables[CATEGORY_METRICS].filter(col("view_events") >= min_views)
