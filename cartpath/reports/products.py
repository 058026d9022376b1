"""Product performance reports, including best sellers and high-traffic products with low conversion.

Reports sorted by a rate require a minimum volume; otherwise a product with one view and one purchase would rank first.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    datediff,
    desc,
    lit,
    when,
)

from cartpath.functions.money import cents
from cartpath.functions.numbers import ColumnOrName, percent, round_half_up, total
from cartpath.functions.steps import PURCHASE, STEP_EVENT_COUNTS, is_step
from cartpath.operators.joins import union_by_name
from cartpath.operators.measures import aggregate_traffic
from cartpath.operators.ranking import Distribution, top_n, top_n_with_row_number
from cartpath.plans.tables import Tables
from cartpath.reports.display import resolve_sort_column, select_for_display
from cartpath.schema import DIM_PRODUCT, PRODUCT_METRICS
from cartpath.sources.literals import create_local_dataframe
from cartpath.sources.scratch import materialize, materialize_with_totals

SORT_COLUMNS = {
    "views": "view_events",
    "purchases": "purchase_events",
    "revenue": "revenue",
    "conversion": "overall_conversion_rate",
}

# Quadrant labels keyed by (high traffic, high conversion).
QUADRANTS = {
    (True, True): "Star",
    (True, False): "High-traffic underperformer",
    (False, True): "Hidden gem",
    (False, False): "Low priority",
}

_PRODUCT_COLUMNS = ("product_id", "category_code", "brand")
_QUADRANT_AXES = ("viewing_sessions", "overall_conversion_rate")
_CONVERSION_REPORT_COLUMNS = (
    *_PRODUCT_COLUMNS,
    "avg_price",
    "viewing_sessions",
    "purchasing_sessions",
    "overall_conversion_pct",
    "revenue",
)


def top_products(
    tables: Tables, *, by: str | None = None, limit: int = 25, min_sessions: int = 200
) -> DataFrame:
    """Return the top products for one metric in `SORT_COLUMNS`, or for each metric if `by` is omitted.

    `min_sessions` applies only to the conversion ranking.
    """
    products = tables[PRODUCT_METRICS].select(
        *_PRODUCT_COLUMNS,
        "avg_price",
        *STEP_EVENT_COUNTS,
        "viewing_sessions",
        "overall_conversion_rate",
        "revenue",
    )
    if by is None and not tables.is_stored(PRODUCT_METRICS):
        products = materialize(products)

    def rank_by(metric: str) -> DataFrame:
        candidates = (
            _filter_by_min_sessions(products, min_sessions)
            if metric == "conversion"
            else products
        )
        top_rows = top_n_with_row_number(
            candidates,
            (desc(resolve_sort_column(SORT_COLUMNS, metric)), "product_id"),
            limit,
        )
        return top_rows.select(lit(metric).alias("ranking"), "place", *products.columns)

    return union_by_name(rank_by(metric) for metric in ([by] if by else SORT_COLUMNS))


def top_viewed_products(tables: Tables, *, limit: int = 25) -> DataFrame:
    """Return the most viewed products with their purchases, conversion rate and revenue."""
    top_rows = top_n(
        tables[PRODUCT_METRICS], (desc("view_events"), "product_id"), limit
    )
    return select_for_display(
        top_rows,
        *_PRODUCT_COLUMNS,
        "view_events",
        "purchase_events",
        "overall_conversion_pct",
        "revenue",
    )


def top_converting_products(
    tables: Tables, *, min_sessions: int = 200, limit: int = 25
) -> DataFrame:
    """Return the products with the highest view-to-purchase conversion rate."""
    products = _filter_by_min_sessions(tables[PRODUCT_METRICS], min_sessions)
    top_rows = _get_top_product_metrics(
        tables, products, (desc("overall_conversion_rate"), "product_id"), limit
    )
    return select_for_display(top_rows, *_CONVERSION_REPORT_COLUMNS)


def high_view_low_conversion_products(
    tables: Tables,
    *,
    min_sessions: int = 200,
    traffic_tiles: int = 4,
    weakest_share: float = 0.25,
    limit: int = 30
) -> DataFrame:
    """Return products to review: those in the top traffic quantile and the bottom `weakest_share` by conversion."""
    products = _filter_by_min_sessions(tables[PRODUCT_METRICS], min_sessions).select(
        "product_id", *_QUADRANT_AXES
    )
    distribution = Distribution(products, _QUADRANT_AXES, "product_id")
    # A product's percent rank is at most `weakest_share` if and only if its rate is at or below this threshold.
    rate_threshold = distribution.value_at(
        "overall_conversion_rate",
        math.floor((distribution.size - 1) * weakest_share) + 1,
    )
    candidates = distribution.with_tiles(
        traffic_tiles, traffic_tile="viewing_sessions"
    ).filter(
        (col("traffic_tile") == traffic_tiles)
        & (col("overall_conversion_rate") <= rate_threshold)
    )
    most_viewed = _get_top_product_metrics(
        tables, candidates, (desc("viewing_sessions"), "product_id"), limit
    )
    return select_for_display(most_viewed, *_CONVERSION_REPORT_COLUMNS)


def carted_rarely_purchased(
    tables: Tables, *, min_carts: int = 100, limit: int = 30
) -> DataFrame:
    """Return the products with the lowest cart-to-purchase rate among those carted in at least `min_carts` sessions."""
    products = tables[PRODUCT_METRICS].filter(col("carting_sessions") >= min_carts)
    sort_order = (
        asc_nulls_last("cart_to_purchase_rate"),
        desc("carting_sessions"),
        "product_id",
    )
    lowest_converting = _get_top_product_metrics(tables, products, sort_order, limit)
    return select_for_display(
        lowest_converting.withColumn(
            "cart_abandonment_rate", 1 - col("cart_to_purchase_rate")
        ),
        *_PRODUCT_COLUMNS,
        "avg_price",
        "carting_sessions",
        "cart_to_purchase_sessions",
        "cart_to_purchase_pct",
        "cart_abandonment_pct",
    )


def product_quadrants(tables: Tables, *, min_sessions: int = 50) -> DataFrame:
    """Assign each product a quadrant based on whether its traffic and conversion are at or above the median."""
    products = _filter_by_min_sessions(tables[PRODUCT_METRICS], min_sessions).select(
        *_PRODUCT_COLUMNS, *_QUADRANT_AXES, "revenue"
    )
    distribution = Distribution(products, _QUADRANT_AXES, "product_id")
    # No value lies between the two middle values, so >= the upper one is equivalent to >= the median.
    is_high_traffic, is_high_conversion = (
        col(name) >= distribution.value_at(name, distribution.size // 2 + 1)
        for name in _QUADRANT_AXES
    )
    labels = (
        when((is_high_traffic == traffic) & (is_high_conversion == conversion), label)
        for (traffic, conversion), label in QUADRANTS.items()
    )
    return distribution.rows.withColumn("quadrant", coalesce(*labels))


def product_revenue_pareto(tables: Tables, *, limit: int = 500) -> DataFrame:
    """Return the top products by revenue with their cumulative share. The total includes products beyond `limit`."""
    sales = (
        _get_product_sales(tables)
        .filter(col("revenue") > 0)
        .select("product_id", "revenue")
    )
    sales, totals = materialize_with_totals(sales, cents=total(cents("revenue")))
    top_rows = top_n_with_row_number(
        sales, (desc("revenue"), "product_id"), limit, "revenue_rank"
    )
    cumulative_cents = F.sum(cents("revenue")).over(Window.orderBy("revenue_rank"))
    cumulative_pct = round_half_up(
        percent(cumulative_cents, lit(totals["cents"]))
    ).alias("cumulative_revenue_pct")
    return select_for_display(
        top_rows, "revenue_rank", "product_id", "revenue", cumulative_pct
    )


def product_lifecycle(
    tables: Tables, *, min_purchases: int = 20, limit: int = 25
) -> DataFrame:
    """Return the active period of the most purchased products, based on their first and last dates in the event log."""
    sales = _get_product_sales(tables).select(
        "product_id", col("purchase_events").alias("total_purchases")
    )
    sort_order = (desc("total_purchases"), "product_id")
    collected_rows = top_n(
        sales.filter(col("total_purchases") >= min_purchases), sort_order, limit
    ).collect()
    top_sales = create_local_dataframe(
        tables.spark, collected_rows, "product_id bigint, total_purchases bigint"
    )
    products = tables[DIM_PRODUCT].filter(
        col("product_id").isin([row.product_id for row in collected_rows])
    )
    return top_n(products.join(top_sales, "product_id"), sort_order, limit).select(
        *_PRODUCT_COLUMNS,
        "first_seen_date",
        "last_seen_date",
        datediff("last_seen_date", "first_seen_date")
        .cast("bigint")
        .alias("days_active"),
        "total_purchases",
    )


def _filter_by_min_sessions(products: DataFrame, min_sessions: int) -> DataFrame:
    """Keep products with at least `min_sessions` viewing sessions.

    Products with no views are always excluded because their conversion rate is undefined.
    """
    return products.filter(col("viewing_sessions") >= max(min_sessions, 1))


def _get_top_product_metrics(
    tables: Tables,
    candidates: DataFrame,
    sort_order: Sequence[ColumnOrName],
    limit: int,
) -> DataFrame:
    """Return the full rollup rows for the top `limit` candidates. `sort_order` must depend only on pair counts.

    The product IDs are collected first, so that on a raw event log only their events need to be deduplicated.
    """
    product_ids = [
        row.product_id
        for row in top_n(candidates, sort_order, limit).select("product_id").collect()
    ]
    return top_n(
        tables[PRODUCT_METRICS].filter(col("product_id").isin(product_ids)),
        sort_order,
        limit,
    )


def _get_product_sales(tables: Tables) -> DataFrame:
    """Return purchases and revenue for each product sold. Without a stored rollup, only purchase events are read."""
    if tables.is_stored(PRODUCT_METRICS):
        return tables[PRODUCT_METRICS].filter(col("purchase_events") > 0)
    return aggregate_traffic(tables.traffic.filter(is_step(PURCHASE)), "product_id")
