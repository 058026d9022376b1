"""Conversion by price. Results are correlational: expensive and cheap products differ in more than price."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    when,
)

from cartpath.functions.labels import NO_CATEGORY, band_order, category_label
from cartpath.functions.money import cents
from cartpath.functions.numbers import percent, rate_as_percent, ratio, round_half_up
from cartpath.functions.steps import RATES, STEP_EVENT_COUNTS, conversion_percents
from cartpath.operators.measures import aggregate_funnel
from cartpath.operators.ranking import Distribution
from cartpath.plans.tables import Tables
from cartpath.reports.display import select_for_display
from cartpath.schema import CATEGORY_METRICS, PRICE_BAND_METRICS, PRODUCT_METRICS
from cartpath.sources.scratch import materialize


def price_band_metrics(tables: Tables) -> DataFrame:
    """Return the full rollup rows for the price bands, cheapest first."""
    return tables[PRICE_BAND_METRICS].orderBy("band_order")


def price_band_performance(tables: Tables) -> DataFrame:
    """Return traffic, funnel rates, cart abandonment and revenue for each price band."""
    pct_columns = (f"{name}_pct" for name in (*RATES, "cart_abandonment"))
    return select_for_display(
        price_band_metrics(tables),
        "price_band",
        "n_products",
        *STEP_EVENT_COUNTS,
        *pct_columns,
        "revenue",
    )


def price_band_share(tables: Tables) -> DataFrame:
    """Return each price band's share of total views and total revenue."""
    all_bands_window = Window.orderBy("band_order").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    measures = {"pct_of_views": col("view_events"), "pct_of_revenue": cents("revenue")}
    return select_for_display(
        tables[PRICE_BAND_METRICS],
        "price_band",
        *(
            round_half_up(
                percent(measure, F.sum(measure).over(all_bands_window))
            ).alias(name)
            for name, measure in measures.items()
        ),
        "overall_conversion_pct",
    )


def price_band_browsing(tables: Tables) -> DataFrame:
    """Compute session depth and abandonment per price band, to separate comparison shopping from checkout drop-off.

    A session counts towards every band in which it viewed a product. Events without a session token are excluded.
    """
    session_bands = aggregate_funnel(
        tables.funnel.filter(isnotnull("user_session")), "user_session", "price_band"
    )
    viewed = col("viewing_sessions") > 0
    total_carts = F.sum("carting_sessions")
    return (
        session_bands.withColumn(
            "depth", F.sum("viewing_sessions").over(Window.partitionBy("user_session"))
        )
        .groupBy("price_band")
        .agg(
            count_if(viewed).alias("n_sessions"),
            avg(when(viewed, col("depth"))).alias("avg_session_depth"),
            avg(when(viewed, col("viewing_sessions"))).alias("avg_products_in_band"),
            percent(
                total_carts - F.sum("cart_to_purchase_sessions"), total_carts
            ).alias("cart_abandonment_pct"),
        )
        .orderBy(band_order())
    )


def category_price_band(tables: Tables, *, min_sessions: int = 200) -> DataFrame:
    """Compute conversion by price band within each category, to control for category differences."""
    return _band_conversion(tables.product_funnel, min_sessions).orderBy(
        "category_code", band_order()
    )


def price_conversion_for_category(
    tables: Tables, *, category_code: str | None = None, min_sessions: int = 20
) -> DataFrame:
    """Compute conversion by price band for one category, defaulting to the most viewed.

    Pass `NO_CATEGORY` to select session-product pairs without a category.
    """
    if category_code is None:
        categories_by_views = (
            tables[CATEGORY_METRICS]
            .orderBy(desc("view_events"), "category_code")
            .select("category_code")
        )
        (category_code,) = categories_by_views.first() or (NO_CATEGORY,)
    category_filter = col("category_code") == category_code
    if category_code == NO_CATEGORY:
        category_filter |= col("category_code").isNull()
    return _band_conversion(
        tables.product_funnel.filter(category_filter), min_sessions
    ).orderBy(band_order())


def price_deciles(tables: Tables, *, min_sessions: int = 50) -> DataFrame:
    """Compute mean product conversion by price decile, as a cross-check independent of the fixed price bands."""
    products = tables[PRODUCT_METRICS].filter(col("viewing_sessions") >= min_sessions)
    products = products.select("product_id", "avg_price", "overall_conversion_rate")
    return (
        Distribution(products, ["avg_price"], "product_id")
        .with_tiles(10, price_decile="avg_price")
        .groupBy("price_decile")
        .agg(
            round_half_up(F.min("avg_price")).alias("min_price_in_decile"),
            round_half_up(F.max("avg_price")).alias("max_price_in_decile"),
            count("*").alias("n_products"),
            rate_as_percent(avg("overall_conversion_rate")).alias("avg_conversion_pct"),
        )
        .orderBy("price_decile")
    )


def price_adjusted_category_conversion(tables: Tables) -> DataFrame:
    """Compare each category's actual conversions with those expected from the overall price band conversion rates.

    An index near 1 means price mix explains the category's conversion; one far below 1 points to other causes.
    """
    category_bands = aggregate_funnel(
        tables.product_funnel, category_label(), "price_band"
    ).filter(col("viewing_sessions") > 0)
    category_bands = materialize(
        category_bands.select(
            "category_code",
            "price_band",
            "viewing_sessions",
            "view_to_purchase_sessions",
        )
    )
    viewed = F.sum("viewing_sessions")
    converted = F.sum("view_to_purchase_sessions")
    band_rates = category_bands.groupBy("price_band").agg(
        ratio(converted, viewed).alias("band_rate")
    )
    expected = F.sum(col("viewing_sessions") * col("band_rate"))
    return (
        category_bands.join(broadcast(band_rates), "price_band")
        .groupBy("category_code")
        .agg(
            viewed.alias("viewed_pairs"),
            converted.alias("converted_pairs"),
            expected.alias("expected_conversions"),
            ratio(converted, expected).alias("conversion_index"),
        )
    )


def _band_conversion(funnel: DataFrame, min_sessions: int) -> DataFrame:
    category_bands = aggregate_funnel(funnel, category_label(), "price_band").filter(
        col("viewing_sessions") >= min_sessions
    )
    return category_bands.select(
        "category_code",
        "price_band",
        col("viewing_sessions").alias("viewing_session_products"),
        round_half_up(conversion_percents()["overall_conversion_pct"]).alias(
            "overall_conversion_pct"
        ),
    )
