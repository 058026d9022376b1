"""Heavy hitters: products with a large share of weekly views.

Each task pre-aggregates views by week and product before the shuffle. There are far fewer products than views,
so this is cheaper than passing every view to a sketch in Python, and the counts are exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from cartpath.functions.calendar import week_of
from cartpath.functions.steps import VIEW, is_step


def heavy_products(raw_df: DataFrame, *, min_share: float = 0.01) -> DataFrame:
    """Return the products with at least `min_share` of a week's raw views, including duplicates."""
    views_df = raw_df.filter(is_step(VIEW)).select(
        week_of("event_time").alias("week_start"), "product_id"
    )
    product_views_df = views_df.groupBy("week_start", "product_id").agg(
        count("*").alias("approx_views")
    )
    weekly_totals_df = product_views_df.groupBy("week_start").agg(
        F.sum("approx_views").alias("week_views")
    )
    return (
        product_views_df.join(broadcast(weekly_totals_df), "week_start")
        .filter(col("approx_views") / col("week_views") >= min_share)
        .select("week_start", "product_id", "week_views", "approx_views")
    )
