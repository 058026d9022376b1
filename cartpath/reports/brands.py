"""Brand performance reports. Events without a brand are excluded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_last, lit

from cartpath.functions.steps import RATES, STEP_EVENT_COUNTS
from cartpath.operators.joins import null_safe_join
from cartpath.operators.ranking import top_n
from cartpath.plans.tables import Tables
from cartpath.reports.display import select_for_display
from cartpath.schema import BRAND_METRICS
from cartpath.sources.scratch import materialize

# Labels for the top and bottom of the conversion ranking.
BEST = "Top converting"
WORST = "Bottom converting"


def brand_metrics(
    tables: Tables, *, min_views: int = 500, limit: int = 30
) -> DataFrame:
    """Return the full rollup rows for the top brands by revenue, among those with at least `min_views` views."""
    return top_n(
        _get_high_traffic_brands(tables, min_views), (desc("revenue"), "brand"), limit
    )


def brand_performance(
    tables: Tables, *, min_views: int = 1000, limit: int = 25
) -> DataFrame:
    """Return traffic and funnel rates for the top brands by revenue."""
    brands = brand_metrics(tables, min_views=min_views, limit=limit)
    return select_for_display(
        brands,
        "brand",
        "n_products",
        *STEP_EVENT_COUNTS,
        *(f"{name}_pct" for name in RATES),
        "revenue",
    )


def brand_best_worst(
    tables: Tables, *, min_views: int = 2000, places: int = 10
) -> DataFrame:
    """Return the brands in the top or bottom `places` dense ranks by conversion rate."""
    rate_col = "overall_conversion_rate"
    brands = _get_high_traffic_brands(tables, min_views).select(
        "brand", "view_events", "purchase_events", rate_col, "revenue"
    )
    if not tables.is_stored(BRAND_METRICS):
        brands = materialize(brands)

    def select_ranked(label: str, order: Column) -> DataFrame:
        extreme_rates = top_n(brands.select(rate_col).distinct(), [order], places)
        return null_safe_join(
            brands, extreme_rates, [rate_col], "left_semi"
        ).withColumn("grp", lit(label))

    ranked = select_ranked(BEST, desc_nulls_last(rate_col)).unionByName(
        select_ranked(WORST, asc_nulls_last(rate_col))
    )
    ranked = ranked.orderBy(desc("grp"), desc(rate_col), "brand")
    return select_for_display(
        ranked,
        "grp",
        "brand",
        "view_events",
        "purchase_events",
        "overall_conversion_pct",
        "revenue",
    )


def _get_high_traffic_brands(tables: Tables, min_views: int) -> DataFrame:
    return tables[BRAND_METRICS].filter(col("view_events") >= min_views)
