"""Registry of the reports that need only `Tables` as input, keyed by their CLI name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cartpath.estimates import quantiles
from cartpath.models import abandonment, clusters, journeys, price_response
from cartpath.quality import conflicts, reconciliation
from cartpath.reports import (
    brands,
    categories,
    experiments,
    filters,
    funnel,
    insights,
    prices,
    products,
    recovery,
    retention,
    rivals,
    taxonomy,
    trends,
    users,
)

_REPORTS = (
    funnel.overview_kpis,
    funnel.macro_funnel,
    funnel.funnel_stages,
    funnel.product_funnel,
    funnel.cart_abandonment,
    funnel.cart_abandonment_by_category,
    funnel.cart_abandonment_by_price_band,
    funnel.session_depth,
    recovery.cart_recovery_across_sessions,
    filters.filtered_funnel,
    filters.dimension_funnel,
    filters.filter_options,
    products.top_products,
    products.top_viewed_products,
    products.top_converting_products,
    products.high_view_low_conversion_products,
    products.carted_rarely_purchased,
    products.product_quadrants,
    products.product_revenue_pareto,
    products.product_lifecycle,
    rivals.product_lost_sales,
    categories.category_metrics,
    categories.category_performance,
    categories.category_scorecard,
    categories.top_categories,
    categories.category_share_gap,
    categories.category_revenue_contribution,
    categories.category_engagement_depth,
    categories.funnel_weakness,
    taxonomy.taxonomy_rollup,
    brands.brand_metrics,
    brands.brand_performance,
    brands.brand_best_worst,
    prices.price_band_metrics,
    prices.price_band_performance,
    prices.price_band_share,
    prices.price_band_browsing,
    prices.category_price_band,
    prices.price_conversion_for_category,
    prices.price_deciles,
    prices.price_adjusted_category_conversion,
    users.user_segments,
    users.repeat_purchase,
    users.engagement_deciles,
    users.rfm_scores,
    users.rfm_segments,
    retention.new_vs_returning,
    retention.weekly_cohorts,
    retention.conversion_by_user_tenure,
    trends.daily_trend,
    trends.weekly_trend,
    trends.hour_of_day,
    trends.day_of_week,
    trends.category_monthly_trend,
    trends.category_movers,
    experiments.experiment_baselines,
    experiments.experiment_sample_sizes,
    experiments.order_values,
    insights.insights_report,
    insights.analyst_findings,
    conflicts.product_attribute_conflicts,
    conflicts.linked_user_groups,
    reconciliation.row_reconciliation,
    quantiles.user_cut_points,
    quantiles.step_delay_quantiles,
    journeys.category_journey_conversion,
    price_response.price_conversion_model,
    abandonment.cart_abandonment_model,
    clusters.user_behavior_clusters,
)

REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__: report for report in _REPORTS
}
