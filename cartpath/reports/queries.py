"""Entry points that run each report with default parameters on the raw event log in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cartpath.plans.tables import Tables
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
    trials,
    users,
)
from cartpath.sources.inputs import (
    EXPERIMENT_ASSIGNMENTS,
    EXPERIMENTS,
    FUNNEL_FILTERS,
    read_input,
)
from cartpath.sources.store import TableStore


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user, session, traffic, revenue, session funnel and cart abandonment KPIs in one row."""
    return funnel.overview_kpis(Tables.of_log(spark, data_dir))


def macro_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions with a view that also carted and purchased any product."""
    return funnel.macro_funnel(Tables.of_log(spark, data_dir))


def funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session funnel stages with the drop-off at each stage."""
    return funnel.funnel_stages(Tables.of_log(spark, data_dir))


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered view, cart and purchase funnel for the same product within a session."""
    return funnel.product_funnel(Tables.of_log(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of carted products that were not subsequently purchased."""
    return funnel.cart_abandonment(Tables.of_log(spark, data_dir))


def cart_abandonment_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 categories with the highest cart abandonment rate."""
    return funnel.cart_abandonment_by_category(Tables.of_log(spark, data_dir))


def cart_abandonment_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart abandonment by price band."""
    return funnel.cart_abandonment_by_price_band(Tables.of_log(spark, data_dir))


def session_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session purchase rate by number of products viewed."""
    return funnel.session_depth(Tables.of_log(spark, data_dir))


def filtered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product funnel for each saved filter."""
    return filters.saved_filter_funnels(
        Tables.of_log(spark, data_dir), read_input(spark, data_dir, FUNNEL_FILTERS)
    )


def dimension_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a separate funnel for each category, brand and price band referenced by a saved filter."""
    return filters.saved_dimension_funnels(
        Tables.of_log(spark, data_dir), read_input(spark, data_dir, FUNNEL_FILTERS)
    )


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category, brand and price band filter options in display order."""
    return filters.filter_options(Tables.of_log(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 products by views, purchases, revenue and conversion."""
    return products.top_products(Tables.of_log(spark, data_dir))


def top_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most viewed products with their purchases and revenue."""
    return products.top_viewed_products(Tables.of_log(spark, data_dir))


def top_converting_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 frequently viewed products with the highest conversion rate."""
    return products.top_converting_products(Tables.of_log(spark, data_dir))


def high_view_low_conversion_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products in the top traffic quartile and the bottom conversion quartile."""
    return products.high_view_low_conversion_products(Tables.of_log(spark, data_dir))


def carted_rarely_purchased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 frequently carted products with the lowest purchase rate."""
    return products.carted_rarely_purchased(Tables.of_log(spark, data_dir))


def product_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product to a traffic and conversion quadrant, split at the medians."""
    return products.product_quadrants(Tables.of_log(spark, data_dir))


def product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative revenue share of the 500 best-selling products."""
    return products.product_revenue_pareto(Tables.of_log(spark, data_dir))


def product_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed lifetime of the 25 most purchased products."""
    return products.product_lifecycle(Tables.of_log(spark, data_dir))


def category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rollup metrics for categories with at least 500 views."""
    return categories.category_metrics(Tables.of_log(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel rates, revenue and shares for high-traffic categories."""
    return categories.category_performance(Tables.of_log(spark, data_dir))


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify high-traffic categories as traffic-heavy, revenue-heavy or balanced."""
    return categories.category_scorecard(Tables.of_log(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by revenue, views and conversion."""
    return categories.top_categories(Tables.of_log(spark, data_dir))


def category_share_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 categories whose view share most exceeds their revenue share."""
    return categories.category_share_gap(Tables.of_log(spark, data_dir))


def category_revenue_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories by revenue, with individual and cumulative revenue shares."""
    return categories.category_revenue_contribution(Tables.of_log(spark, data_dir))


def category_engagement_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 categories with the most products browsed per session."""
    return categories.category_engagement_depth(Tables.of_log(spark, data_dir))


def funnel_weakness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify underperforming categories by whether drop-off occurs at discovery or at checkout."""
    return categories.funnel_weakness(Tables.of_log(spark, data_dir))


def taxonomy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic, users and revenue at every level of the category hierarchy."""
    return taxonomy.taxonomy_rollup(Tables.of_log(spark, data_dir))


def brand_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rollup metrics for the top 30 brands by revenue."""
    return brands.brand_metrics(Tables.of_log(spark, data_dir))


def brand_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic and funnel rates for the top 25 brands by revenue."""
    return brands.brand_performance(Tables.of_log(spark, data_dir))


def brand_best_worst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-traffic brands with the highest and lowest conversion rates."""
    return brands.brand_best_worst(Tables.of_log(spark, data_dir))


def price_band_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic, funnel rates, cart abandonment and revenue by price band."""
    return prices.price_band_performance(Tables.of_log(spark, data_dir))


def price_band_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view share and revenue share by price band."""
    return prices.price_band_share(Tables.of_log(spark, data_dir))


def price_band_browsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session depth and cart abandonment by price band."""
    return prices.price_band_browsing(Tables.of_log(spark, data_dir))


def category_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion by category and price band."""
    return prices.category_price_band(Tables.of_log(spark, data_dir))


def price_conversion_for_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion by price band for the most viewed category."""
    return prices.price_conversion_for_category(Tables.of_log(spark, data_dir))


def price_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion by product price decile."""
    return prices.price_deciles(Tables.of_log(spark, data_dir))


def price_adjusted_category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's actual conversions with those expected from its price mix."""
    return prices.price_adjusted_category_conversion(Tables.of_log(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and revenue of the four behavioural segments."""
    return users.user_segments(Tables.of_log(spark, data_dir))


def repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare repeat purchasers with one-time purchasers."""
    return users.repeat_purchase(Tables.of_log(spark, data_dir))


def engagement_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase metrics by user engagement decile."""
    return users.engagement_deciles(Tables.of_log(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores for each purchaser."""
    return users.rfm_scores(Tables.of_log(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 RFM segments by total score."""
    return users.rfm_segments(Tables.of_log(spark, data_dir))


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning users per week."""
    return retention.new_vs_returning(Tables.of_log(spark, data_dir))


def weekly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weekly cohort's purchase rate by weeks since first seen."""
    return retention.weekly_cohorts(Tables.of_log(spark, data_dir))


def conversion_by_user_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly conversion for new and returning users."""
    return retention.conversion_by_user_tenure(Tables.of_log(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic and revenue with seven-day rolling averages."""
    return trends.daily_trend(Tables.of_log(spark, data_dir))


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue and purchase rate week over week."""
    return trends.weekly_trend(Tables.of_log(spark, data_dir))


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic and purchase rate by hour of day."""
    return trends.hour_of_day(Tables.of_log(spark, data_dir))


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average daily traffic and revenue by day of week."""
    return trends.day_of_week(Tables.of_log(spark, data_dir))


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases per view by category and month."""
    return trends.category_monthly_trend(Tables.of_log(spark, data_dir))


def category_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 categories whose purchases per view changed most from October to November 2019."""
    return trends.category_movers(Tables.of_log(spark, data_dir))


def cart_recovery_across_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count abandoned carts recovered by the same user in another session."""
    return recovery.cart_recovery_across_sessions(Tables.of_log(spark, data_dir))


def experiment_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline experiment metrics by category."""
    return experiments.experiment_baselines(Tables.of_log(spark, data_dir))


def experiment_sample_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample size, in users, required to detect a 5% lift in each category."""
    return experiments.experiment_sample_sizes(Tables.of_log(spark, data_dir))


def experiment_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrolled and conflicted user counts and a sample ratio mismatch z-score per experiment."""
    return trials.experiment_enrollment(*_read_experiment_inputs(spark, data_dir))


def experiment_user_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enrolled user's view, cart and purchase outcomes during the experiment."""
    facts = Tables.of_log(spark, data_dir).facts
    return trials.store_user_outcomes(
        TableStore.temporary(spark), facts, *_read_experiment_inputs(spark, data_dir)
    )


def experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arm's metrics and their differences from control, with 95% confidence intervals."""
    outcomes = experiment_user_outcomes(spark, data_dir)
    return trials.experiment_readout(outcomes, read_input(spark, data_dir, EXPERIMENTS))


def product_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's sales lost to same-category products, with its top competitor and their prices."""
    return rivals.product_lost_sales(Tables.of_log(spark, data_dir))


def order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average value and size of orders containing each category."""
    return experiments.order_values(Tables.of_log(spark, data_dir))


def insights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numbered findings about categories, price bands and products."""
    return insights.insights_report(Tables.of_log(spark, data_dir))


def analyst_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics that answer the five recurring analyst questions."""
    return insights.analyst_findings(Tables.of_log(spark, data_dir))


def _read_experiment_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_input(spark, data_dir, table)
        for table in (EXPERIMENTS, EXPERIMENT_ASSIGNMENTS)
    ]
