"""Query entry points that compute approximate metrics from the raw log in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cartpath.estimates import distinct, heavy_hitters, quantiles
from cartpath.plans.tables import Tables
from cartpath.sources.inputs import STORE_EVENTS, read_input


def approx_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, sessions, products, categories and brands, per month and overall."""
    return distinct.cardinality_profile(read_input(spark, data_dir, STORE_EVENTS))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative active users."""
    return distinct.active_users(read_input(spark, data_dir, STORE_EVENTS))


def approx_user_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cut points for engagement deciles and for recency, frequency and monetary (RFM) quintiles."""
    return quantiles.user_cut_points(Tables.of_log(spark, data_dir))


def approx_step_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the delay between funnel steps, by price band."""
    return quantiles.step_delay_quantiles(Tables.of_log(spark, data_dir))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products with at least 1% of a week's views."""
    return heavy_hitters.heavy_products(read_input(spark, data_dir, STORE_EVENTS))
