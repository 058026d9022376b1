"""Entry points that fit each model to the raw event log in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from cartpath.models import abandonment, clusters, journeys, price_response
from cartpath.plans.tables import Tables


def category_journey_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's probability of leading to a purchase, directly or through other categories."""
    return journeys.category_journey_conversion(Tables.of_log(spark, data_dir))


def price_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit conversion odds as a function of price for each category."""
    return price_response.price_conversion_model(Tables.of_log(spark, data_dir))


def cart_abandonment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the abandonment probability of every cart from November 2019 onward, training on earlier events."""
    return abandonment.cart_abandonment_model(Tables.of_log(spark, data_dir))


def user_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's k-means cluster alongside their rule-based segment."""
    return clusters.user_behavior_clusters(Tables.of_log(spark, data_dir))
