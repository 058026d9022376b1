"""Entry points that run the data quality checks on the raw log in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cartpath.plans.tables import Tables
from cartpath.quality import conflicts, inspection, profile, reconciliation
from cartpath.sources.inputs import STORE_EVENTS, read_input
from cartpath.sources.store import TableStore


def raw_data_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inspection report and return its one-row summary."""
    return inspection.inspect_log(
        read_input(spark, data_dir, STORE_EVENTS), TableStore.temporary(spark)
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and distinct count of each raw column."""
    return profile.column_profile(read_input(spark, data_dir, STORE_EVENTS))


def profile_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per event type, flagging unexpected types."""
    return profile.event_type_profile(read_input(spark, data_dir, STORE_EVENTS))


def profile_daily_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per calendar day, flagging gaps."""
    return profile.daily_continuity(read_input(spark, data_dir, STORE_EVENTS))


def profile_category_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to twenty category codes as a sample of the taxonomy."""
    return profile.category_sample(read_input(spark, data_dir, STORE_EVENTS))


def product_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products logged with more than one category or brand."""
    return conflicts.product_attribute_conflicts(Tables.of_log(spark, data_dir))


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of users linked by shared session tokens."""
    return conflicts.linked_user_groups(Tables.of_log(spark, data_dir))


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between the raw log and the fact, session and funnel tables."""
    return reconciliation.row_reconciliation(Tables.of_log(spark, data_dir))
