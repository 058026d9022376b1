"""Entry points that run each warehouse job end to end on a data directory, writing to a temporary store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartpath import schema
from cartpath.operators.joins import union_by_name
from cartpath.operators.sessions import ATTRIBUTE_TIME_COLUMNS
from cartpath.plans.build import build_from_exports, build_warehouse, write_table
from cartpath.plans.funnel_upsert import upsert_pairs
from cartpath.plans.incremental import MergeResult, apply_deliveries
from cartpath.plans.ingest import RAW_EVENTS, REJECTED_LINES, ingest_exports
from cartpath.plans.marts import export_marts
from cartpath.plans.metrics import run_metrics, run_sql
from cartpath.plans.tables import Tables
from cartpath.quality.reconciliation import reconcile_rollups, table_totals
from cartpath.sources.exports import file_audit, read_exports, unpack_exports
from cartpath.sources.inputs import EVENT_FEED, EXPORT_LINES, STORE_EVENTS, read_input
from cartpath.sources.scratch import create_scratch_folder
from cartpath.sources.store import TableStore

PRODUCT_INVESTIGATION_SQL = """
select
    product_id,
    count(*) as n_pairs,
    count_if(viewed) as viewed_pairs,
    count_if(view_to_purchase) as converted_pairs,
    min(price) as min_price,
    max(price) as max_price
from session_product_funnel
where (:category is null or category_code = :category)
    and (:first_day is null or event_date >= :first_day)
    and (:last_day is null or event_date <= :last_day)
group by product_id
"""

# (category, first_day, last_day), where None disables the filter. The last category tests for SQL injection.
INVESTIGATION_PARAMS = (
    ("gadgets.handsets", date(2019, 10, 1), date(2019, 10, 31)),
    ("gadgets.handsets", date(2019, 11, 1), None),
    (None, None, None),
    ("x' OR '1'='1", None, None),
)


def fact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of cleaned, deduplicated events."""
    return _write_temp_table(spark, data_dir, schema.FACT_EVENTS)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with each product's canonical category and brand."""
    return _write_temp_table(spark, data_dir, schema.DIM_PRODUCT)


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension with product and brand counts."""
    return _write_temp_table(spark, data_dir, schema.DIM_CATEGORY)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session summary with each session's user, duration, counts and revenue."""
    return _write_temp_table(spark, data_dir, schema.SESSION_SUMMARY)


def session_product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the funnel table with the steps reached by each session-product pair."""
    return _write_temp_table(spark, data_dir, schema.SESSION_PRODUCT_FUNNEL).drop(
        *ATTRIBUTE_TIME_COLUMNS
    )


def agg_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, audience and revenue by day."""
    return _write_temp_table(spark, data_dir, schema.DAILY_FUNNEL)


def agg_product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, conversion and revenue by product."""
    return _write_temp_table(spark, data_dir, schema.PRODUCT_METRICS)


def agg_category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, conversion, revenue and shares by category."""
    return _write_temp_table(spark, data_dir, schema.CATEGORY_METRICS)


def agg_brand_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, conversion and revenue by brand."""
    return _write_temp_table(spark, data_dir, schema.BRAND_METRICS)


def agg_price_band_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, conversion, abandonment and revenue by price band."""
    return _write_temp_table(spark, data_dir, schema.PRICE_BAND_METRICS)


def agg_user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's activity, spend and segment."""
    return _write_temp_table(spark, data_dir, schema.USER_METRICS)


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports, quarantine malformed lines, and return the accepted events."""
    return _ingest_to_temp_store(spark, data_dir).read(RAW_EVENTS)


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports and return the rejected lines with their source file and rejection reason."""
    return _ingest_to_temp_store(spark, data_dir).read(REJECTED_LINES)


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected lines per CSV export and in total."""
    return file_audit(read_exports(spark, _prepare_export_folder(spark, data_dir)))


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all eleven tables from the CSV exports and return the row count and revenue per table."""
    store = TableStore.temporary(spark)
    build_from_exports(store, _prepare_export_folder(spark, data_dir))
    return table_totals(store.snapshot())


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, merge the feed into all eleven tables, and return the row count and revenue per table."""
    store = _build_temp_warehouse(spark, data_dir)
    return table_totals(
        apply_deliveries(store, read_input(spark, data_dir, EVENT_FEED)).after
    )


def fact_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the stored fact table and daily rollup, and return the per-day merge summary."""
    return _build_and_merge_feed(spark, data_dir, schema.DAILY_FUNNEL).daily_ledger()


def funnel_late_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored funnel table and return the session-product pairs whose funnel changed."""
    store = TableStore.temporary(spark)
    write_table(store, Tables.of_log(spark, data_dir), schema.SESSION_PRODUCT_FUNNEL)
    with store.change() as txn:
        return upsert_pairs(txn, read_input(spark, data_dir, EVENT_FEED))


def user_metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored user rollup and return the users with new events."""
    return _build_and_merge_feed(spark, data_dir, schema.USER_METRICS).changed_users()


def mart_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, export the public data marts, and return the row count per exported table."""
    return export_marts(
        _build_temp_warehouse(spark, data_dir), create_scratch_folder(spark, "public")
    ).drop("n_bytes")


def metric_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, write the dashboard metrics, and return the row count per metric."""
    return run_metrics(
        _build_temp_warehouse(spark, data_dir).snapshot(), TableStore.temporary(spark)
    )


def warehouse_sql_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and run a parameterized query once per entry in `INVESTIGATION_PARAMS`."""
    snapshot = _build_temp_warehouse(spark, data_dir).snapshot()
    results = (
        run_sql(
            snapshot,
            PRODUCT_INVESTIGATION_SQL,
            category=category,
            first_day=first_day,
            last_day=last_day,
        )
        for category, first_day, last_day in INVESTIGATION_PARAMS
    )
    return union_by_name(
        result.selectExpr(f"{run_no} as run_no", "*")
        for run_no, result in enumerate(results, start=1)
    )


def rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and reconcile the stored rollups against the fact table."""
    return reconcile_rollups(_build_temp_warehouse(spark, data_dir).snapshot())


def _build_temp_warehouse(spark: SparkSession, data_dir: str) -> TableStore:
    store = TableStore.temporary(spark)
    build_warehouse(store, read_input(spark, data_dir, STORE_EVENTS))
    return store


def _write_temp_table(
    spark: SparkSession, data_dir: str, table: schema.Table
) -> DataFrame:
    return write_table(
        TableStore.temporary(spark), Tables.of_log(spark, data_dir), table
    ).rows


def _prepare_export_folder(spark: SparkSession, data_dir: str) -> str:
    folder = f"{create_scratch_folder(spark, 'exports')}/files"
    unpack_exports(read_input(spark, data_dir, EXPORT_LINES), folder)
    return folder


def _ingest_to_temp_store(spark: SparkSession, data_dir: str) -> TableStore:
    store = TableStore.temporary(spark)
    ingest_exports(store, _prepare_export_folder(spark, data_dir))
    return store


def _build_and_merge_feed(
    spark: SparkSession, data_dir: str, table: schema.Table
) -> MergeResult:
    """Build the fact table and `table` from the raw log, then merge the feed into both."""
    store = TableStore.temporary(spark)
    write_table(store, Tables.of_log(spark, data_dir), schema.FACT_EVENTS)
    write_table(store, Tables(stored=store.snapshot()), table)
    return apply_deliveries(store, read_input(spark, data_dir, EVENT_FEED))
