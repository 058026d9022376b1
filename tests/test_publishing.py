"""Test reconciliation checks, the public export and ad-hoc SQL on a stored warehouse."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import ParseException
from pyspark.sql.functions import col, lit, when

from cartpath import schema
from cartpath.plans.marts import (
    COPIED_TABLES,
    PII_COLUMNS,
    PRECOMPUTED_REPORTS,
    Marts,
    export_marts,
    get_published_folder,
)
from cartpath.plans.metrics import DASHBOARD_METRICS, Metric, run_metrics, run_sql
from cartpath.quality.reconciliation import ReconciliationError, reconcile_rollups
from cartpath.reports import (
    brands,
    filters,
    funnel,
    insights,
    prices,
    products,
    retention,
    trends,
    users,
)
from cartpath.sources.store import TableStore
from tests.compare import assert_same_rows


@pytest.fixture
def warehouse(spark, sample_warehouse, tmp_path) -> TableStore:
    """Return a copy of the sample warehouse that the test can safely modify."""
    return TableStore(
        spark,
        shutil.copytree(
            sample_warehouse.root.removeprefix("file:"), tmp_path / "warehouse"
        ),
    )


def test_reconciliation_reports_inconsistent_tables(warehouse):
    with warehouse.change() as txn:
        daily_df = txn.read(schema.DAILY_FUNNEL)
        users_df = txn.read(schema.USER_METRICS)
        inflated_revenue = col("revenue") + when(
            col("event_date") == "2019-10-01", 0.01
        ).otherwise(0)
        txn.replace(
            schema.DAILY_FUNNEL, daily_df.withColumn("revenue", inflated_revenue)
        )
        txn.replace(
            schema.USER_METRICS, users_df.withColumn("user_id", col("user_id") % 1000)
        )
    with pytest.raises(
        ReconciliationError,
        match=r"^agg_daily_funnel has \S+ revenue[^;]*; agg_user_metrics .* keys$",
    ):
        reconcile_rollups(warehouse.snapshot())


def test_reconciliation_reads_schema_from_files(warehouse):
    with warehouse.change() as txn:
        table_without_revenue = replace(
            schema.BRAND_METRICS, fields=schema.BRAND_METRICS.fields[:-1]
        )
        txn.replace(table_without_revenue, txn.read(schema.BRAND_METRICS))
    with pytest.raises(ReconciliationError, match="agg_brand_metrics .*revenue"):
        reconcile_rollups(warehouse.snapshot())


def test_export_is_self_contained_and_matches_warehouse(
    spark, warehouse, sample_warehouse, sample_tables, tmp_path
):
    with warehouse.change() as txn:
        txn.replace(
            schema.DIM_PRODUCT,
            txn.read(schema.DIM_PRODUCT).withColumn("brand", lit("outdated")),
        )
    export_marts(warehouse, f"{tmp_path}/public")
    (tmp_path / "public/export-00000007/left_by_a_crash").mkdir(parents=True)
    assert get_published_folder(spark, f"{tmp_path}/public").endswith("export-00000001")
    warehouse_files = set(Path(sample_warehouse.root).rglob("*"))

    export_summary = export_marts(sample_warehouse, f"{tmp_path}/public").collect()

    store = TableStore(spark, get_published_folder(spark, f"{tmp_path}/public"))
    assert_same_rows(
        spark.read.parquet(f"{store.root}/dim_product").drop("load"),
        sample_tables[schema.DIM_PRODUCT],
    )
    assert set(Path(sample_warehouse.root).rglob("*")) == warehouse_files
    assert (
        store.snapshot().entries.keys()
        == {table.name for table in COPIED_TABLES} | PRECOMPUTED_REPORTS.keys()
    )
    for table in export_summary:
        assert (table.n_bytes > 0) == (table.n_rows > 0)
        assert PII_COLUMNS.isdisjoint(store.read(table.table_name).columns)
        assert all(
            store.root in path for path in store.read(table.table_name).inputFiles()
        )

    marts = Marts(spark, shutil.copytree(tmp_path / "public", tmp_path / "elsewhere"))
    precomputed_reports = (
        funnel.overview_kpis,
        funnel.funnel_stages,
        funnel.cart_abandonment_by_category,
        retention.new_vs_returning,
        users.user_segments,
        users.repeat_purchase,
        trends.category_movers,
        insights.insights_report,
        insights.analyst_findings,
    )
    for report in precomputed_reports:
        assert_same_rows(getattr(marts, report.__name__)(), report(sample_tables))
    for report in (
        products.top_products,
        brands.brand_performance,
        trends.weekly_trend,
        filters.filter_options,
    ):
        assert_same_rows(report(marts.tables), report(sample_tables))
    assert_same_rows(
        marts.price_conversion_for_category(category_code="Uncategorized"),
        prices.price_conversion_for_category(
            sample_tables, category_code="Uncategorized"
        ),
    )
    with pytest.raises(ValueError, match="only the first 60"):
        marts.category_movers(limit=61)


def test_export_rejects_warehouse_as_destination(sample_warehouse, warehouse):
    with pytest.raises(ValueError, match="location of its own"):
        export_marts(sample_warehouse, warehouse.root)


def test_metrics_support_parameters_and_empty_results(sample_warehouse, store):
    metrics = (
        Metric("best sellers", products.top_products, {"by": "revenue", "limit": 3}),
        Metric("huge brands", brands.brand_metrics, {"min_views": 10**9}),
    )
    summary_df = run_metrics(sample_warehouse.snapshot(), store, metrics)
    assert_same_rows(summary_df, [(1, "best sellers", 3), (2, "huge brands", 0)])


def test_run_metrics_persists_full_results(sample_warehouse, sample_tables, store):
    run_metrics(sample_warehouse.snapshot(), store)
    for metric in DASHBOARD_METRICS:
        assert_same_rows(
            store.read(metric.name), metric.report(sample_tables, **metric.parameters)
        )


def test_sql_queries_stored_tables_with_named_parameters(sample_warehouse):
    statement = (
        "select price_band from agg_price_band_metrics where band_order = :place"
    )
    assert_same_rows(
        run_sql(sample_warehouse.snapshot(), statement, place=2), [("$25-50",)]
    )
    with pytest.raises(ValueError, match=":place has no value"):
        run_sql(sample_warehouse.snapshot(), statement)


def test_sql_rejects_write_statements(sample_warehouse):
    with pytest.raises(ParseException):
        run_sql(
            sample_warehouse.snapshot(),
            "insert overwrite dim_category select * from dim_category",
        )
