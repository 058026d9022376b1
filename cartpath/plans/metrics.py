"""Read-only warehouse queries: dashboard metrics as a post-build smoke test, and ad-hoc SQL."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from cartpath.plans.concurrency import map_concurrently
from cartpath.plans.tables import Tables
from cartpath.reports import brands, categories, funnel, prices, products, trends, users
from cartpath.schema import FACT_EVENTS, Table
from cartpath.sources.literals import create_local_dataframe
from cartpath.sources.store import Snapshot, TableStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Metric:
    """A report and the parameters that a dashboard passes to it."""

    name: str
    report: Callable[..., DataFrame]
    parameters: Mapping[str, object] = field(default_factory=dict)


DASHBOARD_METRICS = (
    Metric("overview_kpis", funnel.overview_kpis),
    Metric("daily_trend", trends.daily_trend),
    Metric("top_categories", categories.top_categories, {"by": "revenue"}),
    Metric("top_products", products.top_products, {"by": "views", "limit": 5}),
    Metric(
        "high_view_low_conversion_products",
        products.high_view_low_conversion_products,
        {"limit": 5},
    ),
    Metric("agg_category_metrics", categories.category_metrics),
    Metric("agg_brand_metrics", brands.brand_metrics),
    Metric("user_segments", users.user_segments),
    Metric("agg_price_band_metrics", prices.price_band_metrics),
    Metric("category_share_gap", categories.category_share_gap, {"limit": 5}),
    Metric(
        "cart_abandonment_by_category",
        funnel.cart_abandonment_by_category,
        {"limit": 5},
    ),
)


def run_metrics(
    stored: Snapshot,
    output_store: TableStore,
    metrics: Sequence[Metric] = DASHBOARD_METRICS,
) -> DataFrame:
    """Compute each metric from the stored tables, write its full result to `output_store`, and return row counts."""
    if output_store.root == stored.root or output_store.snapshot().has(FACT_EVENTS):
        raise ValueError(
            f"{output_store.root} is a warehouse; the results need a location of their own"
        )
    tables = Tables(stored=stored)

    def run_metric(metric: Metric) -> int:
        result = metric.report(tables, **metric.parameters)
        n_rows = txn.replace(Table.shaped_like(metric.name, result), result).n_rows
        log.info("%s: %d rows in %s", metric.name, n_rows, output_store.root)
        return n_rows

    with output_store.change() as txn:
        row_counts = map_concurrently(stored.spark, run_metric, metrics)
    rows = (
        (run_order, metric.name, n_rows)
        for run_order, (metric, n_rows) in enumerate(zip(metrics, row_counts), start=1)
    )
    return create_local_dataframe(
        stored.spark, rows, "run_order int, metric string, n_rows bigint"
    )


def run_sql(stored: Snapshot, statement: str, /, **parameters: object) -> DataFrame:
    """Run a Spark SQL query with the stored tables as temporary views. Use `:name` for named parameters.

    Values are bound after parsing, which prevents SQL injection. Statements other than queries are rejected.
    """
    for name in stored.entries:
        stored.read(name).createOrReplaceTempView(name)
    try:
        # Only queries are valid inside parentheses, so DDL and DML statements cannot modify the tables.
        return stored.spark.sql(
            f"(\n{statement.strip().removesuffix(';')}\n)", args=parameters
        )
    except AnalysisException as error:
        if error.getCondition() != "UNBOUND_SQL_PARAMETER":
            raise
        raise ValueError(
            f"the parameter :{error.getMessageParameters()['name']} has no value"
        ) from None
