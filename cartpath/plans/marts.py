"""Export small, self-contained data marts from the warehouse for a public dashboard.

An export contains the rollups without user or session identifiers, plus precomputed results for reports that
would otherwise need the event, session, pair or user tables.

Each export is written in full to its own versioned folder, and atomically supersedes the previous version once
its manifest is written. The published folder therefore holds exactly one export, even for a plain Parquet reader.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from cartpath import schema
from cartpath.functions.labels import band_order
from cartpath.plans.concurrency import map_concurrently
from cartpath.plans.tables import Tables
from cartpath.reports import funnel, insights, prices, retention, trends, users
from cartpath.sources import files
from cartpath.sources.literals import create_local_dataframe
from cartpath.sources.store import TableStore

log = logging.getLogger(__name__)

PII_COLUMNS = {"user_id", "user_session"}

TOP_MOVERS_LIMIT = 60

COPIED_TABLES = (
    schema.DIM_PRODUCT,
    schema.DIM_CATEGORY,
    schema.DAILY_FUNNEL,
    schema.PRODUCT_METRICS,
    schema.CATEGORY_METRICS,
    schema.BRAND_METRICS,
    schema.PRICE_BAND_METRICS,
)

# Use higher limits and lower thresholds than the report defaults, so that readers can filter further.
PRECOMPUTED_REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "cloud_overview_kpis": funnel.overview_kpis,
    "cloud_macro_funnel_stages": funnel.funnel_stages,
    "cloud_category_movers": partial(
        trends.category_movers, limit=TOP_MOVERS_LIMIT, place_column="place"
    ),
    "cloud_new_vs_returning_weekly": retention.new_vs_returning,
    "cloud_user_segments": users.user_segments,
    "cloud_repeat_purchase_summary": users.repeat_purchase,
    "cloud_category_price_band": partial(prices.category_price_band, min_sessions=20),
    "cloud_category_abandonment": partial(
        funnel.cart_abandonment_by_category, limit=None
    ),
}


def get_published_folder(spark: SparkSession, location: str) -> str | None:
    """Return the folder of the latest committed export at `location`, or None if there is none."""
    folders = (
        f"{location}/{name}" for name in reversed(_list_versions(spark, location))
    )
    return next(
        (folder for folder in folders if TableStore(spark, folder).snapshot().entries),
        None,
    )


def list_superseded_folders(spark: SparkSession, location: str) -> list[str]:
    """List the superseded and incomplete exports at `location`, for a retention job to delete."""
    published_folder = get_published_folder(spark, location)
    return [
        folder
        for name in _list_versions(spark, location)
        if (folder := f"{location}/{name}") != published_folder
    ]


def export_marts(warehouse: TableStore, location: str) -> DataFrame:
    """Publish a new export version, and return each table's kind, row count and size in bytes as written."""
    spark = warehouse.spark
    if TableStore(spark, location).snapshot().entries:
        raise ValueError(
            f"{location} holds other tables; the export needs a location of its own"
        )
    version = (
        max(
            (
                int(name.removeprefix("export-"))
                for name in _list_versions(spark, location)
            ),
            default=0,
        )
        + 1
    )
    export_store = TableStore(spark, f"{location}/export-{version:08}")
    snapshot = warehouse.snapshot()
    tables = Tables(stored=snapshot)
    tables_to_copy = {table.name: table for table in COPIED_TABLES}

    def export_table(name: str) -> tuple[str, str, int, int]:
        df = (
            snapshot.read(name)
            if name in tables_to_copy
            else PRECOMPUTED_REPORTS[name](tables)
        )
        if pii_cols := PII_COLUMNS.intersection(df.columns):
            raise ValueError(
                f"{name} must not be published: it has {', '.join(sorted(pii_cols))}"
            )
        written_df = txn.replace(
            tables_to_copy.get(name) or schema.Table.shaped_like(name, df), df
        ).rows
        n_bytes = sum(
            files.get_size_bytes(export_store.spark, folder)
            for folder in txn.folders(name)
        )
        return (
            name,
            "copy" if name in tables_to_copy else "result",
            written_df.count(),
            n_bytes,
        )

    with export_store.change() as txn:
        table_stats = map_concurrently(
            export_store.spark, export_table, [*tables_to_copy, *PRECOMPUTED_REPORTS]
        )
    log.info(
        "exported %d tables of %d bytes to %s",
        len(table_stats),
        sum(entry[-1] for entry in table_stats),
        export_store.root,
    )
    return create_local_dataframe(
        export_store.spark,
        table_stats,
        "table_name string, kind string, n_rows bigint, n_bytes bigint",
    )


class Marts:
    """Reader for an export. Use `tables` for reports on the copied rollups, and the methods for precomputed ones."""

    def __init__(self, spark: SparkSession, location: str):
        self._stored = TableStore(
            spark, get_published_folder(spark, location) or location
        ).snapshot()
        self.tables = Tables(stored=self._stored)

    def overview_kpis(self) -> DataFrame:
        return self._stored.read("cloud_overview_kpis")

    def funnel_stages(self) -> DataFrame:
        return self._stored.read("cloud_macro_funnel_stages").orderBy("stage_order")

    def new_vs_returning(self) -> DataFrame:
        return self._stored.read("cloud_new_vs_returning_weekly").orderBy("week_start")

    def user_segments(self) -> DataFrame:
        segments = self._stored.read("cloud_user_segments")
        return segments.orderBy(desc("total_revenue_from_segment"), "activity_segment")

    def repeat_purchase(self) -> DataFrame:
        return self._stored.read("cloud_repeat_purchase_summary")

    def category_movers(self, *, limit: int = 20) -> DataFrame:
        if limit > TOP_MOVERS_LIMIT:
            raise ValueError(
                f"the export holds only the first {TOP_MOVERS_LIMIT} movers; ask the warehouse for more"
            )
        return (
            self._stored.read("cloud_category_movers")
            .orderBy("place")
            .limit(limit)
            .drop("place")
        )

    def cart_abandonment_by_category(self, *, limit: int = 20) -> DataFrame:
        return (
            self._stored.read("cloud_category_abandonment")
            .orderBy("abandonment_rank", "category_code")
            .limit(limit)
        )

    def price_conversion_for_category(self, *, category_code: str) -> DataFrame:
        price_bands = self._stored.read("cloud_category_price_band").filter(
            col("category_code") == category_code
        )
        return price_bands.orderBy(band_order())

    def insights_report(self) -> DataFrame:
        worst_abandonment = self.cart_abandonment_by_category(
            limit=insights.CATEGORIES_PER_KIND
        )
        return insights.build_insights(self.tables, worst_abandonment)

    def analyst_findings(self) -> DataFrame:
        return insights.build_analyst_findings(
            self.tables, self.funnel_stages(), self.category_movers(limit=1)
        )


def _list_versions(spark: SparkSession, location: str) -> list[str]:
    return files.list_matching_names(spark, f"{location}/export-{'[0-9]' * 8}")
