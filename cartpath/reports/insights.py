"""Key findings for a written summary, taken from the top rows of the other reports."""

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc, lit

from cartpath.operators.dimensions import VARIANT_COLUMNS
from cartpath.plans.concurrency import run_concurrently
from cartpath.plans.tables import Tables
from cartpath.reports.brands import brand_metrics
from cartpath.reports.categories import category_share_gap, top_categories
from cartpath.reports.funnel import cart_abandonment_by_category, funnel_stages
from cartpath.reports.prices import price_band_metrics
from cartpath.reports.products import high_view_low_conversion_products
from cartpath.reports.trends import category_movers, weekly_trend
from cartpath.sources.literals import create_local_dataframe

CATEGORIES_PER_KIND = 3
REVIEW_LIST_LENGTH = 5

# Number of metrics in each finding tuple: (kind, subject, *metrics).
N_FINDING_METRICS = 3
Finding = tuple


def insights_report(tables: Tables) -> DataFrame:
    """Return numbered findings: category share gaps and abandonment, best and worst price bands, a listing to review."""
    tables = tables.preaggregated(
        traffic=("product_id", *VARIANT_COLUMNS, "price_band"),
        funnel=("product_id", "category_code", "price_band"),
    )
    return build_insights(
        tables, cart_abandonment_by_category(tables, limit=CATEGORIES_PER_KIND)
    )


def build_insights(rollups: Tables, worst_abandonment: DataFrame) -> DataFrame:
    """Build `insights_report` from the rollups and `worst_abandonment`, which cannot be derived from them."""
    gaps = category_share_gap(rollups, limit=CATEGORIES_PER_KIND)
    gap_metrics = (
        "pct_of_total_views",
        "pct_of_total_revenue",
        "overall_conversion_pct",
    )
    cart_metrics = ("cart_abandonment_pct", "carting_session_products")
    results = run_concurrently(
        rollups.spark,
        lambda: _collect_findings("share_gap", gaps, "category_code", *gap_metrics),
        lambda: _collect_findings(
            "abandonment", worst_abandonment, "category_code", *cart_metrics
        ),
        lambda: _best_and_worst_band_findings(rollups),
        lambda: _listing_review_findings(rollups),
    )
    return create_local_dataframe(
        rollups.spark,
        (
            (insight_no, *finding)
            for insight_no, finding in enumerate(chain(*results), start=1)
        ),
        "insight_no int, kind string, subject string, metric_1 double, metric_2 double, metric_3 double",
    )


def analyst_findings(tables: Tables) -> DataFrame:
    """Return five standard findings: worst drop-off, latest weekly change, top mover, top brand and top category."""
    tables = tables.preaggregated(
        traffic=("event_date", "category_code", "brand"),
        funnel=("product_id", "category_code", "brand"),
    )
    return build_analyst_findings(
        tables, funnel_stages(tables), category_movers(tables, limit=1)
    )


def build_analyst_findings(
    rollups: Tables, stages: DataFrame, top_mover: DataFrame
) -> DataFrame:
    """Build `analyst_findings` from the rollups, plus `stages` and `top_mover`, which cannot be derived from them."""
    worst_stage = stages.orderBy(
        coalesce("drop_off_pct", lit(0)).desc(), "stage_order"
    ).limit(1)
    last_week = weekly_trend(rollups).orderBy(desc("week_start")).limit(1)
    top_brand = brand_metrics(rollups, limit=1)
    top_category = top_categories(rollups, by="revenue", limit=1)
    weekly_metrics = (
        "revenue_wow_change_pct",
        "purchase_rate_of_views_pct",
        "prev_purchase_rate_pct",
    )
    performance_metrics = ("revenue", "overall_conversion_rate", "view_events")
    results = run_concurrently(
        rollups.spark,
        lambda: _collect_findings(
            "worst_dropoff", worst_stage, "stage", "drop_off_pct", "sessions"
        ),
        lambda: _collect_findings(
            "last_week_change", last_week, "week_start", *weekly_metrics
        ),
        lambda: _collect_findings("top_mover", top_mover, *top_mover.columns),
        lambda: _collect_findings(
            "top_brand", top_brand, "brand", *performance_metrics
        ),
        lambda: _collect_findings(
            "top_category", top_category, "category_code", *performance_metrics
        ),
    )
    ddl = (
        "finding string, subject string, value_1 double, value_2 double, value_3 double"
    )
    return create_local_dataframe(rollups.spark, chain(*results), ddl)


def _best_and_worst_band_findings(rollups: Tables) -> list[Finding]:
    """Return findings for the highest- and lowest-converting price bands. Ties go to the cheaper band."""
    bands = (
        price_band_metrics(rollups)
        .select("price_band", "overall_conversion_rate")
        .dropna()
        .collect()
    )
    selectors = {"best_band": max, "worst_band": min} if bands else {}
    selected_bands = {
        kind: selector(bands, key=lambda band: band.overall_conversion_rate)
        for kind, selector in selectors.items()
    }
    return [
        (kind, band, rate * 100, None, None)
        for kind, (band, rate) in selected_bands.items()
    ]


def _listing_review_findings(rollups: Tables) -> list[Finding]:
    """Return a finding for the first product to review, with the review list length as its last metric."""
    candidates = high_view_low_conversion_products(rollups, limit=REVIEW_LIST_LENGTH)
    findings = _collect_findings(
        "listing_review",
        candidates,
        "product_id",
        "viewing_sessions",
        "overall_conversion_pct",
    )
    return [(*finding[:-1], float(len(findings))) for finding in findings[:1]]


def _collect_findings(
    kind: str, report: DataFrame, subject_column: str, *metric_columns: str
) -> list[Finding]:
    """Collect a small, ordered report to the driver and return one finding per row."""
    rows = report.selectExpr(
        f"string({subject_column})", *(f"double({name})" for name in metric_columns)
    ).collect()
    return [
        (kind, *row, *[None] * (N_FINDING_METRICS - len(metric_columns)))
        for row in rows
    ]
