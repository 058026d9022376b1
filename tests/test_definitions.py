"""Compare Spark queries with their reference SQL definitions, run in DuckDB."""

import pytest

from cartpath import definitions
from cartpath.plans import queries as plans
from cartpath.quality import queries as quality
from cartpath.reports import queries as reports
from cartpath.streaming import queries as streaming
from tests.compare import assert_matches_sql

QUERIES = {
    name: query
    for module in (plans, quality, reports, streaming)
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
    and not name.startswith("_")
}

# These queries need the raw log or an argument taken from the saved filters.
QUERIES_WITH_EXTRA_INPUTS = {
    "row_reconciliation",
    "filtered_funnel",
    "dimension_funnel",
}

# One representative query for each way a job or report could fail on empty input.
EMPTY_INPUT_CASES = (
    "warehouse_build",
    "csv_file_audit",
    "funnel_late_upsert",
    "mart_export",
    "raw_data_inspection",
    "profile_daily_continuity",
    "linked_user_groups",
    "row_reconciliation",
    "overview_kpis",
    "filter_options",
    "product_quadrants",
    "product_revenue_pareto",
    "product_lifecycle",
    "category_revenue_contribution",
    "taxonomy_rollup",
    "rfm_segments",
    "insights_report",
    "analyst_findings",
    "stream_session_summary",
    "stream_abandoned_carts",
)


@pytest.mark.parametrize("name", EMPTY_INPUT_CASES)
def test_query_matches_sql_on_empty_input(spark, empty_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_dir), empty_dir, definitions.statement(name)
    )
