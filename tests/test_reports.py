"""Test report parameters and query plans. Report results are checked in test_definitions."""

import re
from datetime import date

import pytest

from cartpath.plans.tables import Tables
from cartpath.reports import filters, funnel, products, trends, users
from cartpath.sources.inputs import FUNNEL_FILTERS, read_input
from tests.compare import assert_same_rows
from tests.shops import make_event, create_events_df


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_filtered_funnel_matches_saved_filter_results(spark, sample_tables, sample_dir):
    saved_filters_df = read_input(spark, sample_dir, FUNNEL_FILTERS)
    expected_by_id = {
        row.filter_id: row[1:]
        for row in filters.saved_filter_funnels(
            sample_tables, saved_filters_df
        ).collect()
    }
    for row in saved_filters_df.collect()[::20]:
        conditions = {name: row[name] for name in FUNNEL_FILTERS.columns[1:]}
        assert_same_rows(
            filters.filtered_funnel(sample_tables, **conditions),
            [expected_by_id[row.filter_id]],
        )


def test_rollup_funnel_matches_pair_level_funnel(sample_tables):
    rollup_row = filters.dimension_funnel(
        sample_tables, dimension="price_band", value="$25-50"
    ).first()
    assert_same_rows(
        [rollup_row[2:]], filters.filtered_funnel(sample_tables, price_band="$25-50")
    )


def test_category_movers_compares_arbitrary_months(spark):
    view = make_event("03-01 09:00", "view")
    next_year_view = view._replace(event_time=view.event_time.replace(year=2020))
    tables = Tables(
        create_events_df(
            spark,
            [view, next_year_view, next_year_view._replace(event_type="purchase")],
        )
    )
    movers_df = trends.category_movers(
        tables, first_month=date(2019, 3, 9), second_month=date(2020, 3, 1), min_views=1
    )
    assert movers_df.first().asDict() == {
        "category_code": "home.lamps",
        "mar_2019_conversion_pct": 0,
        "mar_2020_conversion_pct": 100,
        "conversion_pct_change": 100,
    }


def test_top_products_rejects_unknown_ranking_metric(sample_tables):
    with pytest.raises(ValueError, match="views, purchases, revenue, conversion"):
        products.top_products(sample_tables, by="price")


def test_filtered_funnel_uses_partition_pruning_and_predicate_pushdown(
    sample_tables, plan_of
):
    plan = plan_of(
        filters.filtered_funnel(
            sample_tables, brand="lumo", start_date=date(2019, 11, 5)
        )
    )
    assert re.search(r"PartitionFilters: .*event_date#\d+ >= 2019-11-05", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(brand,lumo\)", plan)
    assert "user_session" not in plan


@pytest.mark.parametrize(
    "report", [products.top_viewed_products, trends.daily_trend, users.user_segments]
)
def test_warehouse_reports_read_only_rollups(spark, sample_warehouse, report):
    paths = report(Tables.of_warehouse(spark, sample_warehouse.root)).inputFiles()
    assert paths and all("/agg_" in path for path in paths)


@pytest.mark.parametrize(
    "report", [funnel.macro_funnel, funnel.product_funnel, funnel.cart_abandonment]
)
def test_raw_log_funnels_skip_deduplication(spark, sample_dir, plan_of, report):
    plan = plan_of(report(Tables.of_log(spark, sample_dir)))
    assert plan.count("hashpartitioning") == 1
    assert "category_id" not in plan and "SortAggregate" not in plan


@pytest.mark.parametrize("report", [trends.weekly_trend, users.repeat_purchase])
def test_raw_log_reports_prune_unused_rollup_branches(
    spark, sample_dir, plan_of, report
):
    plan = plan_of(report(Tables.of_log(spark, sample_dir)))
    assert plan.count("ReadSchema") == 1
    assert "Join" not in plan
