"""Check that each approximate query matches the exact result within its documented error bound."""

import random
from collections import Counter

import pytest

from cartpath.definitions import with_dependencies
from cartpath.estimates import queries
from cartpath.estimates.heavy_hitters import heavy_products
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.shops import make_event, create_events_df


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def about(count: int):
    return pytest.approx(count, rel=0.03, abs=2)


def assert_is_percentile(estimate: float, percentile: int, values: list[float]) -> None:
    rank_tolerance = 0.001 * len(values) + 1
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= percentile / 100 * len(values) + rank_tolerance
    )
    assert (
        sum(value <= estimate for value in values)
        >= percentile / 100 * len(values) - rank_tolerance
    )


def test_approx_cardinalities_are_within_tolerance(spark, data_dir):
    sql = """
        with texts as (
            select strftime(event_time, '%Y-%m') as period, columns('id|code|brand|session')::text from log_rows
        )
        select ifnull(period, 'all'), name, count(value), count(distinct value)
        from texts unpivot include nulls (value for name in (columns(* exclude period)))
        group by rollup (period), name
    """
    expected = {
        row[:2]: (row[2], about(row[3]))
        for row in fetch_sql_rows(data_dir, with_dependencies(sql))
    }
    actual = {
        row[:2]: row[2:]
        for row in queries.approx_cardinality_profile(spark, data_dir).collect()
    }
    assert actual == expected if expected else list(actual.values()) == [(0, 0)] * 6


def test_approx_active_users_are_within_tolerance(spark, data_dir):
    sql = """
        select
            day,
            count(*) filter (event_time::date = day),
            count(distinct user_id) filter (event_time::date = day),
            count(distinct user_session) filter (event_time::date = day),
            count(distinct user_id) filter (event_time::date > day - 7),
            count(distinct user_id)
        from (select distinct event_time::date as day from store_events)
        join store_events on event_time::date <= day
        group by day
    """
    expected = {
        row[:2]: tuple(map(about, row[2:])) for row in fetch_sql_rows(data_dir, sql)
    }
    assert {
        row[:2]: row[2:]
        for row in queries.approx_active_users(spark, data_dir).collect()
    } == expected


def test_approx_user_cut_points_are_within_tolerance(spark, data_dir):
    sql = """
        select 'events', list(total_events) from agg_user_metrics
        union all select 'recency', list((select max(event_date) from fact_events) - last_purchase_date) from rfm_scores
        union all select 'frequency', list(purchase_days) from rfm_scores
        union all select 'monetary', list(spent) from rfm_scores
    """
    values_by_measure = dict(fetch_sql_rows(data_dir, with_dependencies(sql)))
    cut_points = queries.approx_user_cut_points(spark, data_dir).collect()
    assert len(cut_points) == (9 + 3 * 4 if values_by_measure["events"] else 0)
    for row in cut_points:
        assert row.n_users == len(values_by_measure[row.measure])
        assert_is_percentile(row.cut_point, row.pct, values_by_measure[row.measure])


def test_approx_step_delay_quantiles_are_within_tolerance(spark, data_dir):
    sql = " union all ".join(
        f"""select '{start}_to_{end}', price_band, list(epoch_us(first_{end}_time - first_{start}_time) / 1e6)
        from session_product_funnel where {start}_to_{end} group by all"""
        for start, end in (("view", "cart"), ("cart", "purchase"), ("view", "purchase"))
    )
    delays = {
        (step, band): values
        for step, band, values in fetch_sql_rows(data_dir, with_dependencies(sql))
    }
    quantiles = queries.approx_step_delay_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n_pairs for row in quantiles} == {
        key: len(values) for key, values in delays.items()
    }
    for row in quantiles:
        for percentile in (50, 90, 99):
            assert_is_percentile(row[f"p{percentile}_s"], percentile, delays[row[:2]])


def test_approx_heavy_products_match_exact_counts(spark, data_dir):
    sql = """
        select week, product_id, count(*), sum(count(*)) over (partition by week)
        from (select *, date_trunc('week', event_time)::date as week from store_events)
        where event_type = 'view'
        group by week, product_id
    """
    exact_counts = {row[:2]: row[2:] for row in fetch_sql_rows(data_dir, sql)}
    expected = [
        (*key, week_views, views)
        for key, (views, week_views) in exact_counts.items()
        if views * 100 >= week_views
    ]
    assert_same_rows(queries.approx_heavy_products(spark, data_dir), expected)


def test_heavy_hitter_at_threshold_is_detected_among_many_rare_products(spark):
    product_ids = list(
        Counter(
            {-1: 2000, -2: 600, -3: 299, **dict.fromkeys(range(3101), 1)}
        ).elements()
    )
    random.Random(0).shuffle(product_ids)
    raw_df = create_events_df(
        spark,
        (
            make_event("10-01 09:00", "view", product_id=product_id)
            for product_id in product_ids
        ),
    )
    actual = {
        row.product_id: row.approx_views
        for row in heavy_products(raw_df, min_share=0.1).collect()
    }
    assert actual == {-1: 2000, -2: 600}
