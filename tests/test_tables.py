"""Test the business rules of the warehouse tables on event logs small enough to verify by hand."""

import random
from datetime import date

import pytest

from cartpath import schema
from cartpath.operators.facts import range_partitioned_fact_events, fact_events
from cartpath.plans.tables import Tables
from cartpath.reports import funnel
from cartpath.sources.scratch import Workspace
from tests.compare import assert_same_rows
from tests.shops import make_event, create_events_df, generate_events


def create_tables(spark, *events) -> Tables:
    return Tables(create_events_df(spark, events))


def test_deduplication_treats_empty_code_as_null_and_compares_other_strings_exactly(
    spark,
):
    category_codes = (None, "", "", "toys", "Toys", "toys ")
    tables = create_tables(
        spark,
        *(
            make_event("10-01 09:00", "view", category_code=code)
            for code in category_codes
        ),
    )
    assert_same_rows(
        tables.facts.select("category_code"),
        [(None,), ("toys",), ("Toys",), ("toys ",)],
    )


@pytest.mark.parametrize("n_copies", [2, 100_000])
def test_fact_partitioning_uses_one_shuffle_that_excludes_heavily_duplicated_events(
    spark, capsys, n_copies
):
    event_df = create_events_df(
        spark,
        [make_event("10-01 09:00", "view", brand="", price=-0.0, user_session=None)],
    )
    duplicates_df = event_df.selectExpr(
        "*", f"explode(sequence(1, {n_copies})) as copy"
    ).drop("copy")
    with Workspace() as workspace:
        raw_df = workspace.write(
            create_events_df(
                spark, generate_events(random.Random(3), n_visits=100)
            ).union(duplicates_df)
        )
        facts_df = range_partitioned_fact_events(raw_df, workspace)
        facts_df.explain()
        plan = capsys.readouterr().out
        assert plan.count("- Exchange ") == 1
        assert ("LeftAnti" in plan) == (n_copies > 2)
        assert_same_rows(facts_df, fact_events(raw_df))


def test_conversion_flags_compare_first_event_timestamps(spark):
    timelines = {
        "in order": {"view": [0], "cart": [1], "purchase": [2]},
        "at once": {"view": [0], "cart": [0], "purchase": [0]},
        "carted first": {"view": [1], "cart": [0, 2]},
        "bought first": {"view": [0], "cart": [2], "purchase": [1, 3]},
        None: {"purchase": [0]},
    }
    events = (
        make_event(f"10-01 09:0{minute}", event_type, user_session=session)
        for session, minutes_by_type in timelines.items()
        for event_type, minutes in minutes_by_type.items()
        for minute in minutes
    )
    flags = (
        "view_to_cart",
        "cart_to_purchase",
        "view_to_purchase",
        "purchased_without_cart",
    )
    assert_same_rows(
        create_tables(spark, *events).pairs.select("user_session", *flags),
        [
            ("in order", True, True, True, False),
            ("at once", True, True, True, False),
            ("carted first", False, False, False, False),
            ("bought first", True, False, True, False),
            (None, False, False, False, True),
        ],
    )


def test_pair_attributes_use_earliest_non_null_value_per_column(spark):
    tables = create_tables(
        spark,
        make_event(
            "10-31 23:59",
            "wishlist",
            brand=None,
            category_code="b",
            price=30.0,
            user_id=2,
        ),
        make_event(
            "10-31 23:59", "view", brand="", category_code="c", price=25.0, user_id=3
        ),
        make_event(
            "11-01 00:01", "cart", brand="late", category_code="a", price=1.0, user_id=1
        ),
    )
    assert_same_rows(
        tables.pairs.select(
            "category_code", "brand", "price", "price_band", "user_id", "event_date"
        ),
        [("b", "late", 25.0, "$0-25", 2, date(2019, 10, 31))],
    )


def test_dim_product_uses_most_frequent_combination_not_per_column_mode(spark):
    variants = {
        1: [("a", "x"), ("a", "y"), ("a", "z"), ("b", None), ("b", None)],
        2: [(None, "x"), ("b", None), ("b", "y")],
    }
    events = (
        make_event(
            f"10-01 09:0{minute}",
            "view",
            product_id=product_id,
            category_code=code,
            brand=brand,
        )
        for product_id, combinations in variants.items()
        for minute, (code, brand) in enumerate(combinations)
    )
    tables = create_tables(spark, *events)
    products_df = tables[schema.DIM_PRODUCT].select(
        "product_id", "category_code", "brand"
    )
    assert_same_rows(products_df, [(1, "b", None), (2, "b", "y")])
    assert_same_rows(tables[schema.DIM_CATEGORY], [("b", "b", None, 2, 1)])


def test_revenue_uses_event_category_and_conversion_uses_pair_category(spark):
    tables = create_tables(
        spark,
        make_event("10-01 09:00", "view", category_code="old"),
        make_event("10-01 09:05", "purchase", category_code="new"),
        make_event("10-01 09:09", "purchase", category_code=None, product_id=2),
    )
    columns = (
        "category_code",
        "n_products",
        "overall_conversion_rate",
        "revenue",
        "pct_of_total_revenue",
    )
    assert_same_rows(
        tables[schema.CATEGORY_METRICS].select(*columns),
        [("old", 1, 1.0, 0.0, 0.0), ("new", 0, None, 20.0, 1.0)],
    )


def test_multi_user_session_is_excluded_from_session_funnel_but_not_product_funnel(
    spark,
):
    tables = create_tables(
        spark,
        make_event("10-31 23:00", "view", user_id=9),
        make_event("11-02 01:00", "cart", user_id=1),
        make_event("11-02 01:00", "cart", user_id=2),
    )
    columns = ("user_id", "n_distinct_users", "is_valid_session", "session_duration_s")
    assert_same_rows(
        tables[schema.SESSION_SUMMARY].select(*columns), [(2, 3, False, 26 * 3600.0)]
    )
    assert funnel.macro_funnel(tables).first() == (0, 0, 0, None, None, None)
    assert funnel.product_funnel(tables).first() == (1, 1, 0, 0, 100, 0, 0)


def test_repeat_buyer_requires_purchases_on_two_distinct_days(spark):
    tables = create_tables(
        spark,
        make_event("10-01 09:00", "wishlist", user_id=1),
        make_event("10-01 09:00", "cart", user_id=2),
        make_event("10-01 00:00", "purchase", user_id=3),
        make_event("10-01 23:59", "purchase", user_id=3),
        make_event("10-01 23:59", "purchase", user_id=4),
        make_event("10-02 00:00", "purchase", user_id=4, user_session=None),
    )
    assert_same_rows(
        tables[schema.USER_METRICS].select(
            "user_id", "total_sessions", "activity_segment"
        ),
        [
            (1, 1, "Viewer only"),
            (2, 1, "Cart, no purchase"),
            (3, 1, "One-time buyer"),
            (4, 2, "Repeat buyer"),
        ],
    )
