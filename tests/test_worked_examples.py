"""Test reports against hand-calculated results on small event logs, covering thresholds, ties and null rates."""

import pytest

from cartpath.plans.tables import Tables
from cartpath.reports import (
    brands,
    experiments,
    prices,
    products,
    rivals,
    trends,
    trials,
)
from cartpath.sources.inputs import EXPERIMENT_ASSIGNMENTS, EXPERIMENTS
from cartpath.sources.literals import create_local_dataframe
from tests.compare import assert_same_rows
from tests.shops import Event, make_event, create_events_df


def make_conversion_events(
    n_viewers: int, n_buyers: int, day: str = "10-01", **attributes: object
) -> list[Event]:
    """Build one view per user, each in its own session, plus a purchase for each of the first `n_buyers` users."""
    views = [
        make_event(f"{day} 09:00", "view", user_id=i, user_session=str(i), **attributes)
        for i in range(n_viewers)
    ]
    return views + [view._replace(event_type="purchase") for view in views[:n_buyers]]


def test_high_view_low_conversion_products_includes_ties_at_cutoff(spark):
    # Product 1 is below min_sessions. The rest convert at 0, 1/4, 1/4, 1/3 and 1; the top traffic tile holds 5 and 6.
    counts_by_product = {
        1: (1, 0),
        2: (2, 0),
        3: (3, 3),
        4: (4, 1),
        5: (4, 1),
        6: (6, 2),
    }
    events = [
        event
        for product_id, counts in counts_by_product.items()
        for event in make_conversion_events(*counts, product_id=product_id, brand=None)
    ]
    result_df = products.high_view_low_conversion_products(
        Tables(create_events_df(spark, events)), min_sessions=2, traffic_tiles=2
    )
    assert_same_rows(result_df, [(5, "home.lamps", "Unknown", 20.0, 4, 1, 25.0, 20.0)])


def test_brand_best_worst_ranks_ties_equally_and_null_rates_last(spark):
    counts_by_brand = {
        "half": (2, 1),
        "also half": (4, 2),
        "third": (3, 1),
        "none": (2, 0),
        "too small": (1, 1),
    }
    events = [
        event
        for i, brand in enumerate(counts_by_brand)
        for event in make_conversion_events(
            *counts_by_brand[brand], product_id=i, brand=brand
        )
    ]
    # Each of these views is the second in its session-product pair, so the brand has views but a null conversion rate.
    events += make_conversion_events(2, 0, day="10-02", product_id=3, brand="unrated")
    assert_same_rows(
        brands.brand_best_worst(
            Tables(create_events_df(spark, events)), min_views=2, places=2
        ),
        [
            ("Top converting", "also half", 4, 2, 50.0, 40.0),
            ("Top converting", "half", 2, 1, 50.0, 20.0),
            ("Top converting", "third", 3, 1, 33.33, 20.0),
            ("Bottom converting", "third", 3, 1, 33.33, 20.0),
            ("Bottom converting", "none", 2, 0, 0.0, 0.0),
        ],
    )


def test_order_values_groups_purchases_by_user_and_session(spark):
    purchase = make_event("10-01 09:00", "purchase")
    events = [
        purchase,
        purchase,
        purchase._replace(product_id=2, category_code=None, price=60.0),
        purchase._replace(user_id=2),
    ]
    events += [
        purchase._replace(user_session=None),
        purchase._replace(event_type="cart", category_code="toys"),
    ]
    assert_same_rows(
        experiments.order_values(Tables(create_events_df(spark, events))),
        [("home.lamps", 2, 50.0, 1.5, 40.0), ("Uncategorized", 1, 80.0, 2.0, 75.0)],
    )


def test_price_band_browsing_handles_boundary_prices_and_missing_carts_or_views(spark):
    view = make_event("10-01 09:00", "view")
    events = [
        view,
        view._replace(product_id=2, price=25.0),
        view._replace(product_id=3, price=25.01),
    ]
    events += [view._replace(user_session=session) for session in ("b", None)]
    events += [
        view._replace(event_type=event_type) for event_type in ("cart", "purchase")
    ]
    events += [
        view._replace(event_type="cart", user_session="b", product_id=i, price=20.0 * i)
        for i in (1, 5)
    ]
    assert_same_rows(
        prices.price_band_browsing(Tables(create_events_df(spark, events))),
        [
            ("$0-25", 2, 2.0, 1.5, 50.0),
            ("$25-50", 1, 3.0, 1.0, None),
            ("$50-100", 0, None, None, 100.0),
        ],
    )


def test_sample_sizes_include_all_categories_and_flag_those_below_min_users(spark):
    events = make_conversion_events(4, 1) + make_conversion_events(
        3, 0, product_id=2, category_code="toys"
    )
    events += make_conversion_events(1, 1, product_id=3, category_code="")
    # One buyer in four users gives a variance of 1/4, so the sample size is 2 * 2.8016^2 * (1/4) / (0.05 / 4)^2.
    assert_same_rows(
        experiments.experiment_sample_sizes(
            Tables(create_events_df(spark, events)), min_users=4
        ),
        [
            ("home.lamps", "view_to_purchase", 4, 0.25, 0.25, 4 / 3, 25117, True),
            ("toys", "view_to_purchase", 3, 0.0, 0.0, None, None, False),
            ("Uncategorized", "view_to_purchase", 1, 1.0, None, None, None, False),
        ],
    )


def test_price_conversion_includes_selected_category_name(spark):
    tables = Tables(
        create_events_df(
            spark,
            make_conversion_events(2, 2)
            + make_conversion_events(4, 1, product_id=2, category_code="toys"),
        )
    )
    assert_same_rows(
        prices.price_conversion_for_category(tables, min_sessions=4),
        [("toys", "$0-25", 4, 25.0)],
    )


def test_category_movers_ranks_by_unrounded_change(spark):
    events = [
        event
        for code in "ab"
        for event in make_conversion_events(1, 0, category_code=code)
    ]
    events += make_conversion_events(
        1001, 1, day="11-01", category_code="a"
    ) + make_conversion_events(1000, 1, day="11-01", category_code="b")
    movers_df = trends.category_movers(
        Tables(create_events_df(spark, events)), min_views=1, place_column="place"
    )
    assert_same_rows(movers_df, [("b", 0.0, 0.1, 0.1, 1), ("a", 0.0, 0.1, 0.1, 2)])


def test_product_lost_sales_counts_only_later_purchases_in_same_category(spark):
    events = [
        make_event("10-01 09:00", "view", user_session=session)
        for session in ("a", "b", "c", None)
    ]
    events += [
        make_event("10-01 09:00", "purchase", product_id=3, price=19.0),
        make_event("10-01 09:10", "purchase", product_id=2),
    ]
    events += [make_event("10-01 08:59", "purchase", product_id=3, user_session="b")]
    events += [
        make_event(
            "10-01 09:10",
            "purchase",
            product_id=3,
            user_session="c",
            category_code="toys",
        )
    ]
    assert_same_rows(
        rivals.product_lost_sales(Tables(create_events_df(spark, events))),
        [(1, 3, 1, 1, 2, 1, 20.0, 20.0)],
    )


def test_experiment_enrollment_and_readout_with_two_users_per_arm(spark, store):
    events = make_conversion_events(5, 3)
    start_time = events[0].event_time
    experiments_df = create_local_dataframe(
        spark, [(1, "ranking", None, start_time, None, 0.2)], EXPERIMENTS.ddl
    )
    user_arms = [
        (0, "new"),
        (1, "new"),
        (2, "control"),
        (3, "control"),
        (3, ""),
        (4, "control"),
        (4, "new"),
    ]
    assignments_df = create_local_dataframe(
        spark,
        ((i, 1, *user_arm, start_time) for i, user_arm in enumerate(user_arms)),
        EXPERIMENT_ASSIGNMENTS.ddl,
    )
    assert_same_rows(
        trials.experiment_enrollment(experiments_df, assignments_df),
        [(1, 7, 1, 1, 4, 2, 1.5)],
    )

    outcomes_df = trials.store_user_outcomes(
        store,
        Tables(create_events_df(spark, events)).facts,
        experiments_df,
        assignments_df,
    )
    readout_rows = trials.experiment_readout(outcomes_df, experiments_df).collect()
    primary_stats_by_arm = {
        row.arm: row[4:] for row in readout_rows if row.role == "primary"
    }
    assert primary_stats_by_arm == {
        "control": (2, 0.5, 0.5, None, None, None),
        "new": pytest.approx((2, 1, 0, 0.5, -0.48, 1.48)),
    }
