"""Check the models against NumPy reference implementations, their documented invariants and holdout data."""

import logging
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest

from cartpath.definitions import statement, with_dependencies
from cartpath.models import queries
from cartpath.models.abandonment import score_carts
from cartpath.models.clusters import COUNT_FEATURES, user_behavior_clusters
from cartpath.models.journeys import category_journey_conversion
from cartpath.models.price_response import price_conversion_model
from cartpath.operators.elimination import solve_absorbing_chain
from cartpath.plans.tables import Tables
from cartpath.sources.literals import create_local_dataframe
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.shops import Event, make_event, create_events_df, generate_events

NOVEMBER = date(2019, 11, 1)


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def compute_reference_markov_chain(events: list[Event]) -> list[tuple]:
    events_by_session = defaultdict(list)
    transitions = Counter()
    for event in set(events):
        if event.user_session is not None:
            events_by_session[event.user_session].append(event)
    for session in events_by_session.values():
        first_purchase_time = min(
            (event.event_time for event in session if event.event_type == "purchase"),
            default=datetime.max,
        )
        views = (
            event
            for event in session
            if event.event_type == "view" and event.event_time <= first_purchase_time
        )
        journey = [
            state
            for _, state in sorted(
                (v.event_time, v.category_code or "Uncategorized") for v in views
            )
        ]
        transitions.update(pairwise([*journey, first_purchase_time < datetime.max]))
    states = sorted({state for state, _ in transitions})
    counts = np.array(
        [
            [transitions[state, target] for target in (*states, True, False)]
            for state in states
        ]
    )
    probabilities = counts / counts.sum(axis=1, keepdims=True)
    fundamental_matrix = np.linalg.inv(np.eye(len(states)) - probabilities[:, :-2])
    columns = (
        counts.sum(axis=1),
        probabilities[:, -2],
        fundamental_matrix @ probabilities[:, -2],
        fundamental_matrix.sum(axis=1),
    )
    return list(zip(states, *(column.tolist() for column in columns)))


def test_journey_conversion_matches_reference_markov_chain(spark, data_dir):
    events = [Event(*row) for row in fetch_sql_rows(data_dir, statement("log_rows"))]
    assert_same_rows(
        queries.category_journey_conversion(spark, data_dir),
        compute_reference_markov_chain(events),
    )


def test_long_journey_with_many_categories_is_solved_in_few_passes(spark, caplog):
    base_event = make_event("10-01 00:00", "view")
    events = [
        base_event._replace(
            event_time=base_event.event_time + timedelta(seconds=step),
            category_code=f"c{step % 1001}",
        )
        for step in range(5005)
    ]
    events.append(make_event("10-02 00:00", "purchase"))
    with caplog.at_level(logging.INFO, logger="cartpath.operators.elimination"):
        assert_same_rows(
            category_journey_conversion(Tables(create_events_df(spark, events))),
            compute_reference_markov_chain(events),
        )
    assert caplog.records[-1].args[0] <= 5


def test_block_elimination_solves_dense_chain(spark):
    transition_matrix = np.random.default_rng(0).dirichlet(np.ones(10), size=9)[:, :9]
    transitions = [
        (state, target, probability)
        for (state, target), probability in np.ndenumerate(transition_matrix)
    ]
    transitions = create_local_dataframe(
        spark, transitions, "state int, target int, chance double"
    )
    rewards_df = create_local_dataframe(
        spark, ((state, state**2) for state in range(9)), "state int, gain double"
    )
    expected = np.linalg.solve(np.eye(9) - transition_matrix, np.arange(9) ** 2)
    assert_same_rows(
        solve_absorbing_chain(transitions, rewards_df, states_per_block=4),
        enumerate(expected.tolist()),
    )


def assert_maximises_likelihood(
    fit, prices: list[float], converted: list[bool]
) -> None:
    design = np.column_stack([np.ones(len(prices)), np.log(prices)])
    probability = (1 + np.tanh(design @ [fit.intercept, fit.slope] / 2)) / 2
    newton_step = np.linalg.solve(
        design.T * probability * (1 - probability) @ design,
        design.T @ (converted - probability),
    )
    assert (fit.n_pairs, fit.n_converted) == (len(prices), sum(converted))
    assert np.abs(newton_step).max() < 1e-7


def test_price_model_maximises_likelihood(spark, data_dir):
    sql = """
        select category_code, list(price), list(view_to_purchase) from labelled_pairs
        where viewed and price > 0 group by all having count(*) >= 200
    """
    observations = {
        category: columns
        for category, *columns in fetch_sql_rows(data_dir, with_dependencies(sql))
    }
    fits = queries.price_conversion_model(spark, data_dir).collect()
    assert {fit.category_code for fit in fits} == observations.keys()
    for fit in fits:
        prices, converted = map(np.array, observations[fit.category_code])
        positives = prices[converted]
        negatives = prices[~converted]
        if (
            len(positives)
            and len(negatives)
            and positives.min() < negatives.max()
            and positives.max() > negatives.min()
        ):
            assert_maximises_likelihood(fit, prices, converted)
        else:
            assert (fit.intercept, fit.slope) == (None, None)


def test_price_model_has_coefficients_unless_outcomes_are_separable(spark):
    outcomes = {
        "never": [(5.0, False), (9.0, False)],
        "touching": [(5.0, True), (7.0, True), (7.0, False), (9.0, False)],
        "steep": [(5.0, True)] * 50
        + [(7.0, False), (7.01, True)]
        + [(9.0, False)] * 50,
        "lopsided": [(10.0, False)] * 400
        + [(10.0, True), (3000.0, False)]
        + [(3000.0, True)] * 5,
    }
    events = [
        make_event(
            "10-01 09:00",
            event_type,
            category_code=category,
            price=price,
            user_session=f"{category}{index}",
        )
        for category, pairs in outcomes.items()
        for index, (price, converted) in enumerate(pairs)
        for event_type in ["view"] + ["purchase"] * converted
    ]
    fits = {
        fit[0]: fit
        for fit in price_conversion_model(
            Tables(create_events_df(spark, events)), min_pairs=1
        ).collect()
    }
    assert fits["never"][-2:] == fits["touching"][-2:] == (None, None)
    for category in ("steep", "lopsided"):
        assert_maximises_likelihood(fits[category], *zip(*outcomes[category]))


def test_cluster_inertia_does_not_exceed_activity_segment_inertia(spark, data_dir):
    clustered_df = queries.user_behavior_clusters(spark, data_dir)
    sql = f"select user_id, {', '.join(COUNT_FEATURES)}, activity_segment from agg_user_metrics"
    assert_same_rows(
        clustered_df.drop("cluster_id"),
        fetch_sql_rows(data_dir, with_dependencies(sql)),
    )

    users_pdf = clustered_df.toPandas()
    features = np.log1p(users_pdf[list(COUNT_FEATURES)])
    centroids = features.groupby(users_pdf.cluster_id).mean()
    nearest_centroid = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )

    def compute_inertia(groups) -> float:
        return (
            ((features - features.groupby(groups).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert list(centroids.index) == [0, 1, 2, 3]
    assert (nearest_centroid == users_pdf.cluster_id).mean() >= 0.99
    assert users_pdf.groupby(list(COUNT_FEATURES)).cluster_id.nunique().max() == 1
    assert compute_inertia(users_pdf.cluster_id) <= compute_inertia(
        users_pdf.activity_segment
    )


def test_single_segment_yields_one_cluster_per_distinct_feature_vector(spark):
    view_counts = {1: 1, 2: 1, 3: 5, 4: 30}
    events = (
        make_event(f"10-01 09:{minute:02}", "view", user_id=user_id)
        for user_id in view_counts
        for minute in range(view_counts[user_id])
    )
    cluster_by_user = {
        row.user_id: row.cluster_id
        for row in user_behavior_clusters(
            Tables(create_events_df(spark, events))
        ).collect()
    }
    assert cluster_by_user[1] == cluster_by_user[2]
    assert len(set(cluster_by_user.values())) == 3


def test_abandonment_model_outperforms_training_base_rate(sample_tables, sample_dir):
    result = score_carts(sample_tables, NOVEMBER)
    sql = """
        select user_session, product_id, first_cart_time, abandoned from labelled_pairs
        where first_cart_time >= '2019-11-01'
    """
    assert_same_rows(
        result.carts.drop("abandon_probability"),
        fetch_sql_rows(sample_dir, with_dependencies(sql)),
    )

    carts_pdf = result.carts.toPandas()
    probability = carts_pdf.abandon_probability
    abandoned = carts_pdf.abandoned
    auc = (probability.rank()[abandoned].mean() - (abandoned.sum() + 1) / 2) / (
        ~abandoned
    ).sum()
    assert probability.between(0, 1, inclusive="neither").all()
    assert result.area_under_roc == pytest.approx(auc, abs=0.002)
    assert result.log_loss == pytest.approx(
        -np.log(probability.where(abandoned, 1 - probability)).mean()
    )
    assert auc > 0.55
    assert result.log_loss < result.baseline_log_loss


def test_predictions_have_no_leakage_from_future_events_or_purchases(spark):
    def predict(events) -> dict:
        carts = score_carts(
            Tables(create_events_df(spark, events)), NOVEMBER
        ).carts.collect()
        return {cart[:2]: cart.abandon_probability for cart in carts}

    events = sorted(
        generate_events(random.Random(4), n_visits=300),
        key=lambda event: event.event_time,
        reverse=True,
    )
    first_cart_times = {
        (event.user_session, event.product_id): event.event_time
        for event in events
        if event.event_type == "cart"
    }

    def is_available_at_prediction_time(event: Event) -> bool:
        at_or_before_first_cart = event.event_time <= first_cart_times.get(
            (event.user_session, event.product_id), datetime.min
        )
        return event.event_time.date() < NOVEMBER or (
            at_or_before_first_cart and event.event_type != "purchase"
        )

    assert predict(filter(is_available_at_prediction_time, events)) == pytest.approx(
        predict(events), abs=1e-6
    )


def test_abandon_probability_defaults_to_half_without_training_data(spark):
    result = score_carts(
        Tables(create_events_df(spark, [make_event("11-01 00:00", "cart")])), NOVEMBER
    )
    assert_same_rows(
        result.carts.select("abandoned", "abandon_probability"), [(True, 0.5)]
    )


@pytest.mark.parametrize(
    "model",
    [
        queries.category_journey_conversion,
        queries.price_conversion_model,
        queries.cart_abandonment_model,
        queries.user_behavior_clusters,
    ],
)
def test_model_returns_no_rows_on_empty_input(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []


def test_abandonment_model_reports_convergence(spark, caplog):
    tables = Tables(
        create_events_df(spark, generate_events(random.Random(5), n_visits=60))
    )
    assert score_carts(tables, NOVEMBER).converged and not caplog.records
    assert not score_carts(tables, NOVEMBER, max_iterations=2).converged
    assert "had not converged" in caplog.text
