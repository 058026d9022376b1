"""Model browsing as an absorbing Markov chain over categories that ends in a purchase or a drop-off.

This credits assisted conversions: a category that rarely converts may still lead shoppers to one that does.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, struct, when

from cartpath.functions.labels import category_label
from cartpath.functions.numbers import ratio, total
from cartpath.functions.steps import PURCHASE, VIEW, is_step
from cartpath.operators.elimination import solve_absorbing_chain
from cartpath.operators.timeline import with_neighbour_minima
from cartpath.plans.tables import Tables
from cartpath.sources.scratch import materialize


def category_journey_conversion(tables: Tables) -> DataFrame:
    """Compute, per category, a view's direct and eventual purchase probability and expected remaining transitions."""
    short, long = tables.facts_by_session()
    partial_counts = count_journey_transitions(short, small_sessions=True).unionByName(
        count_journey_transitions(long)
    )
    sums = (F.sum(name).alias(name) for name in ("n_views", "n_onward", "n_bought"))
    transitions = materialize(
        partial_counts.groupBy(col("category_code").alias("state"), "target").agg(*sums)
    )
    states = transitions.groupBy("state").agg(
        F.sum("n_views").alias("n_moves"),
        F.sum("n_bought").alias("n_bought"),
        total(when(~col("target").eqNullSafe(col("state")), col("n_onward"))).alias(
            "n_exits"
        ),
    )
    # Collapse self-loops: consecutive views of a category form one step, whose reward is their number of transitions.
    exits = transitions.filter(col("target") != col("state")).join(
        states.select("state", "n_exits"), "state"
    )
    transition_probs = exits.select(
        "state", "target", ratio("n_onward", "n_exits").alias("chance")
    )
    rewards = states.select(
        "state",
        ratio("n_bought", "n_exits").alias("purchase_probability"),
        ratio("n_moves", "n_exits").alias("expected_moves"),
    )
    return states.join(
        solve_absorbing_chain(transition_probs, rewards), "state"
    ).select(
        col("state").alias("category_code"),
        "n_moves",
        ratio("n_bought", "n_moves").alias("direct_purchase_rate"),
        least("purchase_probability", lit(1.0)).alias("purchase_probability"),
        "expected_moves",
    )


def count_journey_transitions(
    facts: DataFrame, *, small_sessions: bool = False
) -> DataFrame:
    """Count the transitions from each category to each `target`, which is null where the journey ends.

    A journey is a session's views up to its first purchase, ordered by time and then category. Views with the same
    category and timestamp form one step: the last view transitions to the next step, and the others are self-loops.
    With `small_sessions`, each session is processed in a single task; otherwise sessions can be of any size.
    """
    journey_events = facts.filter(
        col("user_session").isNotNull() & (is_step(VIEW) | is_step(PURCHASE))
    )
    sort_keys = ("event_time", "is_purchase", "category_code")
    steps = journey_events.groupBy(
        "user_session",
        "event_time",
        is_step(PURCHASE).alias("is_purchase"),
        category_label(),
    )
    steps = with_neighbour_minima(
        steps.count() if small_sessions else materialize(steps.count()),
        ["user_session"],
        sort_keys,
        later={"next": struct(*sort_keys)},
        earlier={"bought_at": when(col("is_purchase"), col("event_time"))},
        small_keys=small_sessions,
    )
    views = steps.filter(~col("is_purchase") & col("bought_at").isNull())
    target = when(~col("next.is_purchase"), col("next.category_code")).alias("target")
    return views.groupBy("category_code", target).agg(
        F.sum("count").alias("n_views"),
        count("*").alias("n_onward"),
        count_if("next.is_purchase").alias("n_bought"),
    )
