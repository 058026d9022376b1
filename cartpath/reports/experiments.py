"""Control group baselines and sample sizes for planning ranking or checkout experiments."""

from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    sqrt,
    when,
)

from cartpath.functions.calendar import seconds_between
from cartpath.functions.labels import category_label
from cartpath.functions.money import money_mean, money_sum
from cartpath.functions.numbers import percent, ratio
from cartpath.functions.steps import CONVERSIONS, PURCHASE, is_step, revenue
from cartpath.operators.joins import union_by_name
from cartpath.operators.measures import aggregate_funnel, aggregate_traffic
from cartpath.operators.sessions import (
    earliest_non_null,
    pair_time_aggregates,
    with_pair_flags,
)
from cartpath.plans.tables import Tables
from cartpath.schema import PAIR_KEY

_FLAG_COLUMNS = ("viewed", "carted", "view_to_purchase", "cart_to_purchase")


def experiment_baselines(tables: Tables) -> DataFrame:
    """Compute primary (conversion), secondary (speed, revenue) and guardrail (bounce, depth) metrics per category.

    Guardrail metrics cover all activity in the sessions that include the category, including activity in other
    categories. Events without a session token are excluded.
    """
    session_categories = union_by_name(
        map(_session_category_totals, tables.facts_by_session())
    )
    return session_categories.groupBy("category_code").agg(
        ratio(F.sum("view_to_purchase"), F.sum("viewed")).alias(
            "view_to_purchase_rate"
        ),
        ratio(F.sum("cart_to_purchase"), F.sum("carted")).alias(
            "cart_to_purchase_rate"
        ),
        ratio(F.sum("checkout_seconds"), F.sum("cart_to_purchase")).alias(
            "avg_seconds_to_purchase"
        ),
        count("*").alias("n_sessions"),
        money_mean("revenue").alias("revenue_per_session"),
        ratio(count_if("bounced"), count("*")).alias("bounce_rate"),
        avg("depth").alias("avg_session_depth"),
    )


def _session_category_totals(facts: DataFrame) -> DataFrame:
    """Aggregate session-product pairs by session and category, adding session-level depth and a bounce flag."""
    pairs = (
        facts.filter(col("user_session").isNotNull())
        .groupBy(*PAIR_KEY)
        .agg(
            earliest_non_null("category_code"),
            *pair_time_aggregates(),
            count("*").alias("n_events"),
            revenue().alias("revenue"),
        )
        .transform(with_pair_flags)
    )
    checkout_seconds = when(
        col("cart_to_purchase"), seconds_between(*CONVERSIONS["cart_to_purchase"])
    )
    session_categories = pairs.groupBy("user_session", category_label()).agg(
        *(count_if(flag).alias(flag) for flag in _FLAG_COLUMNS),
        F.sum(checkout_seconds).alias("checkout_seconds"),
        F.sum("n_events").alias("n_events"),
        money_sum("revenue").alias("revenue"),
    )
    # Each window partition has only one row per category, regardless of session length.
    session_window = Window.partitionBy("user_session")
    session_metrics = {
        "bounced": F.sum("n_events").over(session_window) == 1,
        "depth": F.sum("viewed").over(session_window),
    }
    return session_categories.withColumns(session_metrics)


def order_values(tables: Tables) -> DataFrame:
    """Count the orders containing each category, with their average value and size across all categories.

    The event log has no order IDs, so an order is defined as all purchases by one user in one session.
    """
    purchases = tables.traffic.filter(is_step(PURCHASE) & isnotnull("user_session"))
    order_categories = aggregate_traffic(
        purchases, "user_session", "user_id", category_label()
    )
    order_window = Window.partitionBy("user_session", "user_id")
    order_totals = {
        "order_cents": F.sum("revenue_cents").over(order_window),
        "order_items": F.sum("purchase_events").over(order_window),
    }
    return (
        order_categories.withColumns(order_totals)
        .groupBy("category_code")
        .agg(
            count("*").alias("n_orders"),
            (avg("order_cents") / 100).alias("avg_order_value"),
            avg("order_items").alias("avg_items_per_order"),
            percent(F.sum("revenue_cents"), F.sum("order_cents")).alias(
                "own_share_of_order_pct"
            ),
        )
    )


def experiment_sample_sizes(
    tables: Tables,
    *,
    lift: float = 0.05,
    significance: float = 0.05,
    power: float = 0.8,
    min_users: int = 100
) -> DataFrame:
    """Estimate the users needed per arm to detect a relative `lift`, for each category and primary metric.

    Randomisation is by user, but conversion is measured on session-product pairs, which are correlated within a
    user. Variance is therefore estimated with the delta method over users; `design_effect` is its ratio to the
    variance assuming independent pairs. Events without a session token are excluded. Every category and metric
    with at least one pair has a row; `is_reliable` flags estimates based on at least `min_users` users.
    """
    normal = NormalDist()
    z = normal.inv_cdf(1 - significance / 2) + normal.inv_cdf(power)
    user_metrics = aggregate_funnel(
        tables.funnel.filter(isnotnull("user_session")), category_label(), "user_id"
    ).selectExpr(
        "category_code",
        """stack(
            2,
            'view_to_purchase', double(viewing_sessions), double(view_to_purchase_sessions),
            'cart_to_purchase', double(carting_sessions), double(cart_to_purchase_sessions)
        ) as (metric, trials, successes)""",
    )
    trials = col("trials")
    successes = col("successes")
    n_users = count("*")
    rate = F.sum(successes) / F.sum(trials)
    sum_sq_residuals = (
        F.sum(successes**2)
        - 2 * rate * F.sum(successes * trials)
        + rate**2 * F.sum(trials**2)
    )
    variance = ratio(
        greatest(sum_sq_residuals, lit(0)) * n_users, (n_users - 1) * F.sum(trials) ** 2
    )
    return (
        user_metrics.filter(trials > 0)
        .groupBy("category_code", "metric")
        .agg(
            n_users.alias("n_users"),
            rate.alias("baseline_rate"),
            sqrt(variance).alias("standard_error"),
            ratio(variance * F.sum(trials), rate * (1 - rate)).alias("design_effect"),
            ceil(ratio(2 * z**2 * variance * n_users, (lift * rate) ** 2)).alias(
                "users_per_arm"
            ),
            (n_users >= min_users).alias("is_reliable"),
        )
    )
