"""A/B test analysis: enrollment, per-user outcomes and comparisons between arms.

The unit of randomisation is the user, but most metrics count session-product pairs or sessions. Each metric is
therefore a ratio of two sums over users, with its standard error estimated from between-user variance using the
delta method.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    hypot,
    inline,
    lit,
    sqrt,
    struct,
    when,
)

from cartpath.functions.calendar import seconds_between
from cartpath.functions.money import money_sum
from cartpath.functions.numbers import ratio, total
from cartpath.functions.steps import CONVERSIONS, revenue
from cartpath.operators.joins import materialize_lookup
from cartpath.operators.sessions import (
    earliest_non_null,
    pair_time_aggregates,
    with_pair_flags,
)
from cartpath.schema import PAIR_KEY, Field, Table, fields
from cartpath.sources.scratch import materialize
from cartpath.sources.store import TableStore

CONTROL = "control"
Z_95 = 1.96

# Maps each metric to its (numerator, denominator) outcome columns.
METRICS = {
    "view_to_purchase": ("view_to_purchase_pairs", "viewed_pairs"),
    "view_to_cart": ("view_to_cart_pairs", "viewed_pairs"),
    "cart_to_purchase": ("cart_to_purchase_pairs", "carted_pairs"),
    "revenue_per_session": ("revenue", "n_sessions"),
    "order_value": ("revenue", "n_orders"),
    "time_to_purchase": ("seconds_to_purchase", "cart_to_purchase_pairs"),
    "bounce_rate": ("bounces", "n_sessions"),
    "session_depth": ("products_viewed", "n_sessions"),
}

# Maps each experiment kind to its metrics and their roles.
ROLES = {
    "ranking": {
        "view_to_purchase": "primary",
        "view_to_cart": "secondary",
        "revenue_per_session": "secondary",
        "bounce_rate": "guardrail",
        "session_depth": "guardrail",
    },
    "checkout": {
        "cart_to_purchase": "primary",
        "order_value": "secondary",
        "time_to_purchase": "secondary",
        "view_to_purchase": "guardrail",
    },
}

_SUBJECT_KEY = ("experiment_id", "user_id")
_FLAG_COLUMNS = ("viewed", "carted", *CONVERSIONS)

USER_OUTCOMES = Table(
    "experiment_user_outcomes",
    (
        Field("experiment_id", "bigint"),
        *fields("user_id"),
        Field("arm", "string"),
        *(
            Field(f"{flag}_pairs", "bigint", "Pairs in the experiment's category")
            for flag in _FLAG_COLUMNS
        ),
        Field(
            "seconds_to_purchase", "double", "Summed from first cart to first purchase"
        ),
        *fields("revenue"),
        Field("n_sessions", "bigint", "Sessions with a pair in the category"),
        Field("n_orders", "bigint", "Sessions with a purchase in the category"),
        Field("bounces", "bigint", "Of n_sessions, those with a single event"),
        Field(
            "products_viewed",
            "bigint",
            "Viewed pairs of those sessions, in any category",
        ),
    ),
    key=_SUBJECT_KEY,
)


def experiment_enrollment(experiments: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return assignment and enrollment counts per experiment, with a sample ratio mismatch z-score."""
    is_enrolled = col("arm") == col("last_arm")
    counts = _aggregate_assignments(experiments, assignments).groupBy("experiment_id")
    counts = counts.agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("unusable_rows").alias("unusable_rows"),
        count_if(~is_enrolled).alias("conflicted_users"),
        count_if(is_enrolled).alias("enrolled_users"),
        count_if(is_enrolled & (col("arm") == CONTROL)).alias("control_users"),
    )
    n = col("enrolled_users")
    control_share = col("control_share")
    split_z = (col("control_users") - n * control_share) / sqrt(
        n * control_share * (1 - control_share)
    )
    enrollment = counts.join(experiments, "experiment_id", "full").fillna(
        0, counts.columns[1:]
    )
    return enrollment.select(
        *counts.columns,
        when((n > 0) & (control_share > 0) & (control_share < 1), split_z).alias(
            "split_z"
        ),
    )


def experiment_user_outcomes(
    facts: DataFrame, experiments: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Aggregate each enrolled user's outcomes from assignment to experiment end, excluding null session IDs."""
    enrolled = (
        _aggregate_assignments(experiments, assignments)
        .filter("arm = last_arm")
        .join(experiments, "experiment_id")
    )
    enrolled = enrolled.selectExpr(
        *_SUBJECT_KEY,
        "arm",
        "enrolled_at",
        "ends_at",
        "nullif(category_code, '') as scope",
    )
    # Materialize so the join is either a broadcast or a plain shuffle that can split partitions skewed by crawlers.
    enrolled = materialize(enrolled)
    events = facts.filter("user_session is not null").join(enrolled, "user_id")
    pairs = (
        events.filter(_in_experiment_window("event_time", "enrolled_at"))
        .groupBy(*_SUBJECT_KEY, "scope", *PAIR_KEY)
        .agg(
            earliest_non_null("category_code"),
            *pair_time_aggregates(),
            count("*").alias("n_events"),
            revenue().alias("revenue"),
        )
        .transform(with_pair_flags)
    )
    in_scope = expr("scope is null or scope <=> category_code")
    seconds_to_purchase = when(
        in_scope & col("cart_to_purchase"),
        seconds_between(*CONVERSIONS["cart_to_purchase"]),
    )
    sessions = pairs.groupBy(*_SUBJECT_KEY, "user_session").agg(
        *(
            count_if(in_scope & col(flag)).alias(f"{flag}_pairs")
            for flag in _FLAG_COLUMNS
        ),
        F.sum(seconds_to_purchase).alias("seconds_to_purchase"),
        money_sum("revenue", where=in_scope).alias("revenue"),
        bool_or(in_scope).cast("int").alias("n_sessions"),
        bool_or(in_scope & col("purchased")).cast("int").alias("n_orders"),
        (F.sum("n_events") == 1).cast("int").alias("bounces"),
        count_if("viewed").alias("products_viewed"),
    )
    outcome_sums = (
        (money_sum if name == "revenue" else total)(name).alias(name)
        for name in USER_OUTCOMES.columns[3:]
    )
    active_users = (
        sessions.filter("n_sessions = 1").groupBy(*_SUBJECT_KEY).agg(*outcome_sums)
    )
    return USER_OUTCOMES.select(
        enrolled.join(active_users, list(_SUBJECT_KEY), "left").fillna(0)
    )


def store_user_outcomes(
    store: TableStore, facts: DataFrame, experiments: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Write the `experiment_user_outcomes` table, replacing any existing version, and return its rows."""
    with store.change() as transaction:
        return transaction.replace(
            USER_OUTCOMES, experiment_user_outcomes(facts, experiments, assignments)
        ).rows


def experiment_readout(outcomes: DataFrame, experiments: DataFrame) -> DataFrame:
    """Estimate each metric per arm and its difference from control, with a 95% confidence interval.

    `outcomes` is read twice, so pass the stored table to avoid recomputation.
    """
    metric_key = ["experiment_id", "arm", "metric", "role"]
    metric_components = coalesce(
        *(
            when(col("kind") == kind, _ratio_components(roles))
            for kind, roles in ROLES.items()
        )
    )
    user_metrics = outcomes.join(experiments, "experiment_id").select(
        "experiment_id", "arm", inline(metric_components)
    )
    estimates = materialize_lookup(
        user_metrics.groupBy(*metric_key).agg(
            ratio(F.sum("y"), F.sum("x")).alias("estimate")
        )
    )

    n = count("*")
    sum_squared_residuals = F.sum((col("y") - col("estimate") * col("x")) ** 2)
    std_error = when(
        count_if(col("x") > 0) > 1,
        sqrt(n / (n - 1) * sum_squared_residuals) / F.sum("x"),
    )
    arms = (
        user_metrics.join(estimates, metric_key)
        .groupBy(*metric_key, "estimate")
        .agg(n.alias("n_users"), std_error.alias("std_error"))
    )

    controls = arms.filter(col("arm") == CONTROL)
    controls = controls.selectExpr(
        "experiment_id", "metric", "estimate as control", "std_error as control_error"
    )
    difference = when(col("arm") != CONTROL, col("estimate") - col("control"))
    margin_of_error = Z_95 * hypot("std_error", "control_error")
    return arms.join(controls, ["experiment_id", "metric"], "left").select(
        *metric_key,
        "n_users",
        "estimate",
        "std_error",
        difference.alias("difference"),
        (difference - margin_of_error).alias("ci_low"),
        (difference + margin_of_error).alias("ci_high"),
    )


def _aggregate_assignments(experiments: DataFrame, assignments: DataFrame) -> DataFrame:
    """Aggregate assignments to one row per experiment and user.

    A user is enrolled if all their valid assignments are to the same arm, i.e. `arm` equals `last_arm`.
    """
    is_valid = (
        _in_experiment_window("assigned_at", "starts_at") & (col("arm") != "")
    ).eqNullSafe(True)
    valid_arm = when(is_valid, col("arm"))
    return (
        assignments.join(experiments, "experiment_id", "left")
        .groupBy(*_SUBJECT_KEY)
        .agg(
            count("*").alias("n_rows"),
            count_if(~is_valid).alias("unusable_rows"),
            F.min(valid_arm).alias("arm"),
            F.max(valid_arm).alias("last_arm"),
            F.min(when(is_valid, col("assigned_at"))).alias("enrolled_at"),
        )
    )


def _in_experiment_window(time_column: str, start_column: str) -> Column:
    return expr(
        f"{time_column} >= {start_column} and (ends_at is null or {time_column} < ends_at)"
    )


def _ratio_components(roles: dict[str, str]) -> Column:
    """Build an array of structs with a user's numerator `y` and denominator `x` for each metric in `roles`."""

    def build_metric_struct(metric: str, role: str) -> Column:
        y, x = (col(outcome).cast("double") for outcome in METRICS[metric])
        return struct(
            lit(metric).alias("metric"),
            lit(role).alias("role"),
            y.alias("y"),
            x.alias("x"),
        )

    return array(*(build_metric_struct(metric, role) for metric, role in roles.items()))
