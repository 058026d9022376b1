"""Session summaries and session-product funnels.

A session is identified by the client's token and is never split on inactivity or at midnight. Crawlers and null
tokens produce arbitrarily large sessions, so everything here supports partial aggregation before the
shuffle. A session's events are never collected or sorted in a single task.

`within` names columns that are constant in each session. Input that is already partitioned by these columns and
the token is aggregated without another shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from cartpath.functions.calendar import day_of, seconds_between
from cartpath.functions.labels import price_band
from cartpath.functions.money import money_sum
from cartpath.functions.steps import (
    CONVERSIONS,
    STEP_COUNTS,
    STEPS,
    revenue,
    step_counts,
)
from cartpath.schema import PAIR_KEY, SESSION_PRODUCT_FUNNEL, SESSION_SUMMARY

FIRST_STEP_TIME_COLUMNS = tuple(f"first_{step}_time" for step in STEPS)

# Maps each session-product attribute to its first-seen timestamp column. The timestamps are only needed for merging.
PAIR_ATTRIBUTES = {
    "user_id": "first_event_time",
    "category_id": "first_event_time",
    "category_code": "first_category_time",
    "brand": "first_brand_time",
    "price": "first_event_time",
}
ATTRIBUTE_TIME_COLUMNS = tuple(dict.fromkeys(PAIR_ATTRIBUTES.values()))


def session_flags(events: DataFrame) -> DataFrame:
    """Flag whether each session has a single user and which funnel steps it reached.

    Duplicates do not affect these columns of the session summary, so the log need not be deduplicated first.
    """
    return events.groupBy("user_session").agg(
        expr("min(user_id) = max(user_id) as is_valid_session"),
        *(expr(f"bool_or(event_type = '{step}') as has_{step}") for step in STEPS),
    )


def session_summary(facts: DataFrame) -> DataFrame:
    """Return one row per session, attributed to the user of its latest event. Multi-user sessions are invalid."""
    return SESSION_SUMMARY.select(
        merge_session_summaries(
            session_visits(facts).withColumn("n_distinct_users", lit(1))
        )
    )


def session_visits(facts: DataFrame) -> DataFrame:
    """Compute the start time, end time and totals per session and user."""
    return facts.groupBy("user_session", "user_id").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count("*").alias("n_events"),
        *step_counts(STEP_COUNTS),
        revenue().alias("revenue"),
    )


def merge_session_summaries(
    partials: DataFrame, *extra_aggs: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Merge disjoint partial summaries into one row per session. Their `n_distinct_users` must count each user once."""
    n_users = F.sum("n_distinct_users").alias("n_distinct_users")
    sessions = partials.groupBy(*within, "user_session").agg(
        *session_merge_aggregates(), n_users, *extra_aggs
    )
    derived_cols = {
        "is_valid_session": expr("n_distinct_users = 1"),
        "session_date": day_of("session_start"),
        **{
            f"has_{step}": expr(f"{count} > 0")
            for step, count in zip(STEPS, STEP_COUNTS, strict=True)
        },
    }
    return sessions.withColumns(derived_cols)


def session_merge_aggregates() -> list[Column]:
    """Return the aggregates that compute a session's user, time span and totals from disjoint partial summaries."""
    return [
        expr("max(struct(session_end, user_id)).user_id as user_id"),
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        seconds_between(F.min("session_start"), F.max("session_end")).alias(
            "session_duration_s"
        ),
        *(F.sum(name).alias(name) for name in ("n_events", *STEP_COUNTS)),
        money_sum("revenue").alias("revenue"),
    ]


def session_product_funnel(events: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return one row per session-product pair, with each step's first timestamp and the first-seen attributes.

    All aggregates are minima, so duplicate events have no effect. If `event_date` is in `within` it is not aggregated,
    which lets Spark push a date predicate on the pairs down to the events, before the shuffle.
    """
    *step_times, first_date = pair_time_aggregates()
    pairs = events.groupBy(*PAIR_KEY, *within).agg(
        *(earliest_non_null(name) for name in PAIR_ATTRIBUTES),
        *step_times,
        *([] if "event_date" in within else [first_date]),
        expr("min(event_time) as first_event_time"),
        expr(
            "min(event_time) filter (where category_code is not null) as first_category_time"
        ),
        expr("min(event_time) filter (where brand is not null) as first_brand_time"),
    )
    return SESSION_PRODUCT_FUNNEL.select(
        with_pair_flags(pairs).withColumn("price_band", price_band())
    )


def merge_pairs(partials: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial funnel rows into one per session-product pair, equivalent to aggregating all their events."""
    pairs = partials.groupBy(*PAIR_KEY).agg(
        *(
            earliest_non_null(name, time_col)
            for name, time_col in PAIR_ATTRIBUTES.items()
        ),
        *(
            F.min(name).alias(name)
            for name in (
                *FIRST_STEP_TIME_COLUMNS,
                *ATTRIBUTE_TIME_COLUMNS,
                "event_date",
            )
        ),
        *extra_aggs,
    )
    return with_pair_flags(pairs).withColumn("price_band", price_band())


def pair_time_aggregates() -> list[Column]:
    """Return the aggregates for a session-product pair's first timestamp per step and its first event date."""
    step_times = [
        expr(
            f"min(event_time) filter (where event_type = '{step}') as first_{step}_time"
        )
        for step in STEPS
    ]
    return [*step_times, expr("date(min(event_time)) as event_date")]


def with_pair_flags(pairs: DataFrame) -> DataFrame:
    """Add funnel flags derived from each step's first timestamp. Later events of a step are ignored."""
    return pairs.selectExpr(
        "*",
        "first_view_time is not null as viewed",
        "first_cart_time is not null as carted",
        "first_purchase_time is not null as purchased",
        *(
            f"({later} >= {earlier}) is true as {flag}"
            for flag, (earlier, later) in CONVERSIONS.items()
        ),
        "first_purchase_time is not null and first_cart_time is null as purchased_without_cart",
    )


def earliest_non_null(name: str, time_col: str = "event_time") -> Column:
    """Return an aggregate for the earliest non-null value of a column, breaking ties by smallest value."""
    return expr(
        f"(min(struct({time_col}, {name})) filter (where {name} is not null)).{name} as {name}"
    )
