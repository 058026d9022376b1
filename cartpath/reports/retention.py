"""User retention reports. "New" means first seen in the event log; visits before the log starts are unknown."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, datediff, when

from cartpath.functions.calendar import week_of
from cartpath.functions.numbers import percent, round_half_up
from cartpath.functions.steps import PURCHASE, is_step
from cartpath.operators.joins import union_by_name
from cartpath.plans.tables import Tables


def new_vs_returning(tables: Tables) -> DataFrame:
    """Count new users (first seen that week) and returning users per week."""
    is_new = col("week_start") == col("cohort_week")
    return (
        _user_weeks(tables.events)
        .groupBy("week_start")
        .agg(
            count_if(is_new).alias("new_users"),
            count_if(~is_new).alias("returning_users"),
        )
        .orderBy("week_start")
    )


def weekly_cohorts(tables: Tables, *, max_weeks: int = 8) -> DataFrame:
    """Group users into cohorts by first active week and return the share purchasing in that and each later week."""
    weeks_since_cohort = (datediff("week_start", "cohort_week") / 7).cast("bigint")
    cohort_activity = (
        _user_weeks(tables.events, bool_or(is_step(PURCHASE)).alias("purchased"))
        .groupBy("cohort_week", weeks_since_cohort.alias("weeks_since_cohort"))
        .agg(
            count("*").alias("active_users"),
            count_if("purchased").alias("purchasing_users"),
        )
    )
    # Every user is active in their cohort's first week, so the maximum active count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        cohort_activity.select(
            "cohort_week",
            cohort_size.alias("cohort_users"),
            "weeks_since_cohort",
            "purchasing_users",
        )
        .filter(
            (col("purchasing_users") > 0) & (col("weeks_since_cohort") <= max_weeks)
        )
        .withColumn(
            "pct_of_cohort_purchasing",
            round_half_up(percent("purchasing_users", "cohort_users")),
        )
        .orderBy("cohort_week", "weeks_since_cohort")
    )


def conversion_by_user_tenure(tables: Tables) -> DataFrame:
    """Return weekly conversion for new and returning users, to distinguish rate changes from mix shift."""
    # A session-product pair is attributed only to its first user, so events are needed to find every user's first week.
    user_activity = union_by_name(
        (
            tables.events.select("user_id", "event_date"),
            tables.pairs.filter("viewed").select(
                "user_id", "event_date", "viewed", "view_to_purchase"
            ),
        )
    )
    pair_counts = count_if("viewed").alias("viewed_pairs"), count_if(
        "view_to_purchase"
    ).alias("converted_pairs")
    tenure = when(col("week_start") == col("cohort_week"), "new").otherwise("returning")
    weekly_views = F.sum("viewed_pairs").over(Window.partitionBy("week_start"))
    return (
        _user_weeks(user_activity, *pair_counts)
        .filter(col("viewed_pairs") > 0)
        .groupBy("week_start", tenure.alias("tenure"))
        .agg(*(F.sum(name).alias(name) for name in ("viewed_pairs", "converted_pairs")))
        .withColumn("conversion_pct", percent("converted_pairs", "viewed_pairs"))
        .withColumn("pct_of_week_views", percent("viewed_pairs", weekly_views))
        .orderBy("week_start", "tenure")
    )


def _user_weeks(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per user and active week, with the user's first week as `cohort_week`.

    Aggregation comes first so that the window runs over weekly rows rather than raw events.
    """
    user_weeks = df.groupBy("user_id", week_of("event_date").alias("week_start")).agg(
        count("*").alias("n"), *aggregates
    )
    return user_weeks.withColumn(
        "cohort_week", F.min("week_start").over(Window.partitionBy("user_id"))
    ).drop("n")
