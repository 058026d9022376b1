"""User segmentation by engagement and purchase behaviour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    desc,
    unix_date,
)

from cartpath.functions.money import cents, money_mean, money_sum
from cartpath.functions.numbers import percent, round_half_up
from cartpath.functions.steps import PURCHASE, is_step
from cartpath.operators.ranking import Distribution, top_n
from cartpath.operators.rollups import user_metrics
from cartpath.plans.tables import Tables
from cartpath.schema import USER_METRICS

# Maps each RFM score to the column used to compute its quintiles.
RFM_SCORES = {
    "recency_score": "last_purchase_day",
    "frequency_score": "purchase_days",
    "monetary_score": "spent",
}


def user_segments(tables: Tables) -> DataFrame:
    """Return the size, activity and revenue of the four behavioural segments."""
    return (
        tables[USER_METRICS]
        .groupBy("activity_segment")
        .agg(
            count("*").alias("n_users"),
            _share_of_all_groups(count("*")).alias("pct_of_users"),
            round_half_up(avg("total_events"), 1).alias("avg_events_per_user"),
            round_half_up(avg("total_sessions"), 1).alias("avg_sessions_per_user"),
            round_half_up(money_mean("total_revenue")).alias("avg_revenue_per_user"),
            round_half_up(money_sum("total_revenue")).alias(
                "total_revenue_from_segment"
            ),
        )
        .orderBy(desc("total_revenue_from_segment"), "activity_segment")
    )


def repeat_purchase(tables: Tables) -> DataFrame:
    """Compare repeat purchasers (purchases on multiple days) with single-day purchasers."""
    if tables.is_stored(USER_METRICS):
        purchasers = tables[USER_METRICS].filter("is_purchaser")
    else:
        purchasers = user_metrics(
            tables.traffic.filter(is_step(PURCHASE)), tables.events, tables.visits
        )
    return purchasers.groupBy("is_repeat_purchaser").agg(
        count("*").alias("n_purchasers"),
        _share_of_all_groups(count("*")).alias("pct_of_purchasers"),
        round_half_up(money_sum("total_revenue")).alias("total_revenue"),
        _share_of_all_groups(F.sum(cents("total_revenue"))).alias(
            "pct_of_purchaser_revenue"
        ),
        round_half_up(avg("total_purchases")).alias("avg_purchase_events"),
    )


def engagement_deciles(tables: Tables) -> DataFrame:
    """Split users into deciles by event count, least active first, and return purchase metrics for each."""
    users = tables[USER_METRICS].select(
        "user_id", "total_events", "is_purchaser", "total_revenue"
    )
    return (
        Distribution(users, ["total_events"], "user_id")
        .with_tiles(10, engagement_decile="total_events")
        .groupBy("engagement_decile")
        .agg(
            count("*").alias("n_users"),
            F.min("total_events").alias("min_events"),
            F.max("total_events").alias("max_events"),
            round_half_up(avg("total_events"), 1).alias("avg_events"),
            round_half_up(percent(count_if("is_purchaser"), count("*"))).alias(
                "pct_who_purchased"
            ),
            round_half_up(money_sum("total_revenue")).alias("total_revenue"),
        )
        .orderBy("engagement_decile")
    )


def rfm_scores(tables: Tables) -> DataFrame:
    """Score each purchaser from 1 to 5 on recency, frequency (distinct purchase days) and monetary value."""
    purchasers = (
        tables.facts.filter(is_step(PURCHASE))
        .groupBy("user_id")
        .agg(
            unix_date(F.max("event_date")).alias("last_purchase_day"),
            count_distinct("event_date").alias("purchase_days"),
            money_sum("price").alias("spent"),
        )
    )
    scored = Distribution(purchasers, list(RFM_SCORES.values()), "user_id").with_tiles(
        5, **RFM_SCORES
    )
    last_purchase_date = date_from_unix_date("last_purchase_day").alias(
        "last_purchase_date"
    )
    return scored.select(
        "user_id", last_purchase_date, "purchase_days", "spent", *RFM_SCORES
    )


def rfm_segments(tables: Tables, *, limit: int = 30) -> DataFrame:
    """Return the top `rfm_scores` combinations by total score, with user counts and average spend."""
    segments = (
        rfm_scores(tables)
        .groupBy(*RFM_SCORES, sum(map(col, RFM_SCORES)).alias("rfm_total"))
        .agg(
            count("*").alias("n_users"),
            round_half_up(money_mean("spent")).alias("avg_monetary_value"),
        )
    )
    return top_n(segments, [desc(name) for name in ("rfm_total", *RFM_SCORES)], limit)


def _share_of_all_groups(aggregate: Column) -> Column:
    return round_half_up(
        percent(aggregate, F.sum(aggregate).over(Window.partitionBy()))
    )
