"""Traffic and sales trends over time. Rates here are ratios of event counts, not funnel conversion rates."""

from calendar import month_abbr
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lag, rank, when

from cartpath.functions.calendar import month_of, week_of
from cartpath.functions.labels import category_label
from cartpath.functions.money import cents, money_mean, money_sum
from cartpath.functions.numbers import percent, round_half_up
from cartpath.functions.steps import STEP_COUNTS
from cartpath.operators.measures import aggregate_traffic
from cartpath.operators.ranking import top_n_with_row_number
from cartpath.plans.tables import Tables
from cartpath.schema import DAILY_FUNNEL

# Purchase-per-view rates are small, so round them to three decimal places.
RATE_DIGITS = 3


def daily_trend(tables: Tables) -> DataFrame:
    """Return daily traffic and revenue, with rolling averages over the last seven days that have events."""
    rolling_window = Window.orderBy("event_date").rowsBetween(-6, Window.currentRow)
    return tables[DAILY_FUNNEL].select(
        "event_date",
        "day_of_week",
        *STEP_COUNTS,
        "n_sessions",
        "n_users",
        round_half_up(percent("n_purchases", "n_carts")).alias(
            "daily_cart_to_purchase_pct"
        ),
        "revenue",
        round_half_up(avg("n_purchases").over(rolling_window), 1).alias(
            "purchases_7d_rolling_avg"
        ),
        round_half_up(avg(cents("revenue")).over(rolling_window) / 100).alias(
            "revenue_7d_rolling_avg"
        ),
    )


def weekly_trend(tables: Tables) -> DataFrame:
    """Compare revenue and purchase rate week over week. The last week may be partial."""
    weekly_totals = (
        tables[DAILY_FUNNEL]
        .groupBy(week_of("event_date").alias("week_start"))
        .agg(
            *(F.sum(name).alias(name) for name in STEP_COUNTS),
            money_sum("revenue").alias("revenue"),
        )
    )
    week_window = Window.orderBy("week_start")
    revenue_growth = percent(
        cents("revenue") - cents("prev_week_revenue"), cents("prev_week_revenue")
    )
    purchase_rate = round_half_up(percent("n_purchases", "n_views"), RATE_DIGITS)
    return weekly_totals.withColumn(
        "prev_week_revenue", lag("revenue").over(week_window)
    ).withColumns(
        {
            "revenue_wow_change_pct": round_half_up(revenue_growth),
            "purchase_rate_of_views_pct": purchase_rate,
            "prev_purchase_rate_pct": lag(purchase_rate).over(week_window),
        }
    )


def hour_of_day(tables: Tables) -> DataFrame:
    """Return traffic and purchase rate by hour of day (UTC)."""
    hourly_traffic = aggregate_traffic(tables.traffic, "event_hour").select(
        "event_hour",
        col("view_events").alias("views"),
        col("cart_events").alias("carts"),
        col("purchase_events").alias("purchases"),
        round_half_up(percent("purchase_events", "view_events"), RATE_DIGITS).alias(
            "purchase_rate_of_views_pct"
        ),
        rank()
        .over(Window.orderBy(desc("view_events")))
        .cast("bigint")
        .alias("traffic_rank"),
    )
    return hourly_traffic.orderBy("event_hour")


def day_of_week(tables: Tables) -> DataFrame:
    """Return average daily metrics by day of week. Days without events are treated as outages and excluded."""
    purchase_rate = percent(F.sum("n_purchases"), F.sum("n_views"))
    return (
        tables[DAILY_FUNNEL]
        .groupBy("day_of_week")
        .agg(
            *(
                round_half_up(avg(name), 0).alias(f"avg_{name.removeprefix('n_')}")
                for name in STEP_COUNTS
            ),
            round_half_up(money_mean("revenue")).alias("avg_revenue"),
            round_half_up(purchase_rate, RATE_DIGITS).alias(
                "avg_purchase_rate_of_views_pct"
            ),
        )
        .orderBy(desc("avg_revenue"), "day_of_week")
    )


def category_monthly_trend(tables: Tables, *, min_views: int = 500) -> DataFrame:
    """Compare each category's monthly purchases per view with its previous month that met `min_views`."""
    monthly_rates = _category_months(tables.traffic, min_views)
    previous_rate = lag("conversion_pct").over(
        Window.partitionBy("category_code").orderBy("month")
    )
    rate_change = round_half_up(
        col("conversion_pct") - col("prev_month_conversion_pct"), RATE_DIGITS
    )
    return (
        monthly_rates.withColumn(
            "conversion_pct", round_half_up("conversion_pct", RATE_DIGITS)
        )
        .withColumn("prev_month_conversion_pct", previous_rate)
        .withColumn("conversion_pct_change", rate_change)
        .orderBy("category_code", "month")
    )


def category_movers(
    tables: Tables,
    *,
    first_month: date = date(2019, 10, 1),
    second_month: date = date(2019, 11, 1),
    min_views: int = 500,
    limit: int = 20,
    place_column: str | None = None,
) -> DataFrame:
    """Return the categories with the largest absolute change in purchases per view between two months.

    The two rate columns are named after their months, e.g. `oct_conversion_pct`. Rows are ranked by the unrounded
    change; `place_column` adds a row number column so the order can be restored from a stored result.
    """
    months = [day.replace(day=1) for day in (first_month, second_month)]
    if months[0] == months[1]:
        raise ValueError("the two months must differ")
    rate_columns = [f"{label}_conversion_pct" for label in _month_labels(months)]
    monthly_rates = _category_months(
        tables.traffic.filter(month_of("event_date").isin(months)), min_views
    )
    pivot_aggregates = (
        F.max(when(col("month") == month, col("conversion_pct"))) for month in months
    )
    categories = (
        monthly_rates.groupBy("category_code")
        .agg(*pivot_aggregates)
        .toDF("category_code", *rate_columns)
    )
    rate_change = col(rate_columns[1]) - col(rate_columns[0])
    return top_n_with_row_number(
        categories.filter(rate_change.isNotNull()),
        (F.abs(rate_change).desc(), "category_code"),
        limit,
    ).select(
        "category_code",
        *(round_half_up(name, RATE_DIGITS).alias(name) for name in rate_columns),
        round_half_up(rate_change, RATE_DIGITS).alias("conversion_pct_change"),
        *([col("place").alias(place_column)] if place_column else []),
    )


def _category_months(traffic: DataFrame, min_views: int) -> DataFrame:
    monthly_traffic = aggregate_traffic(
        traffic, category_label(), month_of("event_date").alias("month")
    )
    return monthly_traffic.filter(col("view_events") >= min_views).select(
        "category_code",
        "month",
        col("view_events").alias("views"),
        col("purchase_events").alias("purchases"),
        percent("purchase_events", "view_events").alias("conversion_pct"),
    )


def _month_labels(months: list[date]) -> list[str]:
    """Return month abbreviations such as "oct" and "nov", appending the year if the two would collide."""
    labels = [month_abbr[month.month].lower() for month in months]
    return (
        labels
        if labels[0] != labels[1]
        else [f"{label}_{month.year}" for label, month in zip(labels, months)]
    )
