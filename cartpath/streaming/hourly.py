"""Streaming aggregation of traffic and revenue by event-time hour.

Late deliveries are excluded and routed to a separate table, so an hour's metrics are final a day after it ends.
"""

from dataclasses import replace

from pyspark.sql.functions import count

from cartpath.functions.calendar import day_of, hour_of
from cartpath.functions.money import money_sum
from cartpath.functions.numbers import total
from cartpath.functions.steps import revenue, step_counts
from cartpath.operators.joins import union_by_name
from cartpath.plans.concurrency import run_concurrently
from cartpath.plans.incremental import insert_new_events
from cartpath.schema import FACT_EVENTS, Field, Table, fields
from cartpath.sources.inputs import EVENT_FEED
from cartpath.sources.store import Transaction
from cartpath.streaming.runner import MicroBatch, FeedJob, is_late

_COUNT_COLUMNS = ("views", "carts", "purchases")

HOURLY_FUNNEL = Table(
    "hourly_funnel",
    (
        Field("hour_start", "timestamp_ntz", "Beginning of the clock hour, in UTC"),
        *(
            Field(name, "bigint", "Events that arrived on time, each counted once")
            for name in _COUNT_COLUMNS
        ),
        *fields("revenue"),
        Field(
            "late_rows", "bigint", "Deliveries that were set aside, repeats included"
        ),
    ),
    key=("hour_start",),
)
LATE_DELIVERIES = Table(
    "late_deliveries",
    (*EVENT_FEED.fields, Field("received_date", "date")),
    key=EVENT_FEED.key,
    day_column="received_date",
)

# Deduplication state. Only on-time deliveries are looked up here, so a batch reads only recent date partitions.
COUNTED_EVENTS = replace(
    FACT_EVENTS, name="hourly_counted_events", file_columns=(), sort_columns=()
)


def count_batch(draft: Transaction, batch: MicroBatch) -> dict[str, int]:
    """Add new on-time events and late-row counts to the hourly aggregates."""
    deliveries = batch.rows.withColumn("received_date", day_of("received_at"))
    late_deliveries, new_events = run_concurrently(
        draft.spark,
        lambda: draft.append(LATE_DELIVERIES, deliveries.filter(is_late())),
        lambda: insert_new_events(draft, COUNTED_EVENTS, deliveries.filter(~is_late())),
    )
    hour = hour_of("event_time").alias("hour_start")
    increments = (
        new_events.rows.groupBy(hour).agg(
            *step_counts(_COUNT_COLUMNS), revenue().alias("revenue")
        ),
        late_deliveries.rows.groupBy(hour).agg(count("*").alias("late_rows")),
    )
    sums = (
        *(total(name).alias(name) for name in (*_COUNT_COLUMNS, "late_rows")),
        money_sum("revenue").alias("revenue"),
    )
    draft.replace(
        HOURLY_FUNNEL,
        union_by_name((draft.read(HOURLY_FUNNEL), *increments))
        .groupBy("hour_start")
        .agg(*sums),
    )
    return {"events_counted": new_events.n_rows, "late_rows": late_deliveries.n_rows}


HOURLY_FUNNEL_JOB = FeedJob(
    "hourly_funnel", count_batch, (HOURLY_FUNNEL, LATE_DELIVERIES, COUNTED_EVENTS)
)
