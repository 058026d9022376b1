"""Streaming aggregation of the ordered product funnel by day.

A late event can move its session-product pair to an earlier day, or invalidate a conversion by changing the step
order. Each changed pair's previous state is therefore retracted from the daily counts, and its new state is added.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from cartpath.functions.numbers import total
from cartpath.operators.joins import KeyFilter, union_by_name
from cartpath.operators.measures import PAIR_COUNTS
from cartpath.operators.sessions import (
    FIRST_STEP_TIME_COLUMNS,
    pair_time_aggregates,
    with_pair_flags,
)
from cartpath.plans.concurrency import run_concurrently
from cartpath.schema import PAIR_KEY, Field, Table, fields
from cartpath.sources.store import Transaction
from cartpath.streaming.keyed import KeyedTable
from cartpath.streaming.runner import MicroBatch, FeedJob, FirstSeenDateSpec

_STATE_COLUMNS = (*FIRST_STEP_TIME_COLUMNS, "event_date")
_COUNT_COLUMNS = ("n_pairs", *(f"{flag}_pairs" for flag in PAIR_COUNTS))

LIVE_PAIRS = KeyedTable(
    "live_pairs",
    fields(" ".join((*PAIR_KEY, *_STATE_COLUMNS))),
    PAIR_KEY,
    day_column="event_date",
)
LIVE_DAILY_FUNNEL = Table(
    "live_daily_funnel",
    (*fields("event_date"), *(Field(name, "bigint") for name in _COUNT_COLUMNS)),
    key=("event_date",),
)


def advance_funnel(draft: Transaction, batch: MicroBatch) -> dict[str, int]:
    changes = batch.workspace.write(_changed_pairs(draft, batch))
    deltas = _to_count_deltas(changes, "before", sign=-1), _to_count_deltas(
        changes, "after", sign=1
    )
    daily_counts = union_by_name((draft.read(LIVE_DAILY_FUNNEL), *deltas)).groupBy(
        "event_date"
    )
    daily_counts = daily_counts.agg(
        *(total(name).alias(name) for name in _COUNT_COLUMNS)
    )
    upsert_result, _ = run_concurrently(
        draft.spark,
        lambda: LIVE_PAIRS.upsert(draft, changes.select(*PAIR_KEY, "after.*")),
        lambda: draft.replace(
            LIVE_DAILY_FUNNEL, daily_counts.filter(col("n_pairs") > 0)
        ),
    )
    return {"pairs_changed": upsert_result.n_rows}


def _changed_pairs(draft: Transaction, batch: MicroBatch) -> DataFrame:
    """Return each changed pair's state `before` and `after` the batch. State uses only `min`, so duplicates have no effect."""
    batch_pairs = KeyFilter(
        batch.rows.groupBy(*PAIR_KEY).agg(*pair_time_aggregates()),
        PAIR_KEY,
        batch.workspace,
    )
    existing_pairs = LIVE_PAIRS.current(
        draft, batch_pairs, batch.first_days
    ).withColumn("was_stored", lit(True))
    pairs = union_by_name((existing_pairs, batch_pairs.rows)).groupBy(*PAIR_KEY)
    states = pairs.agg(
        struct(
            *(
                F.min(when(col("was_stored"), col(name))).alias(name)
                for name in _STATE_COLUMNS
            )
        ).alias("before"),
        struct(*(F.min(name).alias(name) for name in _STATE_COLUMNS)).alias("after"),
    )
    return states.filter(col("before") != col("after"))


def _to_count_deltas(changes: DataFrame, state_column: str, sign: int) -> DataFrame:
    pairs = (
        changes.select(f"{state_column}.*")
        .filter(col("event_date").isNotNull())
        .transform(with_pair_flags)
    )
    flag_deltas = (when(col(flag), sign).alias(f"{flag}_pairs") for flag in PAIR_COUNTS)
    return pairs.select("event_date", lit(sign).alias("n_pairs"), *flag_deltas)


PRODUCT_FUNNEL_JOB = FeedJob(
    "product_funnel",
    advance_funnel,
    (LIVE_PAIRS.table, LIVE_DAILY_FUNNEL),
    FirstSeenDateSpec(PAIR_KEY),
)
