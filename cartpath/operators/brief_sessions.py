"""Aggregate sessions and partition them by day in a single shuffle.

Nearly every session is *short*: it has few events, all on one day. Range partitioning by day and session ID keeps it
in one task, which aggregates it and writes it to that day's partition. *Long* sessions are filtered out;
`operators.sessions` aggregates them without moving a whole session to one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when, xxhash64

from cartpath.functions.calendar import day_of
from cartpath.functions.money import cents
from cartpath.functions.steps import PURCHASE, STEP_COUNTS, STEPS, is_step
from cartpath.operators.combining import (
    SHUFFLED_COLUMNS,
    DayRangePartitioner,
    combined_in_tasks,
    day_number,
)
from cartpath.operators.joins import BloomFilter
from cartpath.operators.sessions import merge_session_summaries, session_product_funnel
from cartpath.schema import EVENT_COLUMNS, SESSION_SUMMARY
from cartpath.sources.scratch import Workspace, materialize_with_totals

MAX_BRIEF_EVENTS = 2_000

# Aggregate functions for the time range and totals of a visit (one user's events within a session).
_VISIT_AGGREGATIONS = {
    "session_start": "min",
    "session_end": "max",
    **dict.fromkeys(("n_events", *STEP_COUNTS, "revenue_cents"), "sum"),
}


def long_sessions(events: DataFrame, workspace: Workspace | None = None) -> BloomFilter:
    """Build a Bloom filter of long sessions. Only hashes are shuffled; collisions can only cause false positives."""
    day = day_number()
    session_flags = events.groupBy(_session_hash().alias("hash")).agg(
        _is_long_session(F.min(day), F.max(day), count("*")).alias("is_long")
    )
    return _sieve(
        session_flags.filter("is_long").select("hash"), _session_hash(), workspace
    )


def long_sessions_from_summary(
    summary: DataFrame, workspace: Workspace | None = None
) -> BloomFilter:
    """Build the `long_sessions` filter from a session summary, without scanning the events."""
    is_long = _is_long_session(
        day_of("session_start"), day_of("session_end"), col("n_events")
    )
    return _sieve(
        summary.filter(is_long).select(_session_hash()), _session_hash(), workspace
    )


def build_short_session_pairs(events: DataFrame, long_filter: BloomFilter) -> DataFrame:
    """Build `session_product_funnel` for sessions not matching `long_filter`, with few days per partition.

    Among events that differ only in timestamp, only the earliest affects a session-product pair.
    """
    earliest = combined_in_tasks(
        _filter_short_session_events(events, long_filter),
        {"event_time": "min"},
        ["user_id", "product_id"],
    )
    return session_product_funnel(
        DayRangePartitioner(events).gathered(earliest),
        within=DayRangePartitioner.COLUMNS,
    )


def build_short_session_summaries(
    events: DataFrame,
    long_filter: BloomFilter,
    workspace: Workspace | None = None,
    *,
    may_repeat: bool,
) -> DataFrame:
    """Build `session_summary` for sessions not matching `long_filter`, with few days per partition.

    Events are pre-aggregated before the shuffle. If `may_repeat` is set, they are deduplicated first.
    """
    short_events = _filter_short_session_events(events, long_filter)
    partitioner = DayRangePartitioner(events)
    facts = (
        _deduplicate_by_hash(short_events, partitioner, workspace)
        if may_repeat
        else short_events
    )
    partial_visits = partitioner.gathered(
        combined_in_tasks(_to_partial_visits(facts), _VISIT_AGGREGATIONS, ["user_id"])
    )
    agg_exprs = (
        expr(f"{agg_func}({name}) as {name}")
        for name, agg_func in _VISIT_AGGREGATIONS.items()
    )
    visits = partial_visits.groupBy(
        *DayRangePartitioner.COLUMNS, "user_session", "user_id"
    ).agg(*agg_exprs)
    visits = visits.selectExpr(
        "*", "revenue_cents / 100 as revenue", "1 as n_distinct_users"
    )
    return SESSION_SUMMARY.select(
        merge_session_summaries(visits, within=DayRangePartitioner.COLUMNS)
    )


def _deduplicate_by_hash(
    events: DataFrame, partitioner: DayRangePartitioner, workspace: Workspace | None
) -> DataFrame:
    """Drop duplicate events, using hashes to avoid shuffling events that are known to be unique.

    Candidate duplicates are shuffled and compared on all columns, so hash collisions never drop distinct events.
    """
    hashes = events.select(_event_hash().alias("hash")).repartition(
        partitioner.n_tasks, "hash"
    )
    dup_filter = _sieve(
        hashes.groupBy("hash").count().filter("count > 1").select("hash"),
        _event_hash(),
        workspace,
    )
    deduplicated = partitioner.gathered(dup_filter.candidates(events)).distinct()
    return dup_filter.others(events).unionByName(deduplicated.select(*events.columns))


def _to_partial_visits(facts: DataFrame) -> DataFrame:
    """Convert each event to a single-event partial visit aggregate."""
    return facts.select(
        "event_date",
        "user_session",
        "user_id",
        col("event_time").alias("session_start"),
        col("event_time").alias("session_end"),
        expr("1L as n_events"),
        *(
            expr(f"bigint(event_type <=> '{step}') as {name}")
            for step, name in zip(STEPS, STEP_COUNTS, strict=True)
        ),
        when(is_step(PURCHASE), cents("price")).alias("revenue_cents"),
    )


def _filter_short_session_events(
    events: DataFrame, long_filter: BloomFilter
) -> DataFrame:
    return long_filter.others(events).select(*SHUFFLED_COLUMNS)


def _is_long_session(first_day: Column, last_day: Column, n_events: Column) -> Column:
    return (first_day < last_day) | (n_events > MAX_BRIEF_EVENTS)


def _session_hash() -> Column:
    return xxhash64("user_session")


def _event_hash() -> Column:
    return xxhash64(*EVENT_COLUMNS)


def _sieve(
    hashes: DataFrame, hash_expr: Column, workspace: Workspace | None
) -> BloomFilter:
    write = workspace.write_with_totals if workspace else materialize_with_totals
    hashes, totals = write(hashes.toDF("hash"), n_keys=count("*"))
    return BloomFilter(hashes, totals["n_keys"], hash_expr, workspace)
