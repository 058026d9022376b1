"""Backfill missing date partitions of the funnel table."""

import logging
from collections.abc import Collection, Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from cartpath.operators.brief_sessions import (
    build_short_session_pairs,
    long_sessions,
    long_sessions_from_summary,
)
from cartpath.operators.facts import collect_event_dates
from cartpath.operators.joins import BloomFilter
from cartpath.operators.sessions import session_product_funnel
from cartpath.plans.tables import Tables
from cartpath.schema import (
    FACT_EVENTS,
    PRODUCT_FUNNEL,
    SESSION_PRODUCT_FUNNEL,
    SESSION_SUMMARY,
)
from cartpath.sources.scratch import Workspace
from cartpath.sources.store import WriteResult, Snapshot, TableStore, prepare_for_write

log = logging.getLogger(__name__)


def backfill_missing_days(store: TableStore, raw: DataFrame | None = None) -> DataFrame:
    """Backfill the days missing from the funnel table, and report each day as "built" or "skipped".

    Events are read from the stored fact table, or from `raw` if that table does not exist.
    """
    snapshot = store.snapshot()
    events = Tables(raw, snapshot).events
    event_days = (
        snapshot.days(FACT_EVENTS)
        if snapshot.has(FACT_EVENTS)
        else collect_event_dates(events)
    )
    built_days = sorted(
        day
        for result in backfill_pairs(store, events, event_days)
        for day in result.days
    )
    action = (
        when(col("event_date").isin(built_days), "built")
        .otherwise("skipped")
        .alias("action")
    )
    counts = count("*").alias("n_pairs"), count_if("purchased_without_cart").alias(
        "purchased_without_cart"
    )
    return (
        store.read(SESSION_PRODUCT_FUNNEL)
        .groupBy("event_date")
        .agg(action, *counts)
        .orderBy("event_date")
    )


def backfill_pairs(
    store: TableStore,
    events: DataFrame,
    event_days: Collection[date],
    months_per_pass: int | None = None,
) -> list[WriteResult]:
    """Build session-product pairs for the missing `event_days`, leaving existing partitions unchanged.

    By default, all missing days are built in one batch. With `months_per_pass`, each batch reads only the events
    of its own days and commits separately, which limits the work lost if the job is interrupted.
    """
    snapshot = store.snapshot()
    batches = list(
        _passes(
            set(event_days) - snapshot.days(SESSION_PRODUCT_FUNNEL), months_per_pass
        )
    )
    if not batches:
        return []

    with Workspace() as workspace:
        # Only the few sessions that span midnight need events from other days. Build their pairs once, along with
        # those of crawler sessions, which are too large to shuffle into a single partition.
        missing_days = [day for days in batches for day in days]
        long_session_filter = _find_long_sessions(snapshot, events, workspace)
        long_session_pairs = _filter_by_event_dates(
            session_product_funnel(long_session_filter.candidates(events)), missing_days
        )
        if len(batches) > 1:
            long_session_pairs = workspace.write(long_session_pairs)

        def build_pairs(days: list[date]) -> DataFrame:
            batch_long_pairs = prepare_for_write(
                SESSION_PRODUCT_FUNNEL, _filter_by_event_dates(long_session_pairs, days)
            )
            return pairs_within(events, days, long_session_filter).unionByName(
                batch_long_pairs
            )

        return [_publish_pairs(store, build_pairs(days), days) for days in batches]


def pairs_within(events: DataFrame, days: list[date], long: BloomFilter) -> DataFrame:
    """Return the session-product pairs of short sessions on `days`, partitioned for writing."""
    return build_short_session_pairs(_filter_by_event_dates(events, days), long)


def _find_long_sessions(
    stored: Snapshot, events: DataFrame, workspace: Workspace
) -> BloomFilter:
    if stored.has(FACT_EVENTS) and stored.has(SESSION_SUMMARY):
        return long_sessions_from_summary(stored.read(SESSION_SUMMARY), workspace)
    return long_sessions(events, workspace)


def _filter_by_event_dates(df: DataFrame, days: list[date]) -> DataFrame:
    return df.filter(col("event_date").isin(days))


def _publish_pairs(
    store: TableStore, pairs: DataFrame, days: list[date]
) -> WriteResult:
    with store.change() as txn:
        without_cart_count = count_if("purchased_without_cart")
        result = txn.replace_days(
            SESSION_PRODUCT_FUNNEL,
            pairs,
            days,
            arranged=True,
            purchased_without_cart=without_cart_count,
        )
        # The new pairs make this aggregate stale. The next build or merge recomputes it.
        txn.drop(PRODUCT_FUNNEL)
    log.info(
        "added %d pairs on %d days from %s to %s",
        result.n_rows,
        len(days),
        days[0],
        days[-1],
    )
    return result


def _passes(days: set[date], months_per_pass: int | None) -> Iterator[list[date]]:
    months = sorted({day.replace(day=1) for day in days})
    batch_size = months_per_pass or len(months) or 1
    for start in range(0, len(months), batch_size):
        yield sorted(
            day
            for day in days
            if day.replace(day=1) in months[start : start + batch_size]
        )
