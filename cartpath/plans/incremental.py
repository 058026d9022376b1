"""Incrementally update the warehouse with new, late-arriving and redelivered events.

The result always matches a full build over all events received so far, but only the fact partitions for the
incoming dates are read. Sessions, pairs and users are looked up by key and merged with their new events, and
only affected partitions are rewritten. Product catalog tables are derived from two per-product partial aggregates.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit

from cartpath import schema
from cartpath.functions.calendar import day_of, days_covered
from cartpath.operators.facts import fact_events
from cartpath.operators.joins import (
    KeyFilter,
    null_safe_join,
    merge_on_key,
    union_by_name,
)
from cartpath.operators.measures import aggregate_traffic, traffic_measures
from cartpath.operators.rollups import merge_user_metrics
from cartpath.operators.sessions import merge_session_summaries, session_visits
from cartpath.plans.compaction import compact_table
from cartpath.plans.concurrency import map_concurrently, run_concurrently
from cartpath.plans.funnel_upsert import upsert_pairs
from cartpath.plans.tables import Tables, require_complete_build
from cartpath.plans.upserts import (
    FEW_FILES_PER_TASK_CONF,
    upsert_rows,
    lookup_existing_rows,
)
from cartpath.schema import (
    DAILY_FUNNEL,
    EVENT_COLUMNS,
    FACT_EVENTS,
    PRODUCT_FUNNEL,
    PRODUCT_TRAFFIC,
    SESSION_PRODUCT_FUNNEL,
    SESSION_SUMMARY,
    SHARED_VISITS,
    USER_METRICS,
    Table,
)
from cartpath.session import changed_settings
from cartpath.sources.scratch import Workspace
from cartpath.sources.store import Transaction, WriteResult, Snapshot, TableStore

log = logging.getLogger(__name__)

# Nearly every batch affects the most active products, brands and categories, so their tables are
# recomputed from the partial aggregates in these two stages.
_RECOMPUTE_STAGES = (
    (
        schema.DIM_PRODUCT,
        schema.CATEGORY_METRICS,
        schema.BRAND_METRICS,
        schema.PRICE_BAND_METRICS,
    ),
    (schema.DIM_CATEGORY, schema.PRODUCT_METRICS),
)

# The table that each merge target depends on. A full build writes all of them; otherwise the first merge does.
_MERGE_DEPENDENCIES = {
    USER_METRICS: SESSION_SUMMARY,
    SESSION_SUMMARY: SHARED_VISITS,
    schema.DIM_PRODUCT: PRODUCT_TRAFFIC,
    SESSION_PRODUCT_FUNNEL: PRODUCT_FUNNEL,
}


@dataclass
class MergeResult:
    """The incoming and inserted events of a merge, with warehouse snapshots from before and after it."""

    deliveries: DataFrame
    new: WriteResult
    before: Snapshot
    after: Snapshot

    def daily_ledger(self) -> DataFrame:
        """Return daily counts of previous, incoming, inserted and current events, joined with the daily rollup."""

        def count_by_day(df: DataFrame, count_col: str) -> DataFrame:
            return df.groupBy("event_date").agg(count("*").alias(count_col))

        return merge_on_key(
            count_by_day(self.before.read(FACT_EVENTS), "rows_before"),
            count_by_day(
                self.deliveries.withColumn("event_date", day_of("event_time")),
                "rows_offered",
            ),
            count_by_day(self.new.rows, "rows_inserted"),
            count_by_day(self.after.read(FACT_EVENTS), "rows_after"),
            self.after.read(DAILY_FUNNEL).select(
                "event_date", "n_sessions", "n_users", "revenue"
            ),
            key=["event_date"],
        ).fillna(0)

    def changed_users(self) -> DataFrame:
        """Return metrics for users with new events, including their previous and current activity segments."""
        event_counts = self.new.rows.groupBy("user_id").agg(
            count("*").alias("new_events")
        )
        previous_segments = self.before.read(USER_METRICS).select(
            "user_id", col("activity_segment").alias("previous_segment")
        )
        users = event_counts.join(self.after.read(USER_METRICS), "user_id").join(
            previous_segments, "user_id", "left"
        )
        activity_cols = ("first_seen_date", "last_seen_date", "active_days")
        total_cols = ("total_sessions", "total_events", "total_revenue")
        return users.select(
            "user_id",
            "new_events",
            *activity_cols,
            *total_cols,
            "previous_segment",
            "activity_segment",
        )


def apply_deliveries(store: TableStore, raw_events: DataFrame) -> MergeResult:
    """Merge raw events into every existing warehouse table, and commit all changes atomically.

    The merge is idempotent: reapplying the same events has no effect.
    """
    before = store.snapshot()
    with store.change() as txn:
        new = merge_deliveries(txn, raw_events)
    return MergeResult(raw_events, new, before, txn)


def merge_deliveries(txn: Transaction, raw_events: DataFrame) -> WriteResult:
    """Merge raw events like `apply_deliveries`, but within an open transaction. Return the inserted events."""
    require_complete_build(txn)
    if not txn.has(FACT_EVENTS) and any(map(txn.has, schema.WAREHOUSE_TABLES)):
        raise LookupError(f"{txn.root} holds no fact table to tell new events by")
    for table, dependency in _MERGE_DEPENDENCIES.items():
        if txn.has(table) and not txn.has(dependency):
            with Workspace() as workspace:
                txn.replace(
                    dependency,
                    Tables(stored=txn).arranged(dependency, workspace),
                    arranged=True,
                )
    before = txn.copy()
    new = insert_new_events(txn, FACT_EVENTS, raw_events)
    log.info("%d new events on %d days", new.n_rows, len(new.days))
    if not new.n_rows:
        return new

    with Workspace() as workspace:
        affected_sessions = (
            _AffectedSessions(before, new, workspace)
            if txn.has(SESSION_SUMMARY)
            else None
        )
        updates = {
            SESSION_PRODUCT_FUNNEL: lambda: upsert_pairs(
                txn,
                new.rows,
                workspace,
                affected_sessions and affected_sessions.stored_days,
            ),
            SESSION_SUMMARY: lambda: _merge_sessions(txn, affected_sessions, workspace),
            USER_METRICS: lambda: _merge_users(
                txn, before, new, affected_sessions, workspace
            ),
            DAILY_FUNNEL: lambda: _refresh_daily_funnel(txn, new),
            PRODUCT_TRAFFIC: lambda: _merge_traffic(txn, new),
        }
        # Set the config once for all updates, so that no thread restores it while another still needs it.
        with changed_settings(txn.spark, FEW_FILES_PER_TASK_CONF):
            run_concurrently(
                txn.spark,
                *(update for table, update in updates.items() if txn.has(table)),
            )
    _recompute_derived_tables(txn)
    return new


def insert_new_events(
    txn: Transaction, fact_table: Table, raw_events: DataFrame
) -> WriteResult:
    """Append events not yet in the fact table. Duplicates share a date, so only the incoming dates are scanned."""
    txn.ensure(fact_table)
    with Workspace() as workspace:
        incoming = KeyFilter(
            fact_events(raw_events),
            EVENT_COLUMNS,
            workspace,
            days=collect_set("event_date"),
        )
        return txn.append(
            fact_table,
            incoming.absent_from(txn.read(fact_table, incoming.totals["days"])),
        )


class _AffectedSessions:
    """Sessions with new events. `stored` holds their existing summaries, `stored_days` the dates those span, and
    `visits` the new events aggregated by session and user, with `is_new` set if the user is new to the session.
    """

    def __init__(self, before: Snapshot, new: WriteResult, workspace: Workspace):
        visits = workspace.write(session_visits(new.rows))
        session_filter = KeyFilter(
            visits.select("user_session").distinct(), ["user_session"], workspace
        )
        self.stored, totals = workspace.write_with_totals(
            lookup_existing_rows(before, SESSION_SUMMARY, session_filter),
            days=days_covered("session_start", "session_end"),
        )
        self.stored_days = totals["days"]
        self.sole_users = SHARED_VISITS.select(self.stored.filter("is_valid_session"))
        existing_visits = self.sole_users.union(
            session_filter.matching(before.read(SHARED_VISITS))
        ).withColumn("is_new", lit(False))
        self.visits = workspace.write(
            null_safe_join(visits, existing_visits, SHARED_VISITS.key, "left").fillna(
                True, ["is_new"]
            )
        )


def _merge_sessions(
    txn: Transaction, affected_sessions: _AffectedSessions, workspace: Workspace
) -> None:
    combined = union_by_name(
        (
            affected_sessions.stored,
            affected_sessions.visits.withColumn(
                "n_distinct_users", col("is_new").cast("int")
            ),
        )
    )
    sessions = merge_session_summaries(combined, F.max("previous").alias("previous"))
    changed_sessions = upsert_rows(txn, SESSION_SUMMARY, sessions, workspace)

    candidate_visits = affected_sessions.sole_users.union(
        SHARED_VISITS.select(affected_sessions.visits.filter("is_new"))
    )
    shared_sessions = changed_sessions.filter("not is_valid_session").select(
        "user_session"
    )
    txn.append(
        SHARED_VISITS,
        null_safe_join(
            candidate_visits, shared_sessions, ["user_session"], "left_semi"
        ),
    )
    compact_table(txn, SHARED_VISITS)


def _merge_users(
    txn: Transaction,
    before: Snapshot,
    new: WriteResult,
    affected_sessions: _AffectedSessions,
    workspace: Workspace,
) -> None:
    user_day_key = ("user_id", "event_date")
    incoming = KeyFilter(
        aggregate_traffic(traffic_measures(new.rows), *user_day_key),
        ["user_id"],
        workspace,
    )
    previous_traffic = aggregate_traffic(
        traffic_measures(before.read(FACT_EVENTS, new.days)), *user_day_key
    )
    previous_traffic = incoming.matching(
        previous_traffic.selectExpr(
            *user_day_key, "purchase_events as earlier_purchases"
        )
    )
    users = merge_user_metrics(
        lookup_existing_rows(before, USER_METRICS, incoming),
        incoming.rows.join(previous_traffic, list(user_day_key), "left"),
        affected_sessions.visits.filter("is_new"),
        F.max("previous").alias("previous"),
    )
    upsert_rows(txn, USER_METRICS, users, workspace)


def _refresh_daily_funnel(txn: Transaction, new: WriteResult) -> None:
    recomputed = Tables.of_facts(txn.read(FACT_EVENTS, new.days))[DAILY_FUNNEL]
    unchanged = txn.read(DAILY_FUNNEL).filter(~col("event_date").isin(sorted(new.days)))
    txn.replace(DAILY_FUNNEL, unchanged.unionByName(recomputed))


def _merge_traffic(txn: Transaction, new: WriteResult) -> None:
    combined = union_by_name(
        (txn.read(PRODUCT_TRAFFIC), PRODUCT_TRAFFIC.select(traffic_measures(new.rows)))
    )
    txn.replace(PRODUCT_TRAFFIC, aggregate_traffic(combined, *PRODUCT_TRAFFIC.key))


def _recompute_derived_tables(txn: Transaction) -> None:
    def recompute_table(table: Table) -> None:
        txn.replace(table, Tables(stored=txn).derive(table))

    for stage in _RECOMPUTE_STAGES:
        map_concurrently(txn.spark, recompute_table, filter(txn.has, stage))
