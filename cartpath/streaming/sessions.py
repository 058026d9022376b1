"""Streaming session summaries.

Events may arrive out of order, and sessions have no inactivity timeout. Deliveries are deduplicated against the
stored events for the same date, and new events are merged into the existing session summaries.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cartpath.functions.calendar import day_of
from cartpath.operators.joins import KeyFilter, union_by_name
from cartpath.operators.sessions import session_merge_aggregates, session_visits
from cartpath.plans.incremental import insert_new_events
from cartpath.schema import FACT_EVENTS, fields
from cartpath.sources.store import Transaction, Snapshot
from cartpath.streaming.keyed import KeyedTable
from cartpath.streaming.runner import MicroBatch, FeedJob, FirstSeenDateSpec

_SESSION_KEY = ("user_session",)

LIVE_SESSIONS = KeyedTable(
    "live_sessions",
    fields(
        """user_session user_id is_valid_session session_start session_end session_duration_s
        n_events n_views n_carts n_purchases revenue session_date"""
    ),
    _SESSION_KEY,
    day_column="session_date",
)
SUMMARISED_EVENTS = replace(
    FACT_EVENTS, name="summarised_events", file_columns=(), sort_columns=()
)


def read_live_sessions(snapshot: Snapshot) -> DataFrame:
    """Return the current summary of every session."""
    return LIVE_SESSIONS.current(snapshot).drop("session_date")


def summarise_batch(draft: Transaction, batch: MicroBatch) -> dict[str, int]:
    new_events = insert_new_events(draft, SUMMARISED_EVENTS, batch.rows)
    batch_sessions = KeyFilter(
        _merge_session_summaries(
            session_visits(new_events.rows).withColumn("is_valid_session", lit(True))
        ),
        _SESSION_KEY,
        batch.workspace,
    )
    sessions = _merge_session_summaries(
        union_by_name(
            (
                LIVE_SESSIONS.current(draft, batch_sessions, batch.first_days),
                batch_sessions.rows,
            )
        )
    )
    upsert_result = LIVE_SESSIONS.upsert(
        draft, sessions.withColumn("session_date", day_of("session_start"))
    )
    return {"sessions_changed": upsert_result.n_rows}


def _merge_session_summaries(partial_summaries: DataFrame) -> DataFrame:
    has_one_user = expr(
        "bool_and(is_valid_session) and min(user_id) = max(user_id) as is_valid_session"
    )
    return partial_summaries.groupBy(*_SESSION_KEY).agg(
        has_one_user, *session_merge_aggregates()
    )


SESSION_SUMMARY_JOB = FeedJob(
    "session_summary",
    summarise_batch,
    (LIVE_SESSIONS.table, SUMMARISED_EVENTS),
    FirstSeenDateSpec(_SESSION_KEY),
)
