"""Upsert new and late-arriving events into the stored funnel table.

Each session-product pair stores min aggregates and their timestamps, so new events can be merged in directly.
Historical events are not reread, and replaying an event has no effect.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cartpath.functions.steps import CONVERSIONS
from cartpath.operators.facts import normalize_missing_values
from cartpath.operators.joins import KeyFilter, union_by_name
from cartpath.operators.measures import (
    FUNNEL_MEASURES,
    aggregate_funnel,
    funnel_measures,
)
from cartpath.operators.sessions import (
    FIRST_STEP_TIME_COLUMNS,
    merge_pairs,
    session_product_funnel,
)
from cartpath.plans.tables import require_complete_build
from cartpath.plans.upserts import upsert_rows, lookup_existing_rows
from cartpath.schema import PAIR_KEY, PRODUCT_FUNNEL, SESSION_PRODUCT_FUNNEL
from cartpath.sources.scratch import Workspace
from cartpath.sources.store import Transaction


def upsert_pairs(
    txn: Transaction,
    raw_events: DataFrame,
    workspace: Workspace | None = None,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Merge raw events into the funnel table, and return the pairs that are new or whose funnel state changed.

    If given, `days` restricts the lookup of existing pairs to those partitions. The result is valid for the
    lifetime of `workspace`, or of the application by default.
    """
    table = SESSION_PRODUCT_FUNNEL
    require_complete_build(txn)
    incoming = KeyFilter(
        session_product_funnel(normalize_missing_values(raw_events)),
        PAIR_KEY,
        workspace,
    )
    combined = union_by_name(
        (lookup_existing_rows(txn, table, incoming, days), incoming.rows)
    )
    changed_pairs = upsert_rows(
        txn,
        table,
        merge_pairs(combined, F.max("previous").alias("previous")),
        workspace,
    )
    if txn.has(PRODUCT_FUNNEL) and not changed_pairs.isEmpty():
        txn.replace(
            PRODUCT_FUNNEL,
            _apply_funnel_deltas(txn.read(PRODUCT_FUNNEL), changed_pairs),
        )
    return _funnel_changes(changed_pairs)


def _apply_funnel_deltas(funnel: DataFrame, changed_pairs: DataFrame) -> DataFrame:
    """Update the funnel counts by subtracting each changed pair's previous measures and adding its current ones."""
    previous_measures = funnel_measures(
        changed_pairs.filter("previous is not null").select("previous.*")
    )
    retractions = previous_measures.withColumns(
        {name: -col(name) for name in FUNNEL_MEASURES}
    )
    dfs = (
        PRODUCT_FUNNEL.select(df)
        for df in (funnel, retractions, funnel_measures(changed_pairs))
    )
    return aggregate_funnel(union_by_name(dfs), *PRODUCT_FUNNEL.key).filter(
        "n_pairs > 0"
    )


def _funnel_changes(pairs: DataFrame) -> DataFrame:
    state_cols = (*FIRST_STEP_TIME_COLUMNS, "event_date")
    return pairs.filter(
        " or ".join(f"{name} is distinct from previous.{name}" for name in state_cols)
    ).selectExpr(
        *PAIR_KEY,
        "if(previous.event_date is null, 'inserted', 'updated') as change_kind",
        *FIRST_STEP_TIME_COLUMNS,
        *CONVERSIONS,
        "event_date",
        "previous.event_date as previous_event_date",
    )
