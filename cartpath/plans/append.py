"""Incrementally load new CSV exports from a landing folder into the warehouse."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, count_if

from cartpath.functions.calendar import day_of
from cartpath.operators.facts import normalize_missing_values
from cartpath.operators.joins import KeyFilter, merge_on_key
from cartpath.plans.build import build_from_exports
from cartpath.plans.incremental import merge_deliveries
from cartpath.plans.ingest import (
    FILE_AUDIT,
    RAW_EVENTS,
    add_exports,
    list_ingested_exports,
    list_pending_exports,
)
from cartpath.plans.tables import Tables
from cartpath.schema import (
    EVENT_COLUMNS,
    FACT_EVENTS,
    SESSION_SUMMARY,
    WAREHOUSE_TABLES,
    Field,
    Table,
    fields,
)
from cartpath.sources.literals import create_local_dataframe
from cartpath.sources.scratch import Workspace
from cartpath.sources.store import Transaction, TableStore

log = logging.getLogger(__name__)

FILE_LOADS = Table(
    "file_loads",
    (
        *fields("file_name"),
        Field(
            "load_run", "int", "The run that loaded the file, counted from the build"
        ),
        Field("n_accepted", "bigint", "Lines, repeats included"),
        Field("n_rejected", "bigint", "Non-empty lines, repeats included"),
        Field(
            "events_added",
            "bigint",
            "Its events that no earlier run and no file of a smaller name brought",
        ),
        Field(
            "late_events",
            "bigint",
            "Of those, the events of days that were stored before",
        ),
        Field(
            "sessions_extended",
            "bigint",
            "Their different session tokens that were stored before",
        ),
    ),
    key=("file_name",),
)

_LAST_RUN_MARK = "last_load_run"


def append_exports(store: TableStore, folder: str) -> DataFrame:
    """Load new files from `folder`, building the warehouse first if needed, and return load stats for all files.

    Only new files are read, and their changes are committed atomically. The operation is idempotent.
    """
    snapshot = store.snapshot()
    for file_name in list_ingested_exports(snapshot):
        log.info("%s: skipped", file_name)
    if not all(map(Tables(stored=snapshot).is_stored, WAREHOUSE_TABLES)):
        if snapshot.has(FACT_EVENTS) and not snapshot.has(RAW_EVENTS):
            raise RuntimeError(f"finish the build of {store.root} first")
        build_from_exports(store, folder)

    with store.change() as txn:
        if not txn.has(FILE_LOADS) and txn.has(RAW_EVENTS):
            _record_run(
                txn, list_ingested_exports(txn), txn.read(RAW_EVENTS), is_build=True
            )
        txn.ensure(FILE_LOADS)
        if file_names := list_pending_exports(txn, folder):
            raw = add_exports(txn, folder, file_names)
            _record_run(txn, file_names, raw, is_build=False)
            merge_deliveries(txn, raw)
    return txn.read(FILE_LOADS)


def _record_run(
    txn: Transaction, file_names: Sequence[str], raw: DataFrame, is_build: bool
) -> None:
    """Record per-file load stats for a run. Unless `is_build`, call this before merging the events into `txn`."""
    run_number = txn.marks[_LAST_RUN_MARK] = (
        1 if is_build else txn.marks.get(_LAST_RUN_MARK, 1) + 1
    )
    existing_days = set() if is_build else txn.days(FACT_EVENTS)
    existing_sessions = txn.read(SESSION_SUMMARY, existing_days)
    deduplicated = (
        normalize_missing_values(raw)
        .groupBy(*EVENT_COLUMNS)
        .agg(F.min("file_name").alias("file_name"))
    )
    with Workspace() as workspace:
        incoming = KeyFilter(
            deduplicated,
            EVENT_COLUMNS,
            workspace,
            days=collect_set(day_of("event_time")),
        )
        new_events = incoming.absent_from(
            txn.read(FACT_EVENTS, existing_days.intersection(incoming.totals["days"]))
        )
        is_late = day_of("event_time").isin(sorted(existing_days))
        counts = count("*").alias("events_added"), count_if(is_late).alias(
            "late_events"
        )
        sessions = new_events.select("file_name", "user_session").distinct()
        extended_sessions = sessions.join(
            existing_sessions, "user_session", "left_semi"
        )
        load_stats = merge_on_key(
            txn.read(FILE_AUDIT).selectExpr(
                "file_name", "n_accepted", "n_lines - n_accepted as n_rejected"
            ),
            new_events.groupBy("file_name").agg(*counts),
            extended_sessions.groupBy("file_name").agg(
                count("*").alias("sessions_extended")
            ),
            create_local_dataframe(
                txn.spark,
                ((file_name, run_number) for file_name in file_names),
                "file_name string, load_run int",
            ),
            key=["file_name"],
        )
        txn.append(FILE_LOADS, load_stats.filter("load_run is not null").fillna(0))
    for file_name in file_names:
        log.info("%s: loaded in run %d", file_name, run_number)
