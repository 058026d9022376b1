"""Ingest CSV exports into a store, auditing accepted and rejected lines."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cartpath.plans.concurrency import run_concurrently
from cartpath.schema import EVENT_FIELDS, FACT_EVENTS, Field, Table, fields
from cartpath.sources.exports import (
    ACCEPTED,
    VERDICTS,
    list_export_names,
    file_audit,
    read_exports,
    rejected_lines,
)
from cartpath.sources.store import Transaction, Snapshot, TableStore

log = logging.getLogger(__name__)

_N_LINES = Field(
    "n_lines", "bigint", "Non-empty lines after the header, repeats included"
)

RAW_EVENTS = Table("raw_events", (*fields("file_name"), *EVENT_FIELDS))
REJECTED_LINES = Table(
    "rejected_lines",
    (
        *fields("file_name line_text"),
        Field("reason", "string", "wrong_shape or bad_value"),
        _N_LINES,
    ),
    key=("file_name", "line_text"),
)
FILE_AUDIT = Table(
    "file_audit",
    (
        *fields("file_name"),
        _N_LINES,
        *(Field(f"n_{status}", "bigint") for status in VERDICTS),
    ),
    key=("file_name",),
)

# Metadata key for the names of all ingested files, including empty ones.
_INGESTED_FILES_MARK = "exports_read"


def ingest_exports(store: TableStore, folder: str) -> None:
    """Parse a folder of exports once, and atomically commit its raw events, rejected lines and line counts.

    Duplicates, unknown event types and negative prices are accepted: cleaning happens downstream in the warehouse.
    """
    with store.change() as txn:
        if txn.has(FACT_EVENTS):
            raise ValueError(
                f"{store.root} is a warehouse already; append the exports to it"
            )
        for table in (RAW_EVENTS, REJECTED_LINES, FILE_AUDIT):
            txn.empty(table)
        txn.marks[_INGESTED_FILES_MARK] = []
        add_exports(txn, folder)


def add_exports(
    txn: Transaction, folder: str, file_names: Sequence[str] | None = None
) -> DataFrame:
    """Parse all exports, or only `file_names`, into the three ingestion tables, and return the accepted events."""
    txn.ensure(FILE_AUDIT)
    is_accepted = col("verdict") == ACCEPTED
    lines = txn.split_off(
        RAW_EVENTS, read_exports(txn.spark, folder, file_names), is_accepted
    )
    audit = file_audit(lines)
    if txn.folders(FILE_AUDIT):
        audit = (
            audit.unionByName(txn.read(FILE_AUDIT))
            .groupBy("file_name")
            .sum()
            .toDF(*audit.columns)
        )
    _, audit = run_concurrently(
        txn.spark,
        lambda: txn.append(REJECTED_LINES, rejected_lines(lines)),
        lambda: txn.replace(
            FILE_AUDIT, audit, lines=F.max("n_lines"), accepted=F.max("n_accepted")
        ),
    )
    file_names = (
        list_export_names(txn.spark, folder) if file_names is None else file_names
    )
    txn.marks[_INGESTED_FILES_MARK] = sorted([*list_ingested_exports(txn), *file_names])
    log.info(
        "%s: accepted %d of %d lines so far",
        folder,
        audit.counters["accepted"],
        audit.counters["lines"],
    )
    return RAW_EVENTS.select(lines.filter(is_accepted))


def list_ingested_exports(snapshot: Snapshot) -> list[str]:
    return snapshot.marks.get(_INGESTED_FILES_MARK, [])


def list_pending_exports(snapshot: Snapshot, folder: str) -> list[str]:
    """List the files in `folder` that have not been ingested yet. Files are identified by name only."""
    return sorted(
        set(list_export_names(snapshot.spark, folder))
        - set(list_ingested_exports(snapshot))
    )
