"""Build the warehouse in eleven stages, resuming an interrupted build if there is one.

Each stage reads the stored output of upstream stages and commits separately. A rerun skips completed base
tables (stages 1 to 5), backfills a partial funnel table, and always overwrites the rollups (stages 6 to 11),
which are cheap and whose definitions change most often. The four product catalog rollups share one scan of
the events and one of the session-product pairs; these partial aggregates are stored alongside the rollups.
"""

import logging
import time
from dataclasses import astuple, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from cartpath.operators.facts import range_partitioned_fact_events
from cartpath.plans.backfill import backfill_pairs
from cartpath.plans.concurrency import map_concurrently, run_concurrently
from cartpath.plans.ingest import RAW_EVENTS, ingest_exports, list_pending_exports
from cartpath.plans.tables import Tables, incomplete_mark_name
from cartpath.schema import (
    DIM_CATEGORY,
    DIM_PRODUCT,
    FACT_EVENTS,
    PRODUCT_FUNNEL,
    PRODUCT_TRAFFIC,
    ROLLUP_TABLES,
    SESSION_PRODUCT_FUNNEL,
    SESSION_SUMMARY,
    SHARED_VISITS,
    WAREHOUSE_TABLES,
    Field,
    Table,
)
from cartpath.sources.literals import create_local_dataframe
from cartpath.sources.scratch import Workspace
from cartpath.sources.store import WriteResult, Snapshot, TableStore

log = logging.getLogger(__name__)

BUILT = "built"
RESUMED = "resumed"
SKIPPED = "skipped"

RUN_LOG = Table(
    "run_log",
    (
        Field("run_started", "timestamp_ntz", "When the run began, in UTC"),
        Field("stage", "int"),
        Field("table_name", "string"),
        Field("action", "string", "built, resumed or skipped"),
        Field("rows_before", "bigint", "Rows found when the stage began"),
        Field("rows_after", "bigint"),
        Field("seconds", "double"),
        Field(
            "counters",
            "map<string,bigint>",
            "Data quality counts over the rows that this run wrote",
        ),
    ),
    key=("run_started", "stage"),
)


@dataclass(frozen=True, order=True)
class StageReport:
    stage: int
    table_name: str
    action: str
    rows_before: int
    rows_after: int
    seconds: float
    counters: dict[str, int]


def build_warehouse(
    store: TableStore, raw: DataFrame, months_per_pass: int | None = None
) -> DataFrame:
    """Run or resume the warehouse build from raw events, and return the run log entries for this run.

    With `months_per_pass`, the funnel table is committed in batches, which limits the work lost to an interruption.
    """
    started_at = datetime.now(UTC).replace(tzinfo=None)
    reports: list[StageReport] = []

    def build_table(table: Table, snapshot: Snapshot) -> None:
        reports.append(_run_stage(store, snapshot, raw, table, months_per_pass))

    def materialize_intermediate(table: Table, overwrite: bool = False) -> Snapshot:
        snapshot = store.snapshot()
        if overwrite or not snapshot.has(table):
            write_table(store, Tables(raw, snapshot), table)
        return store.snapshot()

    def build_pairs() -> None:
        build_table(SESSION_PRODUCT_FUNNEL, store.snapshot())
        materialize_intermediate(PRODUCT_FUNNEL, overwrite=True)

    def build_sessions() -> None:
        build_table(SESSION_SUMMARY, facts_snapshot)
        # The pairs depend on the session summary to identify long sessions.
        run_concurrently(
            store.spark, build_pairs, lambda: materialize_intermediate(SHARED_VISITS)
        )

    def build_dimensions() -> None:
        build_table(
            DIM_PRODUCT, materialize_intermediate(PRODUCT_TRAFFIC, overwrite=True)
        )
        build_table(DIM_CATEGORY, store.snapshot())

    try:
        build_table(FACT_EVENTS, store.snapshot())
        facts_snapshot = store.snapshot()
        run_concurrently(store.spark, build_sessions, build_dimensions)
        pairs_snapshot = store.snapshot()
        map_concurrently(
            store.spark, lambda table: build_table(table, pairs_snapshot), ROLLUP_TABLES
        )
    finally:
        run_log = create_local_dataframe(
            store.spark,
            ((started_at, *astuple(report)) for report in sorted(reports)),
            RUN_LOG.ddl,
        )
        with store.change() as txn:
            txn.append(RUN_LOG, run_log.coalesce(1))
    return run_log


def build_from_exports(
    store: TableStore, folder: str, months_per_pass: int | None = None
) -> DataFrame:
    """Run `build_warehouse` on a folder of CSV exports. A restart does not re-ingest the exports."""
    if not store.snapshot().has(RAW_EVENTS):
        ingest_exports(store, folder)
    elif pending_files := list_pending_exports(store.snapshot(), folder):
        log.warning(
            "a build does not load further exports; append these: %s",
            ", ".join(pending_files),
        )
    return build_warehouse(store, store.read(RAW_EVENTS), months_per_pass)


def write_table(store: TableStore, tables: Tables, table: Table) -> WriteResult:
    """Compute a table, overwrite any existing version, and log its data quality counters."""
    counters = {
        SESSION_SUMMARY: {"invalid_sessions": count_if(~col("is_valid_session"))},
        SESSION_PRODUCT_FUNNEL: {
            "purchased_without_cart": count_if("purchased_without_cart")
        },
    }
    if table == FACT_EVENTS:
        result = _write_facts(store, tables.raw)
    else:
        with Workspace() as workspace, store.change() as txn:
            result = txn.replace(
                table,
                tables.arranged(table, workspace),
                arranged=True,
                **counters.get(table, {}),
            )
    log.info("%s: wrote %d rows %s", table.name, result.n_rows, result.counters or "")
    return result


def _write_facts(store: TableStore, raw: DataFrame) -> WriteResult:
    with Workspace() as workspace, store.change() as txn:
        result = txn.replace(
            FACT_EVENTS, range_partitioned_fact_events(raw, workspace), arranged=True
        )
    rows_read = raw.count()
    result.counters |= {
        "rows_read": rows_read,
        "repeats_removed": rows_read - result.n_rows,
    }
    return result


def _run_stage(
    store: TableStore,
    snapshot: Snapshot,
    raw: DataFrame,
    table: Table,
    months_per_pass: int | None,
) -> StageReport:
    start_time = time.monotonic()
    tables = Tables(raw, snapshot)
    rows_before = snapshot.read(table).count() if snapshot.has(table) else 0
    if table not in ROLLUP_TABLES and tables.is_stored(table):
        action = SKIPPED
        rows_after = rows_before
        counters = {}
    elif table == SESSION_PRODUCT_FUNNEL:
        results = _complete_pairs(store, snapshot, months_per_pass)
        action = RESUMED if snapshot.has(table) else BUILT
        rows_after = rows_before + sum(result.n_rows for result in results)
        counters = {
            "purchased_without_cart": sum(
                result.counters["purchased_without_cart"] for result in results
            )
        }
    else:
        result = write_table(store, tables, table)
        action = BUILT
        rows_after = result.n_rows
        counters = result.counters
    stage = WAREHOUSE_TABLES.index(table) + 1
    seconds = round(time.monotonic() - start_time, 3)
    report = StageReport(
        stage, table.name, action, rows_before, rows_after, seconds, counters
    )
    log.info("stage %d, %s: %s, from %d to %d rows in %.1f s %s", *astuple(report))
    return report


def _complete_pairs(
    store: TableStore, snapshot: Snapshot, months_per_pass: int | None
) -> list[WriteResult]:
    """Backfill the funnel table, marking it incomplete until the last batch is committed."""
    with store.change() as txn:
        txn.ensure(SESSION_PRODUCT_FUNNEL)
        txn.marks[incomplete_mark_name(SESSION_PRODUCT_FUNNEL)] = True
    results = backfill_pairs(
        store, snapshot.read(FACT_EVENTS), snapshot.days(FACT_EVENTS), months_per_pass
    )
    with store.change() as txn:
        del txn.marks[incomplete_mark_name(SESSION_PRODUCT_FUNNEL)]
    return results
