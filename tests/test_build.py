"""Tests for full, resumed and incremental warehouse builds, which must all produce the same tables."""

import logging
import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from cartpath import definitions
from cartpath.operators.sessions import ATTRIBUTE_TIME_COLUMNS
from cartpath.plans import backfill
from cartpath.plans.append import append_exports
from cartpath.plans.build import RUN_LOG, build_warehouse, write_table
from cartpath.plans.funnel_upsert import upsert_pairs
from cartpath.plans.incremental import apply_deliveries
from cartpath.plans.ingest import REJECTED_LINES
from cartpath.plans.tables import Tables
from cartpath.schema import (
    BASE_TABLES,
    DAILY_FUNNEL,
    FACT_EVENTS,
    SESSION_PRODUCT_FUNNEL,
    WAREHOUSE_TABLES,
)
from cartpath.sources import files
from tests.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.shops import (
    Event,
    csv_line,
    make_event,
    create_events_df,
    generate_events,
    write_input_dataset,
)

EVENTS = generate_events(random.Random(2), n_visits=300)
NOVEMBER = date(2019, 11, 1)


def assert_warehouse_matches_events(store, events, tmp_path):
    data_dir = write_input_dataset(tmp_path, events)
    for table in WAREHOUSE_TABLES:
        assert_matches_sql(
            store.read(table).drop(*ATTRIBUTE_TIME_COLUMNS),
            data_dir,
            definitions.statement(table.name),
        )


def test_run_log_records_every_stage(sample_warehouse, sample_dir):
    stages = sample_warehouse.read(RUN_LOG).orderBy("stage").collect()
    assert [(stage.table_name, stage.action) for stage in stages] == [
        (t.name, "built") for t in WAREHOUSE_TABLES
    ]
    assert all(stage.seconds > 0 for stage in stages)

    counters = {
        name: count for stage in stages for name, count in stage.counters.items()
    }
    sql = "select raw_rows, duplicates_removed, invalid_sessions, purchased_without_cart from row_reconciliation"
    (expected,) = fetch_sql_rows(sample_dir, definitions.with_dependencies(sql))
    counter_names = (
        "rows_read",
        "repeats_removed",
        "invalid_sessions",
        "purchased_without_cart",
    )
    assert counters == dict(zip(counter_names, expected))


@pytest.mark.parametrize(
    "table", [FACT_EVENTS, SESSION_PRODUCT_FUNNEL], ids=lambda table: table.name
)
def test_large_tables_are_partitioned_by_date_and_sorted(sample_warehouse, table):
    path, *_ = sample_warehouse.read(table, [date(2019, 11, 29)]).inputFiles()
    rows = pq.ParquetFile(path.removeprefix("file://")).read(list(table.sort_columns))
    assert "event_date=2019-11-29" in path
    assert rows == rows.sort_by(
        [(name, "ascending") for name in table.sort_columns], null_placement="at_start"
    )


def test_interrupted_build_resumes_without_rewriting_completed_partitions(
    store, tmp_path, monkeypatch
):
    def fail_in_november(events, days, overnight):
        if NOVEMBER in days:
            raise InterruptedError
        return original_pairs_within(events, days, overnight)

    raw_df = create_events_df(store.spark, EVENTS)
    original_pairs_within = backfill.pairs_within
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(backfill, "pairs_within", fail_in_november)
        build_warehouse(store, raw_df, months_per_pass=2)
    partial_snapshot = store.snapshot()
    assert max(partial_snapshot.days(SESSION_PRODUCT_FUNNEL)) == date(2019, 10, 31)
    assert not Tables(stored=partial_snapshot).is_stored(SESSION_PRODUCT_FUNNEL)
    with pytest.raises(RuntimeError, match="finish the build"):
        apply_deliveries(store, raw_df)

    for funnel_action in ("resumed", "skipped"):
        actions = [stage.action for stage in build_warehouse(store, raw_df).collect()]
        assert actions == ["skipped"] * 4 + [funnel_action] + ["built"] * 6
    assert all(
        set(partial_snapshot.folders(table)) <= set(store.snapshot().folders(table))
        for table in BASE_TABLES
    )
    assert_warehouse_matches_events(store, EVENTS, tmp_path)


def test_backfill_adds_only_missing_partitions_and_is_idempotent(store):
    tables = Tables(create_events_df(store.spark, EVENTS))
    with store.change() as draft:
        draft.replace(
            SESSION_PRODUCT_FUNNEL, tables.pairs.filter("day(event_date) not in (1, 6)")
        )

    backfill_log = backfill.backfill_missing_days(store, tables.raw).collect()
    assert all(
        (row.action == "built") == (row.event_date.day in (1, 6))
        for row in backfill_log
    )
    assert_same_rows(store.read(SESSION_PRODUCT_FUNNEL), tables.pairs)

    complete_snapshot = store.snapshot()
    assert set(draft.folders(SESSION_PRODUCT_FUNNEL)) < set(
        complete_snapshot.folders(SESSION_PRODUCT_FUNNEL)
    )
    assert {
        row.action
        for row in backfill.backfill_missing_days(store, tables.raw).collect()
    } == {"skipped"}
    assert store.snapshot().entries == complete_snapshot.entries


@pytest.mark.usefixtures("as_on_a_cluster")
def test_merge_matches_full_build_and_is_idempotent(store, tmp_path):
    late_events = [
        event for event in EVENTS[::3] if event.event_time >= datetime(2019, 11, 1)
    ]
    deliveries_df = create_events_df(store.spark, late_events + EVENTS[:50])
    build_warehouse(
        store, create_events_df(store.spark, set(EVENTS) - set(late_events))
    )

    merge = apply_deliveries(store, deliveries_df)

    assert merge.new.n_rows == len(set(late_events))
    assert_warehouse_matches_events(store, EVENTS, tmp_path)
    earlier_days = [day for day in merge.before.days(FACT_EVENTS) if day < NOVEMBER]
    assert merge.after.folders(FACT_EVENTS, earlier_days) == merge.before.folders(
        FACT_EVENTS, earlier_days
    )
    assert apply_deliveries(store, deliveries_df).after.entries == merge.after.entries


def test_merge_reads_and_rewrites_only_affected_partitions(store, days_read):
    def make_event_on_day(day: int, event_type: str):
        return make_event(
            f"10-{day:02} 09:00", event_type, user_id=day, user_session=f"s{day}"
        )

    build_warehouse(
        store,
        create_events_df(
            store.spark, [make_event_on_day(day, "view") for day in range(1, 11)]
        ),
    )
    days_read.clear()

    merge = apply_deliveries(
        store, create_events_df(store.spark, [make_event_on_day(4, "purchase")])
    )

    affected_days = {date(2019, 10, 4)}
    assert (
        days_read[FACT_EVENTS.name]
        == days_read[SESSION_PRODUCT_FUNNEL.name]
        == affected_days
    )
    for table in (table for table in WAREHOUSE_TABLES if table.day_column):
        other_days = merge.before.days(table) - affected_days
        assert len(other_days) == 9 and merge.after.folders(
            table, other_days
        ) == merge.before.folders(table, other_days)
        assert merge.after.folders(table, affected_days) != merge.before.folders(
            table, affected_days
        )


def test_new_exports_are_discovered_audited_and_appended_exactly_once(
    store, tmp_path, monkeypatch, caplog
):
    def write_export(file_name: str, events, *extra_lines: str) -> None:
        (inbox / file_name).write_text(
            "\n".join([*map(csv_line, [Event._fields, *events]), *extra_lines])
        )

    def fail_manifest_write(*args):
        raise InterruptedError

    inbox = tmp_path / "inbox"
    inbox.mkdir()
    october_events = [
        make_event("10-31 23:50", "view"),
        make_event("10-30 10:00", "purchase", user_session=None),
    ]
    late_event = make_event("10-31 23:55", "cart", user_id=7)
    next_day_event = make_event("11-01 00:05", "purchase")
    new_user_event = make_event(
        "11-02 08:00", "view", product_id=2, user_id=8, user_session="b"
    )
    write_export("z oct+.csv", october_events)
    append_exports(store, str(inbox))
    write_export(
        "z oct+.csv",
        [make_event("10-01 00:00", "view", brand="a loaded file is not read again")],
    )
    write_export(
        "nov 1%.csv",
        [october_events[0], late_event, next_day_event, next_day_event],
        "broken",
    )
    write_export("nov2.csv", [next_day_event, new_user_event])
    (inbox / "empty.csv").touch()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_text", fail_manifest_write)
        append_exports(store, str(inbox))

    assert_same_rows(
        append_exports(store, str(inbox)),
        [
            ("z oct+.csv", 1, 2, 0, 2, 0, 0),
            ("nov 1%.csv", 2, 4, 1, 2, 1, 1),
            ("nov2.csv", 2, 2, 0, 1, 0, 0),
            ("empty.csv", 2, 0, 0, 0, 0, 0),
        ],
    )
    assert_same_rows(
        store.read(REJECTED_LINES), [("nov 1%.csv", "broken", "wrong_shape", 1)]
    )
    assert_warehouse_matches_events(
        store, [*october_events, late_event, next_day_event, new_user_event], tmp_path
    )
    complete_snapshot = store.snapshot()
    with caplog.at_level(logging.INFO, logger="cartpath.plans.append"):
        append_exports(store, str(inbox))
    assert store.snapshot().entries == complete_snapshot.entries
    assert [message.rpartition(": ")[2] for message in caplog.messages[-4:]] == [
        "skipped"
    ] * 4


def upsert(store, events):
    with store.change() as draft:
        draft.ensure(SESSION_PRODUCT_FUNNEL)
        return upsert_pairs(draft, create_events_df(store.spark, events))


def test_out_of_order_upserts_match_full_build(store):
    shuffled_events = random.Random(0).sample(EVENTS, len(EVENTS))
    for offset in range(3):
        upsert(store, shuffled_events[offset::3])
    assert_same_rows(
        store.read(SESSION_PRODUCT_FUNNEL),
        Tables(create_events_df(store.spark, EVENTS)).pairs,
    )

    complete_snapshot = store.snapshot()
    assert upsert(store, EVENTS).isEmpty()
    assert store.snapshot().entries == complete_snapshot.entries


def test_late_event_moves_pair_to_earlier_partition_and_reverts_conversion(store):
    unrelated_event = make_event("11-01 09:00", "view", product_id=2)
    upsert(
        store,
        [
            make_event("10-02 09:00", "view"),
            make_event("10-02 09:05", "cart"),
            unrelated_event,
        ],
    )
    unaffected_paths = store.snapshot().folders(SESSION_PRODUCT_FUNNEL, [NOVEMBER])

    changes_df = upsert(store, [make_event("10-01 23:00", "cart", price=99.0)])

    changes_df = changes_df.select(
        "change_kind", "view_to_cart", "event_date", "previous_event_date"
    )
    assert_same_rows(
        changes_df, [("updated", False, date(2019, 10, 1), date(2019, 10, 2))]
    )
    stored_df = store.read(SESSION_PRODUCT_FUNNEL).select("event_date", "price_band")
    assert_same_rows(stored_df, [(date(2019, 10, 1), "$50-100"), (NOVEMBER, "$0-25")])
    assert (
        store.snapshot().folders(SESSION_PRODUCT_FUNNEL, [NOVEMBER]) == unaffected_paths
    )


def test_merge_into_rollups_requires_fact_table(store):
    raw_df = create_events_df(store.spark, [make_event("10-02 09:00", "view")])
    write_table(store, Tables(raw_df), DAILY_FUNNEL)
    with pytest.raises(LookupError, match="no fact table"):
        apply_deliveries(store, raw_df)
