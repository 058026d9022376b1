import os
import random
import time
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from cartpath import definitions
from cartpath.plans.build import write_table
from cartpath.plans.tables import Tables
from cartpath.schema import DAILY_FUNNEL, FACT_EVENTS, Field
from cartpath.sources import files
from cartpath.sources.inputs import EVENT_FEED
from cartpath.sources.literals import create_local_dataframe
from cartpath.streaming import carts, facts, funnel, hourly, sessions
from cartpath.streaming.keyed import KeyedTable
from cartpath.streaming.runner import MAX_DELAY, start_job
from tests.compare import assert_matches_sql, assert_same_rows
from tests.shops import (
    make_event,
    create_events_df,
    generate_feed_records,
    write_parquet,
    write_input_dataset,
)

FEED_RECORDS = generate_feed_records(random.Random(3), log=[], n_visits=200)
LATE_MASK = [
    received_at - event_time > MAX_DELAY for received_at, event_time, *_ in FEED_RECORDS
]
IGNORED_MASK = [
    is_late or record[-1] is None for is_late, record in zip(LATE_MASK, FEED_RECORDS)
]


def settled_alerts(store):
    carts.flush_open_carts(store)
    return carts.abandoned_carts(store.snapshot())


# Maps each SQL definition name to (job, result reader, expected counters).
JOBS = {
    "stream_fact_ingest": (
        facts.FACT_INGEST_JOB,
        lambda store: store.read(FACT_EVENTS),
        {"rows_read": len(FEED_RECORDS)},
    ),
    "stream_hourly_funnel": (
        hourly.HOURLY_FUNNEL_JOB,
        lambda store: store.read(hourly.HOURLY_FUNNEL),
        {"late_rows": sum(LATE_MASK)},
    ),
    "stream_session_summary": (
        sessions.SESSION_SUMMARY_JOB,
        lambda store: sessions.read_live_sessions(store.snapshot()),
        {},
    ),
    "stream_product_funnel": (
        funnel.PRODUCT_FUNNEL_JOB,
        lambda store: store.read(funnel.LIVE_DAILY_FUNNEL),
        {},
    ),
    "stream_abandoned_carts": (
        carts.ABANDONED_CARTS_JOB,
        settled_alerts,
        {"ignored_rows": sum(IGNORED_MASK)},
    ),
}


@pytest.fixture
def deliver(store, tmp_path):
    """Return a function that writes feed records to the input directory and runs a job until it catches up.

    Each file's modification time is 45 days earlier than the previous file's; the job must still read it.
    """
    input_dir = tmp_path / "inbox"
    ids = count()
    mtimes = count(int(time.time()), -45 * 24 * 3600)
    input_dir.mkdir()

    def run_job(job, records):
        path = input_dir / f"{next(ids)}.parquet"
        write_parquet(path, EVENT_FEED, [(next(ids), *row) for row in records])
        os.utime(path, (next(mtimes),) * 2)
        start_job(job, store, str(input_dir)).awaitTermination()

    return run_job


def make_feed_record(received_at: str, event):
    return datetime.fromisoformat(f"2019-{received_at}"), *event


@pytest.mark.parametrize("name", JOBS)
def test_results_are_unaffected_by_out_of_order_records_and_crashes(
    name, store, deliver, tmp_path, monkeypatch
):
    job, read_result, expected_counters = JOBS[name]
    unordered_records = random.Random(0).sample(FEED_RECORDS, len(FEED_RECORDS))
    original_create_text = files.create_text

    def crash_before_commit(*args):
        raise InterruptedError

    def crash_after_commit(*args):
        original_create_text(*args)
        raise InterruptedError

    deliver(job, unordered_records[0::3])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "create_text", crash_before_commit)
        deliver(job, unordered_records[1::3])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "create_text", crash_after_commit)
        deliver(job, [])
    deliver(job, unordered_records[2::3])

    assert_matches_sql(
        read_result(store),
        write_input_dataset(tmp_path, feed=FEED_RECORDS),
        definitions.statement(name),
    )
    assert (
        Counter(expected_counters, batches=3).items()
        <= job.totals(store.snapshot()).items()
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_reads_only_affected_partitions_and_rejects_new_checkpoint(
    name, store, deliver, tmp_path, days_read
):
    def make_cart_record(day: int, session: str, minute: int = 0):
        return make_feed_record(
            f"12-{day:02} 12:00",
            make_event(f"12-{day:02} 09:0{minute}", "cart", user_session=session),
        )

    job, *_ = JOBS[name]
    deliver(
        job,
        [
            make_cart_record(day, session)
            for day in range(1, 21)
            for session in (f"s{day}", "crawler")
        ],
    )
    days_read.clear()

    deliver(
        job, [make_cart_record(10, "s10", minute=5), make_cart_record(21, "crawler")]
    )

    # The crawler session is stored in its first day's partition, and a cart may stay open into the next day.
    assert set().union(*days_read.values()) <= {
        date(2019, 12, day) for day in (1, 2, 10, 11, 21)
    }
    old_snapshot = store.snapshot()
    with pytest.raises(StreamingQueryException, match="needs the checkpoint"):
        start_job(
            job, store, f"{tmp_path}/inbox", checkpoint=f"{tmp_path}/another"
        ).awaitTermination()
    assert store.snapshot().entries == old_snapshot.entries


def test_late_records_are_routed_to_side_table(store, deliver):
    view = make_event("12-01 09:30", "view")
    boundary_record = make_feed_record("12-02 09:30", view)
    late_record = make_feed_record("12-02 09:30:00.001", view)
    deliver(hourly.HOURLY_FUNNEL_JOB, [late_record, boundary_record, late_record])
    assert_same_rows(
        store.read(hourly.HOURLY_FUNNEL), [(datetime(2019, 12, 1, 9), 1, 0, 0, 0.0, 2)]
    )
    assert_same_rows(
        store.read(hourly.LATE_DELIVERIES).drop("feed_id", "received_date"),
        [late_record] * 2,
    )


def test_cart_alert_fires_after_deadline_and_is_retracted_by_delayed_purchase(
    store, deliver
):
    def ingest_and_get_alert_deadlines(record) -> list[datetime]:
        deliver(carts.ABANDONED_CARTS_JOB, [record])
        return [
            alert.deadline
            for alert in carts.abandoned_carts(store.snapshot()).collect()
        ]

    cart = make_event("12-01 09:30", "cart")
    assert ingest_and_get_alert_deadlines(make_feed_record("12-01 10:30", cart)) == []
    assert ingest_and_get_alert_deadlines(
        make_feed_record("12-01 10:31", make_event("12-01 10:31", "view"))
    ) == [cart.event_time + timedelta(hours=1)]
    assert (
        ingest_and_get_alert_deadlines(
            make_feed_record("12-01 15:00", make_event("12-01 10:30", "purchase"))
        )
        == []
    )


def test_fact_ingest_appends_only_new_events_to_existing_warehouse(store, deliver):
    existing_event = make_event("11-30 23:00", "view")
    new_event = make_event("11-30 23:05", "purchase")
    for table in (FACT_EVENTS, DAILY_FUNNEL):
        write_table(
            store, Tables(create_events_df(store.spark, [existing_event])), table
        )

    deliver(
        facts.FACT_INGEST_JOB,
        [
            make_feed_record("12-01 08:00", existing_event),
            make_feed_record("12-01 08:00", new_event),
        ],
    )

    assert facts.FACT_INGEST_JOB.totals(store.snapshot()) == {
        "batches": 1,
        "rows_read": 2,
        "rows_written": 1,
    }
    assert_same_rows(
        store.read(DAILY_FUNNEL).select("n_views", "n_purchases", "revenue"),
        [(1, 1, 20.0)],
    )


def test_keyed_table_keeps_latest_rows_after_compaction(store):
    columns = (Field("item", "string"), Field("units", "int"), Field("day", "date"))
    stock = KeyedTable(
        "stock", columns, key=("item",), day_column="day", max_revisions=3
    )
    expected = {}
    with store.change() as txn:
        txn.ensure(stock.table)
        for updates in (
            {"a": 1, None: 1, "c": 1},
            {"a": 2},
            {},
            {None: 3},
            {"a": 4, "b": 4},
            {"b": 5},
        ):
            updates_df = create_local_dataframe(
                store.spark, updates.items(), "item string, units int"
            )
            stock.upsert(txn, updates_df.selectExpr("*", "date '2019-12-01' as day"))
            expected |= updates
    assert_same_rows(stock.current(store.snapshot()).drop("day"), expected.items())
    assert len(store.snapshot().folders(stock.table)) <= 3
