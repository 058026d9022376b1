"""Test that shuffles of large tables are minimised without changing results."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id, weekday, xxhash64

from cartpath.models import journeys
from cartpath.operators import brief_sessions, combining, joins
from cartpath.operators.facts import range_partitioned_fact_events, fact_events
from cartpath.operators.joins import KeyFilter, BloomFilter
from cartpath.plans import upserts
from cartpath.plans.backfill import backfill_missing_days
from cartpath.plans.build import build_warehouse, write_table
from cartpath.plans.funnel_upsert import upsert_pairs
from cartpath.plans.incremental import apply_deliveries
from cartpath.plans.tables import Tables
from cartpath.quality.profile import row_profile
from cartpath.reports.experiments import experiment_baselines
from cartpath.schema import (
    DAILY_FUNNEL,
    FACT_EVENTS,
    SESSION_PRODUCT_FUNNEL,
    SESSION_SUMMARY,
    USER_METRICS,
)
from cartpath.sources import store as storage
from cartpath.sources.scratch import Workspace, materialize
from tests.compare import assert_same_rows
from tests.shops import make_event, create_events_df, generate_events

EVENTS = generate_events(random.Random(7), n_visits=60)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_main_path_shuffles(df: DataFrame) -> int:
    """Count the shuffles between the result and its first scan, which supplies most of its rows."""
    return get_executed_plan(df).partition("Scan")[0].count("- Exchange ")


def collect_executed_plan_nodes(df: DataFrame) -> list:
    """Execute `df` and return the nodes of its final physical plan."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        children = node.children()
        nodes += (
            [node.plan()]
            if node.nodeName().endswith("QueryStage")
            else map(children.apply, range(children.size()))
        )
    return nodes


def count_shuffled_rows_with_column(column: str, df: DataFrame) -> int:
    """Execute `df` and count the records written by shuffles whose schema includes `column`."""
    shuffles = (
        node
        for node in collect_executed_plan_nodes(df)
        if node.nodeName() == "Exchange"
    )
    matching_shuffles = (
        node for node in shuffles if column in node.schema().fieldNames()
    )
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in matching_shuffles
    )


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch) -> None:
    """Lower the rows per task so that even small test logs span several partitions."""
    monkeypatch.setattr(combining, "ROWS_PER_TASK", 200)


@pytest.fixture(scope="module")
def raw(spark) -> DataFrame:
    return materialize(create_events_df(spark, EVENTS).coalesce(1))


@pytest.fixture
def written(monkeypatch) -> dict[object, list[DataFrame]]:
    """Record every DataFrame written to the store, keyed by table."""
    writes = defaultdict(list)
    original_write = storage._write_parquet

    def record_write(table, df, *args):
        writes[table].append(df)
        return original_write(table, df, *args)

    monkeypatch.setattr(storage, "_write_parquet", record_write)
    return writes


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    key_hash = xxhash64("id")
    bloom_filter = BloomFilter(df.filter("id < 5000").select(key_hash), 5000, key_hash)
    n_candidates = bloom_filter.candidates(df).count()
    assert (
        bloom_filter.candidates(df).filter("id < 5000").count()
        == 5000
        <= n_candidates
        < 5300
    )
    assert bloom_filter.others(df).count() == 100_000 - n_candidates


def test_oversized_key_filter_uses_bloom_filter_and_splits_exactly(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 150)
    df = spark.range(2000).selectExpr("nullif(id, 0) as key")
    predicate = "(key is null or key % 10 = 1)"
    key_filter = KeyFilter(df.filter(predicate).selectExpr("int(key) as key"), ["key"])
    assert "getbit" in get_executed_plan(key_filter.matching(df))
    assert_same_rows(key_filter.matching(df), df.filter(predicate))
    assert_same_rows(key_filter.others(df), df.filter(f"not {predicate}"))


def test_date_partitioned_tables_use_zstd_compression(store, raw):
    path, *_ = write_table(store, Tables(raw), FACT_EVENTS).rows.inputFiles()
    assert (
        pq.read_metadata(path.removeprefix("file://"))
        .row_group(0)
        .column(0)
        .compression
        == "ZSTD"
    )


def test_map_side_combine_preserves_aggregates(spark, monkeypatch, settings):
    monkeypatch.setattr(combining, "ROWS_PER_STEP", 50)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    df = spark.range(0, 3000, 1, 2).selectExpr(
        "nullif(id div 10, 3) as key", "id as least", "nullif(id % 7, 0) as n"
    )
    combined_df = combining.combined_in_tasks(df, {"least": "min", "n": "sum"}, ["key"])
    assert combined_df.count() < 320
    assert_same_rows(
        *(
            input_df.groupBy("key").agg(F.min("least"), F.sum("n"))
            for input_df in (combined_df, df)
        )
    )


def test_backfill_builds_and_partitions_pairs_in_one_shuffle(store, raw, written):
    backfill_missing_days(store, raw)
    assert [count_main_path_shuffles(df) for df in written[SESSION_PRODUCT_FUNNEL]] == [
        1
    ]
    assert_same_rows(store.read(SESSION_PRODUCT_FUNNEL), Tables(raw).pairs)


@pytest.mark.parametrize(("max_files", "n_shuffles"), [(8, 0), (0, 1)])
def test_upsert_shuffles_unchanged_rows_only_for_compaction(
    store, written, monkeypatch, max_files, n_shuffles
):
    monkeypatch.setattr(upserts, "MAX_FILES_PER_DAY", max_files)
    views = [make_event("10-02 09:00", "view", product_id=n) for n in range(5)]
    cart = make_event("10-02 09:05", "cart")
    write_table(
        store, Tables(create_events_df(store.spark, views)), SESSION_PRODUCT_FUNNEL
    )
    with store.change() as txn:
        upsert_pairs(txn, create_events_df(store.spark, [cart]))
    assert count_main_path_shuffles(written[SESSION_PRODUCT_FUNNEL][-1]) == n_shuffles
    assert_same_rows(
        store.read(SESSION_PRODUCT_FUNNEL),
        Tables(create_events_df(store.spark, [*views, cart])).pairs,
    )


def test_stored_facts_are_aggregated_and_partitioned_in_one_shuffle(
    store, raw, written
):
    write_table(store, Tables(raw), FACT_EVENTS)
    sessions_df = write_table(
        store, Tables(stored=store.snapshot()), SESSION_SUMMARY
    ).rows
    assert count_main_path_shuffles(*written[SESSION_SUMMARY]) == 1
    assert_same_rows(sessions_df, Tables(raw)[SESSION_SUMMARY])


def test_first_user_metrics_merge_aggregates_sessions_in_one_shuffle(store, written):
    view = make_event("10-02 09:00", "view")
    purchase = make_event("10-03 09:00", "purchase")
    for table in (FACT_EVENTS, USER_METRICS):
        write_table(store, Tables(create_events_df(store.spark, [view])), table)
    apply_deliveries(store, create_events_df(store.spark, [purchase]))
    assert count_main_path_shuffles(written[SESSION_SUMMARY][0]) == 1
    assert_same_rows(
        store.read(USER_METRICS),
        Tables(create_events_df(store.spark, [view, purchase]))[USER_METRICS],
    )


def test_partition_count_scales_with_log_size(raw, monkeypatch):
    monkeypatch.setattr(combining, "ROWS_PER_TASK", len(EVENTS) // 10)
    with Workspace() as workspace:
        facts_df = range_partitioned_fact_events(raw, workspace)
        assert (
            len(
                {
                    row.task
                    for row in facts_df.withColumn(
                        "task", spark_partition_id()
                    ).collect()
                }
            )
            >= 10
        )
        assert_same_rows(facts_df, fact_events(raw))


def test_daily_funnel_counts_sessions_from_stored_summary(store, raw):
    for table in (FACT_EVENTS, SESSION_SUMMARY):
        write_table(store, Tables(raw), table)
    daily_df = Tables(stored=store.snapshot())[DAILY_FUNNEL]
    assert any(SESSION_SUMMARY.name in path for path in daily_df.inputFiles())
    assert_same_rows(daily_df, Tables(raw)[DAILY_FUNNEL])


def test_build_reuses_session_summary_to_find_long_sessions(store, monkeypatch):
    monkeypatch.delattr("cartpath.plans.backfill.long_sessions")
    overnight_df = create_events_df(
        store.spark,
        [make_event("10-31 23:59", "view"), make_event("11-01 00:01", "cart")],
    )
    build_warehouse(store, overnight_df)
    assert_same_rows(store.read(SESSION_PRODUCT_FUNNEL), Tables(overnight_df).pairs)


def test_journey_transitions_shuffle_short_session_events_once(raw):
    short_session_df, long_session_df = Tables(raw).facts_by_session()
    transitions_df = journeys.count_journey_transitions(
        short_session_df, small_sessions=True
    )
    assert count_main_path_shuffles(transitions_df) == 2
    assert_same_rows(
        transitions_df, journeys.count_journey_transitions(short_session_df)
    )
    assert_same_rows(short_session_df.union(long_session_df), fact_events(raw))


def test_backfill_shuffles_missing_day_once_and_skips_pairs_started_earlier(
    store, written
):
    next_day_view = make_event("10-05 09:00", "view", user_session="b")
    events = [
        make_event("10-04 23:59", "view"),
        make_event("10-05 00:01", "cart"),
        next_day_view,
    ]
    write_table(
        store, Tables(create_events_df(store.spark, events[:2])), SESSION_PRODUCT_FUNNEL
    )
    backfill_summary = backfill_missing_days(
        store, create_events_df(store.spark, events)
    ).collect()
    assert [(row.action, row.n_pairs) for row in backfill_summary] == [
        ("skipped", 1),
        ("built", 1),
    ]
    assert count_main_path_shuffles(written[SESSION_PRODUCT_FUNNEL][-1]) == 1


def test_raw_log_pairs_use_one_shuffle_that_excludes_skewed_sessions(
    store, raw, written, monkeypatch
):
    monkeypatch.setattr(brief_sessions, "MAX_BRIEF_EVENTS", 8)
    crawler_df = create_events_df(
        store.spark,
        [
            make_event(f"10-02 09:0{minute}", "view", user_session="busy")
            for minute in range(9)
        ],
    )
    tables = Tables(raw.union(crawler_df))
    assert_same_rows(
        write_table(store, tables, SESSION_PRODUCT_FUNNEL).rows, tables.pairs
    )
    assert count_main_path_shuffles(*written[SESSION_PRODUCT_FUNNEL]) == 1
    assert tables.long_sessions().others(crawler_df).isEmpty()


def test_session_summary_deduplicates_and_aggregates_in_one_shuffle(
    store, raw, written
):
    assert_same_rows(
        write_table(store, Tables(raw.union(raw)), SESSION_SUMMARY).rows,
        Tables(raw)[SESSION_SUMMARY],
    )
    assert count_main_path_shuffles(*written[SESSION_SUMMARY]) == 1


def test_large_batch_applies_bloom_filter_to_stored_facts(
    store, raw, written, monkeypatch
):
    write_table(store, Tables(create_events_df(store.spark, EVENTS[::2])), FACT_EVENTS)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 2000)
    apply_deliveries(store, raw)
    assert "getbit" in get_executed_plan(written[FACT_EVENTS][-1])
    assert_same_rows(store.read(FACT_EVENTS), fact_events(raw))


def test_row_profile_aggregates_distinct_rows_only_after_shuffle(raw):
    profile_df = row_profile(raw)
    _, shuffle, upstream_plan = get_executed_plan(profile_df).partition(
        "Exchange rangepartitioning"
    )
    assert shuffle and "Aggregate" not in upstream_plan.partition("Scan")[0]
    assert (
        profile_df.first().different_rows
        == fact_events(raw.withColumn("category_code", lit(""))).count()
    )


def test_baselines_shuffle_short_sessions_once_before_final_aggregation(
    raw, monkeypatch
):
    baselines_df = experiment_baselines(Tables(raw))
    assert count_main_path_shuffles(baselines_df) == 2
    monkeypatch.setattr(brief_sessions, "MAX_BRIEF_EVENTS", 0)
    assert_same_rows(baselines_df, experiment_baselines(Tables(raw)))


def test_date_filter_on_pairs_prunes_short_sessions_before_shuffle(spark):
    views = [
        make_event(f"10-0{day} 09:00", "view", user_session=f"{day}-{n}")
        for day in (4, 5, 6)
        for n in range(20)
    ]
    tables = Tables(materialize(create_events_df(spark, views)))
    is_friday = weekday("event_date") == 4
    with Workspace() as workspace:
        pairs_df = tables.arranged(SESSION_PRODUCT_FUNNEL, workspace).filter(is_friday)
        assert count_shuffled_rows_with_column("user_session", pairs_df) == 20
        assert_same_rows(pairs_df, tables.pairs.filter(is_friday))


def test_pair_build_runs_map_side_combine_once(store, monkeypatch):
    n_combined = store.spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_combined.add(len(batch))
            yield batch

    def count_and_combine(df, *args):
        return combining.combined_in_tasks(df.mapInArrow(count_rows, df.schema), *args)

    monkeypatch.setattr(brief_sessions, "combined_in_tasks", count_and_combine)
    views = [make_event("10-02 09:00", "view", user_session=str(n)) for n in range(500)]
    write_table(
        store, Tables(create_events_df(store.spark, views)), SESSION_PRODUCT_FUNNEL
    )
    assert n_combined.value == 500


def test_range_partitioner_splits_large_days_and_coalesces_small_days(spark):
    date_expr = (
        "if(id < 10, null, date_add(date '2019-10-01', int(least(id div 50, 4))))"
    )
    events_df = spark.range(2000).selectExpr(
        f"{date_expr} as event_date", "string(nullif(id div 2, 500)) as user_session"
    )
    partitioned_df = combining.DayRangePartitioner(events_df).gathered(events_df)
    tagged_df = partitioned_df.withColumn("task", spark_partition_id())
    partition_sizes = [size for _, size in tagged_df.groupBy("task").count().collect()]
    assert len(partition_sizes) == 10 and max(partition_sizes) < 270
    assert tagged_df.select("user_session", "task").distinct().count() == 1000
    assert tagged_df.select("event_date", "task").distinct().count() == 5 + 9
    assert_same_rows(partitioned_df.drop("_task"), events_df)


def test_pairs_are_clustered_by_product_within_file(store):
    views = [
        make_event("10-02 09:00", "view", user_session=str(n // 3), product_id=n % 3)
        for n in range(30)
    ]
    (path,) = write_table(
        store, Tables(create_events_df(store.spark, views)), SESSION_PRODUCT_FUNNEL
    ).rows.inputFiles()
    product_ids = (
        pq.ParquetFile(path.removeprefix("file://")).read()["product_id"].to_pylist()
    )
    assert product_ids == [0] * 10 + [1] * 10 + [2] * 10


def test_session_summary_shuffles_full_rows_only_for_duplicates(spark):
    views = [
        make_event("10-02 09:00", "view", user_session=str(n // 10), product_id=n)
        for n in range(300)
    ]
    tables = Tables(materialize(create_events_df(spark, views + views[:5])))
    with Workspace() as workspace:
        sessions_df = tables.arranged(SESSION_SUMMARY, workspace)
        assert count_shuffled_rows_with_column("product_id", sessions_df) == 10
        assert_same_rows(sessions_df, tables[SESSION_SUMMARY])


def test_session_summary_keeps_distinct_events_on_hash_collision(
    store, raw, monkeypatch
):
    monkeypatch.setattr(brief_sessions, "_event_hash", lambda: xxhash64("event_time"))
    assert_same_rows(
        write_table(store, Tables(raw), SESSION_SUMMARY).rows,
        Tables(raw)[SESSION_SUMMARY],
    )


def test_session_summary_deduplicates_on_normalised_values(store):
    duplicates = [
        make_event("10-02 09:00", "view", price=0.0, brand=""),
        make_event("10-02 09:00", "view", price=-0.0, brand=None),
    ]
    assert (
        write_table(
            store, Tables(create_events_df(store.spark, duplicates)), SESSION_SUMMARY
        )
        .rows.first()
        .n_events
        == 1
    )


@pytest.mark.parametrize("n_resent", [5, 30])
def test_deduplicating_resent_events_avoids_shuffling_new_events(
    spark, monkeypatch, as_on_a_cluster, n_resent
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 2000)
    views = [
        make_event("10-02 09:00", "view", product_id=n, brand=None) for n in range(400)
    ]
    incoming_keys = KeyFilter(
        create_events_df(spark, views[100 - n_resent :]), FACT_EVENTS.key
    )
    new_events_df = incoming_keys.absent_from(
        materialize(create_events_df(spark, views[:100]))
    )
    assert count_shuffled_rows_with_column("product_id", new_events_df) <= n_resent + 5
    assert_same_rows(new_events_df, create_events_df(spark, views[100:]))
