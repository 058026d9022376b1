from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cartpath.plans.compaction import compact_partitions
from cartpath.schema import Field, Table
from cartpath.sources.literals import create_local_dataframe
from cartpath.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    Workspace,
    materialize,
    materialized,
)
from tests.compare import assert_same_rows

MONDAY = date(2019, 10, 7)
TUESDAY = date(2019, 10, 8)
SALES = Table(
    "sales",
    (Field("day", "date"), Field("units", "int", "Units sold")),
    day_column="day",
)


def create_sales_df(store, *rows):
    return create_local_dataframe(store.spark, rows, SALES.ddl)


@pytest.fixture
def stocked(store):
    with store.change() as txn:
        txn.replace(SALES, create_sales_df(store, (MONDAY, 1), (TUESDAY, 2)))
    return store


def test_failed_transaction_commits_nothing(stocked):
    with pytest.raises(InterruptedError), stocked.change() as txn:
        txn.replace(SALES, create_sales_df(stocked, (MONDAY, 5)))
        txn.marks["note"] = 1
        raise InterruptedError
    assert_same_rows(stocked.read(SALES), [(MONDAY, 1), (TUESDAY, 2)])
    assert stocked.snapshot().marks == {}
    assert stocked.unused_paths() == txn.folders(SALES)


def test_partition_overwrite_preserves_other_partitions_and_earlier_snapshots(stocked):
    old_snapshot = stocked.snapshot()
    with stocked.change() as txn:
        write_result = txn.replace_days(
            SALES,
            create_sales_df(stocked, (TUESDAY, 7)),
            [TUESDAY],
            units=F.sum("units"),
        )
    assert (write_result.n_rows, write_result.days, write_result.counters) == (
        1,
        {TUESDAY},
        {"units": 7},
    )
    assert stocked.snapshot().folders(SALES, [MONDAY]) == old_snapshot.folders(
        SALES, [MONDAY]
    )
    assert_same_rows(stocked.read(SALES), [(MONDAY, 1), (TUESDAY, 7)])
    assert_same_rows(old_snapshot.read(SALES), [(MONDAY, 1), (TUESDAY, 2)])
    assert stocked.unused_paths() == [
        *old_snapshot.folders(SALES, [TUESDAY]),
        f"{stocked.root}/_manifests/000000000001.json",
    ]


def test_concurrent_writes_to_same_table_raise_conflict(stocked):
    with pytest.raises(RuntimeError, match="sales"), stocked.change() as outer_txn:
        outer_txn.append(SALES, create_sales_df(stocked, (MONDAY, 3)))
        with stocked.change() as inner_txn:
            inner_txn.append(SALES, create_sales_df(stocked, (MONDAY, 4)))
    assert_same_rows(stocked.read(SALES, [MONDAY]), [(MONDAY, 1), (MONDAY, 4)])


def test_write_rejects_mismatched_column_types(store):
    with pytest.raises(TypeError, match="sales"), store.change() as txn:
        txn.replace(
            SALES, create_sales_df(store, (MONDAY, 1)).withColumn("units", lit("one"))
        )


def test_schema_metadata_includes_column_comments(stocked):
    assert stocked.read(SALES).schema["units"].metadata["comment"] == "Units sold"


def test_compaction_rewrites_only_fragmented_partitions(stocked):
    with stocked.change() as txn:
        txn.append(SALES, create_sales_df(stocked, (MONDAY, 3)))
        assert compact_partitions(txn, SALES, max_folders=1) == {MONDAY}
    assert len(stocked.snapshot().folders(SALES)) == 2
    assert_same_rows(stocked.read(SALES), [(MONDAY, 1), (MONDAY, 3), (TUESDAY, 2)])


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_materialized_deletes_files_on_exit(spark):
    with materialized(spark.range(3)) as df:
        paths = [Path(path.removeprefix("file://")) for path in df.inputFiles()]
        assert paths and all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths)


def test_workspace_deletes_tables_on_release_or_exit(spark):
    with Workspace() as workspace:
        first_df = workspace.write(spark.range(3))
        second_df, totals = workspace.write_with_totals(spark.range(4), n=F.sum("id"))
        paths = [
            Path(df.inputFiles()[0].removeprefix("file://"))
            for df in (first_df, second_df)
        ]
        workspace.release(first_df)
        assert ([path.exists() for path in paths], totals) == ([False, True], {"n": 6})
    assert not paths[1].exists()
