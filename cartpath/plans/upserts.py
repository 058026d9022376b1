"""Upsert rows into a date-partitioned table, rewriting only the affected partitions."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_union, col, collect_set, struct

from cartpath.operators.joins import KeyFilter
from cartpath.schema import Table
from cartpath.session import changed_settings
from cartpath.sources.scratch import Workspace
from cartpath.sources.store import Transaction, Snapshot, prepare_for_write

# Compact partitions once they average more than this many files beyond what their row count requires.
MAX_FILES_PER_DAY = 8
_ROWS_PER_FILE = 100_000

# Each task sorts everything it writes, so limit it to a few input files.
FEW_FILES_PER_TASK_CONF = {"spark.sql.files.openCostInBytes": "32m"}


def lookup_existing_rows(
    stored: Snapshot,
    table: Table,
    key_filter: KeyFilter,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Return the stored rows matching `key_filter`, with their current values copied into a `previous` struct.

    The first pass scans only the key columns, restricted to `days` if given. Full rows are then read only from
    partitions that contain a match.
    """
    matched_days = (
        key_filter.matching(stored.read(table, days))
        .select(table.day_column)
        .distinct()
        .collect()
    )
    matched_df = key_filter.matching(
        stored.read(table, [day for (day,) in matched_days])
    )
    return matched_df.withColumn("previous", struct(*table.columns))


def upsert_rows(
    txn: Transaction, table: Table, updates_df: DataFrame, workspace: Workspace | None
) -> DataFrame:
    """Upsert and return the rows of `updates_df` that differ from their `previous` struct (null for new keys).

    Only partitions that gain or lose a row are rewritten, so a row whose date changes affects two. Unchanged rows
    are already partitioned by date and are copied without a shuffle, unless `MAX_FILES_PER_DAY` triggers compaction.
    """
    partition_col = table.day_column
    changed = KeyFilter(
        updates_df.filter(~struct(*table.columns).eqNullSafe(col("previous"))),
        table.key,
        workspace,
        days=array_union(
            collect_set(partition_col), collect_set(f"previous.{partition_col}")
        ),
    )
    if days := changed.totals["days"]:
        existing_df = txn.read(table, days)
        skip_compaction = (
            len(existing_df.inputFiles())
            <= MAX_FILES_PER_DAY * len(days) + existing_df.count() // _ROWS_PER_FILE
        )
        upserts_df = (
            prepare_for_write(table, changed.rows)
            if skip_compaction
            else table.select(changed.rows)
        )
        merged_df = changed.others(existing_df).unionByName(upserts_df)
        with changed_settings(txn.spark, FEW_FILES_PER_TASK_CONF):
            txn.replace_days(table, merged_df, days, arranged=skip_compaction)
    return changed.rows
