"""A Parquet table store with atomic multi-table commits.

Overwriting Parquet in place corrupts the table if the job fails mid-write. Instead, each write goes to a
new folder, and a small JSON manifest, written last, lists the folders that make up each table:

    <root>/<table>/load=<id>/[<day column>=<day>/]part-*.parquet
    <root>/_manifests/<version>.json

Only data listed in the latest manifest is committed; everything else is ignored. Files are never deleted,
so writes do not disrupt concurrent readers. Only one application may write to a store at a time.
"""

import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from cartpath.schema import Table
from cartpath.sources import files
from cartpath.sources.literals import create_local_dataframe
from cartpath.sources.scratch import create_scratch_folder

# The manifest groups a table's folders by day partition. Unpartitioned tables use this single key.
_UNPARTITIONED_KEY = "all"

# Partitioned tables are the largest, and session tokens account for much of their size. Snappy cannot compress
# random tokens, and Parquet's default 1 MB dictionary is too small to hold all distinct tokens in a file.
_PARTITIONED_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": 16 * 2**20,
}


class Snapshot:
    """A view of the store's tables at one manifest version.

    `marks` holds metadata that jobs commit along with their tables, such as the last batch applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        entries: Mapping[str, dict],
        marks: Mapping[str, object],
    ):
        self.spark = spark
        self.root = root
        self.entries = dict(entries)
        self.marks = dict(marks)
        self._opened: dict[tuple[str, ...], DataFrame] = {}
        self._opening = threading.Lock()

    def copy(self) -> "Snapshot":
        """Return a snapshot of the current state, isolated from later writes in a transaction."""
        return Snapshot(self.spark, self.root, self.entries, self.marks)

    def has(self, table: Table | str) -> bool:
        return _get_table_name(table) in self.entries

    def days(self, table: Table) -> set[date]:
        """Return the table's partition dates, including those recorded as empty."""
        return (
            {date.fromisoformat(day) for day in self._entry(table)["folders"]}
            if self.has(table)
            else set()
        )

    def folders(
        self, table: Table | str, days: Collection[date] | None = None
    ) -> list[str]:
        """Return the table's Parquet folders, optionally limited to the given day partitions."""
        folders_by_day = self._entry(table)["folders"]
        selected_days = (
            folders_by_day
            if days is None
            else folders_by_day.keys() & {day.isoformat() for day in days}
        )
        return [
            f"{self.root}/{_get_table_name(table)}/{folder}"
            for day in sorted(selected_days)
            for folder in folders_by_day[day]
        ]

    def read(
        self, table: Table | str, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read a table or the given day partitions. Repeated reads reuse the file listing."""
        entry = self._entry(table)
        folders = tuple(self.folders(table, days))
        if not folders:
            return create_local_dataframe(self.spark, [], entry["ddl"])
        with self._opening:
            if folders not in self._opened:
                reader = self.spark.read.schema(entry["ddl"]).option(
                    "basePath", f"{self.root}/{_get_table_name(table)}"
                )
                self._opened[folders] = reader.parquet(*folders).selectExpr(
                    *entry["columns"]
                )
            return self._opened[folders]

    def file_schemas(self, table: Table | str) -> list[list[tuple[str, str]]]:
        """Return the schema of each load, inferred from its Parquet files rather than taken from the manifest."""
        folders_by_load = defaultdict(list)
        for folder in self.folders(table):
            parent, separator, suffix = folder.rpartition("/load=")
            folders_by_load[parent + separator + suffix.partition("/")[0]].append(
                folder
            )
        reader = self.spark.read.option("mergeSchema", True)
        return [
            reader.option("basePath", load_path).parquet(*folders).dtypes
            for load_path, folders in folders_by_load.items()
        ]

    def _entry(self, table: Table | str) -> dict:
        if not self.has(table):
            raise LookupError(f"{self.root} holds no table {_get_table_name(table)}")
        return self.entries[_get_table_name(table)]


@dataclass
class WriteResult:
    """The result of a single write: the rows written, the row count and the observed metrics."""

    table: Table
    n_rows: int
    counters: dict[str, object]
    _contents: Snapshot

    @property
    def days(self) -> set[date]:
        return self._contents.days(self.table)

    @property
    def rows(self) -> DataFrame:
        return self._contents.read(self.table)


class Transaction(Snapshot):
    """Uncommitted changes. A transaction reads its own writes; other readers see them only after commit."""

    def ensure(self, *tables: Table) -> None:
        """Create each table as empty if it does not exist."""
        for table in tables:
            self.entries.setdefault(table.name, _build_manifest_entry(table, {}))

    def empty(self, table: Table) -> None:
        """Truncate a table."""
        self.entries[table.name] = _build_manifest_entry(table, {})

    def drop(self, table: Table) -> None:
        """Drop a table if it exists."""
        self.entries.pop(table.name, None)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        *,
        arranged: bool = False,
        **counters: Column,
    ) -> WriteResult:
        """Overwrite the table with `rows`, computing the `counters` aggregates during the write.

        Set `arranged` to skip the shuffle when `rows` is already partitioned to match the table's file layout.
        """
        return self._write(
            table,
            table.select(rows) if arranged else prepare_for_write(table, rows),
            {},
            counters,
        )

    def append(self, table: Table, rows: DataFrame, **counters: Column) -> WriteResult:
        return self.replace_days(table, rows, (), **counters)

    def replace_days(
        self,
        table: Table,
        rows: DataFrame,
        days: Collection[date],
        *,
        arranged: bool = False,
        **counters: Column,
    ) -> WriteResult:
        """Truncate the given day partitions, then append `rows`. Existing files in other partitions are retained."""
        self.ensure(table)
        retained_folders = self._entry(table)["folders"] | {
            day.isoformat(): [] for day in days
        }
        return self._write(
            table,
            table.select(rows) if arranged else prepare_for_write(table, rows),
            retained_folders,
            counters,
        )

    def split_off(self, table: Table, rows: DataFrame, condition: Column) -> DataFrame:
        """Append rows matching `condition` to the table and return all input rows, computing `rows` only once."""
        self.ensure(table)
        load_folder, path = self._new_load(table)
        rows = rows.withColumn("kept", condition.cast("int"))
        rows.write.partitionBy("kept").parquet(path)
        existing_folders = self._entry(table)["folders"].get(_UNPARTITIONED_KEY, [])
        new_folders = [
            f"{load_folder}/{name}"
            for name in files.list_matching_names(self.spark, f"{path}/kept=1")
        ]
        self.entries[table.name] = _build_manifest_entry(
            table, {_UNPARTITIONED_KEY: existing_folders + new_folders}
        )
        return self.spark.read.schema(rows.schema).parquet(path).drop("kept")

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        retained_folders: dict,
        counters: Mapping[str, Column],
    ) -> WriteResult:
        load_folder, path = self._new_load(table)
        metrics = _write_parquet(table, rows, path, {"n_rows": count("*"), **counters})
        if table.day_column:
            partition_names = files.list_matching_names(
                self.spark, f"{path}/{table.day_column}=*"
            )
            new_folders = {
                name.partition("=")[2]: [f"{load_folder}/{name}"]
                for name in partition_names
            }
        else:
            new_folders = (
                {_UNPARTITIONED_KEY: [load_folder]} if metrics["n_rows"] else {}
            )
        merged_folders = retained_folders | {
            day: retained_folders.get(day, []) + folders
            for day, folders in new_folders.items()
        }
        self.entries[table.name] = _build_manifest_entry(table, merged_folders)
        load_snapshot = Snapshot(
            self.spark,
            self.root,
            {table.name: _build_manifest_entry(table, new_folders)},
            {},
        )
        return WriteResult(table, metrics.pop("n_rows"), metrics, load_snapshot)

    def _new_load(self, table: Table) -> tuple[str, str]:
        # The "x" prefix stops partition type inference from parsing an ID such as 12e45 as a number.
        load_folder = f"load=x{uuid.uuid4().hex}"
        return load_folder, f"{self.root}/{table.name}/{load_folder}"


class TableStore:
    """A transactional store for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._publishing = threading.Lock()

    @classmethod
    def temporary(cls, spark: SparkSession) -> "TableStore":
        """Create an empty store in scratch storage."""
        return cls(spark, create_scratch_folder(spark, "store"))

    def snapshot(self) -> Snapshot:
        return self._latest()[1]

    def read(
        self, table: Table | str, days: Collection[date] | None = None
    ) -> DataFrame:
        return self.snapshot().read(table, days)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically on exit, or is discarded if the block raises.

        Threads may modify different tables concurrently.
        """
        base = self.snapshot()
        txn = Transaction(self.spark, self.root, base.entries, base.marks)
        yield txn
        if (txn.entries, txn.marks) == (base.entries, base.marks):
            return
        with self._publishing:
            version, latest = self._latest()
            manifest = {
                "tables": _apply_changes(latest.entries, base.entries, txn.entries),
                "marks": _apply_changes(latest.marks, base.marks, txn.marks),
            }
            files.create_text(
                self.spark,
                f"{self.root}/_manifests/{version + 1:012}.json",
                json.dumps(manifest),
            )

    def unused_paths(self) -> list[str]:
        """List superseded or uncommitted data folders and old manifests.

        A retention job may delete these, but only while no other job is running.
        """
        snapshot = self.snapshot()
        referenced_folders = {
            folder for name in snapshot.entries for folder in snapshot.folders(name)
        }

        def list_children(folder: str, pattern: str) -> list[str]:
            return [
                f"{folder}/{name}"
                for name in files.list_matching_names(self.spark, f"{folder}/{pattern}")
            ]

        loads = [
            load
            for table in list_children(self.root, "[a-z]*")
            for load in list_children(table, "load=*")
        ]
        folders = [
            folder
            for load in loads
            for folder in list_children(load, "*=*") or [load]
            if folder not in referenced_folders
        ]
        return folders + list_children(f"{self.root}/_manifests", "[0-9]*.json")[:-1]

    def _latest(self) -> tuple[int, Snapshot]:
        manifest_names = files.list_matching_names(
            self.spark, f"{self.root}/_manifests/[0-9]*.json", last=1
        )
        if not manifest_names:
            return 0, Snapshot(self.spark, self.root, {}, {})
        manifest = json.loads(
            files.read_text(self.spark, f"{self.root}/_manifests/{manifest_names[0]}")
        )
        version = int(manifest_names[0].removesuffix(".json"))
        return version, Snapshot(
            self.spark, self.root, manifest["tables"], manifest["marks"]
        )


def prepare_for_write(table: Table, rows: DataFrame) -> DataFrame:
    """Select the table's columns and repartition `rows` to match its file layout."""
    rows = table.select(rows)
    if table.file_columns:
        return rows.repartitionByRange(table.day_column, *table.file_columns)
    # Rebalancing coalesces small day partitions into few files and splits large ones across tasks.
    return rows.hint("rebalance", table.day_column) if table.day_column else rows


def _write_parquet(
    table: Table, rows: DataFrame, path: str, counters: Mapping[str, Column]
) -> dict:
    """Write pre-partitioned `rows` with the table's partitioning and sort order, and return the observed metrics."""
    if rows.dtypes != table.dtypes:
        raise TypeError(
            f"{table.name} is declared as {table.dtypes}, not {rows.dtypes}"
        )
    partition_columns = [table.day_column] if table.day_column else []
    # Observe metrics in the final stage, where Spark does not double-count retried tasks.
    observation = Observation()
    rows = rows.observe(
        observation, *(expr.alias(name) for name, expr in counters.items())
    )
    if table.sort_columns:
        rows = rows.sortWithinPartitions(*partition_columns, *table.sort_columns)
    options = _PARTITIONED_WRITE_OPTIONS if table.day_column else {}
    rows.write.options(**options).partitionBy(*partition_columns).parquet(path)
    return dict(observation.get)


def _get_table_name(table: Table | str) -> str:
    return table if isinstance(table, str) else table.name


def _build_manifest_entry(table: Table, folders: dict[str, list[str]]) -> dict:
    return {"ddl": table.ddl, "columns": table.columns, "folders": folders}


def _apply_changes(latest: dict, base: dict, updated: dict) -> dict:
    """Apply the diff between `base` and `updated` to `latest`, raising on a concurrent write conflict."""
    changed_keys = {
        name
        for name in base.keys() | updated.keys()
        if base.get(name) != updated.get(name)
    }
    if conflicts := sorted(
        name for name in changed_keys if latest.get(name) != base.get(name)
    ):
        raise RuntimeError(
            f"another job changed {', '.join(conflicts)} in the meantime"
        )
    unchanged_entries = {
        name: value for name, value in latest.items() if name not in changed_keys
    }
    return unchanged_entries | {
        name: value for name, value in updated.items() if name in changed_keys
    }
