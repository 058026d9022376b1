"""Merge-on-read tables for streaming upserts."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from cartpath.operators.joins import KeyFilter
from cartpath.plans.compaction import MAX_FOLDERS_PER_DAY
from cartpath.schema import Field, Table
from cartpath.sources.store import Transaction, WriteResult, Snapshot


class KeyedTable:
    """A date-partitioned table with one current row per key.

    A batch changes few rows per partition, so upserts append rows under a new revision and readers select the latest
    per key. A partition is compacted once it reaches `max_revisions`, which also bounds the number of rows per key.
    """

    def __init__(
        self,
        name: str,
        fields: tuple[Field, ...],
        key: tuple[str, ...],
        day_column: str,
        max_revisions: int = MAX_FOLDERS_PER_DAY,
    ):
        self.key = key
        revision = Field(
            "revision", "int", "The highest one of a key is its current row"
        )
        self.table = Table(name, (*fields, revision), day_column=day_column)
        self.max_revisions = max_revisions

    def current(
        self,
        snapshot: Snapshot,
        key_filter: KeyFilter | None = None,
        days: Collection[date] | None = None,
    ) -> DataFrame:
        """Return the latest row per key, optionally filtered by key. If given, `days` must cover those keys' latest rows."""
        df = snapshot.read(self.table, days)
        return self._latest(key_filter.matching(df) if key_filter else df).drop(
            "revision"
        )

    def upsert(self, draft: Transaction, df: DataFrame) -> WriteResult:
        """Insert or replace rows. `df` must contain at most one row per key."""
        revision_key = f"revision:{self.table.name}"
        draft.marks[revision_key] = draft.marks.get(revision_key, 0) + 1
        result = draft.append(
            self.table, df.withColumn("revision", lit(draft.marks[revision_key]))
        )
        if days_to_compact := [
            day
            for day in result.days
            if len(draft.folders(self.table, [day])) >= self.max_revisions
        ]:
            draft.replace_days(
                self.table,
                self._latest(draft.read(self.table, days_to_compact)),
                days_to_compact,
            )
        return result

    def _latest(self, df: DataFrame) -> DataFrame:
        revision_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("revision"))
        )
        return (
            df.withColumn("_age", revision_rank).filter(col("_age") == 1).drop("_age")
        )
