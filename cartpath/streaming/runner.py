"""Run streaming jobs on the event feed with exactly-once semantics."""

import logging
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from cartpath.functions.calendar import day_of, days_covered
from cartpath.operators.joins import union_by_name
from cartpath.plans.compaction import compact_partitions
from cartpath.schema import Table
from cartpath.session import ROCKSDB_STATE_STORE_CONF, changed_settings
from cartpath.sources.inputs import EVENT_FEED, stream_parquet
from cartpath.sources.scratch import Workspace, read_in_session
from cartpath.sources.store import Transaction, Snapshot, TableStore

log = logging.getLogger(__name__)

# A delivery is late if it arrives more than this long after its event time.
MAX_DELAY = timedelta(hours=24)


@dataclass(frozen=True)
class FirstSeenDateSpec:
    """Uses the state store to track the earliest `event_time` date per `key`, over the feed records selected by `rows`."""

    key: tuple[str, ...]
    rows: Callable[[DataFrame], DataFrame] = lambda feed: feed

    def of(self, feed: DataFrame) -> DataFrame:
        """For each key in a batch, return a date range covering its first-seen date both before and after the batch.

        The range is a single day unless the earliest date comes from the current batch.
        """
        batch_timestamp = current_timestamp()
        key_dates = self.rows(feed).select(
            *self.key, day_of("event_time").alias("day"), batch_timestamp.alias("batch")
        )
        date_bounds = key_dates.groupBy(*self.key).agg(
            expr("min(if(day is null, null, struct(day, batch))) as earliest"),
            F.max("day").alias("latest"),
        )
        until_day = when(
            col("earliest.batch") == batch_timestamp, col("latest")
        ).otherwise(col("earliest.day"))
        return date_bounds.select(
            col("earliest.day").alias("from_day"), until_day.alias("until_day")
        )


@dataclass(frozen=True)
class MicroBatch:
    """A batch of deliveries and, if the job sets `first_days`, dates covering their keys' old and new first-seen dates."""

    rows: DataFrame
    first_days: list[date]
    workspace: Workspace


@dataclass(frozen=True)
class FeedJob:
    """A streaming job. `apply` writes one batch's changes to `tables` in a transaction and returns count metrics."""

    name: str
    apply: Callable[[Transaction, MicroBatch], Mapping[str, int]]
    tables: tuple[Table, ...]
    first_days: FirstSeenDateSpec | None = None

    def totals(self, snapshot: Snapshot) -> Counter[str]:
        """Return the job's cumulative metrics, including the number of `batches` applied."""
        return Counter(snapshot.marks.get(f"totals:{self.name}"))


def is_late() -> Column:
    """Flag deliveries delayed by more than `MAX_DELAY`. Events future-dated by client clock skew count as on time."""
    return col("received_at") - col("event_time") > lit(MAX_DELAY)


def start_job(
    job: FeedJob,
    store: TableStore,
    input_path: str,
    *,
    every: str | None = None,
    max_files_per_batch: int | None = None,
    checkpoint: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start or resume a job on the Parquet files arriving in `input_path`, a directory or a glob of directories.

    `every` is the trigger interval, such as "5 minutes"; without it, the job processes the available data and stops.
    Processed files are tracked in `checkpoint`, by default inside the store. Spark never repartitions streaming state
    and commits every state partition on each batch, so `state_partitions` defaults to just the number of cores.
    """
    with store.change() as draft:
        draft.ensure(*job.tables)
    feed = stream_parquet(store.spark, input_path, EVENT_FEED.ddl, max_files_per_batch)
    stream = (
        union_by_name(
            (feed.withColumn("is_delivery", lit(True)), job.first_days.of(feed))
        )
        if job.first_days
        else feed
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch_df, batch_id: _apply_batch_idempotently(
                job, store, batch_df, batch_id
            )
        )
        .option(
            "checkpointLocation", checkpoint or f"{store.root}/_checkpoints/{job.name}"
        )
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    partition_conf = {
        "spark.sql.shuffle.partitions": state_partitions
        or store.spark.sparkContext.defaultParallelism
    }
    with changed_settings(
        store.spark, ROCKSDB_STATE_STORE_CONF | partition_conf if job.first_days else {}
    ):
        return writer.start()


def _apply_batch_idempotently(
    job: FeedJob, store: TableStore, batch_df: DataFrame, batch_id: int
) -> None:
    """Commit a batch's changes atomically with its ID, so the batch is skipped if Spark retries it."""
    query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    last_batch_key = f"last_batch:{job.name}"
    with Workspace() as workspace, store.change() as draft:
        last_query_id, last_batch_id = draft.marks.get(last_batch_key, (query_id, None))
        if last_query_id != query_id:
            raise RuntimeError(
                f"{job.name} needs the checkpoint that its tables in {store.root} were made with"
            )
        first_days = []
        if job.first_days:
            # Spark only updates its state store if the batch is evaluated, so materialize it before the retry check.
            batch_df, totals = workspace.write_with_totals(
                batch_df, days=days_covered("from_day", "until_day")
            )
            batch_df, first_days = (
                EVENT_FEED.select(
                    read_in_session(batch_df, store.spark).filter("is_delivery")
                ),
                totals["days"],
            )
        if last_batch_id == batch_id:
            log.info("%s: batch %d was already applied", job.name, batch_id)
            return
        metrics = job.apply(draft, MicroBatch(batch_df, first_days, workspace))
        for table in job.tables:
            compact_partitions(draft, table)
        draft.marks[last_batch_key] = [query_id, batch_id]
        draft.marks[f"totals:{job.name}"] = job.totals(draft) + Counter(
            metrics, batches=1
        )
    log.info("%s: batch %d %s", job.name, batch_id, metrics)
