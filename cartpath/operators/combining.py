"""Map-side pre-aggregation and bounded-size partitioning for shuffles where Spark would otherwise send every row."""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from cartpath.sources.literals import create_local_dataframe

ROWS_PER_TASK = 500_000
MIN_ROWS_PER_TASK = 10_000

# A task aggregates its buffer after this many new rows, and flushes it once the result has at least as many.
ROWS_PER_STEP = 250_000

# Correlated columns are adjacent to improve shuffle compression.
SHUFFLED_COLUMNS = (
    *("event_date", "user_id", "event_time", "product_id", "price"),
    *("category_id", "brand", "category_code", "event_type", "user_session"),
)


def estimate_shuffle_partitions(stored: DataFrame) -> int:
    """Estimate the number of shuffle partitions from the row count of `stored`, which should be cheap to count.

    AQE sizes partitions by compressed bytes, which greatly underestimates the memory needed to aggregate events.
    """
    n_rows = stored.count()
    n_cores = stored.sparkSession.sparkContext.defaultParallelism
    return max(
        1, math.ceil(n_rows / ROWS_PER_TASK), min(n_cores, n_rows // MIN_ROWS_PER_TASK)
    )


def day_number() -> Column:
    """Return `event_date` as days since the Unix epoch, mapping null to a sentinel that sorts first."""
    return expr(f"ifnull(unix_date(event_date), {-(2**31)})")


class DayRangePartitioner:
    """Range-partitions `events` by day and session ID hash into partitions of roughly equal size.

    Boundaries are derived from daily event counts. `repartitionByRange` would find them by sampling its input,
    which computes the entire input a second time.
    """

    # Grouping the output of `gathered` by keys that include these columns needs no further shuffle.
    COLUMNS = ("event_date", "_task")

    def __init__(self, events: DataFrame):
        daily_counts = sorted(events.groupBy(day_number()).count().collect())
        *starts, n_events = accumulate((size for _, size in daily_counts), initial=0)
        spans = [
            (day, size, start)
            for (day, size), start in zip(daily_counts, starts, strict=True)
        ]
        self._spans = create_local_dataframe(
            events.sparkSession, spans, "_day int, _size bigint, _start bigint"
        )
        self.n_tasks = estimate_shuffle_partitions(events)
        self._task_size = max(1, math.ceil(n_events / self.n_tasks))

    def gathered(self, df: DataFrame) -> DataFrame:
        """Repartition rows derived from the events by range, adding the partition ID as `_task`."""
        position = "ifnull(_start + pmod(xxhash64(user_session), _size), 0)"
        with_spans = df.join(
            broadcast(self._spans), day_number() == col("_day"), "left"
        )
        with_partition_id = with_spans.select(
            *df.columns, expr(f"int({position} div {self._task_size}) as _task")
        )
        return with_partition_id.repartitionById(self.n_tasks, "_task")


def combined_in_tasks(
    df: DataFrame, agg_funcs: Mapping[str, str], order: Sequence[str]
) -> DataFrame:
    """Pre-aggregate the `agg_funcs` columns ("min", "max" or "sum") within each task, grouping by all other columns.

    The aggregation is partial: a key may still appear several times, so reapply the same aggregates after the shuffle.
    Rows are emitted in runs sorted by `order`, because shuffle compression only exploits repetition among nearby rows
    and sorting a whole partition would spill.
    """
    columns = df.columns
    aggregates = list(agg_funcs.items())
    rows_per_step = ROWS_PER_STEP
    group_keys = [name for name in columns if name not in agg_funcs]
    result_columns = [
        f"{name}_{agg_funcs[name]}" if name in agg_funcs else name for name in columns
    ]
    sort_keys = [(name, "ascending") for name in order]

    def aggregate_batches(buffer: list[pa.RecordBatch]) -> pa.Table:
        table = pa.Table.from_batches(buffer)
        if not aggregates:
            return table
        aggregated = table.group_by(group_keys, use_threads=False).aggregate(aggregates)
        return (
            aggregated.select(result_columns).rename_columns(columns).cast(table.schema)
        )

    def to_sorted_batches(table: pa.Table) -> list[pa.RecordBatch]:
        return (
            table.combine_chunks().sort_by(sort_keys).to_batches(max_chunksize=10_000)
        )

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_new_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            n_new_rows += len(batch)
            if n_new_rows >= rows_per_step:
                table = aggregate_batches(buffer)
                buffer = []
                n_new_rows = 0
                if len(table) >= rows_per_step:
                    yield from to_sorted_batches(table)
                else:
                    buffer = table.to_batches()
        if buffer:
            yield from to_sorted_batches(aggregate_batches(buffer))

    return df.mapInArrow(combine_partition, df.schema)
