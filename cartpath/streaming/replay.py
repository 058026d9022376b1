"""Replay a stored event feed through a streaming job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import format_string, lit

from cartpath.functions.calendar import epoch_seconds
from cartpath.sources import files
from cartpath.sources.scratch import create_scratch_folder
from cartpath.sources.store import TableStore
from cartpath.streaming.runner import FeedJob, start_job


def replay(
    job: FeedJob, store: TableStore, feed: DataFrame, n_batches: int = 3
) -> None:
    """Replay `feed` in arrival order in roughly equal batches, restarting from the checkpoint after the first batch."""
    spark = store.spark
    scratch_dir = create_scratch_folder(spark, "replay")
    staging_dir = f"{scratch_dir}/waiting"
    input_prefix = f"{scratch_dir}/delivered"
    feed.withColumn("batch", _batch_number(feed, n_batches)).write.partitionBy(
        "batch"
    ).parquet(staging_dir)

    batch_dirs = files.list_matching_names(spark, f"{staging_dir}/batch=*")
    for run_dirs in (batch_dirs[:1], batch_dirs[1:]):
        query = start_job(
            job,
            store,
            f"{input_prefix}-*",
            every="0 seconds",
            checkpoint=f"{scratch_dir}/checkpoint",
        )
        try:
            for name in run_dirs:
                files.move(
                    spark,
                    f"{staging_dir}/{name}",
                    f"{input_prefix}-{name.removeprefix('batch=')}",
                )
                query.processAllAvailable()
        finally:
            query.stop()


def _batch_number(feed: DataFrame, n_batches: int) -> Column:
    arrival = epoch_seconds("received_at")
    probabilities = [i / n_batches for i in range(1, n_batches)]
    bounds = feed.select(arrival.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    return format_string(
        "%06d", sum(((arrival > bound).cast("int") for bound in bounds), lit(0))
    )
