"""Queries that replay a data directory's event feed into a temporary store and return the resulting streaming table."""

from pyspark.sql import DataFrame, SparkSession

from cartpath.schema import FACT_EVENTS
from cartpath.sources.inputs import EVENT_FEED, read_input
from cartpath.sources.store import TableStore
from cartpath.streaming import carts, facts, funnel, hourly, sessions
from cartpath.streaming.replay import replay
from cartpath.streaming.runner import FeedJob


def stream_fact_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table of deduplicated events."""
    return _replay_to_temp_store(spark, data_dir, facts.FACT_INGEST_JOB).read(
        FACT_EVENTS
    )


def stream_hourly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views, carts, purchases and revenue per hour, excluding late deliveries."""
    return _replay_to_temp_store(spark, data_dir, hourly.HOURLY_FUNNEL_JOB).read(
        hourly.HOURLY_FUNNEL
    )


def stream_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per session."""
    return sessions.read_live_sessions(
        _replay_to_temp_store(spark, data_dir, sessions.SESSION_SUMMARY_JOB).snapshot()
    )


def stream_product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered product funnel per day, corrected for late events."""
    return _replay_to_temp_store(spark, data_dir, funnel.PRODUCT_FUNNEL_JOB).read(
        funnel.LIVE_DAILY_FUNNEL
    )


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each cart with no purchase within an hour."""
    store = _replay_to_temp_store(spark, data_dir, carts.ABANDONED_CARTS_JOB)
    carts.flush_open_carts(store)
    return carts.abandoned_carts(store.snapshot())


def _replay_to_temp_store(
    spark: SparkSession, data_dir: str, job: FeedJob
) -> TableStore:
    store = TableStore.temporary(spark)
    replay(job, store, read_input(spark, data_dir, EVENT_FEED))
    return store
