"""Build the event fact table from the raw log."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, hour

from cartpath.functions.calendar import day_of
from cartpath.functions.labels import null_if_empty, price_band, taxonomy_levels
from cartpath.operators.combining import (
    SHUFFLED_COLUMNS,
    combined_in_tasks,
    estimate_shuffle_partitions,
)
from cartpath.operators.joins import KeyFilter
from cartpath.schema import EVENT_COLUMNS, FACT_EVENTS
from cartpath.sources.scratch import Workspace

# A row is a hot key if its count in the sample reaches the threshold, which takes about 20,000 duplicates in the log.
_HOT_KEY_SAMPLE_FRACTION = 0.001
_HOT_KEY_SAMPLE_THRESHOLD = 20


def normalize_missing_values(raw: DataFrame) -> DataFrame:
    """Convert empty categories and brands to null. Other strings are unchanged, and nothing is imputed."""
    return raw.withColumns(
        {name: null_if_empty(name) for name in ("category_code", "brand")}
    )


def with_derived_columns(events: DataFrame) -> DataFrame:
    """Add date, hour, taxonomy levels and price band."""
    derived_cols = {
        "event_date": day_of("event_time"),
        "event_hour": hour("event_time").cast("tinyint"),
        "price_band": price_band(),
        **taxonomy_levels(),
    }
    return FACT_EVENTS.select(events.withColumns(derived_cols))


def fact_events(raw: DataFrame) -> DataFrame:
    """Build the event fact table, with one row per distinct event.

    Rows are deduplicated map-side before the shuffle, and the derived columns are added after it.
    """
    return with_derived_columns(
        normalize_missing_values(raw).select(*EVENT_COLUMNS).distinct()
    )


def range_partitioned_fact_events(raw: DataFrame, workspace: Workspace) -> DataFrame:
    """Build `fact_events`, range-partitioned to match the fact table's file layout.

    Duplicates fall in the same range, so a single shuffle both partitions and deduplicates.
    """
    return with_derived_columns(
        deduplicate_events(
            normalize_missing_values(raw).select(*EVENT_COLUMNS), workspace
        )
    )


def deduplicate_events(
    events: DataFrame, workspace: Workspace | None = None
) -> DataFrame:
    """Drop duplicate rows and add the event date. A task holds only its range partition, not everything it has read.

    A range shuffle has no partial aggregation, so hot keys (heavily duplicated rows) are filtered out first and added
    back once each. The sample that detects them affects only partition balance, never the result.
    """
    n_partitions = estimate_shuffle_partitions(events)
    sample_counts = (
        events.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy(*events.columns).count()
    )
    hot_keys = KeyFilter(
        sample_counts.filter(col("count") >= _HOT_KEY_SAMPLE_THRESHOLD),
        events.columns,
        workspace,
        n_rows=count("*"),
    )
    if hot_keys.totals["n_rows"]:
        events = hot_keys.others(events).unionByName(hot_keys.rows.drop("count"))
    dated_events = events.withColumn(FACT_EVENTS.day_column, day_of("event_time"))
    dated_events = dated_events.select(
        *(name for name in SHUFFLED_COLUMNS if name in dated_events.columns)
    )
    combined = combined_in_tasks(dated_events, {}, ["user_id", "event_time"])
    return combined.repartitionByRange(
        n_partitions, FACT_EVENTS.day_column, *FACT_EVENTS.file_columns
    ).distinct()


def collect_event_dates(events: DataFrame) -> set[date]:
    return {day for (day,) in events.select(day_of("event_time")).distinct().collect()}
