"""Reconciliation checks for data that is lost or double-counted between the raw log and the rollups."""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count, count_if, lit, struct

from cartpath import schema
from cartpath.functions.money import money_sum
from cartpath.functions.numbers import total
from cartpath.functions.steps import (
    PURCHASE,
    STEP_COUNTS,
    STEP_EVENT_COUNTS,
    STEPS,
    is_step,
    revenue,
)
from cartpath.operators.joins import merge_on_key, union_by_name
from cartpath.operators.rollups import USER_STEP_COUNTS
from cartpath.plans.concurrency import map_concurrently
from cartpath.plans.tables import Tables
from cartpath.schema import Table
from cartpath.sources.literals import create_local_dataframe
from cartpath.sources.store import Snapshot

MEASURES = ("views", "carts", "purchases", "revenue")

# Tables whose totals must match the fact table, mapped to their column names for `MEASURES`.
SUMMED_COLUMNS = {
    schema.SESSION_SUMMARY: (*STEP_COUNTS, "revenue"),
    schema.DAILY_FUNNEL: (*STEP_COUNTS, "revenue"),
    schema.PRODUCT_METRICS: (*STEP_EVENT_COUNTS, "revenue"),
    schema.CATEGORY_METRICS: (*STEP_EVENT_COUNTS, "revenue"),
    schema.BRAND_METRICS: (*STEP_EVENT_COUNTS, "revenue"),
    schema.PRICE_BAND_METRICS: (*STEP_EVENT_COUNTS, "revenue"),
    schema.USER_METRICS: (*USER_STEP_COUNTS, "total_revenue"),
}

# These rollups intentionally exclude events with a null grouping key.
_PARTIAL_COVERAGE_TABLES = (schema.CATEGORY_METRICS, schema.BRAND_METRICS)


class ReconciliationError(Exception):
    """Raised when a stored table does not match its table definition or the fact table totals."""


def row_reconciliation(tables: Tables) -> DataFrame:
    """Return one row with row counts, the number of duplicates removed, and counts of the remaining anomalies."""
    raw_counts = tables.raw.agg(count("*").alias("raw_rows"))
    fact_counts = tables.facts.agg(
        count("*").alias("fact_rows"),
        count_if(col("category_code").isNull()).alias("uncategorized_events"),
        count_if(col("brand").isNull()).alias("unbranded_events"),
        count_if(col("price") == 0).alias("zero_price_events"),
    )
    session_counts = tables.session_flags.agg(
        count("*").alias("n_sessions"),
        count_if(~col("is_valid_session")).alias("invalid_sessions"),
    )
    pair_counts = tables.pairs.agg(
        count("*").alias("n_pairs"),
        count_if("purchased_without_cart").alias("purchased_without_cart"),
    )
    n_duplicates = (col("raw_rows") - col("fact_rows")).alias("duplicates_removed")
    return merge_on_key(raw_counts, fact_counts, session_counts, pair_counts).select(
        "raw_rows",
        "fact_rows",
        n_duplicates,
        *session_counts.columns,
        *pair_counts.columns,
        *fact_counts.drop("fact_rows").columns,
    )


def table_totals(snapshot: Snapshot) -> DataFrame:
    """Return the row count and revenue of each warehouse table. Revenue is null for tables that do not track it."""

    def compute_totals(stage: int, table: Table) -> DataFrame:
        if table == schema.FACT_EVENTS:
            total_revenue = revenue()
        else:
            total_revenue = (
                money_sum(SUMMED_COLUMNS[table][-1])
                if table in SUMMED_COLUMNS
                else lit(None).cast("double")
            )
        labels = lit(stage).alias("stage"), lit(table.name).alias("table_name")
        return snapshot.read(table).agg(
            *labels, count("*").alias("n_rows"), total_revenue.alias("revenue")
        )

    return union_by_name(
        compute_totals(stage, table)
        for stage, table in enumerate(schema.WAREHOUSE_TABLES, start=1)
    )


def reconcile_rollups(snapshot: Snapshot) -> DataFrame:
    """Validate each stored rollup's schema, key uniqueness and totals, and report the percentage of views it excludes.

    Raises `ReconciliationError` listing every table that failed.
    """
    _raise_on_errors(
        [
            error
            for table in SUMMED_COLUMNS
            for error in _find_schema_errors(snapshot, table)
        ]
    )
    aggregates = [
        _compute_fact_sums(snapshot),
        *(_compute_rollup_sums(snapshot, table) for table in SUMMED_COLUMNS),
    ]
    expected, *rollup_totals = map_concurrently(
        snapshot.spark, lambda df: df.first(), aggregates
    )

    errors, rows = [], []
    for table, actual in zip(SUMMED_COLUMNS, rollup_totals, strict=True):
        errors += _find_sum_errors(
            table,
            actual,
            expected[table.name if table in _PARTIAL_COVERAGE_TABLES else "all_events"],
        )
        total_views = expected.all_events.views
        excluded_pct = (
            100 * (total_views - actual.views) / total_views if total_views else None
        )
        rows.append(
            (
                table.name,
                actual.n_rows,
                *(actual[name] for name in MEASURES),
                excluded_pct,
            )
        )
    _raise_on_errors(errors)
    measures_ddl = "views bigint, carts bigint, purchases bigint, revenue double"
    return create_local_dataframe(
        snapshot.spark,
        rows,
        f"table_name string, n_rows bigint, {measures_ddl}, excluded_views_pct double",
    )


def _find_schema_errors(snapshot: Snapshot, table: Table) -> list[str]:
    if not snapshot.has(table):
        return [f"{table.name} is missing"]
    return [
        f"{table.name} differs from its declared schema in {sorted(schema_diff)}"
        for file_schema in snapshot.file_schemas(table)
        if (schema_diff := set(file_schema) ^ set(table.dtypes))
    ]


def _compute_fact_sums(snapshot: Snapshot) -> DataFrame:
    def sum_measures(condition: Column) -> Column:
        counts = (count_if(condition & is_step(step)) for step in STEPS)
        values = (*counts, money_sum("price", where=condition & is_step(PURCHASE)))
        return struct(
            *(value.alias(name) for value, name in zip(values, MEASURES, strict=True))
        )

    partial_sums = (
        sum_measures(col(*table.key).isNotNull()).alias(table.name)
        for table in _PARTIAL_COVERAGE_TABLES
    )
    return snapshot.read(schema.FACT_EVENTS).agg(
        sum_measures(lit(True)).alias("all_events"), *partial_sums
    )


def _compute_rollup_sums(snapshot: Snapshot, table: Table) -> DataFrame:
    *count_cols, revenue_col = SUMMED_COLUMNS[table]
    rollup_df = snapshot.read(table)
    sums = rollup_df.agg(
        count("*"), *map(total, count_cols), money_sum(revenue_col)
    ).toDF("n_rows", *MEASURES)
    return merge_on_key(
        sums, rollup_df.select(*table.key).distinct().agg(count("*").alias("n_keys"))
    )


def _find_sum_errors(table: Table, actual: Row, expected: Row) -> list[str]:
    # Sums of whole cents are exact. The tolerance is only needed for prices with fractional cents.
    errors = [
        f"{table.name} has {actual[name]} {name}, the fact table {expected[name]}"
        for name in MEASURES
        if not math.isclose(actual[name], expected[name], rel_tol=1e-14, abs_tol=0.005)
    ]
    if actual.n_keys != actual.n_rows:
        errors.append(f"{table.name} has {actual.n_rows} rows for {actual.n_keys} keys")
    return errors


def _raise_on_errors(errors: list[str]) -> None:
    if errors:
        raise ReconciliationError("; ".join(errors))
