"""Uniform access to warehouse tables for reports, whether the tables are stored or derived on demand."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cartpath import schema
from cartpath.functions.steps import CART, PURCHASE, is_step
from cartpath.operators import brief_sessions, dimensions, rollups, sessions
from cartpath.operators.combining import estimate_shuffle_partitions
from cartpath.operators.facts import (
    fact_events,
    normalize_missing_values,
    with_derived_columns,
)
from cartpath.operators.joins import KeyFilter, BloomFilter
from cartpath.operators.measures import (
    aggregate_funnel,
    funnel_measures,
    aggregate_traffic,
    traffic_measures,
)
from cartpath.plans.concurrency import run_concurrently
from cartpath.sources.inputs import STORE_EVENTS, read_input
from cartpath.sources.scratch import Workspace, materialize
from cartpath.sources.store import Snapshot, TableStore, prepare_for_write


class Tables:
    """Reads each table from `stored` when available, and otherwise derives it from its upstream tables.

    On a built warehouse, a report therefore reads small rollups. On a raw log, the same report becomes a single
    query plan, from which Catalyst prunes unused columns, aggregates and joins.
    """

    def __init__(self, raw: DataFrame | None = None, stored: Snapshot | None = None):
        self._raw = raw
        self._stored = stored
        self.spark = stored.spark if raw is None else raw.sparkSession

    @classmethod
    def of_log(cls, spark: SparkSession, data_dir: str) -> "Tables":
        return cls(raw=read_input(spark, data_dir, STORE_EVENTS))

    @classmethod
    def of_warehouse(cls, spark: SparkSession, location: str) -> "Tables":
        return cls(stored=TableStore(spark, location).snapshot())

    @classmethod
    def of_facts(cls, facts: DataFrame) -> "Tables":
        """Create tables derived from fact rows that are already cleaned and deduplicated."""
        tables = cls(raw=facts)
        tables.facts = tables.events = facts
        return tables

    def __getitem__(self, table: schema.Table) -> DataFrame:
        return self._stored.read(table) if self.is_stored(table) else self.derive(table)

    def is_stored(self, table: schema.Table) -> bool:
        """Return whether the table is stored. A partial table from an interrupted build does not count."""
        return bool(
            self._stored
            and self._stored.has(table)
            and not self._stored.marks.get(incomplete_mark_name(table))
        )

    def derive(self, table: schema.Table) -> DataFrame:
        """Compute a table from its upstream tables, even if it is already stored."""
        return _DERIVATIONS[table](self)

    def arranged(self, table: schema.Table, workspace: Workspace) -> DataFrame:
        """Derive a table and partition it for writing. For short sessions, both steps share a single shuffle."""
        if table not in (schema.SESSION_SUMMARY, schema.SESSION_PRODUCT_FUNNEL):
            return prepare_for_write(table, self.derive(table))
        if table == schema.SESSION_SUMMARY:
            long_filter = brief_sessions.long_sessions(self.events, workspace)
            short_df = brief_sessions.build_short_session_summaries(
                self.events, long_filter, workspace, may_repeat=self._events_may_repeat
            )
            long_df = sessions.session_summary(
                self._facts_among(long_filter.candidates(self.events))
            )
        else:
            long_filter = self.long_sessions(workspace)
            short_df = brief_sessions.build_short_session_pairs(
                self.events, long_filter
            )
            long_df = sessions.session_product_funnel(
                long_filter.candidates(self.events)
            )
        return short_df.unionByName(prepare_for_write(table, long_df))

    def long_sessions(self, workspace: Workspace | None = None) -> BloomFilter:
        """Build a Bloom filter of sessions that span midnight or have too many events to collect in one task."""
        if self._has_summarised_facts:
            return brief_sessions.long_sessions_from_summary(
                self[schema.SESSION_SUMMARY], workspace
            )
        return brief_sessions.long_sessions(self.events, workspace)

    def facts_by_session(self) -> tuple[DataFrame, DataFrame]:
        """Return short-session facts, pre-partitioned by session to avoid further shuffles, and all other facts."""
        long_filter = self.long_sessions()
        short_df = long_filter.others(self.events).repartition(
            estimate_shuffle_partitions(self.events), "user_session"
        )
        return self._facts_among(short_df), self._facts_among(
            long_filter.candidates(self.events)
        )

    def _facts_among(self, events: DataFrame) -> DataFrame:
        return fact_events(events) if self._events_may_repeat else events

    @property
    def _events_may_repeat(self) -> bool:
        return self.events is not self.facts

    @property
    def _has_summarised_facts(self) -> bool:
        return self.is_stored(schema.FACT_EVENTS) and self.is_stored(
            schema.SESSION_SUMMARY
        )

    @property
    def raw(self) -> DataFrame:
        if self._raw is None:
            raise LookupError(
                "this needs events, but there is neither a raw log nor a stored fact table"
            )
        return self._raw

    @cached_property
    def facts(self) -> DataFrame:
        return self[schema.FACT_EVENTS]

    @cached_property
    def pairs(self) -> DataFrame:
        return self[schema.SESSION_PRODUCT_FUNNEL]

    @cached_property
    def events(self) -> DataFrame:
        """Fact rows that may contain duplicates. Min and distinct-count aggregates use these to skip deduplication."""
        return (
            self.facts
            if self.is_stored(schema.FACT_EVENTS)
            else with_derived_columns(normalize_missing_values(self.raw))
        )

    @cached_property
    def session_flags(self) -> DataFrame:
        if self.is_stored(schema.SESSION_SUMMARY):
            return self[schema.SESSION_SUMMARY]
        return sessions.session_flags(self.events)

    @cached_property
    def user_ids(self) -> DataFrame:
        if self.is_stored(schema.USER_METRICS):
            return self[schema.USER_METRICS].select("user_id")
        return self.events.select("user_id").distinct()

    @cached_property
    def visits(self) -> DataFrame:
        """Distinct user-session pairs. A stored session summary covers all but the few multi-user sessions."""
        visit_cols = schema.SHARED_VISITS.columns
        if not self.is_stored(schema.SHARED_VISITS):
            return self.events.select(*visit_cols).distinct()
        return (
            self[schema.SESSION_SUMMARY]
            .filter("is_valid_session")
            .select(*visit_cols)
            .union(self[schema.SHARED_VISITS])
        )

    @cached_property
    def session_days(self) -> DataFrame:
        """Distinct session-date pairs. A stored session summary covers all but the few long sessions."""
        session_dates = self.events.select("user_session", "event_date")
        if not self._has_summarised_facts:
            return session_dates.distinct()
        long_filter = self.long_sessions()
        short_df = long_filter.others(self[schema.SESSION_SUMMARY]).select(
            "user_session", "session_date"
        )
        return long_filter.candidates(session_dates).distinct().union(short_df)

    @cached_property
    def traffic(self) -> DataFrame:
        return traffic_measures(self.facts)

    @cached_property
    def funnel(self) -> DataFrame:
        return funnel_measures(self.pairs)

    @cached_property
    def product_traffic(self) -> DataFrame:
        """Traffic measures that can be grouped by product, category, brand and price band."""
        return (
            self[schema.PRODUCT_TRAFFIC]
            if self.is_stored(schema.PRODUCT_TRAFFIC)
            else self.traffic
        )

    @cached_property
    def product_funnel(self) -> DataFrame:
        """Funnel measures that can be grouped by product, category, brand and price band."""
        return (
            self[schema.PRODUCT_FUNNEL]
            if self.is_stored(schema.PRODUCT_FUNNEL)
            else self.funnel
        )

    @cached_property
    def checkout_funnel(self) -> DataFrame:
        """Funnel measures valid only for carts and their purchases. On a raw log, other events are filtered out."""
        if self.is_stored(schema.SESSION_PRODUCT_FUNNEL):
            return self.product_funnel
        return funnel_measures(
            sessions.session_product_funnel(
                self.events.filter(is_step(CART) | is_step(PURCHASE))
            )
        )

    def preaggregated(
        self, *, traffic: Sequence[str] = (), funnel: Sequence[str] = ()
    ) -> "Tables":
        """Return tables with traffic and funnel measures pre-aggregated to the given grain, for reuse across reports.

        On a raw log, this deduplicates events and builds the session-product pairs once instead of once per report.
        """
        if self._raw is None or self.is_stored(schema.FACT_EVENTS):
            return self
        shared = Tables(self._raw, self._stored)
        shared.traffic, shared.funnel = run_concurrently(
            self.spark,
            lambda: (
                materialize(aggregate_traffic(self.traffic, *traffic))
                if traffic
                else self.traffic
            ),
            lambda: (
                materialize(aggregate_funnel(self.funnel, *funnel))
                if funnel
                else self.funnel
            ),
        )
        return shared


def incomplete_mark_name(table: schema.Table) -> str:
    """Return the name of the store marker that flags a table as partially written."""
    return f"unfinished:{table.name}"


def require_complete_build(stored: Snapshot) -> None:
    """Raise `RuntimeError` if an interrupted build left the funnel table incomplete."""
    if stored.marks.get(incomplete_mark_name(schema.SESSION_PRODUCT_FUNNEL)):
        raise RuntimeError(f"finish the build of {stored.root} first")


def _product_metrics(tables: Tables) -> DataFrame:
    return rollups.product_metrics(
        dimensions.product_profile(tables.product_traffic), tables.product_funnel
    )


def _make_attribute_derivation(
    rollup_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> Callable[[Tables], DataFrame]:
    return lambda tables: rollup_fn(tables.product_traffic, tables.product_funnel)


def _shared_visits(tables: Tables) -> DataFrame:
    """Return the distinct user-session pairs of multi-user sessions.

    Spark pushes the join below the deduplication only if it is a broadcast join, so a crawler's events are never
    shuffled in full.
    """
    shared_filter = KeyFilter(
        tables[schema.SESSION_SUMMARY]
        .filter("not is_valid_session")
        .select("user_session"),
        ["user_session"],
    )
    return shared_filter.matching(
        tables.events.select(*schema.SHARED_VISITS.columns).distinct()
    )


_DERIVATIONS: dict[schema.Table, Callable[[Tables], DataFrame]] = {
    schema.FACT_EVENTS: lambda tables: fact_events(tables.raw),
    schema.DIM_PRODUCT: lambda tables: dimensions.dim_product(tables.product_traffic),
    schema.DIM_CATEGORY: lambda tables: dimensions.dim_category(
        tables[schema.DIM_PRODUCT]
    ),
    schema.SESSION_SUMMARY: lambda tables: sessions.session_summary(tables.facts),
    schema.SESSION_PRODUCT_FUNNEL: lambda tables: sessions.session_product_funnel(
        tables.events
    ),
    schema.DAILY_FUNNEL: lambda tables: rollups.daily_funnel(
        tables.traffic, tables.events, tables.session_days
    ),
    schema.PRODUCT_METRICS: _product_metrics,
    schema.CATEGORY_METRICS: _make_attribute_derivation(rollups.category_metrics),
    schema.BRAND_METRICS: _make_attribute_derivation(rollups.brand_metrics),
    schema.PRICE_BAND_METRICS: _make_attribute_derivation(rollups.price_band_metrics),
    schema.USER_METRICS: lambda tables: rollups.user_metrics(
        tables.traffic, tables.events, tables.visits
    ),
    schema.PRODUCT_TRAFFIC: lambda tables: aggregate_traffic(
        tables.traffic, *schema.PRODUCT_TRAFFIC.key
    ),
    schema.PRODUCT_FUNNEL: lambda tables: aggregate_funnel(
        tables.funnel, *schema.PRODUCT_FUNNEL.key
    ),
    schema.SHARED_VISITS: _shared_visits,
}
