"""Product funnel reports filtered by category, brand, price band or date range."""

from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, rint

from cartpath.functions.labels import PRICE_BANDS, null_if_empty
from cartpath.functions.steps import RATES, conversion_percents
from cartpath.operators.joins import union_by_name
from cartpath.operators.measures import FUNNEL_MEASURES, aggregate_funnel
from cartpath.operators.ranking import top_n_with_row_number, add_row_number
from cartpath.plans.tables import Tables
from cartpath.schema import BRAND_METRICS, CATEGORY_METRICS, PRICE_BAND_METRICS
from cartpath.sources.literals import create_local_dataframe

# Maps each filterable column to the rollup that has one row per value of that column.
DIMENSIONS = {
    "category_code": CATEGORY_METRICS,
    "brand": BRAND_METRICS,
    "price_band": PRICE_BAND_METRICS,
}


def filtered_funnel(
    tables: Tables,
    *,
    category_code: str | None = None,
    brand: str | None = None,
    price_band: str | None = None,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Compute the funnel for the session-product pairs matching all given filters. Both dates are inclusive.

    On a stored warehouse, date filters prune partitions, and category and brand filters prune row groups.
    """
    funnel = tables.funnel
    for dimension, value in zip(
        DIMENSIONS, (category_code, brand, price_band), strict=True
    ):
        if value:
            funnel = funnel.filter(col(dimension) == value)
    in_range = _in_date_range(lit(start_date).cast("date"), lit(end_date).cast("date"))
    return aggregate_funnel(funnel.filter(in_range)).select(*_funnel_metric_columns())


def saved_filter_funnels(tables: Tables, filters: DataFrame) -> DataFrame:
    """Compute `filtered_funnel` for every saved filter in a single pass over the session-product pairs.

    Testing each pair against each filter would require a nested loop join. Instead, the daily counts are cubed
    over the three dimensions, and each filter is matched to its slice of the cube with an equi-join.
    """
    daily_counts = aggregate_funnel(tables.funnel, "event_date", *DIMENSIONS)
    grouping_sets = [
        ("event_date", *subset)
        for size in range(len(DIMENSIONS) + 1)
        for subset in combinations(DIMENSIONS, size)
    ]
    # Null is a wildcard in both the cube and the filters, so fill missing values with "", which no filter selects.
    cube = (
        daily_counts.fillna("", list(DIMENSIONS))
        .groupingSets(grouping_sets, "event_date", *DIMENSIONS)
        .agg(*(F.sum(name).alias(name) for name in FUNNEL_MEASURES))
    )
    criteria = filters.select(
        "filter_id",
        "start_date",
        "end_date",
        *(null_if_empty(name).alias(f"wanted_{name}") for name in DIMENSIONS),
    )
    join_conditions = [
        col(name).eqNullSafe(col(f"wanted_{name}")) for name in DIMENSIONS
    ]
    # When the filter table is small, Catalyst pushes this semi-join below the cube's aggregation and shuffle.
    cube = cube.join(criteria, join_conditions, "left_semi")
    joined = criteria.join(
        cube,
        [*join_conditions, _in_date_range(col("start_date"), col("end_date"))],
        "left",
    )
    return aggregate_funnel(joined, "filter_id").select(
        "filter_id", *_funnel_metric_columns()
    )


def dimension_funnel(tables: Tables, *, dimension: str, value: str) -> DataFrame:
    """Return the funnel for one category, brand or price band, using only its rollup."""
    if dimension not in DIMENSIONS:
        raise ValueError(
            f"dimension must be one of {', '.join(DIMENSIONS)}, not {dimension!r}"
        )
    rates = _rollup_rates(tables, dimension).filter(col("dimension_value") == value)
    lookup_keys = create_local_dataframe(
        rates.sparkSession,
        [(dimension, value)],
        "dimension string, dimension_value string",
    )
    return _lookup_funnel_metrics(lookup_keys, rates)


def saved_dimension_funnels(tables: Tables, filters: DataFrame) -> DataFrame:
    """Compute `dimension_funnel` for every category, brand and price band referenced by a saved filter."""
    grain = ("product_id", *DIMENSIONS)
    tables = tables.preaggregated(traffic=grain, funnel=grain)
    unpivoted = filters.unpivot([], list(DIMENSIONS), "dimension", "dimension_value")
    lookup_keys = unpivoted.filter(col("dimension_value") != "").distinct()
    return _lookup_funnel_metrics(
        lookup_keys,
        union_by_name(_rollup_rates(tables, dimension) for dimension in DIMENSIONS),
    )


def filter_options(
    tables: Tables, *, min_views: int = 500, max_brands: int = 100
) -> DataFrame:
    """Return the selectable filter values: high-traffic categories and brands ranked by views, and all price bands."""
    tables = tables.preaggregated(traffic=("category_code", "brand"))

    def get_high_traffic_values(dimension: str) -> DataFrame:
        values = tables[DIMENSIONS[dimension]].filter(col("view_events") >= min_views)
        return values.select(
            lit(dimension).alias("dimension"),
            col(dimension).alias("option_value"),
            "view_events",
        )

    sort_order = (desc("view_events"), "option_value")
    categories, _ = add_row_number(
        get_high_traffic_values("category_code"), sort_order, "display_order"
    )
    brands = top_n_with_row_number(
        get_high_traffic_values("brand"), sort_order, max_brands, "display_order"
    )
    bands = create_local_dataframe(
        categories.sparkSession,
        (
            ("price_band", band, position)
            for position, band in enumerate(PRICE_BANDS, start=1)
        ),
        "dimension string, option_value string, display_order bigint",
    )
    return union_by_name((categories, brands, bands)).drop("view_events")


def _in_date_range(start: Column, end: Column) -> Column:
    event_date = col("event_date")
    return (start.isNull() | (event_date >= start)) & (
        end.isNull() | (event_date <= end)
    )


def _funnel_metric_columns() -> list[Column]:
    return [
        col("viewing_sessions"),
        col("view_to_cart_sessions").alias("cart_sessions"),
        col("view_to_purchase_sessions").alias("purchase_sessions"),
        *(pct.alias(name) for name, pct in conversion_percents().items()),
    ]


def _rollup_rates(tables: Tables, dimension: str) -> DataFrame:
    return tables[DIMENSIONS[dimension]].select(
        lit(dimension).alias("dimension"),
        col(dimension).alias("dimension_value"),
        "viewing_sessions",
        *(f"{name}_rate" for name in RATES),
    )


def _lookup_funnel_metrics(lookup_keys: DataFrame, rates: DataFrame) -> DataFrame:
    """Look up the funnel counts and percentages for each dimension value in `lookup_keys`.

    Rollups store rates, not conversion counts. Multiplying a rate by its denominator recovers the exact count.
    """

    def rate_to_count(rate_column: str) -> Column:
        return rint(col("viewing_sessions") * col(rate_column)).cast("bigint")

    return lookup_keys.join(rates, lookup_keys.columns, "left").select(
        *lookup_keys.columns,
        coalesce("viewing_sessions", lit(0)).alias("viewing_sessions"),
        rate_to_count("view_to_cart_rate").alias("cart_sessions"),
        rate_to_count("overall_conversion_rate").alias("purchase_sessions"),
        *((col(f"{name}_rate") * 100).alias(f"{name}_pct") for name in RATES),
    )
