"""Traffic and funnel measures, used by most rollups and reports.

*Traffic* is counted in events. The *funnel* is counted in session-product pairs, so that
repeated views of a product do not lower its conversion rate.

Both can be re-aggregated losslessly: the output has the same measure columns as the input.
A job that needs several groupings can therefore scan the events once, at their common finest grain.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpath.functions.money import cents
from cartpath.functions.numbers import ColumnOrName

# Maps each traffic measure to its per-event expression and its aggregate function.
_TRAFFIC_MEASURE_SPECS = {
    "n_events": ("1", "sum"),
    "view_events": ("int(event_type = 'view')", "sum"),
    "cart_events": ("int(event_type = 'cart')", "sum"),
    "purchase_events": ("int(event_type = 'purchase')", "sum"),
    "revenue_cents": ("if(event_type = 'purchase', cents, 0)", "sum"),
    "price_cents": ("cents", "sum"),
    "min_price": ("price", "min"),
    "max_price": ("price", "max"),
    "first_seen": ("event_time", "min"),
    "last_seen": ("event_time", "max"),
}

# Maps each flag of a session-product pair to its count column.
PAIR_COUNTS = {
    "viewed": "viewing_sessions",
    "carted": "carting_sessions",
    "purchased": "purchasing_sessions",
    "view_to_cart": "view_to_cart_sessions",
    "cart_to_purchase": "cart_to_purchase_sessions",
    "view_to_purchase": "view_to_purchase_sessions",
}
FUNNEL_MEASURES = ("n_pairs", *PAIR_COUNTS.values())


def traffic_measures(facts: DataFrame) -> DataFrame:
    """Add traffic measure columns to fact rows, at event grain."""
    measures = (
        f"{expr} as {name}" for name, (expr, _) in _TRAFFIC_MEASURE_SPECS.items()
    )
    return facts.withColumn("cents", cents("price")).selectExpr("*", *measures)


def aggregate_traffic(
    traffic: DataFrame, key: ColumnOrName, *extra_keys: ColumnOrName, **distinct: str
) -> DataFrame:
    """Aggregate traffic to a coarser grain. Each keyword argument adds a distinct count of the given column."""
    agg_exprs = [
        f"{agg_func}({name}) as {name}"
        for name, (_, agg_func) in _TRAFFIC_MEASURE_SPECS.items()
    ]
    return _aggregate_measures(
        traffic,
        (key, *extra_keys),
        [*agg_exprs, "sum(revenue_cents) / 100 as revenue"],
        distinct,
    )


def funnel_measures(pairs: DataFrame) -> DataFrame:
    """Add funnel measure columns, at session-product grain."""
    return pairs.selectExpr(
        "*",
        "1 as n_pairs",
        *(f"int({flag}) as {name}" for flag, name in PAIR_COUNTS.items()),
    )


def aggregate_funnel(
    funnel: DataFrame, *keys: ColumnOrName, **distinct: str
) -> DataFrame:
    """Aggregate a funnel to a coarser grain. Each keyword argument adds a distinct count of the given column."""
    return _aggregate_measures(
        funnel,
        keys,
        (f"coalesce(sum({name}), 0) as {name}" for name in FUNNEL_MEASURES),
        distinct,
    )


def _aggregate_measures(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    agg_exprs: Iterable[str],
    distinct: Mapping[str, str],
) -> DataFrame:
    count_exprs = (
        f"count(distinct {column}) as {name}" for name, column in distinct.items()
    )
    return df.groupBy(*keys).agg(*(F.expr(expr) for expr in (*agg_exprs, *count_exprs)))
