"""Traffic, users and revenue at every level of the category hierarchy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, count_distinct, grouping_id

from cartpath.functions.labels import NO_CATEGORY, taxonomy_levels
from cartpath.functions.steps import STEP_COUNTS, STEP_EVENT_COUNTS
from cartpath.operators.joins import merge_on_key
from cartpath.operators.measures import aggregate_traffic
from cartpath.plans.tables import Tables
from cartpath.sources.literals import create_local_dataframe

_PATH_COLUMNS = ("category_l1", "category_l2")
_NODE_KEY = ("tree_level", *_PATH_COLUMNS)


def taxonomy_rollup(tables: Tables) -> DataFrame:
    """Return a grand total row (level 0) and one row per department (1) and subcategory (2).

    Events without a category are grouped as a separate department, so each level accounts for all traffic.
    """
    traffic = _rollup_by_category_path(
        aggregate_traffic(tables.product_traffic, "category_code", "product_id"),
        *(
            F.sum(source_column).alias(name)
            for source_column, name in zip(STEP_EVENT_COUNTS, STEP_COUNTS, strict=True)
        ),
        (F.sum("revenue_cents") / 100).alias("revenue"),
        count_distinct("product_id").alias("n_products"),
    )
    category_users = tables.events.select("category_code", "user_id").distinct()
    user_counts = _rollup_by_category_path(
        category_users, count_distinct("user_id").alias("n_users")
    )
    # A rollup of empty input has no grand total row, so add the root node explicitly.
    root = create_local_dataframe(traffic.sparkSession, [(0,)], "tree_level int")
    nodes = merge_on_key(traffic, user_counts, root, key=_NODE_KEY).fillna(0)
    return nodes.select(
        *_NODE_KEY, *STEP_COUNTS, "revenue", "n_users", "n_products"
    ).orderBy(*_NODE_KEY)


def _rollup_by_category_path(df: DataFrame, *aggregates: Column) -> DataFrame:
    paths = df.withColumns(taxonomy_levels()).fillna(NO_CATEGORY, ["category_l1"])
    level = (len(_PATH_COLUMNS) - bit_count(grouping_id())).alias("tree_level")
    return paths.rollup(*_PATH_COLUMNS).agg(level, *aggregates)
