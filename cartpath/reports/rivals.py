"""Sales lost to competing products in the same category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct

from cartpath.functions.money import money_mean
from cartpath.operators.joins import merge_on_key
from cartpath.plans.tables import Tables
from cartpath.schema import SESSION_PRODUCT_FUNNEL
from cartpath.sources.scratch import materialize

_SESSION_CATEGORY_KEY = ["user_session", "category_code"]


def product_lost_sales(tables: Tables) -> DataFrame:
    """Return lost sale counts for each viewed product, with its top competitor and the average price of both.

    A sale is lost when a session views a product without purchasing it, then purchases another in the same
    category. Session-product pairs with a null session ID or category are excluded. Views are joined only to
    purchases, so long crawler sessions do not cause a join explosion.
    """
    time_columns = ("first_view_time", "first_purchase_time")
    pairs = tables.pairs.dropna(subset=_SESSION_CATEGORY_KEY).select(
        *_SESSION_CATEGORY_KEY,
        "product_id",
        "price",
        "viewed",
        "purchased",
        *time_columns,
    )
    if not tables.is_stored(SESSION_PRODUCT_FUNNEL):
        pairs = materialize(pairs)
    purchases = pairs.filter("purchased").selectExpr(
        *_SESSION_CATEGORY_KEY,
        "product_id as rival_product_id",
        "price as rival_price",
        "first_purchase_time as bought_at",
    )
    lost_sales = (
        pairs.filter("viewed and not purchased")
        .join(purchases, _SESSION_CATEGORY_KEY)
        .filter("bought_at >= first_view_time")
    )

    lost_pairs = lost_sales.groupBy("product_id", "user_session").agg(
        expr("bool_or(rival_price < price) as to_cheaper")
    )
    competitors = lost_sales.groupBy("product_id", "rival_product_id").agg(
        count("*").alias("lost_to_rival"),
        money_mean("price").alias("avg_own_price"),
        money_mean("rival_price").alias("avg_rival_price"),
    )
    top_competitor = F.min(
        struct(-col("lost_to_rival"), *competitors.columns[1:])
    ).alias("rival")
    loss_counts = count("*").alias("lost_pairs"), count_if("to_cheaper").alias(
        "lost_to_cheaper"
    )
    products = merge_on_key(
        pairs.filter("viewed")
        .groupBy("product_id")
        .agg(count("*").alias("viewed_pairs")),
        lost_pairs.groupBy("product_id").agg(*loss_counts),
        competitors.groupBy("product_id").agg(top_competitor),
        key=["product_id"],
    )
    products = products.select(
        *products.columns[:-1], *(f"rival.{name}" for name in competitors.columns[1:])
    )
    return products.fillna(0, ["lost_pairs", "lost_to_cheaper", "lost_to_rival"])
