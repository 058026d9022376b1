"""Product and category dimensions. There is no source catalogue, so both are derived from events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, isnotnull

from cartpath.functions.labels import taxonomy_levels
from cartpath.functions.steps import STEP_EVENT_COUNTS
from cartpath.operators.measures import aggregate_traffic
from cartpath.schema import DIM_CATEGORY, DIM_PRODUCT

VARIANT_COLUMNS = ("category_id", "category_code", "brand")


def product_variants(traffic: DataFrame) -> DataFrame:
    """Aggregate traffic by product and variant (a combination of category and brand it was logged with)."""
    return aggregate_traffic(traffic, "product_id", *VARIANT_COLUMNS)


def canonical_variant_order() -> Column:
    """Return a sort key that puts the canonical variant first: most events, then smallest values, nulls last."""
    return expr(
        "struct(-n_events, category_id, category_code is null, category_code, brand is null, brand)"
    )


def product_profile(traffic: DataFrame) -> DataFrame:
    """Compute each product's canonical variant, prices, date range, event counts and revenue in one pass."""
    variants = product_variants(traffic)
    products = variants.groupBy("product_id").agg(
        F.min(canonical_variant_order()).alias("canonical"),
        expr("sum(price_cents) / (sum(n_events) * 100) as avg_price"),
        expr("min(min_price) as min_price"),
        expr("max(max_price) as max_price"),
        expr("date(min(first_seen)) as first_seen_date"),
        expr("date(max(last_seen)) as last_seen_date"),
        *(expr(f"sum({name}) as {name}") for name in STEP_EVENT_COUNTS),
        expr("sum(revenue_cents) / 100 as revenue"),
    )
    return products.selectExpr(
        "* except (canonical)", *(f"canonical.{name}" for name in VARIANT_COLUMNS)
    )


def dim_product(traffic: DataFrame) -> DataFrame:
    """Build the product dimension: one row per product, with its most frequent category and brand combination."""
    flags = {
        "is_categorized": isnotnull("category_code"),
        "is_branded": isnotnull("brand"),
    }
    return DIM_PRODUCT.select(
        product_profile(traffic).withColumns(flags | taxonomy_levels())
    )


def dim_category(products: DataFrame) -> DataFrame:
    """Build the category dimension: one row per canonical category in the product dimension."""
    categories = (
        products.filter("is_categorized")
        .groupBy("category_code")
        .agg(count("*").alias("n_products"), count_distinct("brand").alias("n_brands"))
    )
    return DIM_CATEGORY.select(categories.withColumns(taxonomy_levels()))
