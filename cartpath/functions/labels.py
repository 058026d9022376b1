"""Dimension labels for grouping events, products and users."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, nullif, when

from cartpath.functions.numbers import ColumnOrName

# Price bands in ascending order. Upper bounds are inclusive; the last band is unbounded.
FREE_BAND = "Free ($0)"
PAID_BANDS = (
    ("$0-25", 25),
    ("$25-50", 50),
    ("$50-100", 100),
    ("$100-250", 250),
    ("$250-500", 500),
    ("$500-1000", 1000),
    ("$1000+", None),
)
PRICE_BANDS = (FREE_BAND, *(label for label, _ in PAID_BANDS))

# Behavioural segments, from the least to the most engaged.
SEGMENTS = ("Viewer only", "Cart, no purchase", "One-time buyer", "Repeat buyer")

# Placeholder labels for a missing category or brand in reports.
NO_CATEGORY = "Uncategorized"
NO_BRAND = "Unknown"


def bucketize(col_name: str, buckets: Sequence[tuple[str, int | None]]) -> Column:
    """Return the label of the first bucket whose upper bound is at least the value, defaulting to the last."""
    *bounded_buckets, (default_label, _) = buckets
    cases = " ".join(
        f"when {col_name} <= {upper_bound} then '{label}'"
        for label, upper_bound in bounded_buckets
    )
    return expr(f"case {cases} else '{default_label}' end")


def label_index(labels: Sequence[str], col_name: str) -> Column:
    """Return the zero-based index of a column's value in `labels`."""
    cases = " ".join(
        f"when '{label}' then {index}" for index, label in enumerate(labels)
    )
    return expr(f"case {col_name} {cases} end")


def price_band() -> Column:
    """Return the price band. Free items get their own band so they do not skew the lowest paid band."""
    return when(expr("price = 0"), FREE_BAND).otherwise(bucketize("price", PAID_BANDS))


def band_order() -> Column:
    return label_index(PRICE_BANDS, "price_band")


def null_if_empty(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def taxonomy_levels() -> dict[str, Column]:
    """Extract the first two levels of the dot-separated `category_code`."""
    return {
        "category_l1": expr("substring_index(category_code, '.', 1)"),
        "category_l2": expr("nullif(split_part(category_code, '.', 2), '')"),
    }


def category_label() -> Column:
    return coalesce("category_code", lit(NO_CATEGORY)).alias("category_code")


def brand_label() -> Column:
    return coalesce("brand", lit(NO_BRAND)).alias("brand")


def activity_segment() -> Column:
    """Assign each user rollup row a segment based on the furthest funnel step the user reached."""
    viewer, cart_abandoner, one_time_buyer, repeat_buyer = SEGMENTS
    return expr(f"""case
            when is_repeat_purchaser then '{repeat_buyer}'
            when is_purchaser then '{one_time_buyer}'
            when total_carts > 0 then '{cart_abandoner}'
            else '{viewer}'
        end""")
