"""The three funnel steps and the conversions between them."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import count_if, expr

from cartpath.functions.money import money_sum
from cartpath.functions.numbers import percent, ratio

VIEW, CART, PURCHASE = STEPS = ("view", "cart", "purchase")

# Maps each conversion flag of a session-product pair to the two first-event timestamps it compares.
CONVERSIONS = {
    "view_to_cart": ("first_view_time", "first_cart_time"),
    "cart_to_purchase": ("first_cart_time", "first_purchase_time"),
    "view_to_purchase": ("first_view_time", "first_purchase_time"),
}

# Maps each conversion rate to its (numerator, denominator) pair counts. A purchase can occur without a cart
# event, and a cart event without a view, so no rate can be derived from the other two.
RATES = {
    "view_to_cart": ("view_to_cart_sessions", "viewing_sessions"),
    "cart_to_purchase": ("cart_to_purchase_sessions", "carting_sessions"),
    "overall_conversion": ("view_to_purchase_sessions", "viewing_sessions"),
}

# Event count column names for time-based tables and product catalogue tables, respectively.
STEP_COUNTS = ("n_views", "n_carts", "n_purchases")
STEP_EVENT_COUNTS = ("view_events", "cart_events", "purchase_events")


def is_step(step: str) -> Column:
    return expr(f"event_type = '{step}'")


def step_counts(aliases: Sequence[str]) -> list[Column]:
    """Return aggregates that count view, cart and purchase events under the three given aliases."""
    return [
        count_if(is_step(step)).alias(alias)
        for step, alias in zip(STEPS, aliases, strict=True)
    ]


def revenue() -> Column:
    """Sum the prices of purchase events. The log has no quantities, so each purchase counts as one unit."""
    return money_sum("price", where=is_step(PURCHASE))


def conversion_rates() -> dict[str, Column]:
    """Compute the three conversion rates from a row's pair counts, as fractions."""
    return {f"{name}_rate": ratio(*count_cols) for name, count_cols in RATES.items()}


def conversion_percents() -> dict[str, Column]:
    """Compute the three conversion rates from a row's pair counts, as unrounded percentages."""
    return {f"{name}_pct": percent(*count_cols) for name, count_cols in RATES.items()}


def is_abandoned() -> Column:
    """Flag pairs that were carted but not subsequently purchased. The log has no remove-from-cart event."""
    return expr("carted and not cart_to_purchase")
