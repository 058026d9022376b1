"""Cross-session recovery of abandoned carts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from cartpath.functions.calendar import SECONDS_PER_HOUR, seconds_between
from cartpath.functions.labels import category_label
from cartpath.functions.numbers import percent, ratio, total
from cartpath.functions.steps import PURCHASE, is_abandoned, is_step
from cartpath.operators.joins import union_by_name
from cartpath.operators.timeline import with_neighbour_minima
from cartpath.plans.tables import Tables
from cartpath.sources.scratch import materialize

_USER_PRODUCT_KEY = ("user_id", "product_id")
_ORDER_COLUMNS = ("time", "is_purchase")


def cart_recovery_across_sessions(tables: Tables) -> DataFrame:
    """Return the abandoned cart recovery rate and average time to recovery per category.

    A cart is recovered when the same user later purchases the product in another session. Carts and purchases
    are unioned into one timeline per user and product, and each cart looks up the next purchase. A join would
    instead pair every cart with every purchase. Events with a null session ID are excluded.
    """
    timeline = materialize(
        union_by_name((_abandoned_carts(tables), _purchase_times(tables)))
    )
    purchase = when(col("is_purchase"), struct("time", "session"))
    timeline = materialize(
        with_neighbour_minima(
            timeline, _USER_PRODUCT_KEY, _ORDER_COLUMNS, later={"next": purchase}
        )
    )

    # If the next purchase is in the cart's own session, skip ahead to the first purchase in a different session.
    next_other_session_time = when(
        coalesce(col("next.session") != col("session"), lit(True)), col("next.time")
    )
    session_change_time = when(col("is_purchase"), next_other_session_time)
    timeline = with_neighbour_minima(
        timeline,
        _USER_PRODUCT_KEY,
        _ORDER_COLUMNS,
        later={"after_run": session_change_time},
    )

    carts = timeline.filter(~col("is_purchase"))
    seconds_to_recovery = seconds_between(
        "time", coalesce(next_other_session_time, "after_run")
    )
    recovered_count = total(when(seconds_to_recovery.isNotNull(), col("n_carts")))
    return carts.groupBy("category_code").agg(
        F.sum("n_carts").alias("abandoned_pairs"),
        recovered_count.alias("recovered_pairs"),
        percent(recovered_count, F.sum("n_carts")).alias("recovery_pct"),
        ratio(
            F.sum(seconds_to_recovery * col("n_carts")),
            recovered_count * SECONDS_PER_HOUR,
        ).alias("avg_hours_to_recovery"),
    )


def _abandoned_carts(tables: Tables) -> DataFrame:
    """Count abandoned carts by user, product, cart time and category.

    Carts are also grouped by session, but only if that session has a purchase of the product.
    """
    return (
        tables.pairs.filter(col("user_session").isNotNull() & is_abandoned())
        .groupBy(
            *_USER_PRODUCT_KEY,
            col("first_cart_time").alias("time"),
            when(col("purchased"), col("user_session")).alias("session"),
            category_label(),
        )
        .agg(count("*").alias("n_carts"))
        .withColumn("is_purchase", lit(False))
    )


def _purchase_times(tables: Tables) -> DataFrame:
    """Deduplicate purchases by user, product and timestamp.

    `session` is null if multiple sessions share the timestamp, since at least one must differ from any cart's session.
    """
    unique_session = when(
        F.min("user_session") == F.max("user_session"), F.min("user_session")
    )
    return (
        tables.events.filter(col("user_session").isNotNull() & is_step(PURCHASE))
        .groupBy(*_USER_PRODUCT_KEY, col("event_time").alias("time"))
        .agg(unique_session.alias("session"))
        .withColumn("is_purchase", lit(True))
    )
