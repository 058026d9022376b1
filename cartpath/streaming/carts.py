"""Alerts for carts with no purchase within an hour.

Only the first cart event per session and product counts. The cart stays open until the maximum `received_at`
passes its deadline, and then raises an alert. A subsequent on-time delivery can update or retract the alert.
Late deliveries and those without a session token are ignored.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    expr,
    floor,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from cartpath.functions.calendar import day_of, epoch_seconds
from cartpath.functions.steps import CART, PURCHASE, is_step
from cartpath.operators.joins import KeyFilter, null_safe_join, union_by_name
from cartpath.plans.concurrency import run_concurrently
from cartpath.schema import PAIR_KEY, Field, Table, fields
from cartpath.sources.store import Transaction, WriteResult, Snapshot, TableStore
from cartpath.streaming.keyed import KeyedTable
from cartpath.streaming.runner import MicroBatch, FeedJob, FirstSeenDateSpec, is_late

ABANDONMENT_TIMEOUT = timedelta(minutes=60)

_CLOCK_MARK = "cart_clock"
_CART_FIELDS = (
    *fields("user_session product_id user_id"),
    Field("cart_time", "timestamp_ntz", "Time of the first cart event"),
    Field("deadline", "timestamp_ntz", "Last moment at which a purchase still counts"),
    *fields("price"),
)

CART_SIGNALS = Table(
    "cart_signals",
    fields("user_session product_id event_type event_time user_id price event_date"),
    day_column="event_date",
)
OPEN_CARTS = Table("open_carts", _CART_FIELDS, key=PAIR_KEY)
CART_ALERTS = KeyedTable(
    "cart_alerts",
    (
        *_CART_FIELDS,
        Field("stands", "boolean", "False once the alert is withdrawn"),
        Field("cart_date", "date"),
    ),
    PAIR_KEY,
    day_column="cart_date",
)


def abandoned_carts(snapshot: Snapshot) -> DataFrame:
    """Return the active alerts, one per abandoned cart."""
    return CART_ALERTS.current(snapshot).filter("stands").drop("stands", "cart_date")


def watch_batch(draft: Transaction, batch: MicroBatch) -> dict[str, int]:
    """Re-evaluate open carts and carts affected by the batch, reading only the dates their timeout windows can span."""
    watermark_expr = greatest(
        F.max(epoch_seconds("received_at")), lit(draft.marks.get(_CLOCK_MARK))
    )
    batch_signals = _filter_cart_signals(batch.rows)
    candidates = (
        union_by_name((batch_signals, draft.read(OPEN_CARTS)))
        .groupBy(*PAIR_KEY)
        .agg(F.min("cart_time").alias("cart_time"))
    )
    key_filter, _, (n_ignored, watermark) = run_concurrently(
        draft.spark,
        lambda: KeyFilter(
            candidates,
            PAIR_KEY,
            batch.workspace,
            open_days=collect_set(day_of("cart_time")),
        ),
        lambda: draft.append(
            CART_SIGNALS, batch_signals.withColumn("event_date", day_of("event_time"))
        ),
        lambda: batch.rows.agg(count_if(_is_ignored()), watermark_expr).first(),
    )
    draft.marks[_CLOCK_MARK] = watermark

    cart_days = {*batch.first_days, *key_filter.totals["open_days"]}
    signals = draft.read(
        CART_SIGNALS, cart_days | {day + timedelta(days=1) for day in cart_days}
    )
    carts = batch.workspace.write(cart_outcomes(key_filter.matching(signals)))
    active_alerts = CART_ALERTS.current(draft, key_filter, cart_days).filter("stands")
    is_unpurchased = ~col("purchased")
    is_expired = epoch_seconds("deadline") < lit(watermark)
    alerts_result, open_carts_result = run_concurrently(
        draft.spark,
        lambda: _upsert_alerts(
            draft,
            _get_alert_changes(
                active_alerts, carts.withColumn("stands", is_unpurchased & is_expired)
            ),
        ),
        lambda: draft.replace(OPEN_CARTS, carts.filter(is_unpurchased & ~is_expired)),
    )
    return {
        "ignored_rows": n_ignored,
        "alerts_changed": alerts_result.n_rows,
        "carts_left_open": open_carts_result.n_rows,
    }


def flush_open_carts(store: TableStore) -> None:
    """Convert all open carts to alerts at the end of the stream, when no more purchases can arrive."""
    with store.change() as draft:
        _upsert_alerts(draft, draft.read(OPEN_CARTS).withColumn("stands", lit(True)))
        draft.empty(OPEN_CARTS)


def cart_outcomes(signals: DataFrame) -> DataFrame:
    """Return the first cart event of each session-product pair, and whether it was `purchased` by its deadline.

    Events are grouped into time buckets as long as the timeout. A timeout window spans the end of one bucket and
    the start of the next, so it contains a purchase if and only if it contains some bucket's first or last purchase.
    The window function therefore processes one row per bucket, regardless of how many events a pair has.
    """
    time_bucket = floor(
        epoch_seconds("event_time") / ABANDONMENT_TIMEOUT.total_seconds()
    )
    buckets = signals.groupBy(*PAIR_KEY, time_bucket).agg(
        expr(
            "min(struct(event_time as cart_time, user_id, price)) filter (where event_type = 'cart') as cart"
        ),
        expr(
            "min(event_time) filter (where event_type = 'purchase') as first_purchase"
        ),
        expr("max(event_time) filter (where event_type = 'purchase') as last_purchase"),
    )
    purchased_in_time = "first_purchase between cart_time and deadline or last_purchase between cart_time and deadline"
    return (
        buckets.withColumn("cart", F.min("cart").over(Window.partitionBy(*PAIR_KEY)))
        .filter("cart is not null")
        .select(
            "*",
            "cart.*",
            (col("cart.cart_time") + lit(ABANDONMENT_TIMEOUT)).alias("deadline"),
        )
        .groupBy(*OPEN_CARTS.columns)
        .agg(expr(f"count_if({purchased_in_time}) > 0 as purchased"))
    )


def _get_alert_changes(
    active_alerts: DataFrame, evaluated_carts: DataFrame
) -> DataFrame:
    """Return the evaluated carts that create, update or retract an alert."""
    alert = when(col("stands"), struct("cart_time", "user_id", "price"))
    joined = null_safe_join(
        evaluated_carts,
        active_alerts.select(*PAIR_KEY, alert.alias("previous")),
        PAIR_KEY,
        "left",
    )
    return joined.filter(~alert.eqNullSafe(col("previous")))


def _upsert_alerts(draft: Transaction, alerts: DataFrame) -> WriteResult:
    return CART_ALERTS.upsert(
        draft, alerts.withColumn("cart_date", day_of("cart_time"))
    )


def _is_ignored() -> Column:
    return isnull("user_session") | is_late()


def _filter_cart_signals(deliveries: DataFrame) -> DataFrame:
    return deliveries.filter(~_is_ignored() & (is_step(CART) | is_step(PURCHASE)))


def _cart_times(deliveries: DataFrame) -> DataFrame:
    """Null out `event_time` on purchases, so they mark a pair as affected without setting its first-seen date."""
    return _filter_cart_signals(deliveries).withColumn(
        "event_time", when(is_step(CART), col("event_time"))
    )


ABANDONED_CARTS_JOB = FeedJob(
    "abandoned_carts",
    watch_batch,
    (CART_SIGNALS, OPEN_CARTS, CART_ALERTS.table),
    FirstSeenDateSpec(PAIR_KEY, _cart_times),
)
