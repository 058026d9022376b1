"""Data dictionary and schema definitions for the warehouse tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    meaning: str = ""

    @property
    def ddl(self) -> str:
        comment = f' COMMENT "{self.meaning}"' if self.meaning else ""
        return f"`{self.name}` {self.type}{comment}"


@dataclass(frozen=True)
class Table:
    """A table's schema, unique key and physical layout.

    A table with a `day_column` is partitioned by day, and each day is range-partitioned into files by
    `file_columns`. Rows within each file are sorted by `sort_columns`, so that lookups on those columns
    can use Parquet statistics to skip most of the data.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    day_column: str | None = None
    file_columns: tuple[str, ...] = ()
    sort_columns: tuple[str, ...] = ()

    @classmethod
    def shaped_like(cls, name: str, df: DataFrame) -> "Table":
        return cls(
            name, tuple(Field(column, type_name) for column, type_name in df.dtypes)
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def dtypes(self) -> list[tuple[str, str]]:
        return [(field.name, field.type) for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(field.ddl for field in self.fields)

    def select(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order."""
        return df.selectExpr(*(f"`{name}`" for name in self.columns))


# A "pair" is a (session, product) combination. Rates are fractions from 0 to 1.
DATA_DICTIONARY = {
    field.name: field
    for field in (
        Field("event_time", "timestamp_ntz", "When the event happened, in UTC"),
        Field(
            "event_type",
            "string",
            "view, cart or purchase; other types are kept but take no funnel step",
        ),
        Field("product_id", "bigint", "The product"),
        Field("category_id", "bigint", "Leaf category, finer than category_code"),
        Field(
            "category_code",
            "string",
            "Dotted path in the category tree; null if unknown",
        ),
        Field("brand", "string", "Brand as logged; null if unknown"),
        Field("price", "double", "Price in dollars at the time of the event"),
        Field("user_id", "bigint", "The visitor"),
        Field(
            "user_session",
            "string",
            "Session token made by the client; all nulls form one session",
        ),
        Field(
            "feed_id",
            "bigint",
            "Delivery number; an event that is sent again gets a new one",
        ),
        Field(
            "received_at",
            "timestamp_ntz",
            "When the collector received the delivery, in UTC",
        ),
        Field("file_name", "string", "The export file that the line came from"),
        Field("line_text", "string", "A line of an export file, without its line end"),
        Field(
            "event_date", "date", "Day of the event; for a pair, of its earliest event"
        ),
        Field("event_hour", "tinyint", "Hour of the day, 0 to 23"),
        Field("day_of_week", "string", "English name of the weekday"),
        Field("category_l1", "string", "First level of category_code"),
        Field(
            "category_l2",
            "string",
            "Second level of category_code; null if absent or empty",
        ),
        Field(
            "price_band", "string", "One of eight price ranges, upper bound included"
        ),
        Field("band_order", "int", "Place of the band from 0, cheapest first"),
        Field("is_categorized", "boolean", "The canonical category_code is known"),
        Field("is_branded", "boolean", "The canonical brand is known"),
        Field("avg_price", "double", "Mean price over all events"),
        Field("min_price", "double", "Lowest price of any event"),
        Field("max_price", "double", "Highest price of any event"),
        Field("first_seen_date", "date", "Day of the earliest event"),
        Field("last_seen_date", "date", "Day of the latest event"),
        Field("n_products", "bigint", "Different products"),
        Field("n_brands", "bigint", "Different known brands"),
        Field("n_sessions", "bigint", "Different non-null session tokens"),
        Field("n_users", "bigint", "Different users"),
        Field("n_distinct_users", "bigint", "Users that sent this session token"),
        Field("is_valid_session", "boolean", "Only one user sent this session token"),
        Field("session_start", "timestamp_ntz", "Time of the earliest event"),
        Field("session_end", "timestamp_ntz", "Time of the latest event"),
        Field(
            "session_duration_s",
            "double",
            "Seconds from the earliest to the latest event",
        ),
        Field("session_date", "date", "Day on which the session began"),
        Field("n_events", "bigint", "Events of any type"),
        Field("n_views", "bigint", "View events"),
        Field("n_carts", "bigint", "Cart events"),
        Field("n_purchases", "bigint", "Purchase events"),
        Field("has_view", "boolean", "Any product was viewed"),
        Field("has_cart", "boolean", "Any product was carted"),
        Field("has_purchase", "boolean", "Any product was purchased"),
        Field(
            "revenue", "double", "Summed prices of purchase events, each being one unit"
        ),
        Field("first_view_time", "timestamp_ntz", "Earliest view of the pair"),
        Field("first_cart_time", "timestamp_ntz", "Earliest cart of the pair"),
        Field("first_purchase_time", "timestamp_ntz", "Earliest purchase of the pair"),
        Field(
            "first_event_time",
            "timestamp_ntz",
            "Earliest event of the pair, of any type",
        ),
        Field(
            "first_category_time",
            "timestamp_ntz",
            "Earliest event of the pair that has a category_code",
        ),
        Field(
            "first_brand_time",
            "timestamp_ntz",
            "Earliest event of the pair that has a brand",
        ),
        Field("viewed", "boolean", "The pair has a view"),
        Field("carted", "boolean", "The pair has a cart"),
        Field("purchased", "boolean", "The pair has a purchase"),
        Field(
            "view_to_cart", "boolean", "The first cart is at or after the first view"
        ),
        Field(
            "cart_to_purchase",
            "boolean",
            "The first purchase is at or after the first cart",
        ),
        Field(
            "view_to_purchase",
            "boolean",
            "The first purchase is at or after the first view",
        ),
        Field(
            "purchased_without_cart", "boolean", "The pair has a purchase and no cart"
        ),
        Field("view_events", "bigint", "View events"),
        Field("cart_events", "bigint", "Cart events"),
        Field("purchase_events", "bigint", "Purchase events"),
        Field("viewing_sessions", "bigint", "Viewed pairs"),
        Field("carting_sessions", "bigint", "Carted pairs"),
        Field("purchasing_sessions", "bigint", "Purchased pairs"),
        Field("view_to_cart_sessions", "bigint", "Pairs viewed, then carted"),
        Field("cart_to_purchase_sessions", "bigint", "Pairs carted, then purchased"),
        Field("view_to_purchase_sessions", "bigint", "Pairs viewed, then purchased"),
        Field(
            "view_to_cart_rate", "double", "Share of viewed pairs that were then carted"
        ),
        Field(
            "cart_to_purchase_rate",
            "double",
            "Share of carted pairs that were then purchased",
        ),
        Field(
            "overall_conversion_rate",
            "double",
            "Share of viewed pairs that were then purchased",
        ),
        Field(
            "cart_abandonment_rate",
            "double",
            "Share of carted pairs that were not then purchased",
        ),
        Field(
            "pct_of_total_views",
            "double",
            "Share of the views that have a category, from 0 to 1",
        ),
        Field(
            "pct_of_total_revenue",
            "double",
            "Share of the revenue that has a category, from 0 to 1",
        ),
        Field("active_days", "bigint", "Different days with an event"),
        Field("total_sessions", "bigint", "Different session tokens, null being one"),
        Field("total_events", "bigint", "Events of any type"),
        Field("total_views", "bigint", "View events"),
        Field("total_carts", "bigint", "Cart events"),
        Field("total_purchases", "bigint", "Purchase events"),
        Field("total_revenue", "double", "Summed prices of purchase events"),
        Field("is_purchaser", "boolean", "The user has a purchase"),
        Field(
            "is_repeat_purchaser", "boolean", "The user purchased on two or more days"
        ),
        Field(
            "activity_segment",
            "string",
            "Behavioural segment, by the furthest step taken",
        ),
    )
}


def fields(names: str) -> tuple[Field, ...]:
    """Look up whitespace-separated column names in the data dictionary."""
    return tuple(DATA_DICTIONARY[name] for name in names.split())


# Events have no ID, so these nine columns form their composite key.
EVENT_FIELDS = fields(
    "event_time event_type product_id category_id category_code brand price user_id user_session"
)
EVENT_COLUMNS = tuple(field.name for field in EVENT_FIELDS)
PAIR_KEY = ("user_session", "product_id")

FACT_EVENTS = Table(
    "fact_events",
    fields(
        """event_time event_date event_hour event_type product_id category_id category_code category_l1 category_l2
        brand price price_band user_id user_session"""
    ),
    key=EVENT_COLUMNS,
    day_column="event_date",
    # Co-locating a user's daily events in one file enables map-side aggregation by session, pair and user.
    # The remaining columns spread a skewed user's events across multiple files.
    file_columns=("user_id", "event_time", "product_id"),
    sort_columns=("product_id",),
)
DIM_PRODUCT = Table(
    "dim_product",
    fields(
        """product_id category_id category_code category_l1 category_l2 brand is_categorized is_branded
        avg_price min_price max_price first_seen_date last_seen_date"""
    ),
    key=("product_id",),
)
DIM_CATEGORY = Table(
    "dim_category",
    fields("category_code category_l1 category_l2 n_products n_brands"),
    key=("category_code",),
)
SESSION_SUMMARY = Table(
    "session_summary",
    fields(
        """user_session user_id n_distinct_users is_valid_session session_start session_end session_duration_s
        n_events n_views n_carts n_purchases has_view has_cart has_purchase revenue session_date"""
    ),
    key=("user_session",),
    day_column="session_date",
)
SESSION_PRODUCT_FUNNEL = Table(
    "session_product_funnel",
    fields(
        """user_session product_id user_id category_id category_code brand price price_band
        first_view_time first_cart_time first_purchase_time viewed carted purchased
        view_to_cart cart_to_purchase view_to_purchase purchased_without_cart event_date
        first_event_time first_category_time first_brand_time"""
    ),
    key=PAIR_KEY,
    day_column="event_date",
    # Clustering pairs by product makes the product ID, category and price columns compress very well.
    sort_columns=("category_code", "brand", "product_id", "first_event_time"),
)
DAILY_FUNNEL = Table(
    "agg_daily_funnel",
    fields(
        "event_date day_of_week n_views n_carts n_purchases n_sessions n_users revenue"
    ),
    key=("event_date",),
)
PRODUCT_METRICS = Table(
    "agg_product_metrics",
    fields(
        """product_id category_code brand avg_price view_events cart_events purchase_events
        viewing_sessions carting_sessions purchasing_sessions
        view_to_cart_sessions cart_to_purchase_sessions view_to_purchase_sessions
        view_to_cart_rate cart_to_purchase_rate overall_conversion_rate revenue"""
    ),
    key=("product_id",),
)
CATEGORY_METRICS = Table(
    "agg_category_metrics",
    fields("""category_code n_products view_events cart_events purchase_events
        viewing_sessions carting_sessions purchasing_sessions
        view_to_cart_rate cart_to_purchase_rate overall_conversion_rate
        revenue pct_of_total_views pct_of_total_revenue"""),
    key=("category_code",),
)
BRAND_METRICS = Table(
    "agg_brand_metrics",
    fields("""brand n_products view_events cart_events purchase_events viewing_sessions
        view_to_cart_rate cart_to_purchase_rate overall_conversion_rate revenue"""),
    key=("brand",),
)
PRICE_BAND_METRICS = Table(
    "agg_price_band_metrics",
    fields(
        """price_band band_order n_products view_events cart_events purchase_events viewing_sessions carting_sessions
        view_to_cart_rate cart_to_purchase_rate overall_conversion_rate cart_abandonment_rate revenue"""
    ),
    key=("price_band",),
)
USER_METRICS = Table(
    "agg_user_metrics",
    fields(
        """user_id first_seen_date last_seen_date active_days total_sessions total_events
        total_views total_carts total_purchases total_revenue is_purchaser is_repeat_purchaser activity_segment"""
    ),
    key=("user_id",),
    day_column="last_seen_date",
)

# Partial aggregates stored alongside the eleven warehouse tables. Rollups share them to avoid rescanning all
# events and pairs, and merges update them incrementally.
_ATTRIBUTION_COLUMNS = ("product_id", "category_code", "brand", "price_band")
PRODUCT_TRAFFIC = Table(
    "partial_product_traffic",
    (
        *fields(
            f"{' '.join(_ATTRIBUTION_COLUMNS)} category_id n_events view_events cart_events purchase_events"
        ),
        *fields("min_price max_price"),
        Field("revenue_cents", "double", "Summed prices of purchase events, in cents"),
        Field("price_cents", "double", "Summed prices of all events, in cents"),
        Field("first_seen", "timestamp_ntz", "Time of the earliest event"),
        Field("last_seen", "timestamp_ntz", "Time of the latest event"),
    ),
    key=(*_ATTRIBUTION_COLUMNS, "category_id"),
)
PRODUCT_FUNNEL = Table(
    "partial_product_funnel",
    (
        *fields(
            f"{' '.join(_ATTRIBUTION_COLUMNS)} viewing_sessions carting_sessions purchasing_sessions"
        ),
        *fields(
            "view_to_cart_sessions cart_to_purchase_sessions view_to_purchase_sessions"
        ),
        Field("n_pairs", "bigint", "Pairs of any kind"),
    ),
    key=_ATTRIBUTION_COLUMNS,
)
# Maps multi-user sessions to their users. For single-user sessions, the user is in the session summary.
SHARED_VISITS = Table(
    "partial_shared_visits",
    fields("user_id user_session"),
    key=("user_id", "user_session"),
)

BASE_TABLES = (
    FACT_EVENTS,
    DIM_PRODUCT,
    DIM_CATEGORY,
    SESSION_SUMMARY,
    SESSION_PRODUCT_FUNNEL,
)
ROLLUP_TABLES = (
    DAILY_FUNNEL,
    PRODUCT_METRICS,
    CATEGORY_METRICS,
    BRAND_METRICS,
    PRICE_BAND_METRICS,
    USER_METRICS,
)
WAREHOUSE_TABLES = BASE_TABLES + ROLLUP_TABLES
