"""Detect inconsistencies in the log: products with conflicting attributes and sessions with multiple users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cartpath.functions.numbers import total
from cartpath.functions.steps import PURCHASE, is_step
from cartpath.operators.components import connected_components
from cartpath.operators.dimensions import (
    VARIANT_COLUMNS,
    product_variants,
    canonical_variant_order,
)
from cartpath.operators.joins import KeyFilter
from cartpath.operators.measures import aggregate_traffic
from cartpath.plans.tables import Tables
from cartpath.sources.scratch import materialize


def product_attribute_conflicts(tables: Tables) -> DataFrame:
    """Return all variants of products logged with multiple categories or brands, flagging the canonical variant."""
    variants = product_variants(tables.product_traffic)
    variants = variants.select(
        "product_id", *VARIANT_COLUMNS, "n_events", "first_seen", "last_seen"
    )
    variants = materialize(variants)
    products = variants.groupBy("product_id").agg(
        count("*").alias("n_variants"),
        F.min(canonical_variant_order()).alias("canonical"),
    )
    conflicts = materialize(products.filter(col("n_variants") > 1))
    is_canonical = (canonical_variant_order() == col("canonical")).alias("is_canonical")
    return variants.join(conflicts, "product_id").select(
        *variants.columns, "n_variants", is_canonical
    )


def linked_user_groups(tables: Tables) -> DataFrame:
    """Return users transitively linked by shared session tokens, with their group's size and revenue.

    Each user in a session gets an edge to the session's minimum user ID, so the edge count is linear rather
    than quadratic in the number of users per session.
    """
    visits = tables.events.filter(col("user_session").isNotNull()).select(
        "user_session", "user_id"
    )
    user_id_bounds = visits.groupBy("user_session").agg(
        F.min("user_id").alias("hub"), F.max("user_id").alias("largest")
    )
    shared_filter = KeyFilter(
        user_id_bounds.filter(col("hub") != col("largest")).drop("largest"),
        ["user_session"],
    )
    shared_sessions = shared_filter.rows
    shared_visits = shared_filter.matching(visits.distinct())
    edges = shared_visits.join(shared_sessions, "user_session").select("user_id", "hub")
    members = connected_components(edges).toDF("user_id", "group_id")

    session_counts = shared_sessions.groupBy(col("hub").alias("user_id")).agg(
        count("*").alias("shared_sessions")
    )
    user_revenue = aggregate_traffic(
        tables.traffic.filter(is_step(PURCHASE)), "user_id"
    ).select("user_id", "revenue_cents")
    groups = (
        members.join(session_counts, "user_id", "left")
        .join(user_revenue, "user_id", "left")
        .groupBy("group_id")
        .agg(
            count("*").alias("group_size"),
            total("shared_sessions").alias("shared_sessions"),
            (total("revenue_cents") / 100).alias("group_revenue"),
        )
    )
    return members.join(materialize(groups), "group_id").select(
        "user_id", *groups.columns
    )
