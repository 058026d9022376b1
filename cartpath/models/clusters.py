"""K-means clustering of user behaviour, complementing the rule-based segments.

Lloyd's algorithm is initialized with the centroids of the four segments. The k-means cost is therefore never worse
than that of the segments, no random seed is needed, and cluster `i` is a data-driven refinement of segment `i`.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, expr, log1p, struct

from cartpath.functions.labels import SEGMENTS, label_index
from cartpath.plans.tables import Tables
from cartpath.schema import USER_METRICS
from cartpath.sources.scratch import materialize

# These counts are long-tailed, so the feature vector uses ln(1 + x) of each.
COUNT_FEATURES = ("total_views", "total_carts", "total_purchases", "active_days")

# Below this squared distance, a point equals the centroid up to floating-point error.
_DISTANCE_EPSILON = 1e-18

Centroids = dict[int, Sequence[float]]


def user_behavior_clusters(
    tables: Tables, *, max_misplaced_share: float = 0.01
) -> DataFrame:
    """Return each user's count features, segment and assignment to one of four clusters.

    Iterates until at most `max_misplaced_share` of the users are closer to another cluster's centroid.
    """
    users = tables[USER_METRICS].select("user_id", *COUNT_FEATURES, "activity_segment")
    if not tables.is_stored(USER_METRICS):
        users = materialize(users)
    # Many users have identical counts, so each iteration only needs to scan a small table of weighted points.
    points = materialize(
        users.groupBy(*COUNT_FEATURES, "activity_segment").agg(
            F.count("*").alias("n_users")
        )
    )

    assignment = label_index(SEGMENTS, "activity_segment")
    centroids, _ = _compute_centroids(points, assignment, assignment)
    for iteration in count():
        if not centroids:
            break
        new_assignment = _nearest_centroid(_reseed_empty_clusters(points, centroids))[
            "cluster_id"
        ]
        centroids, misplaced_share = _compute_centroids(
            points, new_assignment, assignment
        )
        # Always reassign at least once: the initial segments can split users with identical feature vectors.
        if iteration and misplaced_share <= max_misplaced_share:
            break
        assignment = new_assignment
    return users.withColumn("cluster_id", assignment)


def _compute_centroids(
    points: DataFrame, assignment: Column, previous_assignment: Column
) -> tuple[Centroids, float]:
    """Return each cluster's centroid and the fraction of users whose assignment changed."""
    assigned = points.withColumns(
        {"cluster_id": assignment, "previous_id": previous_assignment}
    )
    clusters = assigned.groupBy("cluster_id").agg(
        array(
            *(
                expr(f"sum(n_users * log1p({name})) / sum(n_users)")
                for name in COUNT_FEATURES
            )
        ).alias("mean"),
        expr("sum(n_users) as n_users"),
        expr("sum(if(cluster_id = previous_id, 0, n_users)) as n_moved"),
    )
    rows = clusters.collect()
    n_users = sum(row.n_users for row in rows)
    return {row.cluster_id: row.mean for row in rows}, sum(
        row.n_moved for row in rows
    ) / max(n_users, 1)


def _reseed_empty_clusters(points: DataFrame, centroids: Centroids) -> Centroids:
    """Reseed each empty cluster with the point farthest from its nearest centroid, unless all points are centroids."""
    centroids = dict(centroids)
    for cluster_id in sorted(set(range(len(SEGMENTS))) - centroids.keys()):
        farthest = F.max(
            struct(
                _nearest_centroid(centroids)["distance"],
                array(*map(log1p, COUNT_FEATURES)),
            )
        )
        distance, point = points.agg(farthest).first()[0]
        if distance < _DISTANCE_EPSILON:
            break
        centroids[cluster_id] = point
    return centroids


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its `cluster_id`."""

    def build_distance_struct(cluster_id: int, centroid: Sequence[float]) -> Column:
        terms = (
            f"pow(log1p({name}) - {value:.17e}, 2)"
            for name, value in zip(COUNT_FEATURES, centroid, strict=True)
        )
        return expr(
            f"struct({' + '.join(terms)} as distance, {cluster_id} as cluster_id)"
        )

    return array_min(
        array(*(build_distance_struct(*entry) for entry in centroids.items()))
    )
