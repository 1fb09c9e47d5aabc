"""Refinement of an initial cluster assignment using Lloyd's k-means algorithm.

MLlib's k-means cannot be initialized from an assignment. Starting from one means that the result
is never worse than the input, and doesn't depend on a random seed or on partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkmart.functions.expressions import (
    array_of,
    pushdown_barrier,
    literal,
    aliased_columns,
    struct_of,
)

Centroids = dict[int, tuple[float, ...]]

CONVERGENCE_THRESHOLD = 0.02

# Round centroids to mask floating-point differences caused by summation order.
_CENTROID_DECIMALS = 10
# Squared distances from a centroid up to this value are treated as rounding error.
_DISTANCE_EPSILON = 1e-12


def refine_clusters(
    points_df: DataFrame,
    features: Sequence[str],
    cluster_col: str,
    num_clusters: int,
    tolerance: float = CONVERGENCE_THRESHOLD,
) -> DataFrame:
    """Reassign points until the fraction closer to another centroid is at most `tolerance`.

    `points_df` should be materialized, as each iteration scans it once. Its features should have
    unit variance, and `cluster_col` holds IDs from 0 to `num_clusters - 1`. No cluster is left
    empty if there are at least `num_clusters` distinct points.
    """
    unassigned_df = points_df.drop(cluster_col)
    means, _ = _compute_centroids(points_df, features, cluster_col, cluster_col)
    while means:
        centroids = _reseed_empty_clusters(points_df, features, means, num_clusters)
        reassigned_df = _with_nearest_centroid(points_df, features, centroids)
        next_means, reassigned_fraction = _compute_centroids(
            reassigned_df, features, "_nearest", cluster_col
        )
        if reassigned_fraction <= (tolerance if len(means) == num_clusters else 0):
            break
        # Assignments depend only on the centroids, so the plan doesn't grow with each iteration.
        nearest_df = _with_nearest_centroid(unassigned_df, features, centroids)
        points_df = nearest_df.selectExpr(
            *unassigned_df.columns, f"_nearest AS {cluster_col}"
        )
        means = next_means
    return points_df


def _compute_centroids(
    points_df: DataFrame,
    features: Sequence[str],
    cluster_col: str,
    prev_cluster_col: str,
) -> tuple[Centroids, float]:
    """Return each cluster's centroid and the fraction of points that changed cluster."""
    mean_exprs = ", ".join(
        f"round(avg({feature}), {_CENTROID_DECIMALS})" for feature in features
    )
    reassigned_expr = f"count_if({cluster_col} <> {prev_cluster_col})"
    aggregates = aliased_columns(
        centre=f"array({mean_exprs})", size="count(*)", moved=reassigned_expr
    )
    stats = points_df.groupBy(cluster_col).agg(*aggregates).collect()
    reassigned_fraction = sum(row.moved for row in stats) / max(
        sum(row.size for row in stats), 1
    )
    return {row[cluster_col]: tuple(row.centre) for row in stats}, reassigned_fraction


def _reseed_empty_clusters(
    points_df: DataFrame,
    features: Sequence[str],
    centroids: Centroids,
    num_clusters: int,
) -> Centroids:
    """Reseed each missing or duplicate centroid at the point farthest from its nearest centroid."""
    cluster_by_centroid = {
        centroid: cluster
        for cluster, centroid in sorted(centroids.items(), reverse=True)
    }
    centroids = {cluster: centroid for centroid, cluster in cluster_by_centroid.items()}
    farthest_expr = f"max(struct(_distance, {', '.join(features)}))"
    for cluster in sorted(set(range(num_clusters)) - set(centroids)):
        distance, *point = (
            _with_nearest_centroid(points_df, features, centroids)
            .selectExpr(farthest_expr)
            .collect()[0][0]
        )
        if distance <= _DISTANCE_EPSILON:
            break
        centroids[cluster] = tuple(point)
    return centroids


def _with_nearest_centroid(
    points_df: DataFrame, features: Sequence[str], centroids: Centroids
) -> DataFrame:
    """Add the cluster ID of the `_nearest` centroid and the squared `_distance` to it.

    Centroids are passed as a column rather than inlined, so iterations reuse the generated code.
    """
    clusters = sorted(centroids)
    coordinates = {
        f"{feature}_{cluster}": literal(coordinate)
        for cluster in clusters
        for feature, coordinate in zip(features, centroids[cluster])
    }
    distance_exprs = ", ".join(
        " + ".join(
            f"power({feature} - _at.{feature}_{cluster}, 2)" for feature in features
        )
        for cluster in clusters
    )
    nearest_expr = f"element_at({array_of(clusters)}, int(array_position(_squares, array_min(_squares))))"
    return (
        points_df.selectExpr(
            "*", f"{pushdown_barrier(struct_of(**coordinates))} AS _at"
        )
        .selectExpr("*", f"array({distance_exprs}) AS _squares")
        .selectExpr(
            *points_df.columns,
            f"{nearest_expr} AS _nearest",
            "array_min(_squares) AS _distance",
        )
    )
