"""Deterministic k-means that refines an initial grouping.

MLlib's random initialization depends on how the data is partitioned, so its results vary with the number of
executors. This implementation starts from caller-supplied groups and never increases their within-cluster sum of
squares. Each iteration is a single aggregation that returns one row per cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    stddev_pop,
    struct,
)

# Clustering has converged once at most this fraction of the points would be reassigned.
CONVERGENCE_TOLERANCE = 0.02
MAX_ITERATIONS = 200

# Round centroids to this many decimals so that floating-point summation order does not affect assignments.
_DECIMALS = 10

Point = tuple[float, ...]


def standardize_features(df: DataFrame, features: Sequence[str]) -> dict[str, Column]:
    """Return ``scaled_<feature>`` columns with zero mean and unit variance. A constant feature becomes 0."""
    feature_stats = [
        struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
        for name in features
    ]
    return {
        f"scaled_{name}": (col(name) - mean) / stddev if has_variance else lit(0.0)
        for name, (mean, stddev, has_variance) in zip(
            features, df.agg(*feature_stats).first()
        )
    }


def compute_centroids(
    points_df: DataFrame, features: Sequence[str], group_col: Column
) -> list[Point]:
    """Collect the centroid of each group, sorted by group. Intended for a small number of groups."""
    return [
        tuple(centroid)
        for _, centroid in sorted(
            points_df.groupBy(group_col).agg(_centroid(features)).collect()
        )
    ]


def fit_clusters(
    points_df: DataFrame,
    features: Sequence[str],
    initial_centroids: Sequence[Point],
    num_clusters: int,
) -> Column:
    """Run k-means from ``initial_centroids`` and return each point's cluster, numbered from 1 along the first feature.

    All ``num_clusters`` clusters are used as long as there are at least that many distinct points.
    """
    centroids, prev_assignment = list(initial_centroids), None
    cluster_aggs = [_centroid(features).alias("average"), count("*").alias("size")]
    for _ in range(MAX_ITERATIONS):
        # When ``prev_assignment`` is set, ``centroids`` holds the means of the clusters it defines.
        assignment = _nearest_centroid(features, centroids)
        num_reassigned = (
            count("*")
            if prev_assignment is None
            else count_if(col("cluster") != prev_assignment)
        )
        assigned_df = points_df.withColumn("cluster", assignment)
        clusters = sorted(
            assigned_df.groupBy("cluster")
            .agg(*cluster_aggs, num_reassigned.alias("moved"))
            .collect()
        )
        if sum(cluster.moved for cluster in clusters) <= CONVERGENCE_TOLERANCE * sum(
            cluster.size for cluster in clusters
        ):
            return get(
                lit([sorted(centroids).index(centroid) + 1 for centroid in centroids]),
                prev_assignment,
            )
        prev_assignment = assignment if len(clusters) == len(centroids) else None
        centroids = [tuple(cluster.average) for cluster in clusters]
        if len(centroids) < num_clusters and (
            farthest_point := _find_farthest_point(points_df, features, centroids)
        ):
            centroids, prev_assignment = [*centroids, farthest_point], None
    raise ArithmeticError(f"The clusters did not settle in {MAX_ITERATIONS} passes.")


def _centroid(features: Sequence[str]) -> Column:
    return array(*[F.round(avg(feature), _DECIMALS) for feature in features])


def _squared_distances(features: Sequence[str], centroids: Sequence[Point]) -> Column:
    distance_exprs = [
        " + ".join(
            f"pow(`{feature}` - ({coord!r}D), 2)"
            for feature, coord in zip(features, centroid)
        )
        for centroid in centroids
    ]
    return expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid(features: Sequence[str], centroids: Sequence[Point]) -> Column:
    distances = _squared_distances(features, centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _find_farthest_point(
    points_df: DataFrame, features: Sequence[str], centroids: Sequence[Point]
) -> Point | None:
    """Return the point farthest from its nearest centroid to seed an empty cluster, or None if all lie on centroids."""
    distance, point = points_df.agg(
        F.max(
            struct(array_min(_squared_distances(features, centroids)), array(*features))
        )
    ).first()[0]
    return tuple(point) if distance > len(features) * 100.0**-_DECIMALS else None
