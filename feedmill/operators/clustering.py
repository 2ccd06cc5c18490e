"""K-means with deterministic initialization, so results are reproducible under any partitioning."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    ceil,
    col,
    count,
    count_if,
    lit,
    struct,
)

from feedmill.operators.least_squares import compute_moments
from feedmill.operators.ranking import add_row_numbers

Centroids = list[list[float]]

# Round centroids to mask floating-point differences caused by summation order across tasks.
_CENTROID_DECIMALS = 10
_SQUARED_DISTANCE_TOLERANCE = 1e-18


def standardize_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Scale features to zero mean and unit variance. Constant features become 0."""
    moments = compute_moments(df, features).get(None)
    if moments is None:
        return df
    stddevs = moments.covariance.diagonal() ** 0.5
    return df.withColumns(
        {
            name: (col(name) - float(mean)) / float(stddev) if stddev else lit(0.0)
            for name, mean, stddev in zip(features, moments.mean, stddevs)
        }
    )


def k_means(
    df: DataFrame,
    features: Sequence[str],
    num_clusters: int,
    output_col: str,
    tolerance: float = 0.01,
    max_iterations: int = 200,
) -> DataFrame:
    """Add each point's 1-based cluster ID as ``output_col``. Each iteration scans ``df`` once.

    Clusters are initialized as equal-sized buckets of the points sorted by their features, then
    refined iteratively. The algorithm converges when the fraction of points closer to another
    centroid than their own is at most ``tolerance``. Every cluster ID is used if there are enough
    distinct points.
    """
    ranked_df = add_row_numbers(df, [], features)
    initial_assignment = ceil(col("row_number") * num_clusters / col("group_rows"))
    assignment = lit(0)
    centroids, _ = _update_centroids(
        ranked_df, features, initial_assignment, assignment
    )
    if not centroids:
        return df.withColumn(output_col, assignment)

    for _ in range(max_iterations):
        # While a cluster is empty, any point moving to a new centroid requires another iteration.
        current_tolerance = tolerance if len(centroids) == num_clusters else 0
        distances = _squared_distances(
            features, _reseed_empty_clusters(df, features, centroids, num_clusters)
        )
        nearest_cluster = array_position(distances, array_min(distances)).cast("int")
        centroids, reassigned_fraction = _update_centroids(
            df, features, nearest_cluster, assignment
        )
        if reassigned_fraction <= current_tolerance:
            # Keep the previous assignment, since convergence was measured against its centroids.
            return df.withColumn(output_col, assignment)
        assignment = nearest_cluster
    raise ArithmeticError(f"The groups did not settle within {max_iterations} passes.")


def _update_centroids(
    df: DataFrame,
    features: Sequence[str],
    assignment: Column,
    previous_assignment: Column,
) -> tuple[Centroids, float]:
    """Return the centroids of the non-empty clusters and the fraction of points reassigned."""
    means = [F.round(avg(feature), _CENTROID_DECIMALS) for feature in features]
    cluster_stats = sorted(
        df.groupBy(assignment.alias("group"))
        .agg(
            array(*means).alias("centre"),
            count("*").alias("points"),
            count_if(assignment != previous_assignment).alias("moved"),
        )
        .collect()
    )
    num_reassigned = sum(row.moved for row in cluster_stats)
    total = sum(row.points for row in cluster_stats)
    return [row.centre for row in cluster_stats], num_reassigned / max(total, 1)


def _squared_distances(features: Sequence[str], centroids: Centroids) -> Column:
    """Return an array column with a point's squared distance to each centroid."""

    def squared_distance(centroid: list[float]) -> Column:
        deltas = [
            col(feature) - coordinate for feature, coordinate in zip(features, centroid)
        ]
        return reduce(add, [delta * delta for delta in deltas])

    return array(*map(squared_distance, centroids))


def _reseed_empty_clusters(
    df: DataFrame, features: Sequence[str], centroids: Centroids, num_clusters: int
) -> Centroids:
    """Reseed empty clusters with the points farthest from the existing centroids."""
    while len(centroids) < num_clusters:
        distance = array_min(_squared_distances(features, centroids))
        max_distance, farthest_point = df.agg(
            F.max(struct(distance, array(*features)))
        ).first()[0]
        if max_distance <= _SQUARED_DISTANCE_TOLERANCE:
            break
        centroids = [*centroids, farthest_point]
    return centroids
