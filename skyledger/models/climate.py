"""Cluster locations into climate types with k-means.

Clusters are initialized as equal-frequency temperature buckets, which MLlib's k-means does not
support. Since an iteration of Lloyd's algorithm never worsens the fit, the result is at least as
good as those buckets, and no random seed is needed.
"""

import logging
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import to_hundredths
from skyledger.functions.weather import PLAUSIBLE_TEMP_C, VALID_HUMIDITY
from skyledger.operators.row_ids import with_positions
from skyledger.schemas import LOCATION_KEY

log = logging.getLogger(__name__)

FEATURES = ("mean_temp_c", "sd_temp_c", "mean_humidity", "rain_share")
# A feature's standard deviation below this is treated as rounding error.
_ZERO_VARIANCE_TOLERANCE = 1e-12
# Reject the clustering unless at least this fraction of locations is nearest to its own centroid.
_MIN_CONVERGED_FRACTION = 0.95


class ClusterConvergenceError(RuntimeError):
    """Raised when too many locations are still changing cluster at the iteration limit."""


def cluster_by_climate(
    readings: DataFrame,
    n_clusters: int = 5,
    min_readings: int = 24,
    convergence_threshold: float = 0.99,
    max_steps: int = 100,
) -> DataFrame:
    """Return each location's climate features and a ``cluster_id`` based on their z-scores.

    Iteration stops once the fraction of locations nearest to their own centroid reaches
    ``convergence_threshold``. Raises :class:`ClusterConvergenceError` if that fraction is still
    below 95% after ``max_steps`` iterations.
    """
    locations = with_positions(
        _aggregate_location_features(readings, min_readings),
        ["mean_temp_c", *LOCATION_KEY],
    )
    count, means, stddevs = locations.agg(
        F.count(F.lit(1)),
        F.array(*map(F.avg, FEATURES)),
        F.array(*map(F.stddev_pop, FEATURES)),
    ).first()
    cluster = _ntile_bucket(F.col("position"), count, n_clusters)
    if count:
        z_scores = [
            (
                (F.col(name) - mean) / stddev
                if stddev > _ZERO_VARIANCE_TOLERANCE
                else F.lit(0.0)
            )
            for name, mean, stddev in zip(FEATURES, means, stddevs)
        ]
        cluster = _run_kmeans(
            locations, z_scores, cluster, convergence_threshold, max_steps
        )
    return locations.select(
        *LOCATION_KEY, *FEATURES, cluster.cast("int").alias("cluster_id")
    )


def _aggregate_location_features(readings: DataFrame, min_readings: int) -> DataFrame:
    temp_c, count = F.col("temp_c"), F.count(F.lit(1))
    return (
        readings.filter(temp_c.between(*PLAUSIBLE_TEMP_C))
        .filter(F.col("humidity").between(*VALID_HUMIDITY))
        .groupBy(*LOCATION_KEY)
        .agg(
            count.alias("readings"),
            (F.sum(to_hundredths(temp_c)) / (100 * count)).alias("mean_temp_c"),
            F.stddev_pop(temp_c).alias("sd_temp_c"),
            F.avg("humidity").alias("mean_humidity"),
            (F.count_if("is_raining") / count).alias("rain_share"),
        )
        .filter(F.col("readings") >= min_readings)
    )


def _ntile_bucket(position: Column, count: int, n_buckets: int) -> Column:
    """Return the zero-based ntile bucket of a row position; earlier buckets take the remainder."""
    size, remainder = divmod(count, n_buckets)
    starts = [bucket * size + min(bucket, remainder) for bucket in range(1, n_buckets)]
    return reduce(add, [(position >= start).cast("int") for start in starts], F.lit(0))


def _run_kmeans(
    locations: DataFrame,
    z_scores: list[Column],
    cluster: Column,
    convergence_threshold: float,
    max_steps: int,
) -> Column:
    """Refine a cluster assignment with Lloyd's algorithm.

    Each iteration runs one aggregation and collects only centroids and counts to the driver.
    """

    def update_centroids(assignment: Column) -> tuple[dict[int, list[float]], float]:
        centroid = F.array(*map(F.avg, z_scores)).alias("centre")
        counts = F.count_if(assignment == cluster).alias("stay"), F.count("*").alias(
            "size"
        )
        groups = (
            locations.groupBy(assignment.alias("cluster"))
            .agg(centroid, *counts)
            .collect()
        )
        converged_fraction = sum(g.stay for g in groups) / sum(g.size for g in groups)
        return {g.cluster: g.centre for g in groups}, converged_fraction

    centroids, _ = update_centroids(cluster)
    for step in range(max_steps + 1):
        nearest = _nearest_centroid(z_scores, centroids)
        centroids, converged_fraction = update_centroids(nearest)
        if converged_fraction >= convergence_threshold:
            return cluster
        if step < max_steps:
            cluster = nearest
    message = f"only {converged_fraction:.0%} of the places had settled after {max_steps} steps"
    if converged_fraction < _MIN_CONVERGED_FRACTION:
        raise ClusterConvergenceError(message)
    log.warning(message)
    return cluster


def _nearest_centroid(
    z_scores: list[Column], centroids: dict[int, list[float]]
) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return reduce(
            add, [(z_score - value) ** 2 for z_score, value in zip(z_scores, centroid)]
        )

    candidates = [
        F.struct(
            squared_distance(centroid).alias("distance"),
            F.lit(cluster).alias("cluster"),
        )
        for cluster, centroid in centroids.items()
    ]
    return F.array_min(F.array(*candidates))["cluster"]
