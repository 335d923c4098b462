"""Hourly temperature maps, interpolated onto a quarter-degree grid by inverse-distance weighting."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import EARTH_RADIUS_KM, great_circle_distance_km, haversine
from skyledger.functions.times import hour_start

NODES_PER_DEGREE = 4
# Distances are clamped to this minimum to cap the weight of very close sources.
MIN_DISTANCE_KM = 1.0

_MAX_LAT_INDEX = 90 * NODES_PER_DEGREE - 1
_NUM_LON_NODES = 360 * NODES_PER_DEGREE
# Pads the candidate range to allow for rounding error; the distance filter removes any extras.
_MARGIN_DEGREES = 1e-4


def interpolate_temperature_grid(
    snapshots: DataFrame, radius_km: float = 50
) -> DataFrame:
    """Return the hourly weighted mean temperature at each grid node with snapshots in range.

    Each snapshot's nearby nodes are computed arithmetically, which avoids a join. Contributions
    are partially aggregated before the shuffle, however many places are near a node.
    """
    lat = F.col("lat")
    lon = F.col("lon")
    temp_c = F.col("temp_c")
    node_lat = F.col("row") / NODES_PER_DEGREE
    node_lon = F.col("column") / NODES_PER_DEGREE
    radius_deg = F.lit(math.degrees(radius_km / EARTH_RADIUS_KM) + _MARGIN_DEGREES)
    wrapped_lon_index = (
        F.pmod(F.col("column") + _NUM_LON_NODES // 2, F.lit(_NUM_LON_NODES))
        - _NUM_LON_NODES // 2
    )
    contributions = (
        snapshots.withColumn("row", F.explode(_node_indices_in_range(lat, radius_deg)))
        .filter(F.abs("row") <= _MAX_LAT_INDEX)
        .withColumn(
            "column",
            F.explode(
                _node_indices_in_range(
                    lon, _max_longitude_offset(lat, node_lat, radius_deg)
                )
            ),
        )
        .withColumn("column", wrapped_lon_index)
        .withColumn("km", great_circle_distance_km(lat, lon, node_lat, node_lon))
        .filter(F.col("km") <= radius_km)
    )

    weight = F.pow(F.greatest("km", F.lit(MIN_DISTANCE_KM)), -2)
    weighted_mean = F.sum(weight * temp_c) / F.sum(weight)
    nodes = contributions.groupBy("hour", "row", "column").agg(
        F.count(F.lit(1)).alias("sources"),
        # Clamp the mean so that rounding error cannot push it outside the input range.
        F.least(F.greatest(weighted_mean, F.min(temp_c)), F.max(temp_c)).alias(
            "temp_c"
        ),
    )
    return nodes.select(
        hour_start(F.col("hour")).alias("hour_start"),
        node_lat.cast("decimal(5,2)").alias("grid_lat"),
        node_lon.cast("decimal(5,2)").alias("grid_lon"),
        "sources",
        "temp_c",
    )


def _node_indices_in_range(centre_deg: Column, radius_deg: Column) -> Column:
    """Return the node indices in range on one axis, spanning at most 360 degrees; null if none."""
    first = F.ceil((centre_deg - radius_deg) * NODES_PER_DEGREE)
    last = F.least(
        F.floor((centre_deg + radius_deg) * NODES_PER_DEGREE),
        first + (_NUM_LON_NODES - 1),
    )
    return F.when(first <= last, F.sequence(first, last))


def _max_longitude_offset(lat: Column, node_lat: Column, radius_deg: Column) -> Column:
    """Return the largest longitude offset in range for a grid row (180 degrees near a pole)."""
    cos_lat_product = F.cos(F.radians(lat)) * F.cos(F.radians(node_lat))
    lon_haversine = (
        haversine(radius_deg) - haversine(node_lat - lat)
    ) / cos_lat_product
    return F.degrees(
        2 * F.asin(F.sqrt(F.least(F.greatest(lon_haversine, F.lit(0.0)), F.lit(1.0))))
    )
