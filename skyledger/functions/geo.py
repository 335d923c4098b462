"""Geospatial functions for a spherical Earth model.

Proximity searches use Earth-centred Cartesian coordinates in kilometres, indexed by a grid of
cubes. This avoids special cases at the poles and the antimeridian, and Euclidean distances can be
compared without trigonometry.
"""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def great_circle_distance_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance between two positions given in degrees."""
    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    hav_angle = haversine(lat_b - lat_a) + cos_lat_product * haversine(lon_b - lon_a)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(hav_angle, F.lit(1.0))))


def haversine(degrees: Column) -> Column:
    """Return the squared sine of half the angle."""
    return F.pow(F.sin(F.radians(degrees) / 2), 2)


def to_cartesian(lat: Column, lon: Column) -> Column:
    """Convert latitude and longitude in degrees to an ``(x, y, z)`` struct."""
    xy_radius = EARTH_RADIUS_KM * F.cos(F.radians(lat))
    return F.struct(
        (xy_radius * F.cos(F.radians(lon))).alias("x"),
        (xy_radius * F.sin(F.radians(lon))).alias("y"),
        (EARTH_RADIUS_KM * F.sin(F.radians(lat))).alias("z"),
    )


def chord_length_km(surface_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(surface_km / (2 * EARTH_RADIUS_KM))


def is_within_distance(a: Column, b: Column, chord_km: float) -> Column:
    """Check whether the Euclidean distance between two points is at most ``chord_km``."""
    return _squared_norm([a[axis] - b[axis] for axis in AXES]) <= chord_km**2


def bounding_box(points: Column) -> Column:
    """Aggregate points into an axis-aligned bounding box with ``low`` and ``high`` corners."""
    corner_aggs = {"low": F.min, "high": F.max}
    return F.struct(
        *[
            F.struct(*[agg_func(points[axis]).alias(axis) for axis in AXES]).alias(
                corner
            )
            for corner, agg_func in corner_aggs.items()
        ]
    )


def point_bounding_box(point: Column) -> Column:
    """Return the bounding box of a single point."""
    return F.struct(point.alias("low"), point.alias("high"))


def boxes_partly_within_distance(a: Column, b: Column, chord_km: float) -> Column:
    """Check whether the minimum distance between two boxes is at most ``chord_km``."""
    gaps = [
        F.greatest(*_corner_differences(a, b, axis, "low", "high"), F.lit(0.0))
        for axis in AXES
    ]
    return _squared_norm(gaps) <= chord_km**2


def boxes_fully_within_distance(a: Column, b: Column, chord_km: float) -> Column:
    """Check whether the maximum distance between two boxes is at most ``chord_km``."""
    spans = [
        F.greatest(*_corner_differences(a, b, axis, "high", "low")) for axis in AXES
    ]
    return _squared_norm(spans) <= chord_km**2


class CubeGrid:
    """A uniform grid of cubes enclosing the Earth, with cube IDs from 0 to ``count - 1``."""

    def __init__(self, side_km: float) -> None:
        self._side = side_km
        self._offset = math.ceil(2 * EARTH_RADIUS_KM / side_km)
        self._per_axis = 2 * self._offset + 1
        self.count = self._per_axis**3

    def cube_of(self, point: Column) -> Column:
        """Return the ID of the cube containing a point."""
        return self._number(*[self._index(point[axis]) for axis in AXES])

    def cubes_near(self, box: Column, radius_km: float) -> Column:
        """Return an array of cube IDs covering every point within ``radius_km`` of a box."""
        low, high = box["low"], box["high"]
        xs, ys, zs = (
            F.sequence(
                self._index(low[axis] - radius_km), self._index(high[axis] + radius_km)
            )
            for axis in AXES
        )

        def get_layer_ids(x: Column) -> Column:
            nested_ids = F.transform(
                ys, lambda y: F.transform(zs, lambda z: self._number(x, y, z))
            )
            return F.flatten(nested_ids)

        return F.flatten(F.transform(xs, get_layer_ids))

    def _index(self, coordinate: Column) -> Column:
        return F.floor(coordinate / self._side) + self._offset

    def _number(self, x: Column, y: Column, z: Column) -> Column:
        return (x * self._per_axis + y) * self._per_axis + z


def _corner_differences(
    a: Column, b: Column, axis: str, corner: str, other_corner: str
) -> tuple[Column, Column]:
    return (
        a[corner][axis] - b[other_corner][axis],
        b[corner][axis] - a[other_corner][axis],
    )


def _squared_norm(components: list[Column]) -> Column:
    return reduce(add, [component * component for component in components])
