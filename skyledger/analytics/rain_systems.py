"""Detect rain systems by clustering rainy places that are close in space and time.

To avoid pairwise comparisons in dense regions, rainy places are grouped by hour and grid cube into
spatial buckets (``patch``) whose members are all in range of each other. Buckets are the graph's
nodes. Each has a bounded number of neighbours, and one pair of points in range proves an edge.
Unresolved pairs of dense buckets are split until their adjacent parts are small or out of range.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.snapshots import get_hourly_snapshots
from skyledger.functions import geo
from skyledger.functions.times import hour_start
from skyledger.functions.weather import is_raining, primary_condition
from skyledger.operators.components import connected_components
from skyledger.storage.folders import Location
from skyledger.storage.scratch import materialize, create_session_temp_folder


def detect_rain_systems(
    observations: DataFrame, radius_km: float = 30, crowd: int = 32
) -> DataFrame:
    """Return one row per rain system with its first and last hour, first place and size.

    A cell is a (place, hour) pair with rain. Cells at most ``radius_km`` apart, in the same or in
    consecutive hours, belong to the same system. Each cell is compared with at most ``crowd``
    others from any one bucket, which affects performance but not the result.
    """
    temp_dir = create_session_temp_folder(observations.sparkSession, "rain-systems")
    chord_km = geo.chord_length_km(radius_km)
    # Size the cubes so that their diagonal is just under the search radius.
    grid = geo.CubeGrid(0.999 * chord_km / math.sqrt(3))

    rain_observations = observations.filter(
        is_raining(primary_condition(F.col("weather"))["main"])
    )
    snapshots = get_hourly_snapshots(rain_observations).withColumn(
        "position", geo.to_cartesian(F.col("lat"), F.col("lon"))
    )
    bucket_id = F.col("hour") * grid.count + grid.cube_of(F.col("position"))
    cells = materialize(
        snapshots.withColumn("patch", bucket_id).drop("lat", "lon"), temp_dir
    )

    edges = _find_patch_edges(cells, chord_km, crowd, temp_dir)
    components = connected_components(edges, temp_dir).withColumnRenamed(
        "node", "patch"
    )
    system_id = F.coalesce("component", "patch")
    return _summarize_systems(
        cells.join(components, "patch", "left").withColumn("system", system_id)
    )


def _summarize_systems(cells: DataFrame) -> DataFrame:
    places = cells.groupBy("system", "place_id").agg(
        F.min("hour").alias("first"),
        F.max("hour").alias("last"),
        F.count("hour").alias("cells"),
    )
    systems = places.groupBy("system").agg(
        hour_start(F.min("first")).alias("first_hour"),
        F.min(F.struct("first", "place_id"))["place_id"].alias("first_place_id"),
        hour_start(F.max("last")).alias("last_hour"),
        F.count(F.lit(1)).alias("places"),
        F.sum("cells").alias("cells"),
    )
    return systems.drop("system")


def _find_patch_edges(
    cells: DataFrame, chord_km: float, crowd: int, temp_dir: Location
) -> DataFrame:
    """Find edges ``(a, b)`` between buckets by comparing their parts, ``near`` and ``far``."""
    points = cells.select("hour", F.col("patch").alias("part"), "position")
    pairs = _find_neighbouring_patches(_parts(points, "hour"), chord_km)
    edge_dfs = []
    left, right = F.col("near"), F.col("far")
    while True:
        pairs = materialize(
            pairs.filter(
                geo.boxes_partly_within_distance(left["box"], right["box"], chord_km)
            ),
            temp_dir,
        )
        is_confirmed = geo.is_within_distance(
            left["witness"], right["witness"], chord_km
        )
        confirmed_edges = pairs.filter(is_confirmed).select("a", "b")
        unresolved_pairs = pairs.join(confirmed_edges, ["a", "b"], "left_anti")
        is_dense = F.least(left["size"], right["size"]) > crowd
        edge_dfs += [
            confirmed_edges,
            _verify_pairs(points, unresolved_pairs.filter(~is_dense), chord_km),
        ]
        pairs = unresolved_pairs.filter(is_dense)
        if pairs.isEmpty():
            return reduce(DataFrame.unionByName, edge_dfs)

        points = materialize(_split_into_octants(points, pairs), temp_dir)
        octants = _parts(points, "parent")
        for side in ("near", "far"):
            pairs = pairs.withColumn("parent", F.col(side)["part"]).drop(side)
            pairs = pairs.join(octants.withColumnRenamed("whole", side), "parent").drop(
                "parent"
            )


def _parts(points: DataFrame, key: str) -> DataFrame:
    position = F.col("position")
    box = geo.bounding_box(position).alias("box")
    representative = F.min(position).alias("witness")
    summary = F.struct("part", box, representative, F.count("*").alias("size")).alias(
        "whole"
    )
    return points.groupBy(key, "part").agg(summary).drop("part")


def _find_neighbouring_patches(buckets: DataFrame, chord_km: float) -> DataFrame:
    # A bucket lies within one radius of its representative point, so linked points are within two.
    grid = geo.CubeGrid(4 * chord_km)
    summary = F.col("whole")
    later = buckets.select(
        "hour", grid.cube_of(summary["witness"]).alias("cube"), summary.alias("far")
    )
    cubes = grid.cubes_near(summary["box"], 2 * chord_km)
    earlier = buckets.withColumn("cube", F.explode(cubes)).select(
        F.explode(F.array("hour", F.col("hour") + 1)).alias("hour"),
        "cube",
        summary.alias("near"),
    )
    pairs = earlier.join(later.hint("shuffle_hash"), ["hour", "cube"])
    return pairs.selectExpr("near.part AS a", "far.part AS b", "near", "far").filter(
        "a < b"
    )


def _split_into_octants(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Assign each distinct position in the paired parts to an octant of its part's bounding box."""
    boxes = (
        pairs.select(F.inline(F.array("near", "far"))).select("part", "box").distinct()
    )
    position = F.col("position")
    low = F.col("box.low")
    high = F.col("box.high")
    in_upper_half = [
        position[axis] - low[axis] > high[axis] - position[axis] for axis in geo.AXES
    ]
    octant_id = F.xxhash64("part", *in_upper_half).alias("part")
    return (
        points.join(boxes, "part")
        .select(F.col("part").alias("parent"), octant_id, position)
        .distinct()
    )


def _verify_pairs(points: DataFrame, pairs: DataFrame, chord_km: float) -> DataFrame:
    """Return the pairs in which a point on one side is in range of a point on the other.

    Only points in range of the other part's bounding box are compared.
    """
    pairs = pairs.withColumn(
        "pair", F.struct("a", "b", F.array("near.part", "far.part"))
    )

    def get_candidate_points(side: str, other_side: str) -> DataFrame:
        members = pairs.withColumn("part", F.col(side)["part"]).join(points, "part")
        is_in_range = geo.boxes_partly_within_distance(
            geo.point_bounding_box(F.col("position")),
            F.col(other_side)["box"],
            chord_km,
        )
        return (
            members.filter(is_in_range)
            .select("pair", "position")
            .distinct()
            .alias(side)
        )

    is_edge = geo.is_within_distance(
        F.col("near.position"), F.col("far.position"), chord_km
    )
    same_pair = F.col("near.pair") == F.col("far.pair")
    # A semi join stops at the first match for each cell.
    matched = get_candidate_points("near", "far").join(
        get_candidate_points("far", "near"), [same_pair, is_edge], "left_semi"
    )
    return matched.select("pair.a", "pair.b")
