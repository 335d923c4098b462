"""Check each place's temperature against the exact median of its neighbours.

Joining every place to every neighbour is quadratic in a dense region. Instead, places are grouped
by hour and grid cube into spatial buckets (``patch``), whose neighbours are looked up once:

* *interior* neighbours are in range of the whole bucket and reduce to counts per temperature;
* *boundary* neighbours (``rim``) are in range of part of it; only they are checked per place.

A snapshot is near a bounded number of buckets, and only a few interior temperatures are median
candidates. A dense bucket is recursively halved along each axis, as in an octree. Each child
inherits the interior and reclassifies the boundary, which halves in size. For n places in one
region this takes about n * sqrt(n) distance checks instead of n * n, across many small buckets.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import geo
from skyledger.functions.times import hour_start
from skyledger.storage.scratch import materialize, create_session_temp_folder

# Bucket side lengths, from 16 km down to 16 m.
_PATCH_KM, *_FINER_PATCHES_KM = (16 / 2**depth for depth in range(11))

_PATCH_KEYS = ["hour", "patch"]


def check_neighbour_temperatures(
    snapshots: DataFrame,
    radius_km: float = 50,
    min_neighbours: int = 3,
    tolerance: int = 5,
    crowd: int = 48,
) -> DataFrame:
    """Return each snapshot's neighbour count in that hour, neighbour median and outlier flag.

    The median and flag are null with fewer than ``min_neighbours`` neighbours. Buckets with more
    than ``crowd`` places are split, which affects performance but not the result.
    """
    position = geo.to_cartesian(F.col("lat"), F.col("lon")).alias("position")
    places = snapshots.select("place_id", "hour", "temp_c", position)
    middle_values = _compute_middle_values_by_patch(
        places, geo.chord_length_km(radius_km), crowd
    )

    # The neighbourhood includes the place itself; excluding it shifts higher values down one rank.
    own_temp = F.col("temp_c")
    neighbour_count = F.col("size") - 1
    first, second, third = (F.col(f"middle_{offset}") for offset in range(3))
    lower = F.when(first < own_temp, first).otherwise(second)
    upper = (
        F.when(neighbour_count % 2 == 1, lower)
        .when(second < own_temp, second)
        .otherwise(third)
    )

    def evaluate_as_decimal(
        expression: Callable[[Column, Column, Column], Column],
    ) -> Column:
        exact = expression(
            *[value.try_cast("decimal(34,20)") for value in (own_temp, lower, upper)]
        )
        overflow_fallback = expression(own_temp, lower, upper)
        return F.when(
            neighbour_count >= min_neighbours, F.coalesce(exact, overflow_fallback)
        )

    return middle_values.select(
        "place_id",
        hour_start(F.col("hour")).alias("hour_start"),
        own_temp,
        neighbour_count.alias("neighbours"),
        evaluate_as_decimal(lambda _, lo, hi: (lo + hi).cast("double") / 2).alias(
            "neighbour_temp_c"
        ),
        evaluate_as_decimal(
            lambda t, lo, hi: F.abs((t - lo) + (t - hi)) > 2 * tolerance
        ).alias("is_suspect"),
    )


def _compute_middle_values_by_patch(
    places: DataFrame, chord_km: float, crowd: int
) -> DataFrame:
    """Compute middle values for sparse buckets and split dense ones until all are processed."""
    temp_dir = create_session_temp_folder(places.sparkSession, "neighbours")
    position = F.col("position")

    def assign_buckets(df: DataFrame, side_km: float) -> DataFrame:
        bucket_id = geo.CubeGrid(side_km).cube_of(position)
        return materialize(df.withColumn("patch", bucket_id), temp_dir)

    def summarize_buckets(df: DataFrame, *keys: str) -> DataFrame:
        box = geo.bounding_box(position)
        is_dense = (F.count("*") > crowd) & (box["low"] != box["high"])
        boxes = df.groupBy(*keys).agg(box.alias("box"), is_dense.alias("is_crowded"))
        return materialize(boxes, temp_dir)

    places = assign_buckets(places, _PATCH_KM)
    buckets = summarize_buckets(places, *_PATCH_KEYS)
    histogram, results = (
        _build_neighbour_histogram(
            _join_candidate_places(places, buckets, chord_km), chord_km
        ),
        [],
    )
    for side_km in _FINER_PATCHES_KM:
        dense_buckets = buckets.filter("is_crowded")
        if dense_buckets.isEmpty():
            break
        histogram = materialize(histogram, temp_dir)
        sparse_inputs = [
            df.join(dense_buckets, _PATCH_KEYS, "left_anti")
            for df in (places, histogram)
        ]
        results.append(_compute_middle_values(*sparse_inputs, chord_km))

        places = places.join(dense_buckets, _PATCH_KEYS, "left_semi").withColumn(
            "parent", F.col("patch")
        )
        places = assign_buckets(places, side_km)
        buckets = summarize_buckets(places, "parent", *_PATCH_KEYS)
        parent_histogram = histogram.withColumnRenamed("patch", "parent")
        histogram = _build_neighbour_histogram(
            parent_histogram.join(buckets, ["hour", "parent"]), chord_km
        )
    return reduce(
        DataFrame.unionByName,
        results,
        _compute_middle_values(places, histogram, chord_km),
    )


def _join_candidate_places(
    places: DataFrame, buckets: DataFrame, chord_km: float
) -> DataFrame:
    """Join each bucket to nearby places, initially treating them all as boundary neighbours."""
    grid = geo.CubeGrid(2 * chord_km)
    position = F.col("position")
    cubes = grid.cubes_near(geo.point_bounding_box(position), chord_km + _PATCH_KM)
    candidates = places.select(
        "hour",
        F.explode(cubes).alias("cube"),
        F.col("temp_c").alias("level"),
        position.alias("rim"),
        F.lit(1).alias("count"),
    )
    buckets = buckets.withColumn("cube", grid.cube_of(F.col("box.low")))
    return candidates.join(buckets, ["hour", "cube"])


def _build_neighbour_histogram(candidates: DataFrame, chord_km: float) -> DataFrame:
    """Count in-range snapshots by bucket, temperature (``level``) and boundary position (``rim``)."""
    boundary_pos, box = F.col("rim"), F.col("box")
    in_range = candidates.filter(
        boundary_pos.isNull()
        | geo.boxes_partly_within_distance(
            box, geo.point_bounding_box(boundary_pos), chord_km
        )
    )
    new_boundary_pos = F.when(
        ~geo.boxes_fully_within_distance(
            box, geo.point_bounding_box(boundary_pos), chord_km
        ),
        boundary_pos,
    ).alias("rim")
    counts = in_range.groupBy(*_PATCH_KEYS, "level", new_boundary_pos).agg(
        F.sum("count").alias("count")
    )
    return _collapse_histogram_tails(counts)


def _collapse_histogram_tails(histogram: DataFrame) -> DataFrame:
    """Merge bins too low or too high to be a median, whichever boundary neighbours are in range."""
    count = F.col("count")
    is_interior = F.col("rim").isNull()
    interior_count = F.when(is_interior, count).otherwise(0)
    ordered_window = Window.partitionBy(*_PATCH_KEYS).orderBy("level")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    interior_total = F.sum(interior_count).over(full_window)
    total = F.sum(count).over(full_window)
    interior_cumsum = F.sum(interior_count).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    bin_value = (
        F.when(interior_cumsum < F.floor(interior_total - total / 2), float("-inf"))
        .when(interior_cumsum - interior_count >= F.floor(total / 2) + 2, float("inf"))
        .otherwise(F.col("level"))
    )
    grouped = histogram.withColumn("level", bin_value).groupBy(
        *_PATCH_KEYS, "level", "rim"
    )
    return grouped.agg(F.sum(count).alias("count"))


def _compute_middle_values(
    snapshots: DataFrame, histogram: DataFrame, chord_km: float
) -> DataFrame:
    """Return each snapshot's neighbourhood ``size`` and three values from rank ``size // 2`` up."""
    snapshot_keys = [*_PATCH_KEYS, "place_id", "temp_c"]
    boundary_pos = F.col("rim")
    temp_counts = (
        snapshots.join(histogram.hint("merge"), _PATCH_KEYS)
        .filter(
            boundary_pos.isNull()
            | geo.is_within_distance(F.col("position"), boundary_pos, chord_km)
        )
        .groupBy(*snapshot_keys, "level")
        .agg(F.sum("count").alias("count"))
    )
    ordered_window = Window.partitionBy(*snapshot_keys).orderBy("level")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count = F.sum("count")
    ranked = temp_counts.withColumns(
        {"rank": count.over(ordered_window), "size": count.over(full_window)}
    )
    offset_from_middle = F.col("rank") - F.floor(F.col("size") / 2)
    middle_values = [
        F.min(F.when(offset_from_middle >= offset, F.col("level"))).alias(
            f"middle_{offset}"
        )
        for offset in range(3)
    ]
    return ranked.groupBy(*snapshot_keys, "size").agg(*middle_values)
