"""Skew-resistant window operations over each location's time-ordered readings.

A capital city can account for a third of all readings, so no window spans an entire location. Rows
are ordered within time buckets (the ``slice`` column). A second window then combines only the first
and last rows of each bucket, so its size depends on the time range rather than the data volume.
Results are independent of ``slice_length``.

Both shuffles scale their partition count with the input. Unless ``tasks`` is given, this triggers a
count of the readings, so materialize them first if they are expensive to compute.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR, to_micros, micros_between, epoch_period
from skyledger.operators.spread import estimate_task_count
from skyledger.schemas import LOCATION_KEY

# Runs are hourly, so a bucket holds about one run's readings for a location. Shorter buckets spread
# a skewed location over more tasks; longer ones leave fewer boundary rows to merge.
DEFAULT_TIME_BUCKET = HOUR

# An aggregate that can be applied to its own partial results, such as sum, min or max.
MergeableAggregate = Callable[[Column], Column]


def filter_by_adjacent_readings(
    readings: DataFrame,
    value_col: str,
    condition: Column,
    slice_length: timedelta = DEFAULT_TIME_BUCKET,
    place: Sequence[str] = LOCATION_KEY,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``previous`` and ``next`` columns and return the readings that satisfy ``condition``.

    The columns hold the timestamp and ``value_col`` of the location's adjacent readings, or null
    where there is no such reading.
    """
    tasks = tasks or estimate_task_count(readings.sparkSession, readings.count())
    point = F.struct("extracted_at", value_col)
    bucket_window = Window.partitionBy(*place, "slice").orderBy("extracted_at")
    bucketed = _repartition_by_time_bucket(
        readings, slice_length, place, tasks
    ).withColumns(
        {
            "previous": F.lag(point).over(bucket_window),
            "next": F.lead(point).over(bucket_window),
        }
    )
    is_interior = F.col("previous").isNotNull() & F.col("next").isNotNull()
    # Interior rows already have both neighbors, so each match gets its own window partition.
    interior_key = F.when(is_interior, F.col("extracted_at"))
    candidates = bucketed.filter(~is_interior | condition).withColumn(
        "alone", interior_key
    )
    boundary_window = Window.partitionBy(*place, "alone").orderBy("extracted_at")
    with_neighbors = candidates.repartition(tasks, *place, "alone").withColumns(
        {
            "previous": F.coalesce("previous", F.lag(point).over(boundary_window)),
            "next": F.coalesce("next", F.lead(point).over(boundary_window)),
        }
    )
    return with_neighbors.filter(condition).drop("slice", "alone")


def stretches(
    readings: DataFrame,
    state_col: str,
    max_gap: timedelta | None = None,
    measures: Mapping[str, tuple[MergeableAggregate, Column]] | None = None,
    slice_length: timedelta = DEFAULT_TIME_BUCKET,
    place: Sequence[str] = LOCATION_KEY,
    tasks: int | None = None,
    starts_anew: Column | None = None,
) -> DataFrame:
    """Group each location's consecutive readings with the same non-null state (gaps and islands).

    A gap longer than ``max_gap`` also ends a sequence. Each output row has the location key,
    ``state_col``, ``started_at``, ``ended_at``, ``readings`` and each of ``measures``.

    A reading for which ``starts_anew`` is true always starts a new sequence. This keeps two
    sequences separate when the readings between them were filtered out.
    """
    timestamp = F.col("extracted_at")
    measures = {
        "started_at": (F.min, timestamp),
        "ended_at": (F.max, timestamp),
        "readings": (F.sum, F.lit(1)),
        **(measures or {}),
    }
    if starts_anew is not None:
        measures["starts_anew"] = (F.bool_or, starts_anew)
    agg_exprs = [F.min(state_col).alias(state_col)]
    agg_exprs += [
        agg_fn(F.col(name)).alias(name) for name, (agg_fn, _) in measures.items()
    ]

    def sequence_number(window: WindowSpec, is_adjacent: Column) -> Column:
        is_continuation = is_adjacent & (
            F.col(state_col) == F.lag(state_col).over(window)
        )
        if max_gap is not None:
            gap = micros_between(F.lag("ended_at").over(window), F.col("started_at"))
            is_continuation &= gap <= to_micros(max_gap)
        if starts_anew is not None:
            is_continuation &= ~F.col("starts_anew")
        return running_count(~F.coalesce(is_continuation, F.lit(False)), window)

    tasks = tasks or estimate_task_count(readings.sparkSession, readings.count())
    bucketed = _repartition_by_time_bucket(readings, slice_length, place, tasks).select(
        *place,
        "slice",
        state_col,
        *[expr.alias(name) for name, (_, expr) in measures.items()]
    )
    bucket_window = Window.partitionBy(*place, "slice").orderBy("started_at")
    at_edge = (
        F.lag(state_col).over(bucket_window).isNull()
        | F.lead(state_col).over(bucket_window).isNull()
    )
    segments = (
        bucketed.withColumns(
            {"piece": sequence_number(bucket_window, F.lit(True)), "at_edge": at_edge}
        )
        .groupBy(*place, "slice", "piece")
        .agg(*agg_exprs, F.bool_or("at_edge").alias("at_edge"))
        .withColumn("inner_piece", F.when(~F.col("at_edge"), F.col("started_at")))
    )
    # Only a bucket's last segment and a later bucket's first can merge; others are not adjacent.
    boundary_window = Window.partitionBy(*place, "inner_piece").orderBy("started_at")
    crosses_buckets = F.col("slice") != F.lag("slice").over(boundary_window)
    return (
        segments.repartition(tasks, *place, "inner_piece")
        .withColumn("stretch", sequence_number(boundary_window, crosses_buckets))
        .groupBy(*place, "inner_piece", "stretch")
        .agg(*agg_exprs)
        .drop("inner_piece", "stretch", "starts_anew")
    )


def running_count(condition: Column, window: WindowSpec) -> Column:
    """Count the window's rows that satisfy ``condition``, up to and including the current row."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.count_if(condition).over(cumulative_window)


def _repartition_by_time_bucket(
    readings: DataFrame, slice_length: timedelta, place: Sequence[str], tasks: int
) -> DataFrame:
    time_bucket = epoch_period(F.col("extracted_at"), slice_length)
    return readings.withColumn("slice", time_bucket).repartition(tasks, *place, "slice")
