"""Rolling 24-hour metrics for every reading, computed in linear time.

A sliding window frame would put each location in a single task and re-aggregate the frame for every
row, which is quadratic for a skewed location. Instead, time is bucketed into slices, and the 24
hours before a reading are split into three parts:

* the readings in its own slice, up to and including itself;
* the full slices in between, pre-aggregated to one row per slice;
* the unexpired readings in the slice one day earlier.

Each part is shuffled to the reading's slice as events. One forward and one backward running
aggregate within the slice then produce the metrics for every reading.

Only skewed locations need short slices. The rest would have more per-slice aggregates than
readings, so they use one-day slices, which leaves no slices in between.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.numbers import mean_from_hundredths, to_hundredths
from skyledger.functions.times import DAY, HOUR, floor_divide, to_micros, epoch_period
from skyledger.operators.keys import join_null_safe
from skyledger.operators.sequences import DEFAULT_TIME_BUCKET
from skyledger.operators.spread import materialize_in_chunks, estimate_task_count
from skyledger.schemas import LOCATION_KEY
from skyledger.storage.scratch import materialize

# Pressure tendency is measured against the latest reading whose age is within this range.
TENDENCY_LOOKBACK_RANGE = (3 * HOUR, 5 * HOUR)

# A location is treated as skewed if it has more readings than this on any day.
DAILY_SKEW_THRESHOLD = 2000

# Event kinds, in processing order for events with the same timestamp.
_CARRIED_IN, _EXPIRES, _OLD_ENOUGH, _ARRIVES = range(4)

# Offsets at which a reading enters the window, becomes a pressure baseline, and expires.
_EVENT_OFFSETS = {
    _ARRIVES: timedelta(),
    _OLD_ENOUGH: TENDENCY_LOOKBACK_RANGE[0],
    _EXPIRES: DAY,
}
_PRESSURE_VALIDITY_PERIOD = TENDENCY_LOOKBACK_RANGE[1] - TENDENCY_LOOKBACK_RANGE[0]

_MEASURE_COLUMNS = ("temp_c", "is_raining", "pressure")
_AGG_FUNCTIONS = {
    "count": F.sum,
    "rainy": F.sum,
    "temp_total": F.sum,
    "low": F.min,
    "high": F.max,
}


def rolling_day_measures(
    readings: DataFrame,
    slice_length: timedelta = DEFAULT_TIME_BUCKET,
    busy_day: int = DAILY_SKEW_THRESHOLD,
) -> DataFrame:
    """Compute each timestamped reading's 24-hour metrics and 3-hour pressure change by location.

    Locations with more than ``busy_day`` readings on any day are bucketed by ``slice_length``.
    Both parameters only tune performance and do not affect the results.
    """
    if DAY % slice_length or slice_length == DAY:
        raise ValueError("the slice length must divide a day into two or more parts")
    readings = materialize_in_chunks(
        readings.select(*LOCATION_KEY, "extracted_at", *_MEASURE_COLUMNS)
    )
    num_partitions = estimate_task_count(
        readings.sparkSession, len(_EVENT_OFFSETS) * readings.count()
    )
    events = _aggregate_events_by_slice(
        _with_skew_flag(readings, busy_day), slice_length, num_partitions
    )

    kind, event_time = F.col("kind"), F.col("at")
    window = Window.partitionBy(*LOCATION_KEY, "slice").rowsBetween(
        Window.unboundedPreceding, 0
    )
    forward_window = window.orderBy(event_time, kind)
    backward_window = window.orderBy(event_time.desc(), kind.desc())
    recent_aggs = _conditional_aggregates(
        kind.isin(_CARRIED_IN, _ARRIVES)
    ) | _latest_lagged_pressure(kind != _ARRIVES)
    partial_totals = (
        events.withColumns(
            _running_aggregates(recent_aggs, forward_window, prefix="recent")
        )
        .filter(kind.isin(_EXPIRES, _ARRIVES))
        .withColumns(
            _running_aggregates(
                _conditional_aggregates(kind == _EXPIRES), backward_window, prefix="old"
            )
        )
        .filter(kind == _ARRIVES)
    )

    def sum_partials(name: str) -> Column:
        return F.col(f"recent_{name}") + F.coalesce(F.col(f"old_{name}"), F.lit(0))

    is_baseline_valid = event_time - F.col("recent_old_since") <= to_micros(
        _PRESSURE_VALIDITY_PERIOD
    )
    pressure_change = F.col("pressure") - F.col("recent_old_pressure")
    return partial_totals.select(
        "city",
        F.timestamp_micros(event_time).alias("extracted_at"),
        "country",
        sum_partials("count").alias("readings_24h"),
        sum_partials("rainy").alias("rainy_24h"),
        F.least("recent_low", "old_low").alias("min_temp_24h"),
        F.greatest("recent_high", "old_high").alias("max_temp_24h"),
        mean_from_hundredths(sum_partials("temp_total"), sum_partials("count")).alias(
            "avg_temp_24h"
        ),
        F.when(is_baseline_valid, pressure_change).alias("pressure_change_3h"),
    )


def _running_aggregates(
    aggs: dict[str, Column], window: WindowSpec, prefix: str
) -> dict[str, Column]:
    return {f"{prefix}_{name}": agg.over(window) for name, agg in aggs.items()}


def _conditional_aggregates(condition: Column) -> dict[str, Column]:
    return {
        name: agg_func(F.when(condition, F.col(name)))
        for name, agg_func in _AGG_FUNCTIONS.items()
    }


def _latest_lagged_pressure(condition: Column) -> dict[str, Column]:
    valid_from = F.when(condition, F.col("old_since"))
    return {
        "old_since": F.max(valid_from),
        "old_pressure": F.max_by("pressure", valid_from),
    }


def _with_skew_flag(readings: DataFrame, busy_day: int) -> DataFrame:
    daily_counts = readings.groupBy(
        *LOCATION_KEY, epoch_period(F.col("extracted_at"), DAY)
    ).count()
    skewed_keys = daily_counts.filter(F.col("count") > busy_day).select(
        *LOCATION_KEY, F.lit(True).alias("is_busy")
    )
    return join_null_safe(
        readings, materialize(skewed_keys.distinct()), LOCATION_KEY, "left"
    )


def _aggregate_events_by_slice(
    readings: DataFrame, slice_length: timedelta, num_partitions: int
) -> DataFrame:
    """Return all events with partial aggregates, deriving per-reading values after the shuffle."""
    reading_events = _explode_reading_events(readings, slice_length)
    reading_values = {
        "count": F.lit(1).cast("long"),
        "rainy": F.coalesce(F.col("is_raining").cast("long"), F.lit(0)),
        "temp_total": to_hundredths(F.col("temp_c")),
        "low": F.col("temp_c"),
        "high": F.col("temp_c"),
        "old_since": F.when(F.col("kind") == _OLD_ENOUGH, F.col("at")),
        "pressure": F.col("pressure").cast("long"),
    }
    carryover_events = _build_carryover_events(
        reading_events.filter("is_busy").withColumns(reading_values), slice_length
    )
    events = reading_events.drop("is_busy").unionByName(
        carryover_events, allowMissingColumns=True
    )
    is_reading_event = F.col("kind") != _CARRIED_IN
    partial_aggs = {
        name: F.when(is_reading_event, value).otherwise(F.col("carried")[name])
        for name, value in reading_values.items()
    }
    return events.repartition(num_partitions, *LOCATION_KEY, "slice").withColumns(
        partial_aggs
    )


def _explode_reading_events(readings: DataFrame, slice_length: timedelta) -> DataFrame:
    """Explode readings into events by slice, keeping only the values each event kind needs."""
    polled_at = F.unix_micros("extracted_at")
    event_structs = [
        F.struct(F.lit(kind).alias("kind"), (polled_at + to_micros(offset)).alias("at"))
        for kind, offset in _EVENT_OFFSETS.items()
    ]
    events = readings.select("*", F.inline(F.array(*event_structs)))
    kind = F.col("kind")
    event_time = F.col("at")
    pressure = F.col("pressure")
    is_baseline = kind == _OLD_ENOUGH
    # One-day slices get no carryover, so a baseline valid past midnight is emitted for both days.
    valid_until = F.when(
        is_baseline, event_time + to_micros(_PRESSURE_VALIDITY_PERIOD)
    ).otherwise(event_time)
    days = F.sequence(floor_divide(event_time, DAY), floor_divide(valid_until, DAY))
    slices = F.when(
        F.col("is_busy"), F.array(floor_divide(event_time, slice_length))
    ).otherwise(days)
    return events.filter(~is_baseline | pressure.isNotNull()).select(
        *LOCATION_KEY,
        "is_busy",
        F.explode(slices).alias("slice"),
        kind,
        event_time,
        F.when(~is_baseline, F.col("temp_c")).alias("temp_c"),
        F.when(~is_baseline, F.col("is_raining")).alias("is_raining"),
        F.when(kind != _EXPIRES, pressure).alias("pressure"),
    )


def _build_carryover_events(events: DataFrame, slice_length: timedelta) -> DataFrame:
    """Build two events at each slice's start that summarize the slices less than a day before it.

    One covers the earlier slices of the same day, the other the later slices of the previous day.
    Both are running aggregates, so the cost stays linear regardless of slice length.
    """

    def build_aggregates(
        measure_filter: Column, baseline_filter: Column
    ) -> dict[str, Column]:
        baseline = _latest_lagged_pressure(baseline_filter)
        return _conditional_aggregates(measure_filter) | {
            "old_since": baseline["old_since"],
            "pressure": baseline["old_pressure"],
        }

    kind = F.col("kind")
    slice_aggs = build_aggregates(kind == _ARRIVES, kind == _OLD_ENOUGH)
    slices = events.filter(kind != _EXPIRES).groupBy(*LOCATION_KEY, "slice")
    slices = slices.agg(*[agg.alias(name) for name, agg in slice_aggs.items()])
    shifts = F.explode(F.lit([0, DAY // slice_length]))
    replicated = slices.withColumn("shift", shifts).withColumn(
        "slice", F.col("slice") + F.col("shift")
    )
    replicated = replicated.withColumn("at", F.col("slice") * to_micros(slice_length))
    replicated = replicated.withColumn("day", floor_divide(F.col("at"), DAY))
    is_same_day = F.col("shift") == 0

    def aggregate_preceding(condition: Column, order: Column) -> Column:
        day_window = Window.partitionBy(*LOCATION_KEY, "day").orderBy(order)
        preceding_window = day_window.rangeBetween(Window.unboundedPreceding, -1)
        aggs = build_aggregates(condition, condition)
        return F.struct(
            *[agg.over(preceding_window).alias(name) for name, agg in aggs.items()]
        )

    partial_aggs = F.array(
        aggregate_preceding(is_same_day, F.asc("slice")),
        aggregate_preceding(~is_same_day, F.desc("slice")),
    )
    carryover = replicated.withColumns(
        {"parts": partial_aggs, "kind": F.lit(_CARRIED_IN)}
    ).filter(is_same_day)
    return carryover.select(
        *LOCATION_KEY, "slice", "kind", "at", F.explode("parts").alias("carried")
    )
