"""Gap detection and hourly resampling for each place's time series.

Readings must have non-null timestamps. Per-place windows process at most one row per hour.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import (
    HOUR,
    floor_divide,
    epoch_hour,
    hour_start,
    to_micros,
    micros_between,
)
from skyledger.schemas import LOCATION_KEY


def find_polling_gaps(readings: DataFrame) -> DataFrame:
    """Return the ranges of consecutive clock hours in which a place has no readings.

    Readings are expected from a place's first hour up to the latest hour across all places. A gap
    that extends to that hour is ``ongoing``: the place has stopped reporting.
    """
    hours = readings.select(
        *LOCATION_KEY, epoch_hour(F.col("extracted_at")).alias("hour")
    ).distinct()
    next_hour = F.lead("hour").over(Window.partitionBy(*LOCATION_KEY).orderBy("hour"))
    intervals = hours.withColumn("next_hour", next_hour)

    is_ongoing = F.col("next_hour").isNull()
    # Derive this from each place's last hour to reuse the shuffles above.
    latest_hour = intervals.filter(is_ongoing).select(F.max("hour")).scalar()
    gap_start = F.col("hour") + 1
    gap_end = F.coalesce(F.col("next_hour") - 1, latest_hour)
    return intervals.filter(gap_start <= gap_end).select(
        *LOCATION_KEY,
        hour_start(gap_start).alias("first_missing_hour"),
        hour_start(gap_end).alias("last_missing_hour"),
        (gap_end - gap_start + 1).alias("missing_hours"),
        is_ongoing.alias("ongoing"),
    )


def interpolate_hourly_series(
    readings: DataFrame, max_gap: timedelta = 6 * HOUR
) -> DataFrame:
    """Resample temperature and humidity to hour boundaries using linear interpolation.

    Hours in a gap longer than ``max_gap`` are omitted. Only the first and last readings of a clock
    hour can be adjacent to an hour boundary, so the rest are aggregated away before sorting.
    """
    reading = F.struct("extracted_at", "temp_c", "humidity", "weather_main")
    hours = readings.groupBy(
        epoch_hour(F.col("extracted_at")).alias("hour"), *LOCATION_KEY
    ).agg(F.min(reading).alias("after"), F.max(reading).alias("last"))
    place_window = Window.partitionBy(*LOCATION_KEY).orderBy("hour")
    intervals = hours.withColumn("before", F.lag("last").over(place_window))

    before, after = F.col("before"), F.col("after")
    gap_micros = micros_between(before["extracted_at"], after["extracted_at"])
    spanned_hours = F.sequence(epoch_hour(before["extracted_at"]) + 1, F.col("hour"))
    starts_on_hour = after["extracted_at"] == hour_start(F.col("hour"))
    output_hours = F.when(gap_micros <= to_micros(max_gap), spanned_hours).when(
        starts_on_hour, F.array("hour")
    )

    is_exact = after["extracted_at"] == F.col("hour_start")
    points = (
        intervals.withColumn("whole_hour", F.explode(output_hours))
        .withColumn("hour_start", hour_start(F.col("whole_hour")))
        .withColumn("before", F.when(is_exact, after).otherwise(before))
    )
    elapsed_micros = micros_between(before["extracted_at"], F.col("hour_start"))
    fraction = F.when(is_exact, 0.0).otherwise(elapsed_micros / gap_micros)

    def interpolate(name: str) -> Column:
        start = before[name].cast("double")
        return (start + (after[name] - start) * fraction).alias(name)

    return points.select(
        *LOCATION_KEY,
        "hour_start",
        interpolate("temp_c"),
        interpolate("humidity"),
        before["weather_main"].alias("weather_main"),
        floor_divide(gap_micros, timedelta(seconds=1)).alias("gap_seconds"),
    )
