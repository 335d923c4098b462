"""Detect faulty or anomalous temperatures in readings with non-null timestamps."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import to_hundredths
from skyledger.functions.times import HOUR, to_micros, micros_between, epoch_period
from skyledger.functions.weather import PLAUSIBLE_TEMP_C
from skyledger.operators.keys import join_null_safe
from skyledger.operators.sequences import (
    DEFAULT_TIME_BUCKET,
    stretches,
    filter_by_adjacent_readings,
)
from skyledger.operators.spread import (
    materialize_and_count,
    materialize_in_chunks,
    estimate_task_count,
)
from skyledger.schemas import LOCATION_KEY
from skyledger.storage.scratch import materialize

# A spike differs by more than the threshold from both adjacent readings, each within the max gap.
SPIKE_THRESHOLD_DEGREES = 10
SPIKE_MAX_GAP = 2 * HOUR

# A stuck sensor repeats one value for at least this many readings and at least this long.
STUCK_MIN_READINGS = 6
STUCK_MIN_DURATION = 6 * HOUR

# Stuck-sensor detection holds three copies of each row: one in a sort and two in hash tables.
_STUCK_COPIES = 3

_OUTPUT_COLUMNS = ("city", "extracted_at", "country", "temp_c")


def suspect_temperatures(
    readings: DataFrame, slice_length: timedelta = DEFAULT_TIME_BUCKET
) -> DataFrame:
    """Return readings whose temperature is ``out_of_range``, an isolated ``spike`` or ``stuck``.

    Each place's full series is sorted once to find both spikes and readings equal to an adjacent
    reading, which are the only candidates for stuck-sensor detection.
    """
    readings, reading_count = materialize_and_count(readings.select(*_OUTPUT_COLUMNS))
    is_plausible = F.col("temp_c").between(*PLAUSIBLE_TEMP_C)
    candidates = _find_spikes_and_repeats(
        readings.filter(is_plausible), reading_count, slice_length
    )
    candidates, candidate_count = materialize_and_count(candidates)

    def with_reason(df: DataFrame, reason: str) -> DataFrame:
        return df.select(*_OUTPUT_COLUMNS, F.lit(reason).alias("reason"))

    return (
        with_reason(readings.filter(~is_plausible), "out_of_range")
        .unionByName(with_reason(_filter_spikes(candidates), "spike"))
        .unionByName(
            with_reason(
                _find_stuck_readings(candidates, candidate_count, slice_length), "stuck"
            )
        )
    )


def detect_temperature_anomalies(
    readings: DataFrame, threshold_c: float = 8, min_days: int = 7
) -> DataFrame:
    """Return readings at least ``threshold_c`` from their place's median for that hour of day.

    Medians are exact and computed from counts per temperature and date, so group size depends on
    the number of distinct values rather than the polling frequency. A place polled hourly has one
    count row per reading, so the number of partitions scales with the number of readings.
    """
    group_keys = [*LOCATION_KEY, "hour_of_day"]
    readings = materialize_in_chunks(readings.select(*_OUTPUT_COLUMNS, "ingested_date"))
    num_partitions = estimate_task_count(readings.sparkSession, readings.count())
    readings = readings.withColumns(
        {"hour_of_day": F.hour("extracted_at"), "level": to_hundredths(F.col("temp_c"))}
    )
    bin_keys = [*group_keys, "level", "ingested_date"]
    counts = (
        readings.repartition(num_partitions, *bin_keys)
        .groupBy(*bin_keys)
        .count()
        .repartition(num_partitions, *group_keys)
    )

    ordered_window = Window.partitionBy(*group_keys).orderBy("level")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Negative below the group's median rank and positive above it.
    rank_offset = 2 * F.sum("count").over(ordered_window) - F.sum("count").over(
        full_window
    )
    temp_hundredths = F.col("level")
    middle_sum = F.min(F.when(F.col("lean") >= 0, temp_hundredths)) + F.min(
        F.when(F.col("lean") > 0, temp_hundredths)
    )
    baselines = (
        counts.withColumn("lean", rank_offset)
        .groupBy(*group_keys)
        .agg(
            (middle_sum / 2).alias("normal"),
            F.greatest(
                F.max(temp_hundredths) - middle_sum / 2,
                middle_sum / 2 - F.min(temp_hundredths),
            ).alias("widest"),
            F.count_distinct("ingested_date").alias("baseline_days"),
        )
    )

    threshold_hundredths = round(threshold_c * 100)
    has_enough_days = F.col("baseline_days") >= min_days
    baselines_with_anomalies = baselines.filter(
        has_enough_days & (F.col("widest") >= threshold_hundredths)
    )
    anomaly = temp_hundredths - F.col("normal")
    return (
        join_null_safe(readings, baselines_with_anomalies, group_keys)
        .filter(F.abs(anomaly) >= threshold_hundredths)
        .select(
            *_OUTPUT_COLUMNS,
            (F.col("normal") / 100).alias("normal_temp_c"),
            (anomaly / 100).alias("anomaly"),
            "baseline_days",
        )
    )


def _find_spikes_and_repeats(
    readings: DataFrame, row_count: int, slice_length: timedelta
) -> DataFrame:
    def temp_delta_from(neighbour: str) -> Column:
        gap_micros = F.abs(
            micros_between(F.col("extracted_at"), F.col(f"{neighbour}.extracted_at"))
        )
        delta = to_hundredths(F.col("temp_c")) - to_hundredths(
            F.col(f"{neighbour}.temp_c")
        )
        return F.when(gap_micros <= to_micros(SPIKE_MAX_GAP), delta)

    threshold = SPIKE_THRESHOLD_DEGREES * 100
    delta_previous = temp_delta_from("previous")
    delta_next = temp_delta_from("next")
    is_peak = (delta_previous > threshold) & (delta_next > threshold)
    is_dip = (delta_previous < -threshold) & (delta_next < -threshold)
    equals_previous = F.col("temp_c").eqNullSafe(F.col("previous.temp_c"))
    is_repeat = equals_previous | F.col("temp_c").eqNullSafe(F.col("next.temp_c"))
    is_candidate = is_repeat | is_peak | is_dip
    num_partitions = estimate_task_count(readings.sparkSession, row_count)
    return filter_by_adjacent_readings(
        readings, "temp_c", is_candidate, slice_length, tasks=num_partitions
    ).select(
        *readings.columns,
        is_repeat.alias("is_repeat"),
        (~equals_previous).alias("has_changed"),
    )


def _filter_spikes(candidates: DataFrame) -> DataFrame:
    return candidates.filter(~F.col("is_repeat"))


def _find_stuck_readings(
    candidates: DataFrame, row_count: int, slice_length: timedelta
) -> DataFrame:
    start = F.col("started_at")
    end = F.col("ended_at")
    extracted_at = F.col("extracted_at")
    repeats = candidates.filter("is_repeat")
    num_partitions = estimate_task_count(
        candidates.sparkSession, _STUCK_COPIES * row_count
    )
    runs = stretches(
        repeats,
        "temp_c",
        slice_length=slice_length,
        tasks=num_partitions,
        starts_anew=F.col("has_changed"),
    )
    long_runs = runs.filter(
        (F.col("readings") >= STUCK_MIN_READINGS)
        & (micros_between(start, end) >= to_micros(STUCK_MIN_DURATION))
    )
    # Every run lasts at least one period, so a reading matches at most two runs in this join.
    periods = F.sequence(
        epoch_period(start, STUCK_MIN_DURATION), epoch_period(end, STUCK_MIN_DURATION)
    )
    run_periods = materialize(
        long_runs.select(*LOCATION_KEY, start, end, F.explode(periods).alias("period"))
    )
    repeats = repeats.withColumn(
        "period", epoch_period(extracted_at, STUCK_MIN_DURATION)
    )
    return join_null_safe(repeats, run_periods, [*LOCATION_KEY, "period"]).filter(
        extracted_at.between(start, end)
    )
