"""The seven summary measures, computed from partial aggregates that can be rolled up."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import mean_from_hundredths, to_hundredths
from skyledger.operators.cleaning import clean_readings
from skyledger.schemas import READING_SCHEMA, SUMMARY_KEY
from skyledger.session import built_once

# Maps each measure to its source column in the readings.
MEASURE_SOURCE_COLUMNS = {
    "avg_temp_c": "temp_c",
    "max_temp_c": "temp_c",
    "min_temp_c": "temp_c",
    "avg_humidity": "humidity",
    "avg_wind_speed": "wind_speed",
    "rainy_readings": "is_raining",
    "total_readings": "city",
}


@built_once
def totals() -> list[Column]:
    """Return the partial aggregates of readings that :func:`measures` requires."""
    temp_c = F.col("temp_c")
    humidity = F.col("humidity")
    wind_speed = F.col("wind_speed")
    return [
        F.max(temp_c).alias("max_temp_c"),
        F.min(temp_c).alias("min_temp_c"),
        F.sum(to_hundredths(temp_c)).alias("temp_total"),
        F.count(temp_c).alias("temp_count"),
        F.sum(to_hundredths(humidity)).alias("humidity_total"),
        F.count(humidity).alias("humidity_count"),
        F.sum(to_hundredths(wind_speed)).alias("wind_total"),
        F.count(wind_speed).alias("wind_count"),
        # A sum is null when all flags are null; a count would return 0 and imply a dry day.
        F.sum(F.col("is_raining").cast("long")).alias("rainy_readings"),
        F.count(F.lit(1)).alias("total_readings"),
    ]


@built_once
def merged_totals() -> list[Column]:
    """Return aggregates that roll up the :func:`totals` of several groups."""
    sum_cols = [
        f"{m}_{stat}"
        for m in ("temp", "humidity", "wind")
        for stat in ("total", "count")
    ]
    return [
        F.max("max_temp_c").alias("max_temp_c"),
        F.min("min_temp_c").alias("min_temp_c"),
        *[
            F.sum(name).alias(name)
            for name in (*sum_cols, "rainy_readings", "total_readings")
        ],
    ]


@built_once
def measures() -> list[Column]:
    """Return expressions that compute the summary measures from a group's :func:`totals`."""

    def mean(measure: str) -> Column:
        return mean_from_hundredths(
            F.col(f"{measure}_total"), F.col(f"{measure}_count")
        )

    return [
        mean("temp").alias("avg_temp_c"),
        F.col("max_temp_c").cast("double"),
        F.col("min_temp_c").cast("double"),
        mean("humidity").alias("avg_humidity"),
        mean("wind").alias("avg_wind_speed"),
        F.col("rainy_readings"),
        F.col("total_readings"),
    ]


def daily_summary(readings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate temperature, humidity, wind and rain by location, UTC date and ``within``."""
    group_cols = [*within, *SUMMARY_KEY]
    return readings.groupBy(*group_cols).agg(*totals()).select(*group_cols, *measures())


def summarize_flat(
    flat_df: DataFrame, measure_names: Sequence[str] = tuple(MEASURE_SOURCE_COLUMNS)
) -> DataFrame:
    """Clean and summarize flattened rows, pruning columns not needed for ``measure_names``."""
    required = {
        *SUMMARY_KEY,
        *[MEASURE_SOURCE_COLUMNS[measure] for measure in measure_names],
    }
    null_cols = {
        f.name: F.lit(None).cast(f.dataType)
        for f in READING_SCHEMA
        if f.name not in required
    }
    readings = clean_readings(flat_df, columns=sorted(required)).withColumns(null_cols)
    return daily_summary(readings).select(*SUMMARY_KEY, *measure_names)
