"""Hourly snapshots of each place's latest position and values, used by the spatial reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import is_finite
from skyledger.functions.times import epoch_hour, parse_instant
from skyledger.operators.keys import keep_greatest


def get_hourly_snapshots(observations: DataFrame, **value_cols: Column) -> DataFrame:
    """Return the latest poll per ``place_id`` and ``hour``, with ``value_cols``, ``lat`` and ``lon``.

    Observations with a null id, an unparseable timestamp or invalid coordinates are dropped.
    """
    polls = observations.filter(
        F.col("id").isNotNull()
        & F.col("coord.lat").between(-90, 90)
        & F.col("coord.lon").between(-180, 180)
    ).select(
        F.col("id").alias("place_id"),
        parse_instant(F.col("_extracted_at")).alias("polled_at"),
        *[value.alias(name) for name, value in value_cols.items()],
        "coord.lat",
        "coord.lon",
    )
    polled_at = F.col("polled_at")
    valid_polls = polls.filter(polled_at.isNotNull()).withColumn(
        "hour", epoch_hour(polled_at)
    )
    latest = keep_greatest(
        valid_polls, ["place_id", "hour"], ["polled_at", *value_cols, "lat", "lon"]
    )
    return latest.drop("polled_at")


def get_temperature_snapshots(observations: DataFrame) -> DataFrame:
    """Apply :func:`get_hourly_snapshots` to polls with a finite temperature, output as ``temp_c``."""
    temp_c = F.col("main.temp")
    return get_hourly_snapshots(observations.filter(is_finite(temp_c)), temp_c=temp_c)
