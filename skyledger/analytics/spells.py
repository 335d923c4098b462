"""Heat spell and rain spell detection for readings with a non-null timestamp."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR
from skyledger.operators.sequences import DEFAULT_TIME_BUCKET, stretches
from skyledger.operators.spread import materialize_in_chunks
from skyledger.schemas import LOCATION_KEY


def detect_heat_spells(
    readings: DataFrame, threshold: float = 27, min_days: int = 3
) -> DataFrame:
    """Find spells of ``min_days`` or more consecutive days with heat index >= ``threshold``."""
    # Negate the heat index so that min() picks the highest value, with ties going to the earliest.
    peak = F.struct((-F.col("heat_index")).alias("coolness"), "extracted_at")
    hot_days = (
        readings.filter(F.col("heat_index") >= threshold)
        .groupBy(*LOCATION_KEY, "ingested_date")
        .agg(F.min(peak).alias("peak"))
    )
    # Gaps and islands: date minus row number is constant across consecutive dates.
    row_number = F.row_number().over(
        Window.partitionBy(*LOCATION_KEY).orderBy("ingested_date")
    )
    spells = (
        hot_days.withColumn("spell", F.unix_date("ingested_date") - row_number)
        .groupBy(*LOCATION_KEY, "spell")
        .agg(
            F.min("ingested_date").alias("first_date"),
            F.max("ingested_date").alias("last_date"),
            F.count(F.lit(1)).cast("int").alias("days"),
            (-F.min("peak")["coolness"]).alias("peak_heat_index"),
            F.min("peak")["extracted_at"].alias("peak_at"),
        )
    )
    return spells.filter(F.col("days") >= min_days).drop("spell")


def rain_spells(
    readings: DataFrame,
    max_gap: timedelta = 2 * HOUR,
    slice_length: timedelta = DEFAULT_TIME_BUCKET,
) -> DataFrame:
    """Sessionize rainy readings into spells, split by a dry reading or a gap over ``max_gap``."""
    is_thunder = F.col("weather_main") == "Thunderstorm"
    measures = {
        "thunder_readings": (F.sum, is_thunder.cast("int")),
        "min_visibility": (F.min, F.col("visibility")),
    }
    valid_readings = materialize_in_chunks(
        readings.filter(F.col("is_raining").isNotNull())
    )
    all_spells = stretches(
        valid_readings, "is_raining", max_gap, measures, slice_length
    )
    # Filter out dry spells only after sessionizing, because they separate the rainy ones.
    return all_spells.filter("is_raining").drop("is_raining")
