"""Type 2 slowly changing dimension (SCD) of the place attributes that flattening discards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import parse_instant
from skyledger.operators.keys import keep_greatest
from skyledger.operators.sequences import stretches, filter_by_adjacent_readings
from skyledger.operators.spread import materialize_in_chunks

_PLACE_KEYS = ["place_id"]


def build_place_history(observations: DataFrame) -> DataFrame:
    """Return one row per run of a place's polls with the same name, country, position and time zone.

    Versions are ordered by poll time, not arrival time; ties go to the greatest attribute values.
    ``valid_to`` is the start of the place's next version, or null for the current version.
    """
    attributes = {
        "city": F.col("name"),
        "country": F.col("sys.country"),
        # Adding zero normalizes -0.0 to 0.0.
        "lat": F.col("coord.lat") + 0.0,
        "lon": F.col("coord.lon") + 0.0,
        "timezone": F.col("timezone"),
    }
    has_valid_coords = F.col("coord.lat").between(-90, 90) & F.col("coord.lon").between(
        -180, 180
    )
    polls = observations.filter(has_valid_coords).select(
        F.col("id").alias("place_id"),
        parse_instant(F.col("_extracted_at")).alias("extracted_at"),
        *[value.alias(name) for name, value in attributes.items()],
    )
    polls = keep_greatest(
        polls.dropna(), ["extracted_at", *_PLACE_KEYS], list(attributes)
    )
    polls = materialize_in_chunks(polls).withColumn(
        "description", F.struct(*attributes)
    )

    versions = stretches(polls, "description", place=_PLACE_KEYS)
    versions = materialize_in_chunks(
        versions.withColumnRenamed("started_at", "extracted_at")
    )
    return filter_by_adjacent_readings(
        versions, "readings", F.lit(True), place=_PLACE_KEYS
    ).select(
        "place_id",
        F.col("extracted_at").alias("valid_from"),
        F.col("next.extracted_at").alias("valid_to"),
        "description.*",
        F.col("readings").alias("polls"),
    )
