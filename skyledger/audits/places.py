"""Audits of how the service's place IDs and measurements map to stored city names and polls."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import finite_or_null
from skyledger.functions.times import (
    HOUR,
    MEASUREMENT_EPOCH_RANGE,
    floor_divide,
    micros_between,
    parse_instant,
)
from skyledger.storage.scratch import materialize


def find_city_name_collisions(observations: DataFrame) -> DataFrame:
    """Find place IDs that share a city name, which causes key collisions in the serving tables.

    ``shared_days`` counts the dates on which a place and another with the same name were both
    polled. Per-name counts are joined back, so a name with many IDs is never joined pairwise or
    held in a single task.
    """
    poll_date = parse_instant(F.col("_extracted_at")).cast("date")
    daily_counts = materialize(
        observations.filter(F.col("name").isNotNull() & F.col("id").isNotNull())
        .withColumnsRenamed({"name": "city", "id": "place_id"})
        .groupBy("city", "place_id", "sys.country", poll_date.alias("date"))
        .count()
    )
    place_key = ["city", "place_id"]
    id_count = F.count_distinct("place_id")

    ids_per_name = daily_counts.groupBy("city").agg(id_count.alias("namesakes"))
    shared_names = ids_per_name.filter(F.col("namesakes") > 1)
    country_counts = daily_counts.groupBy(*place_key, "country").agg(
        (-F.sum("count")).alias("rarity")
    )
    most_frequent = F.min(
        F.when(F.col("country").isNotNull(), F.struct("rarity", "country"))
    )
    countries = country_counts.groupBy(*place_key).agg(
        most_frequent["country"].alias("country")
    )

    collision_days = (
        daily_counts.groupBy("city", "date")
        .agg(id_count.alias("ids"))
        .filter(F.col("ids") > 1)
    )
    shared_days = (
        daily_counts.join(collision_days, ["city", "date"], "left_semi")
        .groupBy(*place_key)
        .agg(F.count_distinct("date").alias("shared_days"))
    )
    return (
        countries.join(shared_days, place_key, "left")
        .join(shared_names, "city")
        .select(*place_key, "namesakes", "country", "shared_days")
        .fillna(0, ["shared_days"])
    )


def deduplicate_measurements(
    observations: DataFrame, stale_after: timedelta = 3 * HOUR
) -> DataFrame:
    """Return one row per measurement, with poll statistics and whether it was served stale."""
    polls = (
        observations.filter(
            F.col("id").isNotNull() & F.col("dt").between(*MEASUREMENT_EPOCH_RANGE)
        )
        .groupBy(
            F.col("id").alias("place_id"),
            F.timestamp_seconds("dt").alias("measured_at"),
            parse_instant(F.col("_extracted_at")).alias("polled_at"),
        )
        .agg(F.max(finite_or_null(F.col("main.temp"))).alias("temp_c"))
        .filter(F.col("polled_at").isNotNull())
    )
    measurements = polls.groupBy("place_id", "measured_at").agg(
        F.count(F.lit(1)).alias("polls"),
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
        F.min_by(
            "temp_c", F.when(F.col("temp_c").isNotNull(), F.col("polled_at"))
        ).alias("temp_c"),
    )
    age_micros = micros_between(F.col("measured_at"), F.col("last_polled_at"))
    age_seconds = floor_divide(age_micros, timedelta(seconds=1))
    return measurements.withColumns(
        {
            "max_age_seconds": age_seconds,
            "is_stale": age_seconds > stale_after.total_seconds(),
        }
    )
