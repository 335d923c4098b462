"""Approximate statistics using sketches, whose size is bounded regardless of group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import parse_instant

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def approx_temperature_percentiles(
    readings: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p05, p50 and p95 temperatures per country and date; each is an observed value."""
    estimates = F.percentile_approx(
        "temp_c", list(QUANTILES.values()), round(1 / rank_error)
    )
    return readings.groupBy("country", "ingested_date").agg(
        F.count(F.lit(1)).alias("readings"),
        *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
    )


def approx_distinct_measurements(
    observations: DataFrame, lg_nom_entries: int = 14
) -> DataFrame:
    """Count polls and estimate distinct places and measurements by country, date and overall.

    Theta sketches are built once per country and date, then unioned for the totals. A union keeps
    the smallest hashes, so it is unaffected by duplicates or row order. With the default sketch
    size, counts up to 2**14 are exact and larger ones have a relative error of about 0.8%.
    """
    date = parse_instant(F.col("_extracted_at")).cast("date")
    polls = observations.select("sys.country", date.alias("ingested_date"), "id", "dt")
    has_required_fields = (
        F.col("id").isNotNull()
        & F.col("dt").isNotNull()
        & F.col("ingested_date").isNotNull()
    )
    sketches = (
        polls.filter(has_required_fields)
        .groupBy("country", "ingested_date")
        .agg(
            F.count(F.lit(1)).alias("polls"),
            F.theta_sketch_agg("id", lg_nom_entries).alias("places"),
            F.theta_sketch_agg(F.xxhash64("id", "dt"), lg_nom_entries).alias(
                "measurements"
            ),
        )
    )
    scope = F.get(
        F.lit(["country_day", "country", "day", "all"]), F.grouping_id().cast("int")
    )
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name)).alias(name)
        for name in ("places", "measurements")
    ]
    return (
        sketches.cube("country", "ingested_date")
        .agg(scope.alias("scope"), F.sum("polls").alias("polls"), *estimates)
        .select("scope", "country", "ingested_date", "polls", "places", "measurements")
    )
