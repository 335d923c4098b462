"""Reports that aggregate readings or daily summaries to a coarser grain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import to_hundredths, is_finite, rounded_mean, round2
from skyledger.functions.times import MEASUREMENT_EPOCH_RANGE
from skyledger.functions.weather import compass_sector, primary_condition
from skyledger.operators import summary
from skyledger.operators.keys import keep_greatest
from skyledger.schemas import LOCATION_KEY

_SECONDS_PER_DAY = 86_400


def compute_period_rollup(readings: DataFrame) -> DataFrame:
    """Compute weekly and monthly summary measures per place, per country and overall.

    Readings are pre-aggregated once by place, week and month. Coarser levels merge those partial
    aggregates, so means are computed over readings rather than as means of means.
    """
    periods = ("week", "month")
    period_starts = [
        F.trunc("ingested_date", period).alias(period) for period in periods
    ]
    partial_totals = readings.groupBy(*LOCATION_KEY, *period_starts).agg(
        *summary.totals()
    )

    period_structs = [
        F.struct(F.lit(p).alias("period"), F.col(p).alias("period_start"))
        for p in periods
    ]
    period_keys = ["period", "period_start"]
    place_totals = (
        partial_totals.select("*", F.inline(F.array(*period_structs)))
        .groupBy(*period_keys, *LOCATION_KEY)
        .agg(*summary.merged_totals())
    )

    scope = F.when(F.grouping("city") == 0, "city").when(
        F.grouping("country") == 0, "country"
    )
    return (
        place_totals.groupingSets(
            [[*period_keys, *LOCATION_KEY], [*period_keys, "country"], period_keys],
            *period_keys,
            *LOCATION_KEY,
        )
        .agg(
            *summary.merged_totals(),
            F.count(F.lit(1)).alias("places"),
            scope.otherwise("all").alias("scope"),
        )
        .select(*period_keys, "scope", *LOCATION_KEY, *summary.measures(), "places")
    )


def rank_hottest_cities(daily_summaries: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` hottest cities per country and date from daily summaries.

    Each task emits only its local ``top_n`` rows per group, which avoids a full sort per country.
    """
    rank_window = Window.partitionBy("country", "ingested_date").orderBy(
        F.desc("max_temp_c"), F.desc("avg_temp_c"), "city"
    )
    ranked = daily_summaries.filter(F.col("ingested_date").isNotNull()).select(
        "country",
        "ingested_date",
        F.row_number().over(rank_window).alias("city_rank"),
        "city",
        "max_temp_c",
        "avg_temp_c",
        "total_readings",
    )
    return ranked.filter(F.col("city_rank") <= top_n)


def compute_degree_days(daily_summaries: DataFrame, base_c: float = 18) -> DataFrame:
    """Compute heating and cooling degree days with month-to-date totals from daily summaries.

    Daily temperature is the midpoint of the minimum and maximum, in whole units of 1/200 degree.
    """
    units_per_degree = 200
    midpoint = to_hundredths(F.col("max_temp_c")) + to_hundredths(F.col("min_temp_c"))
    base = round(base_c * units_per_degree)
    demands = {
        "heating": F.greatest(base - midpoint, F.lit(0.0)),
        "cooling": F.greatest(midpoint - base, F.lit(0.0)),
    }
    month_to_date_window = Window.partitionBy(*LOCATION_KEY, "month").orderBy(
        "ingested_date"
    )
    dated_summaries = daily_summaries.filter(F.col("ingested_date").isNotNull())
    return dated_summaries.withColumn(
        "month", F.trunc("ingested_date", "month")
    ).select(
        *LOCATION_KEY,
        "ingested_date",
        *[(demand / units_per_degree).alias(name) for name, demand in demands.items()],
        *[
            (F.sum(demand).over(month_to_date_window) / units_per_degree).alias(
                f"{name}_to_date"
            )
            for name, demand in demands.items()
        ],
        F.row_number().over(month_to_date_window).alias("days_counted"),
    )


def compute_wind_rose(readings: DataFrame) -> DataFrame:
    """Compute each place's distribution of non-null wind speeds by compass sector and category."""
    wind_bins = (
        readings.filter(F.col("wind_speed").isNotNull())
        .groupBy(
            *LOCATION_KEY,
            compass_sector(F.col("wind_deg")).alias("sector"),
            "wind_category",
        )
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.max("wind_speed").alias("max_wind_speed"),
        )
    )
    place_total = F.sum("readings").over(Window.partitionBy(*LOCATION_KEY))
    return wind_bins.withColumn("share", F.col("readings") / place_total)


def summarize_by_local_day(observations: DataFrame) -> DataFrame:
    """Summarize temperatures per place id and local calendar day from nested observations.

    Repeated polls of a measurement are deduplicated. The local date comes from the measurement's
    own timestamp and time zone.
    """
    valid_observations = observations.filter(
        F.col("id").isNotNull()
        & is_finite(F.col("main.temp"))
        & F.col("dt").between(*MEASUREMENT_EPOCH_RANGE)
        & F.col("timezone").between(-_SECONDS_PER_DAY, _SECONDS_PER_DAY)
    ).selectExpr(
        "id AS place_id", "dt", "main.temp", "timezone", "sys.sunrise", "sys.sunset"
    )
    tiebreak_cols = ["temp", "timezone", "sunrise", "sunset"]
    measurements = keep_greatest(valid_observations, ["dt", "place_id"], tiebreak_cols)

    dt, temp, sunrise, sunset = map(F.col, ("dt", "temp", "sunrise", "sunset"))
    in_daylight = F.when(
        sunrise.isNotNull() & sunset.isNotNull(), (sunrise <= dt) & (dt < sunset)
    )
    local_date = F.timestamp_seconds(dt + F.col("timezone")).cast("date")
    return (
        measurements.withColumn("temp", round2(temp))
        .groupBy("place_id", local_date.alias("local_date"))
        .agg(
            F.count(F.lit(1)).alias("measurements"),
            F.min(temp).alias("min_temp_c"),
            F.max(temp).alias("max_temp_c"),
            rounded_mean(temp).alias("avg_temp_c"),
            rounded_mean(F.when(in_daylight, temp)).alias("daylight_temp_c"),
            rounded_mean(F.when(~in_daylight, temp)).alias("night_temp_c"),
        )
    )


def compute_condition_frequencies(observations: DataFrame) -> DataFrame:
    """Count how often each country reports each condition, as primary and as non-primary."""
    deduplicated = observations.select(
        "_extracted_at", "name", "sys.country", "weather"
    ).distinct()
    # Add a null sentinel condition to every observation; its count gives the country total.
    conditions = F.array_union(
        F.coalesce(F.col("weather.main"), F.array()), F.array(F.lit(None))
    )
    primary = primary_condition(F.col("weather"))["main"]
    counts = (
        deduplicated.withColumns(
            {"primary": primary, "weather_main": F.explode(conditions)}
        )
        .groupBy("country", "weather_main")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.count_if(F.col("primary") == F.col("weather_main")).alias("as_primary"),
        )
    )
    country_total = F.max("observations").over(Window.partitionBy("country"))
    return counts.withColumns(
        {
            "hidden": F.col("observations") - F.col("as_primary"),
            "share": F.col("observations") / country_total,
        }
    ).filter(F.col("weather_main").isNotNull())
