"""Humidity imputation for observations that cleaning drops because humidity is missing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.weather import PLAUSIBLE_TEMP_C, VALID_HUMIDITY
from skyledger.models import fitting
from skyledger.models.fitting import TEST_DAYS, clamp
from skyledger.operators.cleaning import CleaningRules, drop_incomplete, normalize
from skyledger.operators.keys import join_null_safe, keep_greatest
from skyledger.schemas import LOCATION_KEY, READING_KEY, VALUE_COLUMNS
from skyledger.storage.scratch import materialize

# Fallback estimate when there is no training data.
_DEFAULT_HUMIDITY = 50.0
# Pseudo-count that shrinks each location's humidity offset towards zero.
_PRIOR_READINGS = 5


def impute_humidity(flat: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Estimate humidity for rows where it is null and for labeled rows in the test period.

    The baseline is the mean humidity per weather condition. A linear model predicts the residual
    from the location's history and the other measures. Training uses only dates before the test
    period, and the test errors of the model and the baseline are logged.
    """
    readings = materialize(_select_valid_and_missing_humidity(flat))
    humidity = F.col("humidity")
    baseline = F.col("baseline")
    has_humidity = humidity.isNotNull()
    split = fitting.split_by_date(
        F.col("ingested_date"), readings.filter(has_humidity), test_days
    )
    with_stats = materialize(
        _with_historical_stats(readings, readings.filter(has_humidity & ~split.test))
    )

    def fit(train_df: DataFrame) -> Column:
        correction = fitting.fit_linear(
            train_df, _build_features(), humidity - baseline
        )
        return clamp(baseline + correction, *VALID_HUMIDITY)

    estimate = fitting.fit_and_select_model(
        "absolute humidity error",
        fit,
        baseline,
        with_stats.filter(has_humidity),
        split,
        _absolute_error,
    )
    return with_stats.filter(split.test | ~has_humidity).select(
        "city", "extracted_at", humidity, estimate.alias("estimated_humidity")
    )


def _absolute_error(estimate: Column) -> Column:
    return F.abs(estimate - F.col("humidity"))


def _select_valid_and_missing_humidity(flat: DataFrame) -> DataFrame:
    """Return deduplicated, timestamped readings whose humidity is either valid or missing.

    Deduplication prefers rows that have a humidity value.
    """
    normalized = normalize(
        drop_incomplete(flat, CleaningRules(required=("city", "temp_c")))
    )
    humidity = F.col("humidity")
    sort_columns = [
        "complete",
        *VALUE_COLUMNS[: VALUE_COLUMNS.index("weather_main") + 1],
    ]
    return (
        keep_greatest(
            normalized.withColumn("complete", humidity.isNotNull()),
            READING_KEY,
            sort_columns,
        )
        .filter(F.col("extracted_at").isNotNull())
        .filter(humidity.isNull() | humidity.between(*VALID_HUMIDITY))
        .withColumns(
            {
                "ingested_date": F.col("extracted_at").cast("date"),
                "temp_c": clamp(F.col("temp_c"), *PLAUSIBLE_TEMP_C),
            }
        )
        .drop("complete", "pressure", "wind_deg")
    )


def _with_historical_stats(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``baseline`` and each location's mean temperature and humidity offset from ``train_df``."""
    totals = materialize(
        train_df.groupBy(*LOCATION_KEY, "weather_main").agg(
            F.count(F.lit(1)).alias("readings"),
            F.sum("humidity").alias("humidity"),
            F.sum("temp_c").alias("temp_c"),
        )
    )
    reading_count = F.sum("readings")
    mean_humidity = F.sum("humidity") / reading_count
    (global_mean,) = totals.agg(
        F.coalesce(mean_humidity, F.lit(_DEFAULT_HUMIDITY))
    ).first()
    condition_means = materialize(
        totals.groupBy("weather_main").agg(mean_humidity.alias("baseline"))
    )

    residual_sum = F.sum(F.col("humidity") - F.col("readings") * F.col("baseline"))
    location_stats = materialize(
        join_null_safe(totals, condition_means, ["weather_main"])
        .groupBy(*LOCATION_KEY)
        .agg(
            (residual_sum / (reading_count + _PRIOR_READINGS)).alias("place_offset"),
            (F.sum("temp_c") / reading_count).alias("usual_temp_c"),
        )
    )
    with_baseline = join_null_safe(df, condition_means, ["weather_main"], "left")
    return join_null_safe(with_baseline, location_stats, LOCATION_KEY, "left").fillna(
        global_mean, ["baseline"]
    )


def _build_features() -> list[Column]:
    temp_c = F.col("temp_c")
    baseline = F.col("baseline")
    feels_like_delta = clamp(F.col("feels_like") - temp_c, -15, 15)
    wind_speed = clamp(F.col("wind_speed"), 0, 40)
    # Steadman's apparent temperature formula (1994), solved for relative humidity.
    vapour_hpa = (feels_like_delta + 0.7 * wind_speed + 4) / 0.33
    saturation_hpa = 6.105 * F.exp(17.27 * temp_c / (237.7 + temp_c))
    implied_humidity = clamp(100 * vapour_hpa / saturation_hpa, *VALID_HUMIDITY)
    temp_anomaly = clamp(temp_c - F.col("usual_temp_c"), -15, 15)
    location_offset = F.col("place_offset")
    return [
        location_offset,
        temp_anomaly,
        feels_like_delta,
        wind_speed,
        temp_c,
        implied_humidity - baseline,
        baseline,
    ]
