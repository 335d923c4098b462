"""Next-day mean temperature forecast per location."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import rounded_mean
from skyledger.functions.weather import PLAUSIBLE_TEMP_C
from skyledger.models import fitting
from skyledger.models.fitting import TEST_DAYS
from skyledger.schemas import LOCATION_KEY
from skyledger.storage.scratch import materialize

# A location's daily mean is used only if its readings cover at least this many distinct hours.
MIN_HOURS_PER_DAY = 18
# Number of preceding days in each location's rolling average.
_LOOKBACK_DAYS = 30


def forecast_next_day_temperature(
    readings: DataFrame, test_days: int = TEST_DAYS
) -> DataFrame:
    """Forecast daily mean temperatures for the test period, using a model trained on earlier dates.

    A single linear model for all locations predicts the change from the previous day's mean, based
    on that day's deviation from the location's recent history and its end-of-day conditions. Its
    error is logged alongside that of a persistence (no change) baseline.
    """
    daily_stats = materialize(_aggregate_daily(readings))
    split = fitting.split_by_date(F.col("ingested_date"), daily_stats, test_days)
    features = _build_features()
    examples = materialize(
        _build_labeled_examples(
            daily_stats.filter(F.col("hours") >= MIN_HOURS_PER_DAY), features
        )
    )
    actual_temp = F.col("actual_temp_c")
    previous_temp = F.col("previous_temp_c")

    def fit(train_df: DataFrame) -> Column:
        feature_columns = [F.col(name) for name in features]
        return previous_temp + fitting.fit_linear(
            train_df, feature_columns, actual_temp - previous_temp, intercept=False
        )

    forecast = fitting.fit_and_select_model(
        "absolute forecast error", fit, previous_temp, examples, split, _absolute_error
    )
    return examples.filter(split.test).select(
        *LOCATION_KEY,
        "ingested_date",
        actual_temp,
        previous_temp,
        forecast.alias("forecast_temp_c"),
    )


def _absolute_error(forecast: Column) -> Column:
    return F.abs(forecast - F.col("actual_temp_c"))


def _aggregate_daily(readings: DataFrame) -> DataFrame:
    hour = F.hour("extracted_at")
    temp_c = F.col("temp_c")
    rain_flag = F.col("is_raining").cast("int")
    is_early, is_late = hour < 3, hour >= 21
    return (
        readings.filter(temp_c.between(*PLAUSIBLE_TEMP_C))
        .groupBy(*LOCATION_KEY, "ingested_date")
        .agg(
            F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), hour))).alias(
                "hours"
            ),
            rounded_mean(temp_c).alias("mean"),
            F.avg(F.when(is_early, temp_c)).alias("early"),
            F.avg(F.when(is_late, temp_c)).alias("late"),
            F.avg(rain_flag).alias("rain"),
            F.avg(F.when(is_late, rain_flag)).alias("late_rain"),
        )
    )


def _build_features() -> dict[str, Column]:
    """Build per-location features from the data available at the end of each day."""
    location_window = Window.partitionBy(*LOCATION_KEY).orderBy(
        F.unix_date("ingested_date")
    )

    def subtract_rolling_mean(value: Column) -> Column:
        return value - F.avg(value).over(
            location_window.rangeBetween(-_LOOKBACK_DAYS, 0)
        )

    mean_temp = F.col("mean")
    late_temp = F.col("late")
    rain_rate = F.col("rain")
    return {
        "unusual_warmth": subtract_rolling_mean(mean_temp),
        "warming": mean_temp - F.lag(mean_temp).over(location_window),
        "unusual_ending": subtract_rolling_mean(late_temp - mean_temp),
        "drift": late_temp - F.col("early"),
        "unusual_rain": subtract_rolling_mean(rain_rate),
        "rain_onset": F.col("late_rain") - rain_rate,
    }


def _build_labeled_examples(
    complete_days: DataFrame, features: dict[str, Column]
) -> DataFrame:
    """Label each complete day's features with the next day's mean, if that day is also complete."""
    location_window = Window.partitionBy(*LOCATION_KEY).orderBy(
        F.unix_date("ingested_date")
    )
    day_pairs = complete_days.select(
        *LOCATION_KEY,
        F.col("ingested_date").alias("previous_date"),
        F.lead("ingested_date").over(location_window).alias("ingested_date"),
        F.lead("mean").over(location_window).alias("actual_temp_c"),
        F.col("mean").alias("previous_temp_c"),
        *[feature.alias(name) for name, feature in features.items()],
    )
    return day_pairs.filter(F.datediff("ingested_date", "previous_date") == 1)
