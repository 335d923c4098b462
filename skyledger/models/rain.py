"""Next-hour rain probability per location."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import epoch_hour, hour_start
from skyledger.functions.weather import VALID_HUMIDITY
from skyledger.models import fitting
from skyledger.models.fitting import LOGISTIC_MAX_ITER, TEST_DAYS, clamp
from skyledger.schemas import LOCATION_KEY
from skyledger.storage.scratch import materialize

_PREDICTIVE_CONDITIONS = ("Clear", "Clouds", "Drizzle", "Thunderstorm")
_STANDARD_PRESSURE_HPA = 1013.25
# Below this temperature, precipitation falls as snow.
_FREEZING_C = 1


def predict_rain_next_hour(
    readings: DataFrame, test_days: int = TEST_DAYS, max_steps: int = LOGISTIC_MAX_ITER
) -> DataFrame:
    """Predict hourly rain probabilities for the test period, using a model trained on earlier hours.

    The logistic regression uses only features from before the predicted hour. Its squared error is
    logged alongside that of a baseline conditioned only on whether it rained in the previous hour.
    """
    features = _build_features()
    hourly_features = materialize(
        _with_next_hour_label(_aggregate_hourly(readings), features)
    )
    split = fitting.split_by_date(
        F.col("hour_start").cast("date"), hourly_features, test_days
    )
    examples = hourly_features.filter(F.col("rained").isNotNull())

    def fit(train_df: DataFrame) -> Column:
        feature_columns = [F.col(name) for name in features]
        return fitting.fit_logistic(
            train_df, feature_columns, F.col("rained"), max_steps
        )

    baseline = _fit_baseline(examples.filter(~split.test))
    probability = fitting.fit_and_select_model(
        "squared error of the chance", fit, baseline, examples, split, _squared_error
    )
    return examples.filter(split.test).select(
        *LOCATION_KEY,
        "hour_start",
        "rained_before",
        "rained",
        probability.alias("rain_probability"),
    )


def _squared_error(probability: Column) -> Column:
    return (probability - F.col("rained").cast("double")) ** 2


def _fit_baseline(train_df: DataFrame) -> Column:
    rain_rate = F.avg(F.col("rained").cast("double"))
    conditional_rates = dict(train_df.groupBy("rained_before").agg(rain_rate).collect())
    return F.when(F.col("rained_before"), conditional_rates.get(True, 0.5)).otherwise(
        conditional_rates.get(False, 0.5)
    )


def _aggregate_hourly(readings: DataFrame) -> DataFrame:
    condition_fractions = [
        F.avg((F.col("weather_main") == condition).cast("int")).alias(condition)
        for condition in _PREDICTIVE_CONDITIONS
    ]
    return (
        readings.filter(F.col("is_raining").isNotNull())
        .groupBy(*LOCATION_KEY, epoch_hour(F.col("extracted_at")).alias("hour"))
        .agg(
            F.bool_or("is_raining").alias("rainy"),
            F.avg(clamp(F.col("humidity"), *VALID_HUMIDITY)).alias("humidity"),
            F.avg(clamp(F.col("pressure") - _STANDARD_PRESSURE_HPA, -100, 100)).alias(
                "pressure"
            ),
            (F.avg("temp_c") < _FREEZING_C).alias("freezing"),
            *condition_fractions,
        )
    )


def _build_features() -> dict[str, Column]:
    """Build per-location features from the data available at the end of each hour."""
    location_window = Window.partitionBy(*LOCATION_KEY).orderBy("hour")
    rainy = F.col("rainy")
    humidity = F.col("humidity")
    pressure = F.col("pressure")
    return {
        "rained_before": rainy,
        "rain_habit": F.avg(rainy.cast("int")).over(location_window),
        "pressure_tendency": pressure - F.lag(pressure, 3).over(location_window),
        "moistening": humidity - F.lag(humidity).over(location_window),
        "unusual_humidity": humidity - F.avg(humidity).over(location_window),
        "humidity": humidity,
        "pressure": pressure,
        **{name: F.col(name) for name in ("freezing", *_PREDICTIVE_CONDITIONS)},
    }


def _with_next_hour_label(
    hourly_stats: DataFrame, features: dict[str, Column]
) -> DataFrame:
    """Label each hour's features with whether it ``rained`` in the next hour (null if no readings)."""
    location_window = Window.partitionBy(*LOCATION_KEY).orderBy("hour")
    hour = F.col("hour")
    has_next_hour = F.lead(hour).over(location_window) == hour + 1
    return hourly_stats.select(
        *LOCATION_KEY,
        hour_start(hour).cast("date").alias("ingested_date"),
        hour_start(hour + 1).alias("hour_start"),
        F.when(has_next_hour, F.lead("rainy").over(location_window)).alias("rained"),
        *[feature.alias(name) for name, feature in features.items()],
    )
