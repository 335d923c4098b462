"""Models fitted on the staged observations."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import climate, feels_like, humidity, rain, temperature
from skyledger.operators.cleaning import clean_readings, get_timestamped_readings
from skyledger.schemas import LOCATION_KEY
from skyledger.sources.datasets import read_dataset


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into five climate types by temperature, variability, humidity and rain.

    Returns one row per location with at least 24 in-range readings. Cluster IDs are arbitrary
    labels.
    """
    columns = [*LOCATION_KEY, "temp_c", "humidity", "is_raining"]
    return climate.cluster_by_climate(
        clean_readings(_read_staged(spark, data_dir), columns=columns)
    )


def forecast_next_day_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each location's mean temperature one day ahead, for the latest five days.

    Each row also includes the actual mean and the previous day's mean, so the model can be
    evaluated on held-out days.
    """
    readings_df = get_timestamped_readings(
        _read_staged(spark, data_dir), "ingested_date", "temp_c", "is_raining"
    )
    return temperature.forecast_next_day_temperature(readings_df)


def predict_rain_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each location's probability of rain one hour ahead, for the latest five days.

    Each row includes whether it actually rained in that hour and the previous one. The model is
    trained on earlier days only.
    """
    columns = ("temp_c", "humidity", "pressure", "weather_main", "is_raining")
    return rain.predict_rain_next_hour(
        get_timestamped_readings(_read_staged(spark, data_dir), *columns)
    )


def fit_feels_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model of feels-like temperature per country and compare it with the heat index.

    Shows how temperature, humidity and wind contribute to the API's value, and how well the stored
    heat index approximates it. Requires at least 30 in-range readings per country.
    """
    columns = ["country", *feels_like.VALID_RANGES, "heat_index"]
    return feels_like.fit_feels_like(
        clean_readings(_read_staged(spark, data_dir), columns=columns)
    )


def impute_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing humidity, and predict known values for the latest five days.

    Cleaning drops observations with null humidity; imputation makes them usable. Rows with known
    humidity are included to evaluate the estimates.
    """
    return humidity.impute_humidity(_read_staged(spark, data_dir))


def _read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "staged_observations")
