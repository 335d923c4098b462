"""Weather analytics queries: rollups, time series, spatial analysis and approximate statistics."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import (
    grid,
    neighbours,
    outliers,
    precipitation,
    rollups,
    series,
    sketches,
    spells,
    trailing,
)
from skyledger.analytics import place_history as history
from skyledger.analytics import rain_systems as rain
from skyledger.analytics.snapshots import get_temperature_snapshots
from skyledger.operators.cleaning import get_timestamped_readings
from skyledger.operators.summary import summarize_flat
from skyledger.sources.datasets import read_dataset


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily summary metrics by week and month, per place, per country and overall.

    ``scope`` identifies the aggregation level. Means are computed over readings, so days with fewer
    polls carry less weight. Weeks start on Monday.
    """
    columns = ("ingested_date", "temp_c", "humidity", "wind_speed", "is_raining")
    return rollups.compute_period_rollup(_load_readings(spark, data_dir, *columns))


def hottest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three hottest cities per country and day.

    Cities are ranked by maximum temperature, with ties broken by mean temperature and then name.
    """
    daily_df = _load_daily_summary(
        spark, data_dir, "max_temp_c", "avg_temp_c", "total_readings"
    )
    return rollups.rank_hottest_cities(daily_df)


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heating and cooling degree days per place and day, with month-to-date totals.

    Degree days measure how far the mean of the daily minimum and maximum is below or above the
    18-degree base temperature. They are an indicator of energy demand and crop growth.
    """
    return rollups.compute_degree_days(
        _load_daily_summary(spark, data_dir, "max_temp_c", "min_temp_c")
    )


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each place's wind distribution by compass sector and wind category.

    Shares sum to one per place. Readings with a null wind speed are excluded, even though cleaning
    categorizes them as strong.
    """
    return rollups.compute_wind_rose(
        _load_readings(spark, data_dir, "wind_speed", "wind_deg", "wind_category")
    )


def local_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize temperatures per place and local date, including daylight and night means.

    Unlike the daily summary, which uses UTC and counts every poll, this deduplicates measurements
    and groups them by date in the place's time zone.
    """
    return rollups.summarize_by_local_day(_read_raw_observations(spark, data_dir))


def condition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each condition is reported per country, and how often flattening drops it.

    Only an observation's first condition is stored, so other reports miss rain that is listed after
    haze, for example. ``hidden`` counts these dropped occurrences.
    """
    return rollups.compute_condition_frequencies(
        _read_raw_observations(spark, data_dir)
    )


def polling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each place's hourly readings, including ongoing gaps.

    Returns one row per place and range of consecutive clock hours without a reading. A
    late-arriving row fills the hour it belongs to.
    """
    return series.find_polling_gaps(_load_readings(spark, data_dir))


def hourly_series_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each place's readings to whole hours, filling gaps of up to six hours.

    Produces a regular time series for charts and models. Temperature and humidity are linearly
    interpolated, the condition is forward-filled, and nothing is extrapolated.
    """
    readings_df = _load_readings(spark, data_dir, "temp_c", "humidity", "weather_main")
    return series.interpolate_hourly_series(readings_df)


def rolling_day_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour temperature and rain metrics and 3-hour pressure change per reading.

    The window excludes readings that are exactly 24 hours old. Pressure change is relative to the
    latest pressure recorded three to five hours earlier.
    """
    readings_df = _load_readings(spark, data_dir, "temp_c", "pressure", "is_raining")
    return trailing.rolling_day_measures(readings_df)


def heat_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect heat spells of three or more consecutive hot days.

    A day is hot if its heat index reaches 27. Returns one row per place and spell, with its peak.
    """
    return spells.detect_heat_spells(
        _load_readings(spark, data_dir, "ingested_date", "heat_index")
    )


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rain spells per place, with their time range, thunder count and minimum visibility.

    A spell ends at a dry reading or a gap of more than two hours. Readings with an unknown
    condition are ignored.
    """
    readings_df = _load_readings(
        spark, data_dir, "is_raining", "weather_main", "visibility"
    )
    return spells.rain_spells(readings_df)


def suspect_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range temperatures, isolated spikes and stuck values that pass the quality gate.

    The gate validates whole runs without considering a place's history. This query identifies the
    individual readings, and therefore the sensors, that need investigation.
    """
    readings_df = _load_readings(spark, data_dir, "temp_c")
    return outliers.suspect_temperatures(readings_df)


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are unusually warm or cold for their place and time of day.

    An anomaly differs by at least eight degrees from the median for that hour of the day. The
    baseline must cover at least seven distinct dates.
    """
    return outliers.detect_temperature_anomalies(
        _load_readings(spark, data_dir, "ingested_date", "temp_c")
    )


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each place's hourly temperature with the median of its neighbours within 50 km.

    Detects systematic bias, which a station's own time series cannot reveal. A station is flagged
    if it deviates by more than five degrees and has at least three neighbours.
    """
    snapshots_df = get_temperature_snapshots(_read_raw_observations(spark, data_dir))
    return neighbours.check_neighbour_temperatures(snapshots_df)


def temperature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate hourly temperatures onto a quarter-degree grid.

    Each grid point uses the places within 50 km, weighted by inverse squared distance. Grid points
    with no places in that radius are omitted.
    """
    return grid.interpolate_temperature_grid(
        get_temperature_snapshots(_read_raw_observations(spark, data_dir))
    )


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rain observations into systems that are connected in space and time.

    Tracks a moving shower or front: rain within 30 km, in the same or the next hour, belongs to the
    same system. Returns one row per system, with its duration and extent.
    """
    return rain.detect_rain_systems(_read_raw_observations(spark, data_dir))


def daily_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rain and snow totals in millimetres per place and day from the raw archive.

    The daily summary only counts rainy readings. This query sums the amounts, deduplicated by
    measurement hour across repeated polls and archived copies. Dry days are included.
    """
    return precipitation.compute_daily_precipitation(
        read_dataset(spark, data_dir, "raw_files")
    )


def place_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each place's name, country, coordinates and time zone.

    Supports point-in-time joins with historical readings and shows renamed or relocated stations.
    """
    return history.build_place_history(_read_raw_observations(spark, data_dir))


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate 5th, 50th and 95th temperature percentiles per country and day.

    The 5th and 95th percentiles show the daily range without the faulty values that distort the
    minimum and maximum.
    """
    readings_df = _load_readings(spark, data_dir, "ingested_date", "temp_c")
    return sketches.approx_temperature_percentiles(readings_df)


def approx_distinct_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of the polled places and measurements.

    Aggregates per country and date, per country, per date and overall. A high ratio of polls to
    measurements indicates wasted request quota.
    """
    return sketches.approx_distinct_measurements(
        _read_raw_observations(spark, data_dir)
    )


def _read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "staged_observations")


def _load_readings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return get_timestamped_readings(_read_staged(spark, data_dir), *columns)


def _load_daily_summary(spark: SparkSession, data_dir: str, *metrics: str) -> DataFrame:
    return summarize_flat(_read_staged(spark, data_dir), metrics)


def _read_raw_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "raw_observations")
