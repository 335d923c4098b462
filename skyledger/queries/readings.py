"""Queries that clean, validate and summarize staged observations, end to end or step by step."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import cleaning, preview, quality, row_ids, summary
from skyledger.plans.transform import log_quality_results
from skyledger.schemas import FLAT_SCHEMA, READING_KEY
from skyledger.sources.datasets import read_dataset
from skyledger.storage.scratch import materialize


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged observations with their declared schema."""
    return read_dataset(spark, data_dir, "staged_observations")


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, deduplicated readings with heat index, rain flag, wind category and date.

    All staged rows are processed as one batch, giving one row per city and poll time.
    """
    return cleaning.clean_readings(scan_parquet(spark, data_dir))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature, humidity, wind and rain by location and day.

    Returns one row per city, country and UTC date in the cleaned readings. A null country or date
    forms its own group.
    """
    return summary.summarize_flat(scan_parquet(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run can be loaded, and log failed runs with the rules they violate.

    Each run is cleaned independently and must have at least one reading, no null temperatures and
    no humidity outside 0 to 100.
    """
    results_df = materialize(quality.quality_gate(scan_parquet(spark, data_dir)))
    log_quality_results(results_df, data_dir)
    return results_df


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five readings and twenty summary rows, untruncated, for manual inspection."""
    readings_df = clean_readings(spark, data_dir)
    return preview.preview_rows(readings_df, summary.daily_summary(readings_df))


def parse_extracted_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each flattened row's poll time as a timestamp; unparseable values become null."""
    return cleaning.parse_extracted_at(_read_flat_observations(spark, data_dir))


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round temperatures and wind speed in the flattened rows to two decimal places."""
    return cleaning.round_measures(_read_flat_observations(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop flattened rows that lack a city, a finite temperature or a humidity value."""
    return cleaning.drop_incomplete(_read_flat_observations(spark, data_dir))


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate complete rows by city and poll time, without adding derived columns.

    Keeps the row that sorts highest on the value columns.
    """
    return cleaning.dedup_readings(cleaning.normalize(drop_incomplete(spark, data_dir)))


def heat_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's temperature, humidity and derived heat index."""
    return _load_clean_readings(spark, data_dir, "temp_c", "humidity", "heat_index")


def is_raining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's primary weather condition and rain flag."""
    return _load_clean_readings(spark, data_dir, "weather_main", "is_raining")


def wind_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's wind speed and wind category."""
    return _load_clean_readings(spark, data_dir, "wind_speed", "wind_category")


def ingested_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC date used to partition and aggregate each reading."""
    return _load_clean_readings(spark, data_dir, "ingested_date")


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading a unique ID that increases with poll time."""
    return materialize(
        row_ids.assign_row_ids(clean_readings(spark, data_dir), order=READING_KEY)
    )


def daily_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean temperature, humidity and wind speed per location and day."""
    avg_columns = ("avg_temp_c", "avg_humidity", "avg_wind_speed")
    return summary.summarize_flat(_read_flat_observations(spark, data_dir), avg_columns)


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum and minimum temperature per location and day."""
    return summary.summarize_flat(
        _read_flat_observations(spark, data_dir), ["max_temp_c", "min_temp_c"]
    )


def daily_rainy_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rainy readings per location and day; null if no reading has a weather condition."""
    return summary.summarize_flat(
        _read_flat_observations(spark, data_dir), ["rainy_readings"]
    )


def daily_total_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned readings per location and day."""
    return summary.summarize_flat(
        _read_flat_observations(spark, data_dir), ["total_readings"]
    )


def _read_flat_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_parquet(spark, data_dir).select(*FLAT_SCHEMA.names)


def _load_clean_readings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    output_columns = ["city", "extracted_at", *columns]
    return cleaning.clean_readings(
        _read_flat_observations(spark, data_dir), columns=output_columns
    )
