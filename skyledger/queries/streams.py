"""Streaming jobs that each read an input table until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.lake import Lake
from skyledger.sources.datasets import stream_dataset
from skyledger.storage.scratch import create_session_temp_folder
from skyledger.streaming.catalog import open_stream
from skyledger.streaming.ingest import IncrementalIngest


def ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load archive files into the serving tables and return the daily summary.

    The final tables match a batch replay of the same files, regardless of late arrivals or stream
    restarts.
    """
    job = IncrementalIngest(Lake.temporary(spark))
    return job.catch_up(stream_dataset(spark, data_dir, "raw_files"))


def stream_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit deduplicated readings, keeping the earliest staged row for each key.

    Emitted readings never change, so consumers can treat them as final. Duplicates are dropped no
    matter how late they arrive.
    """
    return _run_stream_to_completion(spark, data_dir, "clean_readings")


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily summary from nested observations, updating past days for late data.

    The result always covers all data received so far, including the current partial day.
    """
    return _run_stream_to_completion(spark, data_dir, "daily_summary")


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest reading per location; a late row never overwrites a newer one.

    Returns one row per city and country, retained even if the location stops reporting.
    """
    return _run_stream_to_completion(spark, data_dir, "current_conditions")


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track failures, throttling and latency over three-hour windows with a one-hour slide.

    Outages and exhausted quotas appear here before they surface as missing readings.
    """
    return _run_stream_to_completion(spark, data_dir, "fetch_health")


def stream_strong_wind_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize strong-wind readings per location, merging episodes that a late row connects.

    An episode is a sequence of readings of at least 15 m/s with gaps of at most two hours.
    """
    return _run_stream_to_completion(spark, data_dir, "strong_wind_episodes")


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    job, stream_df = open_stream(
        name, data_dir, create_session_temp_folder(spark, "stream")
    )
    return job.catch_up(stream_df)
