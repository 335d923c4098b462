"""Queries that run the hourly job and its extract stage against recorded API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import times
from skyledger.operators import responses
from skyledger.plans.extract import extract_runs, require_nonempty
from skyledger.plans.hourly import HourlyJob, RetryPolicy
from skyledger.plans.lake import Lake
from skyledger.settings import MirrorSettings
from skyledger.sources.datasets import read_dataset


def run_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole job once, from responses to serving tables, and return the daily summary.

    Each run is archived, staged, cleaned, validated and loaded. A run that has an invalid record,
    fails the quality gate or violates table constraints loads nothing; other runs are unaffected.
    """
    job = _create_hourly_job(spark, data_dir)
    job.run()
    return job.lake.tables.summary.read().drop("id")


def hourly_run_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job with per-stage retries, as a scheduler would, and return each run's outcome.

    Each row holds the number of successful requests, the failed stage (if any) and the number of
    readings loaded.
    """
    job = _create_hourly_job(spark, data_dir)
    job.run(RetryPolicy())
    return job.outcomes()


def extract_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each run's successful responses and return the archive contents.

    Returns one row per successful request for a configured location. ``payload`` holds the full
    response body plus the response timestamp.
    """
    lake = Lake.temporary(spark)
    extract_runs(lake, *_read_responses_and_locations(spark, data_dir))
    return responses.with_record_metadata(lake.archive.read())


def split_fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify failed requests for configured locations, omitting the URL and API key.

    Error types are ``timeout``, ``transport``, ``client_error``, ``server_error`` and ``bad_body``.
    """
    return responses.failed_requests(_load_requests(spark, data_dir))


def stamp_extracted_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful responses with ``extracted_at`` set to each response's timestamp."""
    return responses.with_record_metadata(
        responses.get_timestamped_records(_load_requests(spark, data_dir))
    )


def format_run_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each request's run ID from the run start time."""
    run_id = times.format_run_id(F.col("run_started_at")).alias("run_id")
    responses_df = read_dataset(spark, data_dir, "api_responses")
    return responses_df.select("response_id", "run_started_at", run_id)


def write_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the runs to an archive and return the archived record count per run."""
    archive = Lake.temporary(spark).archive
    archive.add(responses.get_timestamped_records(_load_requests(spark, data_dir)))
    return archive.read().groupBy("run_id").agg(F.count(F.lit(1)).alias("records"))


def require_nonempty_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's extracted record count and pass/fail status. Raise if all are empty."""
    job = _create_hourly_job(spark, data_dir)
    require_nonempty(job.extract())
    return job.lake.run_log.read().select("run_id", "records", "passed")


def _read_responses_and_locations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    responses_df = read_dataset(spark, data_dir, "api_responses")
    return responses_df, read_dataset(spark, data_dir, "poll_locations")


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.filter_configured_requests(
        *_read_responses_and_locations(spark, data_dir)
    )


def _create_hourly_job(spark: SparkSession, data_dir: str) -> HourlyJob:
    responses_df, locations_df = _read_responses_and_locations(spark, data_dir)
    return HourlyJob(
        Lake.temporary(spark),
        locations_df,
        responses_df,
        MirrorSettings.from_environment(),
    )
