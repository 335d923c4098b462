"""Audit queries for API requests, the raw archive and the staged data."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.audits import archive, places, request_keys, staging, timeliness
from skyledger.sources.datasets import read_dataset


def archive_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archived file's replay status, rejection reason and any file it duplicates.

    This is a dry run of a replay, with one row per file. A file would be loaded if and only if its
    outcome is ``ok``.
    """
    return archive.audit_files(read_dataset(spark, data_dir, "raw_files"))


def archive_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types in the archived records, and when each was seen.

    Detects schema drift when the API adds a field or changes a type, including in fields that
    flattening ignores.
    """
    return archive.detect_schema_drift(read_dataset(spark, data_dir, "raw_files"))


def reconcile_archive_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archive with staging, counting missing and mismatched keys per day.

    Records are keyed by city and poll time. Days with archive-only keys need a backfill.
    """
    staged_df = read_dataset(spark, data_dir, "staged_observations")
    return archive.reconcile_with_staging(
        read_dataset(spark, data_dir, "raw_files"), staged_df
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's staged rows by cleaning outcome, and the new readings that arrived late.

    The incomplete, duplicate, previously seen and new counts sum to the staged row count, so a drop
    in readings can be traced to its cause.
    """
    return staging.compute_cleaning_funnel(
        read_dataset(spark, data_dir, "staged_observations")
    )


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged duplicates with conflicting values, where the row kept affects the result.

    Returns one row per city and poll time, listing the columns that differ after rounding.
    """
    return staging.find_conflicting_duplicates(
        read_dataset(spark, data_dir, "staged_observations")
    )


def staged_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staged column by day: missing values, cardinality, range and max string length.

    Profiling runs before cleaning, which would otherwise mask upstream data quality issues.
    """
    return staging.profile_columns(read_dataset(spark, data_dir, "staged_observations"))


def city_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct places that share a city name and therefore cause key collisions.

    Returns one row per shared name and place ID, with the place's most frequent country and the
    number of days on which another place with the same name was also polled.
    """
    return places.find_city_name_collisions(
        read_dataset(spark, data_dir, "raw_observations")
    )


def distinct_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate polls to one row per measurement, flagging measurements served while stale.

    The API repeats a station's latest values until it has new ones. A measurement is stale once it
    is more than three hours old.
    """
    return places.deduplicate_measurements(
        read_dataset(spark, data_dir, "raw_observations")
    )


def request_key_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each poll location's failures and resolved city to find failing or redundant keys.

    A high ``trailing_failures`` count means the key should be removed from the location list.
    ``keys_for_city`` above one means that several keys poll the same place.
    """
    locations_df = read_dataset(spark, data_dir, "poll_locations")
    responses_df = read_dataset(spark, data_dir, "api_responses")
    return request_keys.audit_request_keys(responses_df, locations_df)


def run_schedule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each hourly run was on schedule, missed, repeated or too slow.

    The API only serves current conditions, so a missed hour cannot be backfilled. Overruns indicate
    that the location list is too large for the request concurrency.
    """
    return timeliness.audit_run_schedule(read_dataset(spark, data_dir, "api_responses"))


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's readings by arrival delay: same day, next day or later.

    Tells consumers how long to wait for late data before treating a daily summary as final.
    """
    return timeliness.compute_delivery_delays(
        read_dataset(spark, data_dir, "staged_observations")
    )
