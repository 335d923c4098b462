"""Queries that read, validate, flatten, stage, mirror and compact raw observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import weather
from skyledger.operators import flatten
from skyledger.plans.compaction import compact_files
from skyledger.plans.lake import COMPACTED_RECORD_SCHEMA, Lake
from skyledger.plans.store import flatten_or_set_aside, stage_files
from skyledger.schemas import OBSERVATION_SCHEMA
from skyledger.settings import MirrorSettings
from skyledger.sinks.mirror import mirror_array_files
from skyledger.sources.archive import (
    find_empty_or_unreadable_files,
    validate_and_flatten_files,
    explode_records,
)
from skyledger.sources.datasets import read_dataset
from skyledger.storage.scratch import materialize, create_session_temp_folder


def read_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived JSON objects into typed nested records, reporting unreadable and empty files.

    Returns one row per object in each array, with all known fields. A mistyped field becomes null
    without affecting other fields. A file that is not a single valid JSON array produces no rows.
    """
    files_df = read_dataset(spark, data_dir, "raw_files")
    records_df = materialize(
        flatten.decode_records(explode_records(files_df, OBSERVATION_SCHEMA))
    )
    Lake.temporary(spark).refused_batches.add(
        find_empty_or_unreadable_files(records_df), "files left out"
    )
    return records_df.filter("is_object").select(
        "file_path", "record_index", *OBSERVATION_SCHEMA.names
    )


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine archived files and records that cannot be flattened, with a rejection reason.

    Returns one row per rejected record, naming its first missing or mistyped field, and one row
    with a null ``record_index`` per unreadable file.
    """
    quarantine = Lake.temporary(spark).rejected_records
    validated_df = validate_and_flatten_files(
        read_dataset(spark, data_dir, "raw_files")
    )
    quarantine.add(validated_df.filter(F.col("reason").isNotNull()), "rejected records")
    return quarantine.read().select(
        F.col("batch").alias("file_path"), "record_index", "reason"
    )


def stage_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the archived files whose records are all valid, and read back the staged rows.

    This is the store stage for JSON array files: one flat row per record, with values unchanged.
    Rejected files are reported and do not block other files.
    """
    lake = Lake.temporary(spark)
    stage_files(
        lake,
        read_dataset(spark, data_dir, "raw_files"),
        MirrorSettings.from_environment(),
    )
    return lake.staged_files.read()


def mirror_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the archive to the mirror, or to a temp folder if disabled, and return the manifest.

    Malformed files are copied too. Each row holds the size and SHA-256 of the copy, read back after
    writing for integrity verification.
    """
    mirror_settings = MirrorSettings.from_environment()
    if not mirror_settings.enabled:
        mirror_settings = MirrorSettings(
            enabled=True, root=create_session_temp_folder(spark, "mirror").uri
        )
    return mirror_array_files(
        read_dataset(spark, data_dir, "raw_files"), mirror_settings
    )


def compact_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archived records by landing date, and read back the result.

    Compaction lets a replay open a few large files instead of one per folder and hour. Each record
    retains its full JSON payload and source file path.
    """
    lake = Lake.temporary(spark)
    compact_files(lake, read_dataset(spark, data_dir, "raw_files"))
    return lake.compacted.read().select(*COMPACTED_RECORD_SCHEMA.names)


def flatten_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the decoded observations, quarantining those missing a required struct.

    Only the primary condition is kept. No rounding, parsing or deduplication is applied yet.
    """
    observations_df = read_dataset(spark, data_dir, "raw_observations")
    return flatten_or_set_aside(Lake.temporary(spark), observations_df)


def write_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the decoded observations, write one staging partition per run, and read them back."""
    lake = Lake.temporary(spark)
    flattened_df = flatten_or_set_aside(
        lake, read_dataset(spark, data_dir, "raw_observations")
    )
    lake.staged_runs.replace_partitions(lake.staged_runs.balanced(flattened_df))
    return lake.staged_runs.read()


def primary_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decoded observation's first weather condition, which is the only one stored."""
    condition = weather.primary_condition(F.col("weather"))
    return read_dataset(spark, data_dir, "raw_observations").select(
        F.col("name").alias("city"),
        F.col("_extracted_at").alias("extracted_at"),
        condition["main"].alias("weather_main"),
        condition["description"].alias("weather_desc"),
    )
