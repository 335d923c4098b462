"""Input tables, each stored as ``<name>.parquet`` (a file or a folder) in one data folder.

``poll_locations``       location keys to request from the weather API
``api_responses``        recorded requests and their responses
``raw_files``            archive files, one JSON array of observations per row
``raw_observations``     parsed observations, before flattening
``staged_observations``  flattened observations, with the run that staged them
``stored_readings``      a snapshot of a readings table, with the run that appended each row
``stored_summary``       a snapshot of the corresponding summary table
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.session import configure
from skyledger.storage.folders import Location

SCHEMAS = {
    "poll_locations": schemas.LOCATION_SCHEMA,
    "api_responses": schemas.RESPONSE_SCHEMA,
    "raw_files": schemas.ARCHIVE_FILE_SCHEMA,
    "raw_observations": schemas.RAW_OBSERVATION_SCHEMA,
    "staged_observations": schemas.STAGED_OBSERVATION_SCHEMA,
    "stored_readings": schemas.COPIED_READING_SCHEMA,
    "stored_summary": schemas.COPIED_SUMMARY_SCHEMA,
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session and read an input table with its declared schema."""
    table_path = Location(configure(spark), data_dir) / f"{name}.parquet"
    return spark.read.schema(SCHEMAS[name]).parquet(table_path.uri)


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table; each micro-batch contains all files added since the previous one.

    Available files are not split across micro-batches, because their rows have no guaranteed order.
    """
    reader = configure(spark).readStream.schema(SCHEMAS[name])
    # A streaming source must be a directory or a glob; the braces turn a file path into a glob.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
