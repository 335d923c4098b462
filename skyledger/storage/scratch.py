"""Intermediate results stored in the shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skyledger.storage.folders import Location


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """Return the checkpoint directory (``spark.checkpoint.dir``), optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return Location(spark, sc.getCheckpointDir())


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run as threads in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_session_temp_folder(spark: SparkSession, purpose: str) -> Location:
    """Create a directory under the checkpoint directory that is deleted on application exit."""
    temp_dir = get_checkpoint_folder(spark) / f"skyledger-{purpose}-{uuid.uuid4().hex}"
    temp_dir.make_folder()
    temp_dir.file_system.deleteOnExit(temp_dir.hadoop_path)
    return temp_dir


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[Location]:
    """Yield a new directory under the checkpoint directory and delete it when the block exits."""
    temp_dir = create_session_temp_folder(spark, purpose)
    try:
        yield temp_dir
    finally:
        temp_dir.file_system.delete(temp_dir.hadoop_path, True)
        temp_dir.file_system.cancelDeleteOnExit(temp_dir.hadoop_path)


def materialize(
    df: DataFrame, folder: Location | None = None, **options: str
) -> DataFrame:
    """Write ``df`` as Parquet under ``folder`` or a new session temp directory and read it back.

    Downstream steps benefit from column pruning, and Spark knows the actual size when choosing
    between a broadcast and a shuffle join. ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    output_dir = (
        folder or create_session_temp_folder(spark, "result")
    ) / uuid.uuid4().hex
    df.write.options(**options).parquet(output_dir.uri)
    return spark.read.schema(df.schema).parquet(output_dir.uri)
