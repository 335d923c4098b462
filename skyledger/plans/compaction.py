"""Compact the archive's many small JSON array files into a few large Parquet files per day."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.responses import (
    RECORD_METADATA_SCHEMA,
    extract_record_metadata,
)
from skyledger.plans.lake import Lake
from skyledger.sources.archive import (
    find_empty_or_unreadable_files,
    validate_and_flatten_payloads,
    explode_records,
)
from skyledger.storage.scratch import materialize, scratch_folder


def compact_files(lake: Lake, files: DataFrame) -> None:
    """Store every array element, valid or not, as JSON text partitioned by file landing date.

    Unreadable files are reported and excluded. Already compacted files are skipped, so a day can be
    compacted incrementally. The source files are not modified.
    """
    table = lake.compacted
    files = files.withColumn("archive_date", F.col("landed_at").cast("date"))
    if not table.is_empty():
        dates = [
            row.archive_date
            for row in files.select("archive_date").distinct().collect()
        ]
        compacted_paths = table.read(dates).select("file_path").distinct()
        files = files.join(compacted_paths, "file_path", "left_anti")

    records = explode_records(files, RECORD_METADATA_SCHEMA, with_payload=True)
    records = records.withColumns(extract_record_metadata(F.col("record"))).drop(
        "record"
    )
    with scratch_folder(lake.spark, "compact") as scratch:
        records = materialize(records, scratch)
        unreadable = find_empty_or_unreadable_files(records).filter(
            F.col("reason") == "unreadable_file"
        )
        lake.refused_batches.add(unreadable, "files left out")
        table.append(table.balanced(records.filter("record_index IS NOT NULL")))


def inspect_compacted(lake: Lake, dates: Iterable | None = None) -> DataFrame:
    """Validate and flatten compacted records like their source files, optionally for ``dates``."""
    return validate_and_flatten_payloads(
        lake.compacted.read(dates).withColumnRenamed("file_path", "batch")
    )
