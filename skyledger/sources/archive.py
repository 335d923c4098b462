"""Access to the raw archive in both of its layouts.

*Array files* hold one JSON array each and are read as rows of ``file_path``, ``landed_at`` and
``file_text``. A :class:`RunArchive` stores JSON Lines partitioned by run, so multiple tasks can
read and write a run in parallel.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.json_values import (
    extract_element_json,
    parse_array,
    parse_object,
    apply_schema_shape,
)
from skyledger.functions.times import RUN_ID_FORMAT
from skyledger.operators.flatten import (
    FLATTEN_INPUT_SCHEMA,
    flatten_record_array,
    flatten_records,
)
from skyledger.schemas import TEXT, struct
from skyledger.session import built_once
from skyledger.storage.folders import Location
from skyledger.storage.tables import BINARY_FILE_SCHEMA, list_partition_folders

_RECORDS_PER_FILE = 100_000


def read_array_files(root: Location, streaming: bool = False) -> DataFrame:
    """Recursively read ``*.json`` files under ``root``, one per row, as a batch or a stream."""
    reader = root.spark.readStream if streaming else root.spark.read
    options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.json"}
    if streaming:
        # By default a stream ignores a file that is a week older than the newest one it has seen.
        options["maxFileAge"] = "36500d"
    files = (
        reader.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .options(**options)
        .load(root.uri)
    )
    return files.select(
        _relative_path(root).alias("file_path"),
        F.col("modificationTime").alias("landed_at"),
        F.col("content").cast("string").alias("file_text"),
    )


def explode_records(
    files: DataFrame, schema: StructType | None = None, with_payload: bool = False
) -> DataFrame:
    """Explode ``file_text`` into one ``record`` per element, as a variant or shaped by ``schema``.

    ``records`` is the array length, or null if the text is not a single valid JSON array. An empty
    or unreadable file yields one row with a null ``record_index``, so it can be reported.
    ``with_payload`` adds each element's JSON text as ``payload``.
    """
    text, parsed = F.col("file_text"), F.col("parsed")
    arrays = {
        "record": (
            F.transform(parsed, lambda e: apply_schema_shape(e, schema))
            if schema
            else parsed
        )
    }
    if with_payload:
        arrays["payload"] = extract_element_json(text, parsed)
    return _explode_arrays(files.withColumn("parsed", parse_array(text)), arrays)


def find_empty_or_unreadable_files(records: DataFrame) -> DataFrame:
    """Return ``batch`` and ``reason`` for each empty or unreadable file in the exploded records."""
    reason = F.when(F.col("records") == 0, "empty_file").otherwise("unreadable_file")
    files_without_records = records.filter("record_index IS NULL")
    return files_without_records.select(
        F.col("file_path").alias("batch"), reason.alias("reason")
    )


def validate_and_flatten_files(files: DataFrame) -> DataFrame:
    """Validate and flatten array files in one pass over their JSON; each file is a ``batch``.

    Rows contain ``batch``, ``landed_at``, ``record_index`` and the flattened columns. Rejected rows
    also have a ``reason`` and their JSON as ``payload``. An unreadable or empty file yields one row
    with a null index, the former with the reason ``unreadable_file``. Only files with rejected
    records are parsed again, to extract the raw JSON of those records.
    """
    parsed, structs, validated, payloads = _build_validation_columns()
    files = files.withColumn("parsed", parsed).withColumn("shapes", structs)
    files = files.withColumn("judged", validated).drop("shapes")
    records = _explode_arrays(files, {"judged": F.col("judged"), "payload": payloads})
    reason = F.when(F.col("records").isNull(), "unreadable_file").otherwise(
        F.col("judged.reason")
    )
    flattened = records.select("*", "judged.flat.*", reason.alias("reason")).drop(
        "records", "judged"
    )
    return _keep_rejected_payloads(flattened.withColumnRenamed("file_path", "batch"))


def validate_and_flatten_payloads(records: DataFrame) -> DataFrame:
    """Validate and flatten individual JSON records, like :func:`validate_and_flatten_files`.

    Input rows contain ``batch``, ``landed_at``, ``record_index`` and ``payload``.
    """
    parsed = records.withColumn(
        "record",
        apply_schema_shape(parse_object(F.col("payload")), FLATTEN_INPUT_SCHEMA),
    )
    return _keep_rejected_payloads(flatten_records(parsed))


def find_invalid_batches(validated: DataFrame) -> DataFrame:
    """Return each batch that has rejected records, with the first rejection's ``reason``."""
    first_reason = F.min(F.struct("record_index", "reason"))["reason"].alias("reason")
    return (
        validated.filter(F.col("reason").isNotNull()).groupBy("batch").agg(first_reason)
    )


def get_valid_batch_records(
    validated: DataFrame, invalid_batches: DataFrame
) -> DataFrame:
    """Return the flattened records whose batch is not in ``invalid_batches``."""
    records = validated.filter(F.col("record_index").isNotNull()).drop(
        "reason", "payload"
    )
    return records.join(invalid_batches, "batch", "left_anti")


@dataclass(frozen=True)
class RunArchive:
    """Archive of complete payloads, as JSON Lines under ``run_id=<run>``. Runs are immutable."""

    folder: Location

    def runs(self, run_ids: Iterable[str] | None = None) -> dict[str, Location]:
        """Map archived run ids to their partition folders, optionally filtered by ``run_ids``."""
        return list_partition_folders(self.folder, "run_id", run_ids)

    def add(self, records: DataFrame, run_ids: Iterable[str] | None = None) -> None:
        """Archive rows of ``run_id`` and ``payload``, skipping runs that are already archived.

        A run's partition is committed only after all its tasks finish, so it is never partial.
        Pass all the ``run_ids`` present in ``records`` to avoid listing the archive.
        """
        is_archived = F.col("run_id").isin(*self.runs(run_ids))
        unarchived = records.filter(~is_archived).select("run_id", "payload")
        (
            unarchived.hint("rebalance", "run_id")
            .write.mode("overwrite")
            .options(
                partitionOverwriteMode="dynamic", maxRecordsPerFile=_RECORDS_PER_FILE
            )
            .partitionBy("run_id")
            .text(self.folder.uri)
        )

    def read(self, run_ids: Iterable[str] | None = None) -> DataFrame:
        """Read ``run_id`` and ``payload`` for the given runs, or for all runs by default."""
        return self._text(run_ids, whole_files=False).select("run_id", "payload")

    def files(self, run_ids: Iterable[str] | None = None) -> DataFrame:
        """Read the runs' files as an archive-relative ``file_path`` and binary ``content``."""
        paths = [folder.uri for folder in self.runs(run_ids).values()]
        files = (
            self.folder.spark.read.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .load(paths)
        )
        return files.select(_relative_path(self.folder).alias("file_path"), "content")

    def inspect(self, run_ids: Iterable[str] | None = None) -> DataFrame:
        """Validate and flatten archived runs, like :func:`validate_and_flatten_files`.

        Each run is a ``batch``, with its start time as ``landed_at``. ``record_index`` is the
        zero-based line number within ``file_name``.
        """
        files = self._text(run_ids, whole_files=True).select(
            F.col("run_id").alias("batch"),
            F.try_to_timestamp("run_id", F.lit(RUN_ID_FORMAT)).alias("landed_at"),
            "_metadata.file_name",
            F.split("payload", "\n").alias("lines"),
        )
        records = files.select(
            "*", F.posexplode("lines").alias("record_index", "payload")
        )
        return validate_and_flatten_payloads(
            records.drop("lines").filter(F.col("payload") != "")
        )

    def _text(self, run_ids: Iterable[str] | None, whole_files: bool) -> DataFrame:
        paths = [folder.uri for folder in self.runs(run_ids).values()]
        reader = self.folder.spark.read.schema(struct(payload=TEXT, run_id=TEXT))
        if not paths:
            return reader.parquet().limit(0)
        return reader.option("basePath", self.folder.uri).text(
            paths, wholetext=whole_files
        )


@built_once
def _build_validation_columns() -> tuple[Column, Column, Column, Column]:
    text, parsed = F.col("file_text"), F.col("parsed")
    has_rejected_record = F.exists(
        "judged", lambda record: record["reason"].isNotNull()
    )
    return (
        parse_array(text),
        F.transform(
            parsed, lambda element: apply_schema_shape(element, FLATTEN_INPUT_SCHEMA)
        ),
        flatten_record_array(F.col("shapes")),
        F.when(has_rejected_record, extract_element_json(text, parsed)).otherwise(
            F.array()
        ),
    )


def _explode_arrays(files: DataFrame, arrays: dict[str, Column]) -> DataFrame:
    passthrough = [
        name for name in files.columns if name not in ("file_text", "parsed", *arrays)
    ]
    return (
        files.withColumns(arrays | {"records": F.array_size("parsed")})
        .select(*passthrough, "records", F.arrays_zip(*arrays).alias("elements"))
        .select(
            *passthrough,
            "records",
            F.posexplode_outer("elements").alias("record_index", "item"),
        )
        .select(*passthrough, "records", "record_index", "item.*")
    )


def _keep_rejected_payloads(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
    )


def _relative_path(root: Location) -> Column:
    return F.substr("path", F.lit(len(root.qualified().rstrip("/")) + 2))
