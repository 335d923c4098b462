"""Read staged Parquet with schema drift between files.

A writer that infers types per run stores an integer column as doubles if any value is missing.
A single Parquet scan cannot read both types, so files are grouped by schema and scanned per group.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StructField, StructType

from skyledger.schemas import FLAT_SCHEMA, TEXT, struct
from skyledger.session import register_module_by_value
from skyledger.storage.folders import Location
from skyledger.storage.scratch import materialize, scratch_folder
from skyledger.storage.tables import create_empty_df
from skyledger.storage.task_files import TaskFileSystemResolver

register_module_by_value(__name__)

# The run id appears in either a partition folder or the file name.
_RUN_FOLDER_PATTERN = r".*/run_id=([^/]*)/"
_RUN_FILE_PATTERN = r".*/weather_([0-9]{8}_[0-9]{6})\.parquet"


def read_drifted_staging(root: Location, schema: StructType = FLAT_SCHEMA) -> DataFrame:
    """Read all Parquet files under ``root``, cast to ``schema``, with ``run_id`` from the path.

    Footers are read on the executors. If all files in a run share a schema, only the run's folder
    path is collected to the driver.
    """
    spark = root.spark
    options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.parquet"}
    files = (
        spark.read.format("binaryFile").options(**options).load(root.uri).select("path")
    )
    run_folder = F.nullif(
        F.regexp_extract("path", "^(.*?/run_id=[^/]*)/", 1), F.lit("")
    )
    is_below_root = F.length(run_folder) >= len(root.qualified())
    with scratch_folder(spark, "layouts") as scratch:
        file_schemas = files.mapInArrow(
            _read_file_schemas, "path string, layout string"
        ).select(
            "path",
            F.xxhash64("layout").alias("layout"),
            F.when(is_below_root, run_folder).otherwise(F.col("path")).alias("run"),
        )
        file_schemas = materialize(file_schemas, scratch)
        runs = file_schemas.groupBy("run").agg(
            (F.min("layout") == F.max("layout")).alias("is_alike")
        )
        scan_path = F.when(F.col("is_alike"), F.col("run")).otherwise(F.col("path"))
        grouped_by_schema = file_schemas.join(runs, "run").groupBy("layout")
        schema_groups = grouped_by_schema.agg(F.collect_set(scan_path)).collect()

    reader = spark.read.options(**options)
    scans = [
        _conform_staged_rows(reader.parquet(*paths), schema)
        for _, paths in schema_groups
    ]
    return reduce(
        DataFrame.unionByName,
        scans,
        create_empty_df(spark, struct(struct(run_id=TEXT), schema)),
    )


def _read_file_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    resolver = TaskFileSystemResolver()

    def read_schema_string(uri: str) -> str:
        store, path = resolver.resolve(uri)
        return ",".join(
            f"{f.name}:{f.type}" for f in pq.read_schema(path, filesystem=store)
        )

    for batch in batches:
        schema_strings = pa.array(
            map(read_schema_string, batch["path"].to_pylist()), pa.string()
        )
        yield batch.append_column("layout", schema_strings)


def _conform_staged_rows(df: DataFrame, schema: StructType) -> DataFrame:
    columns = [_cast_field(field, df.schema).alias(field.name) for field in schema]
    return df.select(
        _extract_run_id(F.col("_metadata.file_path")).alias("run_id"), *columns
    )


def _cast_field(field: StructField, source_schema: StructType) -> Column:
    if field.name not in source_schema.names:
        return F.lit(None).cast(field.dataType)
    value = F.col(field.name)
    is_fractional = isinstance(source_schema[field.name].dataType, FractionalType)
    if is_fractional and isinstance(field.dataType, IntegralType):
        # In an integer column that was widened to floating point, NaN marks a missing value.
        value = F.when(~F.isnan(value), F.rint(value))
    return value.cast(field.dataType)


def _extract_run_id(file_uri: Column) -> Column:
    def url_decode(text: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text
        )

    folder_run_id, file_run_id = (
        F.nullif(F.regexp_extract(file_uri, pattern, 1), F.lit(""))
        for pattern in (_RUN_FOLDER_PATTERN, _RUN_FILE_PATTERN)
    )
    # Decode twice: a partition value is escaped once in the folder name and again in the URI.
    return F.coalesce(url_decode(url_decode(folder_run_id)), file_run_id)
