"""Raw archive audits: file replayability, schema drift and reconciliation with staging."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.json_values import (
    array_elements,
    is_object,
    json_type,
    object_entries,
)
from skyledger.functions.times import run_id_of_file
from skyledger.operators.cleaning import ROUNDED_COLUMNS, normalize, parse_extracted_at
from skyledger.operators.quality import refused_batches
from skyledger.schemas import FLAT_SCHEMA, READING_KEY, VALUE_COLUMNS
from skyledger.sources.archive import (
    validate_and_flatten_files,
    find_invalid_batches,
    get_valid_batch_records,
    explode_records,
)
from skyledger.storage.scratch import materialize


def audit_files(files: DataFrame) -> DataFrame:
    """Report each JSON array file's run ID, record count, replay outcome and duplicate status.

    ``outcome`` is ``unreadable``, ``empty``, ``bad_record``, ``quality``, ``misfit`` or ``ok``.
    ``copy_of`` is the earliest landed file with identical content. Files are compared by SHA-256
    digest to avoid shuffling their contents.
    """
    hashed_files = files.withColumn("digest", F.unhex(F.sha2("file_text", 256)))
    validated = materialize(validate_and_flatten_files(hashed_files).drop("payload"))
    file_stats = validated.groupBy("batch", "landed_at", "digest").agg(
        F.count("record_index").cast("int").alias("records"),
        F.bool_or(F.col("reason").isNotNull()).alias("rejected"),
    )
    has_records = F.col("records") > 0
    is_rejected = F.col("rejected")

    failed_batches = refused_batches(normalize(validated))
    earliest_file = F.min(F.struct("landed_at", "batch"))["batch"]
    originals = (
        file_stats.filter(has_records)
        .groupBy("digest")
        .agg(earliest_file.alias("original"), F.count("batch").alias("copies"))
        .filter(F.col("copies") > 1)
    )

    outcome = (
        F.when(~has_records, F.when(is_rejected, "unreadable").otherwise("empty"))
        .when(is_rejected, "bad_record")
        .otherwise(F.coalesce("reason", F.lit("ok")))
    )
    path = F.col("batch")
    original_path = F.col("original")
    return (
        file_stats.join(failed_batches, "batch", "left")
        .join(originals, "digest", "left")
        .select(
            path.alias("file_path"),
            run_id_of_file(path).alias("run_id"),
            F.when(has_records | ~is_rejected, F.col("records")).alias("records"),
            outcome.alias("outcome"),
            F.when(original_path != path, original_path).alias("copy_of"),
        )
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """List each field path and JSON type with its share of records and first and last seen times.

    Paths go two levels deep: ``wind``, ``wind.gust`` and ``weather[].main``.
    """
    records = explode_records(files).filter(is_object(F.col("record")))
    # Add a null sentinel field to each record; its count gives the total number of records.
    fields = F.array_union(_extract_field_types(F.col("record")), F.array(F.lit(None)))
    field_counts = materialize(
        records.select("landed_at", F.explode(fields).alias("field"))
        .groupBy("field.field_path", "field.json_type")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    share = (F.col("records") / field_counts.select(F.max("records")).scalar()).alias(
        "share"
    )
    return field_counts.filter(F.col("field_path").isNotNull()).select(
        "field_path", "json_type", "records", share, "first_landed_at", "last_landed_at"
    )


def reconcile_with_staging(files: DataFrame, staged: DataFrame) -> DataFrame:
    """Count the archive-only, staging-only, matching and differing keys for each date.

    Neither side is cleaned. A key matches if both sides have the same set of versions. Each
    version is checked for presence on both sides, which avoids collecting the sets.
    """
    validated = materialize(validate_and_flatten_files(files).drop("payload"))
    archived = get_valid_batch_records(validated, find_invalid_batches(validated))
    tagged_dfs = [
        df.select(*FLAT_SCHEMA.names, F.lit(df is archived).alias("archived"))
        for df in (archived, staged)
    ]
    nan_to_null = {name: F.nanvl(name, F.lit(None)) for name in ROUNDED_COLUMNS}
    combined = parse_extracted_at(tagged_dfs[0].unionByName(tagged_dfs[1])).withColumns(
        nan_to_null
    )

    in_archive = F.col("archived")
    in_staging = F.col("staged")
    is_match = F.col("alike")
    versions = combined.groupBy(*READING_KEY, *VALUE_COLUMNS).agg(
        F.bool_or(in_archive).alias("archived"), F.bool_or(~in_archive).alias("staged")
    )
    key_status = versions.groupBy(*READING_KEY).agg(
        F.bool_or(in_archive).alias("archived"),
        F.bool_or(in_staging).alias("staged"),
        F.bool_and(in_archive & in_staging).alias("alike"),
    )
    return key_status.groupBy(
        F.col("extracted_at").cast("date").alias("ingested_date")
    ).agg(
        F.count_if(~in_staging).alias("only_archived"),
        F.count_if(~in_archive).alias("only_staged"),
        F.count_if(is_match).alias("matching"),
        F.count_if(in_archive & in_staging & ~is_match).alias("differing"),
    )


def _extract_field_types(record: Column) -> Column:
    """Return an array of ``(field_path, json_type)`` for the top two levels of a record."""

    def extract_fields(value: Column, prefix: Column) -> Column:
        return F.transform(
            object_entries(value),
            lambda entry: F.struct(
                F.concat(prefix, entry["key"]).alias("field_path"),
                json_type(entry["value"]).alias("json_type"),
            ),
        )

    def extract_nested_fields(entry: Column) -> Column:
        key, value = entry["key"], entry["value"]
        array_prefix = F.concat(key, F.lit("[]."))
        element_fields = F.transform(
            array_elements(value), lambda element: extract_fields(element, array_prefix)
        )
        return F.coalesce(
            extract_fields(value, F.concat(key, F.lit("."))),
            _flatten_non_null(element_fields),
        )

    return F.concat(
        extract_fields(record, F.lit("")),
        _flatten_non_null(F.transform(object_entries(record), extract_nested_fields)),
    )


def _flatten_non_null(arrays: Column) -> Column:
    return F.flatten(F.array_compact(arrays))
