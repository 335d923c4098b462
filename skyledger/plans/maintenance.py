"""Serving table maintenance: compact small files and repair key constraint violations.

Both jobs rewrite only the affected date partitions and are safe to interrupt and rerun.
"""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.keys import join_null_safe, keep_first
from skyledger.operators.row_ids import assign_row_ids
from skyledger.operators.summary import daily_summary
from skyledger.plans.lake import Lake
from skyledger.plans.reports import compute_content_id, set_aside
from skyledger.schemas import READING_SCHEMA, READING_KEY, SUMMARY, SUMMARY_KEY
from skyledger.sinks.serving import ServingTables, allocate_first_id, get_affected_dates
from skyledger.storage.folders import Location
from skyledger.storage.rewrite import rewrite_partitions
from skyledger.storage.scratch import materialize, scratch_folder
from skyledger.storage.tables import Table, conform_to_schema

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20


def get_partition_stats(table: Table) -> DataFrame:
    """Return each date partition's number of appends (``pieces``), ``files`` and ``bytes``."""
    return (
        table.files()
        .groupBy("ingested_date")
        .agg(
            F.count_distinct(F.regexp_replace("path", "[^/]*$", "")).alias("pieces"),
            F.count("*").alias("files"),
            F.sum("length").alias("bytes"),
        )
    )


def compact_partitions(
    tables: ServingTables, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact date partitions with multiple appends into files of about ``file_bytes``.

    Rows and ids are unchanged. A compacted partition counts as one append, so reruns skip it.
    """
    readings = tables.readings
    with tables.writing():
        file_counts = _target_file_counts(
            get_partition_stats(readings).filter("pieces > 1"), file_bytes
        )
        rewrite_partitions(readings, readings.read(file_counts), file_counts)
    log.info("merged %d dates in %s", len(file_counts), readings.folder)


def repair_tables(lake: Lake) -> DataFrame:
    """Repair the readings, then the summary, and return the ``action`` taken per summary key.

    Readings are deduplicated, keeping the row from the earliest batch, and null or duplicate ids
    are reassigned. A summary row is ``kept`` if it has a unique key, correct measures and a unique,
    non-null id; otherwise the key's row is ``replaced`` or ``inserted``. New ids are above the
    table's high-water mark. Every deleted or modified row is first quarantined with a reason.
    """
    with lake.tables.writing(), scratch_folder(lake.spark, "repair") as scratch:
        _repair_readings(lake, scratch)
        actions = _repair_summary(lake, scratch)
        lake.tables.mark_due([])
    return actions


def _repair_readings(lake: Lake, scratch: Location) -> None:
    """Deduplicate readings and reassign null or duplicate ids.

    Detection uses only the key and id columns, so only invalid rows are shuffled at full width.
    """
    table = lake.tables.readings
    duplicate_keys = materialize(
        _find_duplicate_keys(table.read(), *READING_KEY), scratch
    )
    duplicates = materialize(
        join_null_safe(table.read(), duplicate_keys, READING_KEY, "left_semi"), scratch
    )
    order = [
        F.asc_nulls_last("batch"),
        F.asc_nulls_last("id"),
        *map(F.desc, READING_SCHEMA.names),
    ]
    retained = materialize(keep_first(duplicates, READING_KEY, order), scratch)

    def read_deduplicated(dates: list[str | None] | None) -> DataFrame:
        df = join_null_safe(
            table.read(dates), duplicate_keys, READING_KEY, "left_anti"
        ).union(retained)
        return df if dates is None else _filter_by_dates(df, dates)

    invalid_ids = materialize(_find_invalid_ids(read_deduplicated(None)), scratch)
    invalid_id_rows = materialize(
        join_null_safe(read_deduplicated(None), invalid_ids, ["id"], "left_semi"),
        scratch,
    )
    removed = duplicates.exceptAll(retained).withColumn("reason", F.lit("repeated_key"))
    id_reason = F.when(F.col("id").isNull(), "missing_id").otherwise("shared_id")
    invalid = materialize(
        removed.union(invalid_id_rows.withColumn("reason", id_reason)), scratch
    )

    if dates := get_affected_dates(invalid):
        set_aside(
            invalid,
            "faulty readings",
            lake.faulty_readings,
            compute_content_id(invalid),
        )
        with_ids = assign_row_ids(
            invalid_id_rows, allocate_first_id(table, dates, scan_all=True)
        )
        valid = join_null_safe(
            read_deduplicated(dates), invalid_ids, ["id"], "left_anti"
        )
        _rewrite_date_partitions(table, valid.unionByName(with_ids), dates)


def _repair_summary(lake: Lake, scratch: Location) -> DataFrame:
    table = lake.tables.summary
    stored = table.read()
    expected = conform_to_schema(
        daily_summary(lake.tables.readings.read()), stored.drop("id").schema
    )
    expected = materialize(expected, scratch)
    values = F.struct(*SUMMARY.names)

    checked = stored
    for lookup, join_key in (
        (expected.select(*SUMMARY_KEY, values.alias("expected")), SUMMARY_KEY),
        (
            _find_duplicate_keys(stored, *SUMMARY_KEY).withColumn(
                "is_repeated", F.lit(True)
            ),
            SUMMARY_KEY,
        ),
        (_find_invalid_ids(stored).withColumn("is_shared", F.lit(True)), ["id"]),
    ):
        checked = join_null_safe(checked, lookup, join_key, "left")
    reason = (
        F.when(F.col("expected").isNull(), "no_readings")
        .when(F.col("is_repeated"), "repeated_key")
        .when(values != F.col("expected"), "wrong_measures")
        .when(F.col("id").isNull(), "missing_id")
        .when(F.col("is_shared"), "shared_id")
    )
    checked = materialize(
        checked.select(*stored.columns, reason.alias("reason")), scratch
    )
    valid = checked.filter("reason IS NULL").drop("reason")
    invalid = checked.filter("reason IS NOT NULL")

    action = (
        F.when(F.count("reason") == 0, "kept").otherwise("replaced").alias("action")
    )
    repair_plan = join_null_safe(
        expected, checked.groupBy(*SUMMARY_KEY).agg(action), SUMMARY_KEY, "left"
    )
    repair_plan = materialize(repair_plan.fillna("inserted", "action"))
    upserts = repair_plan.filter("action != 'kept'").drop("action")
    if dates := get_affected_dates(
        invalid.unionByName(upserts, allowMissingColumns=True)
    ):
        set_aside(
            invalid,
            "faulty summary rows",
            lake.faulty_summaries,
            compute_content_id(invalid),
        )
        with_ids = assign_row_ids(
            upserts, allocate_first_id(table, dates, scan_all=True)
        )
        _rewrite_date_partitions(
            table, _filter_by_dates(valid, dates).unionByName(with_ids), dates
        )
    return repair_plan.select(*SUMMARY_KEY, "action")


def _find_duplicate_keys(df: DataFrame, *key: str) -> DataFrame:
    return df.groupBy(*key).count().filter(F.col("count") > 1).drop("count")


def _find_invalid_ids(df: DataFrame) -> DataFrame:
    id_counts = df.groupBy("id").count()
    return id_counts.filter((F.col("count") > 1) | F.col("id").isNull()).drop("count")


def _filter_by_dates(df: DataFrame, dates: list[str | None]) -> DataFrame:
    date_col = F.coalesce(F.col("ingested_date").cast("string"), F.lit(""))
    return df.filter(date_col.isin([date or "" for date in dates]))


def _target_file_counts(
    partition_stats: DataFrame, file_bytes: int
) -> dict[str | None, int]:
    sizes = partition_stats.select(
        F.col("ingested_date").cast("string"), "bytes"
    ).collect()
    return {date: math.ceil(size / file_bytes) for date, size in sizes}


def _rewrite_date_partitions(
    table: Table, df: DataFrame, dates: list[str | None]
) -> None:
    file_counts = _target_file_counts(get_partition_stats(table), TARGET_FILE_BYTES)
    rewrite_partitions(table, df, {date: file_counts.get(date, 1) for date in dates})
