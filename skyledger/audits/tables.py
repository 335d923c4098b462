"""Integrity checks for the serving tables, in place of database constraints."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.summary import daily_summary
from skyledger.schemas import READING_KEY, SUMMARY, SUMMARY_KEY
from skyledger.sinks.serving import ServingTables
from skyledger.storage.tables import conform_to_schema

INTEGRITY_CHECKS = ("repeated_keys", "repeated_ids", "stale_summaries")


def check_table_integrity(tables: ServingTables) -> DataFrame:
    """Report reading and summary row counts, violations and an ``is_sound`` flag for each date.

    ``repeated_keys`` and ``repeated_ids`` count duplicate readings after the first per key or ID.
    ``stale_summaries`` counts the locations whose summary row is missing, extra or out of date.
    """
    readings = tables.readings.read()
    summary = tables.summary.read().drop("id")
    check_results = [
        _count_duplicate_keys(readings),
        _count_duplicate_ids(readings),
        _count_stale_summaries(readings, summary),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), check_results
    )
    count_columns = ["readings", "summary_rows", *INTEGRITY_CHECKS]
    daily_counts = combined.groupBy("ingested_date").agg(
        *[F.sum(name).alias(name) for name in count_columns]
    )
    return daily_counts.fillna(0, count_columns).withColumn(
        "is_sound", F.greatest(*INTEGRITY_CHECKS) == 0
    )


def _count_duplicate_keys(readings: DataFrame) -> DataFrame:
    key_counts = readings.groupBy(*READING_KEY, "ingested_date").agg(
        F.count("*").alias("readings")
    )
    return key_counts.select(
        "ingested_date", "readings", (F.col("readings") - 1).alias("repeated_keys")
    )


def _count_duplicate_ids(readings: DataFrame) -> DataFrame:
    latest_date = F.max("ingested_date").alias("ingested_date")
    duplicate_count = (F.count(F.lit(1)) - 1).alias("repeated_ids")
    return readings.groupBy("id").agg(latest_date, duplicate_count).drop("id")


def _count_stale_summaries(readings: DataFrame, summary: DataFrame) -> DataFrame:
    row = F.struct(*SUMMARY.names)
    recomputed = conform_to_schema(daily_summary(readings), summary.schema)
    combined = summary.select(*SUMMARY_KEY, row.alias("stored")).unionByName(
        recomputed.select(*SUMMARY_KEY, row.alias("fresh")), allowMissingColumns=True
    )
    is_current = (F.count("stored") == 1) & F.max("stored").eqNullSafe(F.max("fresh"))
    key_counts = combined.groupBy(*SUMMARY_KEY).agg(
        F.count("stored").alias("summary_rows"),
        (~is_current).cast("long").alias("stale_summaries"),
    )
    return key_counts.select("ingested_date", "summary_rows", "stale_summaries")
