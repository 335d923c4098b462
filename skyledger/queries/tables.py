"""Jobs that write and maintain the per-run outputs, the serving tables and the database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.audits.tables import check_table_integrity
from skyledger.operators.cleaning import clean_readings
from skyledger.operators.keys import join_null_safe
from skyledger.operators.summary import summarize_flat
from skyledger.plans.compaction import compact_files, inspect_compacted
from skyledger.plans.lake import Lake
from skyledger.plans.load import load_fitting, load_staged
from skyledger.plans.maintenance import (
    get_partition_stats,
    compact_partitions,
    repair_tables,
)
from skyledger.plans.replay import backfill, replay, summary_gains
from skyledger.plans.transform import transform_runs
from skyledger.schemas import READING_SCHEMA, SUMMARY_KEY
from skyledger.settings import DatabaseSettings
from skyledger.sinks import database
from skyledger.sources.archive import validate_and_flatten_files
from skyledger.sources.datasets import read_dataset
from skyledger.storage.scratch import materialize


def transform_staged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform each staged run independently and return the summaries of valid runs.

    Each run writes its own readings and summary as Parquet, so a reading staged in two runs counts
    in both.
    """
    return _build_transformed_lake(spark, data_dir).run_summaries.read()


def write_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform each staged run independently and return the readings of valid runs."""
    return _build_transformed_lake(spark, data_dir).run_readings.read()


def load_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged runs that pass validation into new tables and return the readings.

    Equivalent to loading the runs in order: deduplication keeps the earliest run's reading, and
    later runs get higher IDs. Also populates the summary table.
    """
    return _build_loaded_lake(spark, data_dir).tables.readings.read().drop("batch")


def serving_table_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged runs, then check each date for duplicate keys or IDs and a stale summary."""
    return check_table_integrity(_build_loaded_lake(spark, data_dir).tables)


def conform_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings that satisfy the column type and length constraints, and return violations.

    Returns one row per rejected reading and column. Values are never truncated or clamped, because
    that would store a value that was never observed.
    """
    return load_fitting(
        Lake.temporary(spark).tables, clean_readings(_read_staged(spark, data_dir))
    )


def replay_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both serving tables from the archive alone and return the readings.

    Use after data loss or a fix to the cleaning logic. Each file is accepted or rejected as a whole,
    and deduplication keeps the reading from the first file to arrive.
    """
    return (
        _build_replayed_lake(spark, data_dir)
        .tables.readings.read()
        .select(*READING_SCHEMA.names)
    )


def replay_compacted_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive, rebuild both serving tables from the result, and return the readings."""
    lake = Lake.temporary(spark)
    compact_files(lake, read_dataset(spark, data_dir, "raw_files"))
    replay(lake, inspect_compacted(lake))
    return lake.tables.readings.read().select(*READING_SCHEMA.names)


def backfill_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged readings, backfill from the archive, and return the days with new readings.

    Use for late or missed files. Existing readings are unchanged, and each returned day's summary
    covers both existing and new readings.
    """
    lake = Lake.temporary(spark, stored_types=False)
    lake.tables.load(clean_readings(_read_staged(spark, data_dir)))
    load_result = backfill(
        lake, validate_and_flatten_files(read_dataset(spark, data_dir, "raw_files"))
    )
    return summary_gains(lake.tables, load_result)


def append_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest staging day to the history twice and return the table with its IDs.

    Existing keys are skipped, so the second append is a no-op. ``appended`` flags the rows inserted
    by the first append.
    """
    history_df, batch_df = map(
        clean_readings, _split_history_and_batch(spark, data_dir)
    )
    tables = Lake.temporary(spark, stored_types=False).tables
    tables.append_readings(history_df)
    is_appended = F.col("id") >= tables.append_readings(batch_df).first_id
    tables.append_readings(batch_df)
    return tables.readings.read().select(
        "id", *READING_SCHEMA.names, is_appended.alias("appended")
    )


def replace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the historical summary with the latest staging day's summary and return it.

    This is a full reload that removes all existing rows. To keep the history, use
    :func:`refresh_summary_days`.
    """
    tables = Lake.temporary(spark, stored_types=False).tables
    for staged_df in _split_history_and_batch(spark, data_dir):
        tables.replace_summary(summarize_flat(staged_df))
    return tables.summary.read().drop("id")


def refresh_summary_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest staging day after the history; return the summary, flagging refreshed rows.

    Only dates with new readings are recomputed, each from all of its stored readings, so the cost
    does not grow with the history.
    """
    history_df, batch_df = map(
        clean_readings, _split_history_and_batch(spark, data_dir)
    )
    tables = Lake.temporary(spark, stored_types=False).tables
    tables.load(history_df)
    (previous_max_id,) = (
        tables.summary.read().agg(F.coalesce(F.max("id"), F.lit(0))).first()
    )
    tables.load(batch_df)
    return (
        tables.summary.read()
        .withColumn("refreshed", F.col("id") > previous_max_id)
        .drop("id")
    )


def compact_readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files left by hourly loads and return the readings table.

    Rows and IDs are unchanged. Each row includes its date partition's fragment count before
    compaction and file count after.
    """
    tables = Lake.temporary(spark).tables
    tables.adopt(_read_stored_readings(spark, data_dir))
    stats_before_df = get_partition_stats(tables.readings).selectExpr(
        "ingested_date", "pieces AS pieces_before"
    )
    stats_before_df = materialize(stats_before_df)
    compact_partitions(tables)
    stats_after_df = get_partition_stats(tables.readings).selectExpr(
        "ingested_date", "files AS files_after"
    )
    stats_df = materialize(
        join_null_safe(stats_before_df, stats_after_df, ["ingested_date"])
    )
    return join_null_safe(
        tables.readings.read().drop("batch"), stats_df, ["ingested_date"]
    )


def repair_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair serving tables written without key constraints and return the summary.

    Removes duplicate readings and recomputes incorrect or missing summary rows without reading the
    archive. ``action`` indicates whether a row was kept with its ID, replaced or inserted.
    """
    lake = Lake.temporary(spark)
    summary_df = read_dataset(spark, data_dir, "stored_summary")
    lake.tables.adopt(_read_stored_readings(spark, data_dir), summary_df)
    actions_df = repair_tables(lake)
    return join_null_safe(lake.tables.summary.read(), actions_df, SUMMARY_KEY)


def export_database_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the loaded tables twice and return the database's summary with reading counts.

    Both tables are read back from the database. Matching ``stored_readings`` and ``total_readings``
    values confirm that no rows were lost or duplicated.
    """
    tables = _build_loaded_lake(spark, data_dir).tables
    target_db = _get_database(spark)
    target_db.export(tables)
    target_db.export(tables)
    exported_df = target_db.read(database.READINGS)
    reading_stats_df = exported_df.groupBy(*SUMMARY_KEY).agg(
        F.count(F.lit(1)).alias("stored_readings"),
        F.max("extracted_at").alias("last_extracted_at"),
    )
    summary_df = target_db.read(database.SUMMARY).drop("id")
    return join_null_safe(summary_df, reading_stats_df, SUMMARY_KEY, "left").fillna(
        0, ["stored_readings"]
    )


def export_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append archived readings to the database's readings table and return its contents."""
    target_db = _get_database(spark)
    target_db.create_tables()
    target_db.append_readings(
        _build_replayed_lake(spark, data_dir).tables.readings.read()
    )
    return target_db.read(database.READINGS).drop("id")


def _read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "staged_observations")


def _read_stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "stored_readings").withColumnRenamed(
        "run_id", "batch"
    )


def _split_history_and_batch(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those staged before the latest staging date and those staged on it."""
    staged_df = _read_staged(spark, data_dir)
    (latest_date,) = staged_df.agg(F.max("staged_at").cast("date")).first()
    in_batch = F.col("staged_at") >= F.lit(latest_date).cast("timestamp")
    return staged_df.filter(~in_batch), staged_df.filter(in_batch)


def _build_transformed_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.temporary(spark)
    transform_runs(lake, _read_staged(spark, data_dir))
    return lake


def _build_loaded_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.temporary(spark)
    load_staged(lake, _read_staged(spark, data_dir))
    return lake


def _build_replayed_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.temporary(spark)
    replay(lake, validate_and_flatten_files(read_dataset(spark, data_dir, "raw_files")))
    return lake


def _get_database(spark: SparkSession) -> database.Database:
    """Return the database configured in the environment, or a new embedded one in local mode."""
    settings = DatabaseSettings.from_environment() or database.embedded_database(spark)
    return database.Database(spark, settings)
