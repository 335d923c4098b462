"""Profiling of staged rows before cleaning, and audits of how cleaning affects them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import finite_or_null
from skyledger.functions.times import HOUR
from skyledger.operators.cleaning import (
    drop_incomplete,
    is_complete,
    normalize,
    parse_extracted_at,
)
from skyledger.operators.keys import join_null_safe
from skyledger.schemas import FLAT_SCHEMA, READING_KEY, TEXT, VALUE_COLUMNS
from skyledger.storage.scratch import materialize

# A reading is late if it was polled more than this long before its run was staged.
LATE_ARRIVAL_THRESHOLD = HOUR


def compute_cleaning_funnel(staged: DataFrame) -> DataFrame:
    """Count each run's rows as incomplete, duplicated within the run, previously seen, or new."""
    run_stats = materialize(
        staged.groupBy("run_id").agg(
            F.count(F.lit(1)).alias("staged_rows"),
            F.count_if(~is_complete()).alias("incomplete_rows"),
            F.min("staged_at").alias("staged_at"),
        )
    )

    complete_rows = parse_extracted_at(drop_incomplete(staged))
    # Deduplicate by key and run so that each window partition has at most one row per run.
    run_keys = complete_rows.select(*READING_KEY, "run_id").distinct()
    rank = F.row_number().over(Window.partitionBy(*READING_KEY).orderBy("run_id"))
    is_new = F.col("rank") == 1
    extracted_at = F.col("extracted_at")
    key_counts = (
        run_keys.withColumn("rank", rank)
        .join(run_stats.select("run_id", "staged_at"), "run_id")
        .groupBy("run_id")
        .agg(
            F.count_if(~is_new).alias("seen_before"),
            F.count_if(is_new).alias("new_readings"),
            F.count_if(is_new & extracted_at.isNull()).alias("undated_readings"),
            F.count_if(
                is_new & (extracted_at + LATE_ARRIVAL_THRESHOLD < F.col("staged_at"))
            ).alias("late_readings"),
        )
    )

    count_columns = key_counts.columns[1:]
    classified_count = (
        F.col("incomplete_rows") + F.col("seen_before") + F.col("new_readings")
    )
    duplicate_count = (F.col("staged_rows") - classified_count).alias("repeated_rows")
    funnel = run_stats.join(key_counts, "run_id", "left").fillna(0, count_columns)
    return funnel.select(
        "run_id", "staged_rows", "incomplete_rows", duplicate_count, *count_columns
    )


def find_conflicting_duplicates(flat_rows: DataFrame) -> DataFrame:
    """Find duplicate readings whose values conflict after rounding, and list the differing columns.

    Incomplete rows are ignored. Duplicates are rare, so they are identified from the key columns
    first, and only those rows are compared in full.
    """
    normalized = normalize(drop_incomplete(flat_rows))
    key_columns = ["city", "extracted_at"]
    duplicate_keys = materialize(
        normalized.groupBy(*key_columns)
        .count()
        .filter("count > 1")
        .select(*key_columns)
    )
    duplicate_counts = materialize(
        join_null_safe(normalized, duplicate_keys, key_columns, "left_semi")
        .groupBy(*key_columns, *VALUE_COLUMNS, "run_id")
        .count()
    )

    def get_name_if_conflicting(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count(F.lit(1)) - 1)
        return F.when(is_partly_null | (F.min(name) != F.max(name)), name)

    versions = duplicate_counts.groupBy(*key_columns, *VALUE_COLUMNS).agg(
        F.sum("count").alias("copies")
    )
    version_stats = versions.groupBy(*key_columns).agg(
        F.sum("copies").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.concat_ws(",", *map(get_name_if_conflicting, VALUE_COLUMNS)).alias(
            "differing_columns"
        ),
    )
    run_counts = duplicate_counts.groupBy(*key_columns).agg(
        F.count_distinct("run_id").alias("runs")
    )
    conflicts = join_null_safe(
        version_stats.filter("versions > 1"), run_counts, key_columns
    )
    return conflicts.select(
        *key_columns, "copies", "versions", "runs", "differing_columns"
    )


def profile_columns(staged: DataFrame) -> DataFrame:
    """Profile flat columns by staging date: missing and distinct counts, range and max length."""

    def build_cell(name: str) -> Column:
        is_text = FLAT_SCHEMA[name].dataType == TEXT
        text = F.col(name) if is_text else F.lit(None).cast("string")
        number = F.lit(None) if is_text else finite_or_null(F.col(name).cast("double"))
        label = F.lit(name).alias("column_name")
        return F.struct(
            label, text.alias("text"), number.cast("double").alias("number")
        )

    unpivoted = staged.select(
        F.col("staged_at").cast("date").alias("staged_date"),
        F.inline(F.array(*map(build_cell, FLAT_SCHEMA.names))),
    )
    is_missing = F.col("text").isNull() & F.col("number").isNull()
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("staged_date", "column_name")
        .agg(
            F.sum("count").alias("total_rows"),
            F.sum(F.when(is_missing, F.col("count")).otherwise(0)).alias("missing"),
            F.count_if(~is_missing).alias("distinct_values"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            F.max(F.length("text")).alias("max_length"),
        )
    )
