"""Data quality checks that determine whether a batch of readings can be loaded.

A batch is a run or an archive file. Each is accepted or rejected in full, independently of others.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.weather import VALID_HUMIDITY
from skyledger.operators.cleaning import (
    clean_readings,
    dedup_readings,
    drop_incomplete,
    enrich,
    is_complete,
)
from skyledger.operators.conform import is_misfit
from skyledger.operators.keys import join_null_safe
from skyledger.schemas import READING_KEY
from skyledger.session import built_once
from skyledger.storage.folders import Location
from skyledger.storage.scratch import materialize


def quality_gate(flat: DataFrame, batch_column: str = "run_id") -> DataFrame:
    """Clean and validate each batch of flat rows independently; see :func:`validate_readings`."""
    readings = clean_readings(
        flat, within=[batch_column], columns=["temp_c", "humidity"]
    )
    return validate_readings(readings, flat.select(batch_column))


def validate_readings(readings: DataFrame, batches: DataFrame) -> DataFrame:
    """Return one validation result per batch.

    A batch passes if it has readings, no null temperatures and no out-of-range humidity.
    ``batches`` has a single column listing every batch ID, so that empty batches also fail.
    """
    (batch_column,) = batches.columns
    counts = readings.groupBy(batch_column).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("temp_c").isNull()).alias("null_temperatures"),
        F.count_if(_has_invalid_humidity()).alias("bad_humidity"),
    )
    batch_results = (
        batches.distinct()
        .join(counts, batch_column, "left")
        .fillna(0, counts.columns[1:])
    )
    return batch_results.withColumn("passed", broken_rules() == "")


@built_once
def broken_rules() -> Column:
    """Return the comma-separated names of the failed rules, based on a batch's validation counts."""
    return F.concat_ws(
        ",",
        F.when(F.col("readings") == 0, "no_readings"),
        F.when(F.col("null_temperatures") > 0, "null_temperatures"),
        F.when(F.col("bad_humidity") > 0, "bad_humidity"),
    )


def refused_batches(
    df: DataFrame, scratch: Location | None = None, run_column: str | None = None
) -> DataFrame:
    """Return the ``batch`` and ``reason`` for each rejected batch of normalized rows.

    ``reason`` is ``quality`` if the cleaned batch fails the quality gate, or else ``misfit`` if one
    of its readings violates the serving tables' column constraints.

    A deduplicated reading can only be invalid if one of its source rows is. The first scan finds
    the keys with an invalid row, and only their rows are shuffled for deduplication. If the batches
    are the runs in a source's ``run_column``, the second scan skips runs without such keys.
    """
    is_invalid = is_complete() & (_has_invalid_humidity() | is_misfit())
    flagged_key = F.when(is_invalid, F.struct(*READING_KEY)).alias("suspect")
    has_readings = F.bool_or(is_complete()).alias("has_readings")
    scan_summary = materialize(
        enrich(df).groupBy("batch", flagged_key).agg(has_readings), scratch
    )

    flagged_keys = scan_summary.filter("suspect IS NOT NULL").select(
        "batch", "suspect.*"
    )
    if run_column:
        run_ids = [
            row.batch for row in flagged_keys.select("batch").distinct().collect()
        ]
        df = df.filter(F.col(run_column).isin(run_ids) | F.col(run_column).isNull())
    candidate_rows = join_null_safe(
        drop_incomplete(df), flagged_keys, flagged_keys.columns, "left_semi"
    )
    reading_checks = enrich(dedup_readings(candidate_rows, within=["batch"])).select(
        "batch",
        _has_invalid_humidity().alias("bad_humidity"),
        is_misfit().alias("misfit"),
    )

    all_checks = scan_summary.drop("suspect").unionByName(
        reading_checks, allowMissingColumns=True
    )
    fails_quality_gate = ~F.bool_or("has_readings") | F.bool_or("bad_humidity")
    reason = F.when(fails_quality_gate, "quality").when(F.bool_or("misfit"), "misfit")
    batch_results = all_checks.groupBy("batch").agg(reason.alias("reason"))
    return materialize(batch_results.filter("reason IS NOT NULL"), scratch)


@built_once
def _has_invalid_humidity() -> Column:
    return ~F.col("humidity").between(*VALID_HUMIDITY)
