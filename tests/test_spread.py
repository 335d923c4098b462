"""Tests that the number of rows per task stays bounded regardless of input size."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.analytics.outliers import detect_temperature_anomalies
from skyledger.operators.sequences import stretches, filter_by_adjacent_readings
from skyledger.operators.spread import materialize_in_chunks
from tests.compare import values


@pytest.fixture
def readings(spark, monkeypatch):
    """Generate eight daily readings for 500 cities, with a warm last day and 100 rows per task."""
    monkeypatch.setattr("skyledger.operators.spread.ROWS_PER_TASK", 100)
    return spark.range(4000).selectExpr(
        "string(id div 8) AS city",
        "string(id div 800) AS country",
        "timestamp_seconds(id % 8 * 86400) AS extracted_at",
        "date(extracted_at) AS ingested_date",
        "double(if(id % 8 = 7, 20, id % 8)) AS temp_c",
    )


def count_rows_per_task(df):
    rows = df.withColumn("task", F.spark_partition_id()).collect()
    return Counter(row.task for row in rows).values()


def test_sequence_partition_count_scales_with_row_count(readings):
    for df in (
        stretches(readings, "temp_c"),
        filter_by_adjacent_readings(readings, "temp_c", F.lit(True)),
    ):
        partition_sizes = count_rows_per_task(df)
        assert sum(partition_sizes) == 4000
        assert max(partition_sizes) < 300


def test_materialize_in_chunks_splits_output_into_multiple_files(spark):
    materialized_df = materialize_in_chunks(spark.range(120_000, numPartitions=1))
    assert (materialized_df.count(), len(materialized_df.inputFiles())) == (120_000, 3)


def test_median_partition_count_scales_with_row_count(spark, readings, capsys):
    anomalies_df = detect_temperature_anomalies(readings)
    anomalies_df.explain()
    num_partitions = max(40, spark.sparkContext.defaultParallelism)
    assert (
        capsys.readouterr().out.count(f", {num_partitions}), REPARTITION_BY_NUM") == 2
    )
    assert (
        values(anomalies_df, "normal_temp_c", "anomaly", "baseline_days")
        == [(3.5, 16.5, 8)] * 500
    )
