"""Tests that rolling metrics shuffle few rows and match for high- and low-volume locations."""

import re
from datetime import timedelta

import pytest

from skyledger import clean_readings
from skyledger.analytics.trailing import rolling_day_measures
from skyledger.queries.analytics_sql import ROLLING_DAY_MEASURES
from skyledger.sources.datasets import read_dataset
from tests.compare import assert_same_rows, run_sql


def test_each_hourly_reading_is_shuffled_about_three_times(spark, capsys):
    readings_df = spark.range(1000).selectExpr(
        "'A' AS city",
        "'XX' AS country",
        "timestamp_seconds(3600 * id) AS extracted_at",
        "double(id) AS temp_c",
        "if(id % 5 = 0, int(id), NULL) AS pressure",
        "true AS is_raining",
    )
    rolling_df = rolling_day_measures(readings_df)
    actual = sorted(
        (r.max_temp_24h, r.rainy_24h, r.pressure_change_3h)
        for r in rolling_df.collect()
    )
    assert actual == [
        (n, min(n + 1, 24), 5 if n and n % 5 == 0 else None) for n in range(1000)
    ]

    rolling_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([^)]+)", capsys.readouterr().out
    )
    assert 2000 <= sum(map(float, shuffle_row_counts)) <= 3100


@pytest.mark.parametrize(
    ("length", "busy_day"),
    [(timedelta(hours=6), 0), (timedelta(seconds=10), 0), (timedelta(hours=1), 24)],
    ids=str,
)
def test_results_do_not_depend_on_bucket_duration_or_skew_threshold(
    spark, awkward_dir, length, busy_day
):
    staged_df = read_dataset(spark, awkward_dir, "staged_observations")
    readings_df = clean_readings(staged_df).filter("extracted_at IS NOT NULL")
    rolling_df = rolling_day_measures(readings_df, length, busy_day)
    assert_same_rows(rolling_df, run_sql(awkward_dir, ROLLING_DAY_MEASURES))
