"""Approximate aggregations match the exact results within their error bounds."""

import math

import pytest

from skyledger.analytics.sketches import QUANTILES, approx_distinct_measurements
from skyledger.queries import analytics
from skyledger.queries.analytics_sql import EXACT_DISTINCT_MEASUREMENTS
from skyledger.queries.readings_sql import TIMESTAMPED_READINGS
from tests.compare import collect_as_dicts, run_sql, values


def index_by_key(rows, *key):
    rows_by_key = {tuple(row[key_column] for key_column in key): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def test_percentiles_are_input_values_within_one_percent_rank_error(spark, data_dir):
    key_columns = ("country", "ingested_date")
    sql = f"SELECT {', '.join(key_columns)}, list(temp_c) AS temps FROM ({TIMESTAMPED_READINGS}) GROUP BY ALL"
    exact = index_by_key(run_sql(data_dir, sql), *key_columns)
    estimated = index_by_key(
        collect_as_dicts(analytics.approx_temperature_percentiles(spark, data_dir)),
        *key_columns,
    )

    assert estimated.keys() == exact.keys()
    for group_key, row in estimated.items():
        temps = exact[group_key]["temps"]
        assert row["readings"] == len(temps)
        assert row["p05"] <= row["p50"] <= row["p95"]
        for column, quantile in QUANTILES.items():
            assert row[column] in temps
            assert sum(t < row[column] for t in temps) <= math.ceil(
                (quantile + 0.01) * len(temps)
            )
            assert sum(t <= row[column] for t in temps) >= math.floor(
                (quantile - 0.01) * len(temps)
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    key_columns = ("scope", "country", "ingested_date")
    exact = index_by_key(run_sql(data_dir, EXACT_DISTINCT_MEASUREMENTS), *key_columns)
    estimated = index_by_key(
        collect_as_dicts(analytics.approx_distinct_measurements(spark, data_dir)),
        *key_columns,
    )

    assert estimated.keys() == exact.keys()
    for group_key, row in estimated.items():
        assert row["polls"] == exact[group_key]["polls"]
        for column in ("places", "measurements"):
            assert (
                abs(row[column] - exact[group_key][column])
                <= 0.05 * exact[group_key][column]
            )


@pytest.mark.parametrize("distinct", [2_000, 20_000, 50_000])
def test_distinct_counts_are_independent_of_duplicates_and_row_order(spark, distinct):
    polls_df = spark.range(2 * distinct, numPartitions=1).selectExpr(
        "id",
        "id % 1000 AS dt",
        "named_struct('country', string(id % 2)) AS sys",
        "'2026-01-01T00:00:00' AS _extracted_at",
    )
    input_dfs = (
        polls_df,
        polls_df.union(polls_df).repartition(7),
        polls_df.sample(0.03, 1).union(polls_df),
    )
    baseline, *variant_results = (
        values(approx_distinct_measurements(df).drop("polls")) for df in input_dfs
    )
    assert variant_results == [baseline, baseline]
    assert baseline[0][-1] == pytest.approx(2 * distinct, rel=0.05)
