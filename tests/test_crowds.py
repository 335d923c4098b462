"""Skew handling for hot keys and dense regions matches the brute-force results."""

import random
from datetime import timedelta

import pytest

from skyledger import clean_readings
from skyledger.analytics.neighbours import check_neighbour_temperatures
from skyledger.analytics.outliers import suspect_temperatures
from skyledger.analytics.rain_systems import detect_rain_systems
from skyledger.analytics.snapshots import get_temperature_snapshots
from skyledger.analytics.spells import rain_spells
from skyledger.analytics.trailing import rolling_day_measures
from skyledger.operators.components import connected_components
from skyledger.operators.row_ids import with_positions
from skyledger.queries import analytics, analytics_sql
from skyledger.sources.datasets import read_dataset
from tests.compare import assert_same_rows, run_sql, values
from tests.rows import make_observation, write_tables

TIME_SLICED_QUERIES = {
    rain_spells: analytics_sql.RAIN_SPELLS,
    suspect_temperatures: analytics_sql.SUSPECT_TEMPERATURES,
    rolling_day_measures: analytics_sql.ROLLING_DAY_MEASURES,
}
SPATIAL_QUERIES = {
    analytics.neighbour_temperature_check: analytics_sql.NEIGHBOUR_CHECK,
    analytics.rain_systems: analytics_sql.RAIN_SYSTEMS,
}


@pytest.mark.parametrize("length", [timedelta(hours=6), timedelta(seconds=10)], ids=str)
@pytest.mark.parametrize("report", TIME_SLICED_QUERIES)
def test_results_are_independent_of_slice_length(spark, awkward_dir, report, length):
    staged_df = read_dataset(spark, awkward_dir, "staged_observations")
    readings_df = clean_readings(staged_df).filter("extracted_at IS NOT NULL")
    assert_same_rows(
        report(readings_df, slice_length=length),
        run_sql(awkward_dir, TIME_SLICED_QUERIES[report]),
    )


def test_rolling_measures_with_one_reading_per_slice(spark):
    readings_df = spark.range(25_920).selectExpr(
        "'A' AS city",
        "'XX' AS country",
        "timestamp_seconds(10 * id) AS extracted_at",
        "double(id) AS temp_c",
        "int(id) AS pressure",
        "true AS is_raining",
    )
    rolling_df = rolling_day_measures(readings_df, slice_length=timedelta(seconds=10))
    assert values(
        rolling_df, "max_temp_24h", "min_temp_24h", "rainy_24h", "pressure_change_3h"
    ) == [
        (n, max(n - 8639, 0), min(n + 1, 8640), 1080 if n >= 1080 else None)
        for n in range(25_920)
    ]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write dense synthetic station clusters whose spacing straddles the distance thresholds."""
    rng = random.Random(4)
    cluster_centres = [
        (0.0, 0.0),
        (0.0, 0.28),
        (0.0, 0.45),
        (0.275, 0.45),
        (0.0, 0.745),
        (0.45, 0.0),
    ]
    stations = [
        (lat + rng.uniform(-0.01, 0.01), lon + rng.uniform(-0.01, 0.01), "Rain")
        for lat, lon in cluster_centres
        for _ in range(60)
    ]
    stations += [(0.0, 0.0, "Rain")] * 200
    stations += [
        (rng.uniform(-0.5, 0.5), rng.uniform(0, 0.8), "Clear") for _ in range(400)
    ]
    rows = [
        make_observation(
            id=n,
            hour=hour,
            lat=lat,
            lon=lon,
            condition=condition,
            temp=rng.randrange(300) / 10,
        )
        for n, (lat, lon, condition) in enumerate(stations)
        for hour in rng.sample((0, 1, 3, 6), 2)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), raw_observations=rows)


@pytest.mark.parametrize("query", SPATIAL_QUERIES)
def test_dense_regions_match_all_pairs_result(spark, crowded_dir, query):
    expected = run_sql(crowded_dir, SPATIAL_QUERIES[query])
    assert_same_rows(query(spark, crowded_dir), expected, tolerance=1e-9)


def test_results_are_independent_of_density_threshold(spark, crowded_dir):
    observations_df = read_dataset(spark, crowded_dir, "raw_observations")
    neighbour_check_df = check_neighbour_temperatures(
        get_temperature_snapshots(observations_df), crowd=3
    )
    assert_same_rows(
        neighbour_check_df,
        run_sql(crowded_dir, analytics_sql.NEIGHBOUR_CHECK),
        tolerance=1e-9,
    )
    rain_systems_df = detect_rain_systems(observations_df, crowd=1)
    assert_same_rows(rain_systems_df, run_sql(crowded_dir, analytics_sql.RAIN_SYSTEMS))


def test_long_chains_and_stars_are_single_components(spark, folder):
    chain_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(node, 1000) for node in range(1001, 1300)]
    edges_df = spark.createDataFrame(
        [*chain_edges, *star_edges, (-1, -2), (-2, -1)], "a long, b long"
    )
    nodes_by_component = {}
    for node, component in values(connected_components(edges_df, folder)):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        [-2, -1],
        list(range(301)),
        list(range(1000, 1300)),
    ]


def test_row_positions_are_contiguous(spark):
    numbers_df = spark.range(20_000).selectExpr("19999 - id AS number")
    assert (
        with_positions(numbers_df, ["number"]).filter("position = number").count()
        == 20_000
    )
