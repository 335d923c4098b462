"""Models beat their baselines on holdout data, avoid data leakage, and agree with NumPy."""

import logging
import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger import clean_readings
from skyledger.models import feels_like, humidity, rain, temperature
from skyledger.models.climate import (
    FEATURES,
    ClusterConvergenceError,
    cluster_by_climate,
)
from skyledger.queries import models, models_sql
from skyledger.queries.readings_sql import CLEAN_READINGS
from skyledger.sources.datasets import read_dataset
from tests.compare import assert_same_rows, collect_as_dicts, run_sql, values
from tests.rows import create_df, make_staged_row


def pop_column(rows, column, *key):
    """Remove a column from the rows, and return its values by key."""
    return {
        tuple(row[key_column] for key_column in key): row.pop(column) for row in rows
    }


def check_holdout_errors(result, expected, estimate, truth, key):
    """Check that the expected rows were held out, and return the model and baseline errors."""
    result = collect_as_dicts(result)
    estimates = pop_column(result, estimate, *key)
    baselines = pop_column(expected, "baseline", *key)
    assert_same_rows(result, expected)
    assert all(math.isfinite(value) for value in estimates.values())
    labels = {
        k: value
        for k, value in pop_column(result, truth, *key).items()
        if value is not None
    }
    return [
        np.array([predictions[k] - labels[k] for k in labels])
        for predictions in (estimates, baselines)
    ]


def test_forecast_beats_persistence_baseline(spark, data_dir, sample_dir):
    model_errors, baseline_errors = check_holdout_errors(
        models.forecast_next_day_temperature(spark, data_dir),
        run_sql(data_dir, models_sql.HELD_OUT_DAYS),
        estimate="forecast_temp_c",
        truth="actual_temp_c",
        key=("city", "country", "ingested_date"),
    )
    if data_dir == sample_dir:
        assert np.abs(model_errors).mean() < np.abs(baseline_errors).mean()


def test_rain_probability_beats_previous_hour_baseline(spark, data_dir, sample_dir):
    model_errors, baseline_errors = check_holdout_errors(
        models.predict_rain_next_hour(spark, data_dir),
        run_sql(data_dir, models_sql.HELD_OUT_HOURS),
        estimate="rain_probability",
        truth="rained",
        key=("city", "country", "hour_start"),
    )
    assert (np.abs(model_errors) <= 1).all()
    if data_dir == sample_dir:
        assert (model_errors**2).mean() < (baseline_errors**2).mean()


def test_humidity_imputation_beats_condition_mean_baseline(spark, data_dir, sample_dir):
    imputed_df = models.impute_humidity(spark, data_dir)
    model_errors, baseline_errors = check_holdout_errors(
        imputed_df,
        run_sql(data_dir, models_sql.HELD_OUT_AND_MISSING_HUMIDITY),
        estimate="estimated_humidity",
        truth="humidity",
        key=("city", "extracted_at"),
    )
    assert imputed_df.where("estimated_humidity NOT BETWEEN 0 AND 100").isEmpty()
    if data_dir == sample_dir:
        assert np.abs(model_errors).mean() < np.abs(baseline_errors).mean()


@pytest.fixture
def logged_errors(caplog):
    """Return a function that gets the most recently logged model and baseline test errors."""
    caplog.set_level(logging.INFO, logger="skyledger")
    return lambda: [r.args[2:] for r in caplog.records if "test rows" in r.msg][-1]


@pytest.fixture
def original_and_altered(spark, sample_dir):
    """Return the last day's start time, and timestamped readings with and without that day perturbed."""
    staged_df = read_dataset(spark, sample_dir, "staged_observations")
    readings_df = clean_readings(staged_df).where(
        "extracted_at IS NOT NULL AND abs(temp_c) < 60"
    )
    (cutoff,) = readings_df.agg(F.max("ingested_date").cast("timestamp")).first()
    overrides = {
        "temp_c": F.col("temp_c") / 2,
        "is_raining": ~F.col("is_raining"),
        "pressure": 900,
    }
    is_last_day = F.col("extracted_at") >= cutoff
    perturbed_columns = {
        name: F.when(is_last_day, value).otherwise(F.col(name))
        for name, value in overrides.items()
    }
    return cutoff, (readings_df, readings_df.withColumns(perturbed_columns))


def test_forecast_has_no_leakage_from_target_day(original_and_altered):
    cutoff, input_dfs = original_and_altered
    original_rows, perturbed_rows = (
        collect_as_dicts(
            forecasts_df.where(F.col("ingested_date") == cutoff).drop("actual_temp_c")
        )
        for forecasts_df in map(temperature.forecast_next_day_temperature, input_dfs)
    )
    assert any(
        row["forecast_temp_c"] != row["previous_temp_c"] for row in original_rows
    )
    assert_same_rows(perturbed_rows, original_rows, tolerance=1e-6)


def test_rain_probability_has_no_leakage_from_target_hour(original_and_altered):
    cutoff, input_dfs = original_and_altered
    original_rows, perturbed_rows = (
        collect_as_dicts(
            predictions_df.where(F.col("hour_start") <= cutoff).drop("rained")
        )
        for predictions_df in map(rain.predict_rain_next_hour, input_dfs)
    )
    assert any(row["hour_start"] == cutoff for row in original_rows)
    assert len({row["rain_probability"] for row in original_rows}) > 2
    assert_same_rows(perturbed_rows, original_rows, tolerance=1e-4)


def test_humidity_imputation_has_no_leakage_from_holdout_labels(spark):
    def run_imputation(holdout_humidity):
        rows = [
            make_staged_row(hour=hour, temp_c=hour % 7.0, humidity=holdout_humidity)
            | ({"humidity": 40 + hour % 7} if hour < 4 * 24 else {})
            for hour in range(9 * 24)
        ]
        return collect_as_dicts(
            humidity.impute_humidity(create_df(spark, rows)).drop("humidity")
        )

    low_humidity_result = run_imputation(10)
    assert {round(row["estimated_humidity"]) for row in low_humidity_result} == set(
        range(40, 47)
    )
    assert_same_rows(low_humidity_result, run_imputation(90), tolerance=1e-6)


def test_falls_back_to_baseline_when_model_validation_error_is_higher(
    spark, logged_errors
):
    def make_row(hour):
        slope = 10 if hour < 2 * 24 else -10
        temp_c = hour % 3 - 1
        return make_staged_row(
            hour=hour, temp_c=float(temp_c), humidity=60 + slope * temp_c
        )

    imputed_df = humidity.impute_humidity(
        create_df(spark, map(make_row, range(9 * 24)))
    )
    assert set(values(imputed_df, "estimated_humidity")) == {(60,)}
    assert logged_errors() == pytest.approx([20 / 3, 20 / 3])


@pytest.mark.parametrize("days", [6, 7])
def test_models_fit_on_short_history(spark, logged_errors, days):
    conditions = ("Clear", "Clear", "Clouds", "Rain")
    rows = [
        make_staged_row(
            hour=n, temp_c=n % 4.0, humidity=40 + n % 4, weather_main=conditions[n % 4]
        )
        for n in range(days * 24)
    ]
    imputed_df = humidity.impute_humidity(create_df(spark, rows))
    assert imputed_df.where("abs(estimated_humidity - humidity) > 0.01").isEmpty()
    assert logged_errors() == pytest.approx([0, 0.25], abs=0.01)
    predictions_df = rain.predict_rain_next_hour(clean_readings(create_df(spark, rows)))
    assert predictions_df.where("abs(rain_probability - int(rained)) > 0.1").isEmpty()
    assert logged_errors() == pytest.approx([0, 1 / 6], abs=0.01)


@pytest.mark.parametrize("days", [7, 9])
def test_forecast_training_includes_last_date_before_test_split(
    spark, logged_errors, days
):
    """Each place's temperature is constant at first, then rises at a place-specific daily rate."""
    rows = [
        make_staged_row(str(slope), hour, temp_c=slope * max(hour / 24 - (days - 7), 0))
        for slope in (1, 2, 3)
        for hour in range(days * 24)
    ]
    temperature.forecast_next_day_temperature(clean_readings(create_df(spark, rows)))
    model_error, baseline_error = logged_errors()
    assert baseline_error == pytest.approx(2, abs=0.01) and abs(model_error - 2) > 0.2


def test_non_convergence_is_reported_at_max_steps(spark, awkward_dir, caplog):
    readings_df = clean_readings(
        read_dataset(spark, awkward_dir, "staged_observations")
    )
    rain.predict_rain_next_hour(
        readings_df.where("extracted_at IS NOT NULL"), max_steps=1
    )
    assert "had not converged after 1 steps" in caplog.text

    rows = [
        make_staged_row(str(n), temp_c=float(n), humidity=n * n % 97) for n in range(60)
    ]
    with pytest.raises(ClusterConvergenceError):
        cluster_by_climate(
            clean_readings(create_df(spark, rows)), min_readings=1, max_steps=0
        )


def test_falls_back_to_baselines_without_training_data(spark):
    staged_df = create_df(
        spark,
        [make_staged_row(hour=hour, temp_c=hour // 24 * 5.0) for hour in range(48)],
    )
    readings_df = clean_readings(staged_df)
    assert values(
        temperature.forecast_next_day_temperature(readings_df), "forecast_temp_c"
    ) == [(0,)]
    assert set(
        values(rain.predict_rain_next_hour(readings_df), "rain_probability")
    ) == {(0.5,)}
    assert set(values(humidity.impute_humidity(staged_df), "estimated_humidity")) == {
        (50,)
    }


def test_constant_inputs_produce_constant_predictions(spark):
    staged_df = create_df(
        spark, [make_staged_row(hour=hour, humidity=70) for hour in range(10 * 24)]
    )
    readings_df = clean_readings(staged_df)
    forecasts_df = temperature.forecast_next_day_temperature(readings_df)
    assert set(values(forecasts_df, "forecast_temp_c")) == {(20,)}
    assert set(
        values(rain.predict_rain_next_hour(readings_df), "rain_probability")
    ) == {(0,)}
    assert set(values(humidity.impute_humidity(staged_df), "estimated_humidity")) == {
        (70,)
    }


def fit_least_squares(country, rows):
    design_matrix = np.array(
        [[1, row["temp_c"], row["humidity"], row["wind_speed"]] for row in rows]
    )
    labels, heat_index = (
        np.array([row[column] for row in rows])
        for column in ("feels_like", "heat_index")
    )
    coefficients = np.linalg.lstsq(design_matrix, labels)[0]
    coefficient_names = ("intercept", "temp_coef", "humidity_coef", "wind_coef")
    return {
        "country": country,
        "readings": len(rows),
        **dict(zip(coefficient_names, coefficients.tolist(), strict=True)),
        "rmse": math.sqrt(((design_matrix @ coefficients - labels) ** 2).mean()),
        "heat_index_rmse": math.sqrt(((heat_index - labels) ** 2).mean()),
    }


def test_feels_like_fit_matches_numpy_least_squares(spark, data_dir):
    valid_range_filter = """temp_c BETWEEN -90 AND 70 AND feels_like BETWEEN -90 AND 70
        AND humidity BETWEEN 0 AND 100 AND wind_speed BETWEEN 0 AND 120"""
    rows_by_country = defaultdict(list)
    for row in run_sql(
        data_dir, f"SELECT * FROM ({CLEAN_READINGS}) WHERE {valid_range_filter}"
    ):
        rows_by_country[row["country"]].append(row)
    expected = [
        fit_least_squares(country, rows)
        for country, rows in rows_by_country.items()
        if len(rows) >= 30
    ]
    assert_same_rows(models.fit_feels_like(spark, data_dir), expected, tolerance=1e-8)


def test_rank_deficient_fit_returns_null_coefficients(spark):
    constant_rows = [
        make_staged_row("A", n, temp_c=n % 7.0, humidity=n) for n in range(30)
    ]
    collinear_rows = [
        make_staged_row(
            "B", n, country="YY", temp_c=n / 10, humidity=n % 7, wind_speed=n * 0.3
        )
        for n in range(30)
    ]
    fits_df = feels_like.fit_feels_like(
        clean_readings(create_df(spark, constant_rows + collinear_rows))
    )
    assert values(fits_df, "readings", "intercept", "rmse") == [(30, None, None)] * 2


def test_climate_features_match_reference_sql(spark, data_dir):
    clustered_rows = collect_as_dicts(models.climate_clusters(spark, data_dir))
    assert set(
        pop_column(clustered_rows, "cluster_id", "city", "country").values()
    ) <= set(range(5))
    assert_same_rows(
        clustered_rows, run_sql(data_dir, models_sql.CLIMATE_FEATURES), tolerance=1e-9
    )


def test_climate_clusters_converge_with_lower_inertia_than_temperature_bands(
    spark, sample_dir
):
    places_pdf = pd.DataFrame(
        collect_as_dicts(models.climate_clusters(spark, sample_dir).sort("mean_temp_c"))
    )
    features = places_pdf[list(FEATURES)].to_numpy()
    z_scores = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = {
        cluster_id: z_scores[places_pdf.cluster_id == cluster_id]
        for cluster_id in set(places_pdf.cluster_id)
    }

    def compute_inertia(groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    def find_nearest_cluster(point):
        return min(
            clusters,
            key=lambda cluster_id: (
                (clusters[cluster_id].mean(axis=0) - point) ** 2
            ).sum(),
        )

    assert (
        places_pdf.cluster_id == [find_nearest_cluster(point) for point in z_scores]
    ).mean() >= 0.95
    assert compute_inertia(clusters.values()) < compute_inertia(
        np.array_split(z_scores, 5)
    )
