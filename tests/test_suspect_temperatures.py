"""Tests that stuck-sensor detection scans only repeated values, with no misses or false positives."""

from datetime import timedelta

import pytest

from skyledger.analytics.outliers import suspect_temperatures
from skyledger.operators.cleaning import get_timestamped_readings
from skyledger.operators.sequences import DEFAULT_TIME_BUCKET, stretches
from tests.compare import values
from tests.rows import timestamp_at, create_df, make_staged_row


def make_temperature_series(city, temperatures, **overrides):
    return [
        make_staged_row(city, hour, temp_c=temp_c, **overrides)
        for hour, temp_c in enumerate(temperatures)
    ]


def collect_suspect_readings(spark, rows, bucket_duration=DEFAULT_TIME_BUCKET):
    suspect_df = suspect_temperatures(
        get_timestamped_readings(create_df(spark, rows), "temp_c"), bucket_duration
    )
    return values(suspect_df, "city", "extracted_at", "reason")


def test_stuck_detection_sorts_only_readings_equal_to_an_adjacent_reading(
    spark, monkeypatch
):
    captured_temperatures = []

    def spy_on_stretches(readings_df, *args, **kwargs):
        captured_temperatures.extend(values(readings_df, "temp_c"))
        return stretches(readings_df, *args, **kwargs)

    monkeypatch.setattr("skyledger.analytics.outliers.stretches", spy_on_stretches)
    rows = make_temperature_series("A", [1.0, 2.0, 2.0, 3.0, 30.0, 4.0, 5.0])
    assert collect_suspect_readings(spark, rows) == [("A", timestamp_at(4), "spike")]
    assert captured_temperatures == [(2.0,), (2.0,)]


@pytest.mark.parametrize("hours", [1, 4, 24])
def test_stuck_sequence_ends_only_at_different_in_range_value(spark, hours):
    rows = [
        *make_temperature_series("Apart", [5.0] * 4 + [6.0] + [5.0] * 4),
        *make_temperature_series(
            "Bridged", [5.0] * 3 + [99.0, None] + [5.0] * 3, country=None
        )
        * 2,
        make_staged_row("Bridged", country=None, temp_c=7.0, extracted_at=None),
        *make_temperature_series("Cut", [5.0] * 7 + [30.0] + [5.0] * 2),
        *make_temperature_series(None, [5.0] * 7),
    ]
    assert collect_suspect_readings(spark, rows, timedelta(hours=hours)) == [
        *[("Bridged", timestamp_at(hour), "stuck") for hour in range(3)],
        ("Bridged", timestamp_at(3), "out_of_range"),
        *[("Bridged", timestamp_at(hour), "stuck") for hour in range(5, 8)],
        *[("Cut", timestamp_at(hour), "stuck") for hour in range(7)],
        ("Cut", timestamp_at(7), "spike"),
    ]


def test_empty_input_returns_no_suspect_readings(spark):
    assert collect_suspect_readings(spark, []) == []
