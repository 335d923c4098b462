"""Boundary tests for reports and audits, using small inputs and hand-computed results."""

from datetime import date

import pytest

from skyledger.queries import analytics, audits
from tests.compare import values
from tests.rows import (
    make_api_payload,
    make_archive_file,
    timestamp_at,
    make_observation,
    make_record,
    make_response,
    make_staged_row,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


def make_polled_row(hours, microseconds=0, **overrides):
    extracted_at = timestamp_at(hours, microseconds=microseconds).isoformat()
    return make_staged_row(
        **{"country": None, "extracted_at": extracted_at} | overrides
    )


def test_rain_spell_spans_gaps_of_at_most_two_hours(run):
    offsets = [(23, 0), (25, 0), (27, 1), (29, 0)]
    rows = [make_polled_row(*offset, weather_main="Rain") for offset in offsets]
    rows += [
        make_polled_row(24, weather_main=None),
        make_polled_row(28, weather_main="Clear"),
    ]
    spells_df = run(analytics.rain_spells, staged_observations=rows)
    assert values(spells_df, "country", "started_at", "readings") == [
        (None, timestamp_at(23), 2),
        (None, timestamp_at(27, microseconds=1), 1),
        (None, timestamp_at(29), 1),
    ]


def test_hourly_series_interpolates_gaps_of_at_most_six_hours(run):
    rows = [
        make_polled_row(0, temp_c=0.0),
        make_polled_row(6, temp_c=12.0),
        make_polled_row(12, 1, temp_c=99.0),
    ]
    series_df = run(analytics.hourly_series_fill, staged_observations=rows)
    assert values(series_df, "hour_start", "temp_c", "gap_seconds") == [
        (timestamp_at(hour), pytest.approx(2 * hour), 21_600 if hour % 6 else 0)
        for hour in range(7)
    ]


def test_reading_leaves_rolling_window_after_exactly_24_hours(run):
    offsets = [(0, 0), (3, -1), (3, 0), (8, 0), (8, 1), (24, -1), (24, 0)]
    rows = [
        make_polled_row(*offset, temp_c=float(n), pressure=1000 + n * n)
        for n, offset in enumerate(offsets)
    ]
    rolling_df = run(analytics.rolling_day_measures, staged_observations=rows)
    columns = ("max_temp_24h", "min_temp_24h", "readings_24h", "pressure_change_3h")
    assert values(rolling_df, *columns) == [
        (0, 0, 1, None),
        (1, 0, 2, None),
        (2, 0, 3, 4),
        (3, 0, 4, 5),
        (4, 0, 5, None),
        (5, 0, 6, None),
        (6, 1, 6, None),
    ]


def test_heat_spell_spans_month_boundary_but_not_missing_day(run):
    temps = {28: 26.99, 29: 27.0, 30: 31.0, 31: 31.0, 33: 40.0, 34: 40.0}
    rows = [
        make_polled_row(24 * day, temp_c=temp, humidity=100)
        for day, temp in temps.items()
    ]
    assert values(run(analytics.heat_spells, staged_observations=rows)) == [
        ("A", None, date(2026, 1, 30), date(2026, 2, 1), 3, 31, timestamp_at(24 * 30))
    ]


def test_cumulative_degree_days_reset_each_month(run):
    temps = {24 * 28: 10.0, 24 * 28 + 1: 15.0, 24 * 30: 20.0, 24 * 31: 18.0}
    rows = [make_polled_row(hour, temp_c=temp) for hour, temp in temps.items()]
    assert values(run(analytics.degree_days, staged_observations=rows)) == [
        ("A", None, date(2026, 1, 29), 5.5, 0, 5.5, 0, 1),
        ("A", None, date(2026, 1, 31), 0, 2, 5.5, 2, 2),
        ("A", None, date(2026, 2, 1), 0, 0, 0, 0, 1),
    ]


def test_polling_gaps_use_whole_clock_hours_and_include_null_country(run):
    rows = [
        make_polled_row(1, -1),
        make_polled_row(3),
        make_polled_row(4, country="XX"),
        make_polled_row(6, -1, country="XX"),
    ]
    assert values(run(analytics.polling_gaps, staged_observations=rows)) == [
        ("A", None, timestamp_at(1), timestamp_at(2), 2, False),
        ("A", None, timestamp_at(4), timestamp_at(5), 2, True),
    ]


def test_cleaning_funnel_counts_reading_as_late_after_more_than_one_hour(run):
    first_run = [
        make_polled_row(0),
        make_polled_row(0),
        make_polled_row(-1),
        make_polled_row(-1, -1),
        make_polled_row(5, humidity=None),
    ]
    second_run = [
        make_polled_row(0),
        make_polled_row(5),
        make_polled_row(0, extracted_at="?"),
        make_polled_row(0, extracted_at=None),
    ]
    rows = [
        row | {"run_id": str(n)}
        for n, run_rows in enumerate((first_run, second_run))
        for row in run_rows
    ]
    assert values(run(audits.cleaning_funnel, staged_observations=rows)) == [
        ("0", 5, 1, 1, 0, 3, 0, 1),
        ("1", 4, 0, 1, 1, 2, 1, 0),
    ]


def test_request_key_health_breaks_timestamp_ties_by_response_id(run):
    locations = [{"request_key": key} for key in ("A", "A", "alias", "dead", "unasked")]
    responses = [
        make_response(0, "A", http_status=500, responded_at=timestamp_at()),
        make_response(1, "A", responded_at=timestamp_at()),
        make_response(2, "A", body="[]", responded_at=timestamp_at()),
        make_response(
            3, "alias", body=make_api_payload("A"), responded_at=timestamp_at()
        ),
        make_response(4, "dead", http_status=404),
    ]
    health_df = run(
        audits.request_key_health, poll_locations=locations, api_responses=responses
    )
    assert values(health_df) == [
        ("A", 2, 3, 2, 1, timestamp_at(), "A", 2),
        ("alias", 1, 1, 0, 0, timestamp_at(), "A", 2),
        ("dead", 1, 1, 1, 1, None, None, None),
        ("unasked", 1, 0, 0, 0, None, None, None),
    ]


def test_daily_precipitation_uses_latest_record_per_hour(run):
    records = [
        make_record(dt=0, rain={"1h": 9}),
        make_record(dt=3599, rain={"1h": 0.5}, snow={"1h": 1}),
        make_record(dt=3599, rain={"1h": 0.25}, snow={"1h": 7}),
        make_record(dt=3600, rain={"1h": 1.25, "3h": 50}),
        make_record(dt=7200, rain={"1h": "2"}, snow={"1h": -1}),
        make_record(dt=86_400, rain=[3], snow=None),
        make_record(dt=-1, rain={"1h": 9}),
        make_record(dt=0, id=None),
    ]
    files = [make_archive_file(name, records) for name in ("a.json", "again.json")]
    assert values(run(analytics.daily_precipitation, raw_files=files)) == [
        (1, date(1970, 1, 1), 3, 2, 1.75, 1, 1.5),
        (1, date(1970, 1, 2), 1, 0, 0, 0, 0),
    ]


def test_place_history_starts_new_version_when_attributes_revert(run):
    rows = [make_observation("A", 0, lat=0.0), make_observation("A", 100, lat=-0.0)]
    rows += [
        make_observation("A", 100.5, lat=0.0),
        make_observation("a", 100.5, lat=0.0),
    ]
    rows += [make_observation(None, 101), *[make_observation("A", 102, lat=0.0)] * 2]
    history_df = run(analytics.place_history, raw_observations=rows)
    assert values(history_df, "valid_from", "valid_to", "city", "polls") == [
        (timestamp_at(0), timestamp_at(100.5), "A", 2),
        (timestamp_at(100.5), timestamp_at(102), "a", 1),
        (timestamp_at(102), None, "A", 1),
    ]
