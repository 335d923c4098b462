"""Tests for cleaning, aggregating and validating handwritten rows against explicit results."""

import json
import logging
import math
from datetime import date, datetime

import pytest

from skyledger import clean_readings, daily_summary, quality_gate
from skyledger.operators.cleaning import CleaningRules
from skyledger.operators.conform import find_constraint_violations
from skyledger.plans.transform import transform_runs
from skyledger.queries import readings, readings_sql
from tests.compare import snapshot_file_stats, collect_as_dicts, run_sql, values
from tests.rows import timestamp_at, create_df, make_staged_row


def test_indicators_are_derived_from_rounded_values(spark):
    rows = [
        make_staged_row(hour=0, temp_c=30.0, humidity=50, wind_speed=4.994),
        make_staged_row(
            hour=1, temp_c=1.005, humidity=100, wind_speed=4.995, weather_main="Rain"
        ),
        make_staged_row(
            hour=2, temp_c=14.5, humidity=0, wind_speed=14.994, weather_main="Drizzle"
        ),
        make_staged_row(
            hour=3, temp_c=-1.005, humidity=40, wind_speed=14.995, weather_main="rain"
        ),
        make_staged_row(
            hour=4, temp_c=20.0, humidity=60, wind_speed=None, weather_main=None
        ),
    ]
    columns = ("extracted_at", "temp_c", "heat_index", "is_raining", "wind_category")
    assert values(clean_readings(create_df(spark, rows)), *columns) == [
        (timestamp_at(0), 30.0, 25.74, False, "calm"),
        (timestamp_at(1), 1.01, 1.01, True, "moderate"),
        (timestamp_at(2), 14.5, 14.5, True, "moderate"),
        (timestamp_at(3), -1.01, 4.11, False, "strong"),
        (timestamp_at(4), 20.0, 18.79, None, "strong"),
    ]


def test_deduplication_keeps_complete_row_with_highest_values(spark):
    rows = [
        make_staged_row(temp_c=10.0),
        make_staged_row(temp_c=20.0, extracted_at="2026-01-01T00:00:00.000000"),
        make_staged_row(temp_c=99.0, humidity=None),
        make_staged_row(temp_c=math.nan),
        make_staged_row(temp_c=50.0, country=None),
        make_staged_row(city=None),
    ]
    assert values(clean_readings(create_df(spark, rows).repartition(5)), "temp_c") == [
        (20.0,)
    ]


def test_unparseable_timestamps_deduplicate_to_one_reading_per_city(spark):
    rows = [make_staged_row(extracted_at=text) for text in (None, "", "clock-unset")]
    cleaned_df = clean_readings(create_df(spark, rows))
    assert values(cleaned_df, "city", "extracted_at", "ingested_date") == [
        ("A", None, None)
    ]


def test_cleaning_rules_are_configurable(spark):
    rules = CleaningRules(
        required=("city",), rain_conditions=("Snow",), moderate_wind=2
    )
    staged_df = create_df(spark, [make_staged_row(humidity=None, weather_main="Snow")])
    cleaned_df = clean_readings(staged_df, rules=rules)
    assert values(cleaned_df, "is_raining", "wind_category") == [(True, "moderate")]


def test_daily_rain_count_is_null_when_all_conditions_are_null(spark):
    rows = [
        make_staged_row(hour=0, temp_c=0.01, weather_main="Rain"),
        make_staged_row(hour=23, temp_c=0.02, wind_speed=None),
        make_staged_row(hour=24, wind_speed=None, weather_main=None),
    ]
    assert values(daily_summary(clean_readings(create_df(spark, rows)))) == [
        ("A", "XX", date(2026, 1, 1), 0.02, 0.02, 0.01, 50.0, 3.0, 1, 2),
        ("A", "XX", date(2026, 1, 2), 20.0, 20.0, 20.0, 50.0, None, None, 1),
    ]


def test_quality_gate_validates_each_run_after_cleaning(spark):
    rows = [
        make_staged_row(run_id="limits", humidity=0),
        make_staged_row(run_id="limits", humidity=100, hour=1),
        make_staged_row(run_id="humid", humidity=101),
        make_staged_row(run_id="displaced", humidity=101, temp_c=1.0),
        make_staged_row(run_id="displaced", humidity=50, temp_c=2.0),
        make_staged_row(run_id="empty", temp_c=None),
    ]
    assert values(quality_gate(create_df(spark, rows))) == [
        ("displaced", 1, 0, 0, True),
        ("empty", 0, 0, 0, False),
        ("humid", 1, 0, 1, False),
        ("limits", 2, 0, 0, True),
    ]


def test_constraints_check_code_point_length_and_rounded_values(spark):
    rows = [
        make_staged_row("\U0001f327" * 100, feels_like=9999.994),
        make_staged_row("B", country="XX" + " " * 9, feels_like=-9999.995),
    ]
    violations_df = find_constraint_violations(clean_readings(create_df(spark, rows)))
    assert values(violations_df, "city", "column_name", "problem") == [
        ("B", "country", "too_long"),
        ("B", "feels_like", "overflow"),
    ]


def test_transform_overwrites_only_input_run_partitions_and_logs_failures(
    spark, lake, tmp_path, caplog
):
    initial_rows = [
        make_staged_row(run_id="1"),
        make_staged_row(run_id="2"),
        make_staged_row(run_id="3", humidity=-1),
    ]
    with caplog.at_level(logging.ERROR):
        transform_runs(lake, create_df(spark, initial_rows))
    assert caplog.messages == ["transform: run 3 failed: bad_humidity"]

    untouched_partition = tmp_path / "lake" / "run_readings" / "run_id=1"
    stats_before = snapshot_file_stats(untouched_partition)
    transform_runs(lake, create_df(spark, [make_staged_row("B", run_id="2")]))
    assert values(lake.run_readings.read(), "run_id", "city") == [
        ("1", "A"),
        ("2", "B"),
    ]
    assert values(lake.run_summaries.read(), "run_id", "city") == [
        ("1", "A"),
        ("2", "B"),
    ]
    assert snapshot_file_stats(untouched_partition) == stats_before


@pytest.mark.parametrize(
    ("kind", "count", "sql"),
    [
        ("reading", 5, readings_sql.CLEAN_READINGS),
        ("summary", 20, readings_sql.DAILY_SUMMARY),
    ],
    ids=["readings", "summary"],
)
def test_preview_rows_are_subset_of_full_result(spark, awkward_dir, kind, count, sql):
    def to_json_value(value):
        if isinstance(value, datetime):
            return value.isoformat(timespec="microseconds")
        return value.isoformat() if isinstance(value, date) else value

    all_rows = [
        {name: to_json_value(v) for name, v in row.items()}
        for row in run_sql(awkward_dir, sql)
    ]
    preview = collect_as_dicts(
        readings.preview_rows(spark, awkward_dir).filter(f"kind = '{kind}'")
    )
    preview_json = {row["row_json"] for row in preview}
    assert len(preview_json) == count
    assert all(json.loads(text) in all_rows for text in preview_json)
