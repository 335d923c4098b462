"""Check that physical plans scale to large inputs."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skyledger import clean_readings
from skyledger.operators.cleaning import normalize
from skyledger.operators.quality import refused_batches
from skyledger.queries import analytics, archive, audits, extraction, readings
from skyledger.session import PREFERRED_SETTINGS, configure
from skyledger.storage.scratch import materialize
from tests.compare import values
from tests.rows import create_df, make_staged_row

REPORTS = (
    readings.clean_readings,
    readings.daily_summary,
    extraction.split_fetch_failures,
    archive.read_raw_archive,
    audits.cleaning_funnel,
    audits.staged_column_profile,
    audits.city_name_collisions,
    audits.distinct_measurements,
    audits.request_key_health,
    analytics.period_rollup,
    analytics.degree_days,
    analytics.hourly_series_fill,
    analytics.rolling_day_measures,
    analytics.rain_spells,
    analytics.temperature_anomalies,
    analytics.neighbour_temperature_check,
    analytics.temperature_grid,
)


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    """Return a function that gets a query's physical plan with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(query):
        query(session, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", REPORTS)
def test_plan_has_no_python_udf_cross_join_broadcast_or_single_partition(
    plan_of, query
):
    assert not re.findall(
        "Python|Cartesian|NestedLoop|Broadcast|SinglePartition", plan_of(query)
    )


def test_cleaning_pushes_down_filters_and_partially_deduplicates_before_single_shuffle(
    plan_of,
):
    plan = plan_of(readings.clean_readings)
    assert (
        "PushedFilters: [IsNotNull(city), IsNotNull(temp_c), IsNotNull(humidity)"
        in plan
    )
    assert "row_number(), 1, Partial" in plan
    assert plan.count("hashpartitioning") == 1


def test_reports_prune_unused_columns(plan_of):
    flat_schema = "struct<city:string,country:string,temp_c:double,humidity:int,extracted_at:string>"
    nested_schema = (
        "struct<main:struct<temp:double>,dt:bigint,id:bigint,_extracted_at:string>"
    )
    assert f"ReadSchema: {flat_schema}" in plan_of(analytics.degree_days)
    assert f"ReadSchema: {nested_schema}" in plan_of(audits.distinct_measurements)


def test_hottest_cities_applies_partial_top_n_before_shuffle(plan_of):
    assert "row_number(), 3, Partial" in plan_of(analytics.hottest_cities)


def test_reading_by_date_prunes_other_partitions(spark, lake):
    lake.tables.load(
        clean_readings(
            create_df(spark, [make_staged_row(hour=0), make_staged_row(hour=24)])
        )
    )
    (file,) = lake.tables.readings.read(["2026-01-02"]).inputFiles()
    assert "ingested_date=2026-01-02" in file


def test_only_suspect_runs_are_rescanned(spark, folder, monkeypatch):
    rows = [
        make_staged_row(run_id="sound"),
        make_staged_row(run_id="humid", humidity=101),
        make_staged_row(run_id="outranked", humidity=101, temp_c=1.0),
        make_staged_row(run_id="outranked", temp_c=2.0),
    ]
    create_df(spark, rows).write.partitionBy("run_id").parquet(folder.uri)
    staged_df = normalize(spark.read.parquet(folder.uri)).withColumn(
        "batch", F.col("run_id")
    )

    def materialize_then_corrupt_valid_run(df, scratch):
        materialized_df = materialize(df, scratch)
        for file in Path(folder.uri, "run_id=sound").glob("*.parquet"):
            # Deliberately corrupt the file so that any later scan of this run fails.
            file.write_text("no longer Parquet")
        return materialized_df

    monkeypatch.setattr(
        "skyledger.operators.quality.materialize", materialize_then_corrupt_valid_run
    )
    assert values(refused_batches(staged_df, run_column="run_id")) == [
        ("humid", "quality")
    ]


def test_configure_preserves_custom_tuning_but_forces_utc(spark):
    session = spark.newSession()
    config_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    assert config_key in PREFERRED_SETTINGS
    session.conf.set(config_key, "9")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    configure(session)
    assert session.conf.get(config_key) == "9"
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
