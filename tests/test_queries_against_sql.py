"""Every deterministic query matches its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.queries import (
    analytics,
    analytics_sql,
    archive,
    archive_sql,
    audits,
    audits_sql,
    extraction,
    extraction_sql,
    readings,
    readings_sql,
    streams,
    streams_sql,
    tables,
    tables_sql,
)
from tests.compare import assert_same_rows, collect_as_dicts, run_sql

EXACT_QUERIES = {
    readings.scan_parquet: readings_sql.STAGED_ROWS,
    readings.clean_readings: readings_sql.CLEAN_READINGS,
    readings.daily_summary: readings_sql.DAILY_SUMMARY,
    readings.quality_gate: readings_sql.QUALITY_RESULTS,
    readings.parse_extracted_at: readings_sql.PARSED_ROWS,
    readings.round_measures: readings_sql.ROUNDED_ROWS,
    readings.drop_incomplete: readings_sql.COMPLETE_ROWS,
    readings.dedup_readings: readings_sql.DISTINCT_ROWS,
    readings.heat_index: readings_sql.HEAT_INDEXES,
    readings.is_raining: readings_sql.RAIN_FLAGS,
    readings.wind_category: readings_sql.WIND_CATEGORIES,
    readings.ingested_date: readings_sql.READING_DATES,
    readings.daily_averages: readings_sql.DAILY_AVERAGES,
    readings.daily_extremes: readings_sql.DAILY_EXTREMES,
    readings.daily_rainy_readings: readings_sql.DAILY_RAINY_READINGS,
    readings.daily_total_readings: readings_sql.DAILY_TOTAL_READINGS,
    extraction.run_batch: extraction_sql.SUMMARY_AFTER_RUNS,
    extraction.hourly_run_with_retries: extraction_sql.RUN_OUTCOMES,
    extraction.extract_to_archive: extraction_sql.TIMESTAMPED_RECORDS,
    extraction.split_fetch_failures: extraction_sql.FAILED_REQUESTS,
    extraction.stamp_extracted_at: extraction_sql.TIMESTAMPED_RECORDS,
    extraction.format_run_id: extraction_sql.RUN_NAMES,
    extraction.write_raw_archive: extraction_sql.ARCHIVED_COUNTS,
    extraction.require_nonempty_batch: extraction_sql.EXTRACTION_RESULTS,
    archive.read_raw_archive: archive_sql.TYPED_RECORDS,
    archive.check_required_fields: archive_sql.REJECTED_RECORDS,
    archive.stage_raw_archive: archive_sql.STAGED_FILES,
    archive.compact_raw_archive: archive_sql.COMPACTED_RECORDS,
    archive.mirror_raw_archive: archive_sql.MIRROR_MANIFEST,
    archive.flatten_observations: archive_sql.FLAT_OBSERVATIONS,
    archive.write_staging: archive_sql.FLAT_OBSERVATIONS,
    archive.primary_condition: archive_sql.PRIMARY_CONDITIONS,
    tables.transform_staged_runs: tables_sql.RUN_SUMMARIES,
    tables.write_curated: tables_sql.RUN_READINGS,
    tables.serving_table_integrity: tables_sql.VALID_DATES,
    tables.conform_tables: tables_sql.CONSTRAINT_VIOLATIONS,
    tables.replay_archive: tables_sql.REPLAYED_READINGS,
    tables.replay_compacted_archive: tables_sql.REPLAYED_READINGS,
    tables.backfill_from_archive: tables_sql.BACKFILL_ADDITIONS,
    tables.replace_summary: tables_sql.REPLACED_SUMMARY,
    tables.refresh_summary_days: tables_sql.REFRESHED_SUMMARY,
    tables.compact_readings_table: tables_sql.COMPACTED_READINGS,
    tables.export_database_tables: tables_sql.EXPORTED_SUMMARY,
    tables.export_jdbc: tables_sql.REPLAYED_READINGS,
    audits.archive_file_audit: audits_sql.FILE_AUDIT,
    audits.archive_schema_drift: audits_sql.SCHEMA_DRIFT,
    audits.reconcile_archive_staging: audits_sql.RECONCILIATION,
    audits.cleaning_funnel: audits_sql.CLEANING_FUNNEL,
    audits.conflicting_duplicates: audits_sql.CONFLICTING_DUPLICATES,
    audits.staged_column_profile: audits_sql.COLUMN_PROFILE,
    audits.city_name_collisions: audits_sql.NAME_COLLISIONS,
    audits.distinct_measurements: audits_sql.DISTINCT_MEASUREMENTS,
    audits.request_key_health: audits_sql.REQUEST_KEY_HEALTH,
    audits.run_schedule_audit: audits_sql.RUN_SCHEDULE,
    audits.delivery_delays: audits_sql.DELIVERY_DELAYS,
    analytics.period_rollup: analytics_sql.PERIOD_ROLLUP,
    analytics.hottest_cities: analytics_sql.HOTTEST_CITIES,
    analytics.degree_days: analytics_sql.DEGREE_DAYS,
    analytics.wind_rose: analytics_sql.WIND_ROSE,
    analytics.local_day_summary: analytics_sql.LOCAL_DAY_SUMMARY,
    analytics.condition_mix: analytics_sql.CONDITION_MIX,
    analytics.polling_gaps: analytics_sql.POLLING_GAPS,
    analytics.hourly_series_fill: analytics_sql.HOURLY_SERIES,
    analytics.rolling_day_measures: analytics_sql.ROLLING_DAY_MEASURES,
    analytics.heat_spells: analytics_sql.HEAT_SPELLS,
    analytics.rain_spells: analytics_sql.RAIN_SPELLS,
    analytics.suspect_temperatures: analytics_sql.SUSPECT_TEMPERATURES,
    analytics.temperature_anomalies: analytics_sql.TEMPERATURE_ANOMALIES,
    analytics.rain_systems: analytics_sql.RAIN_SYSTEMS,
    analytics.daily_precipitation: analytics_sql.DAILY_PRECIPITATION,
    analytics.place_history: analytics_sql.PLACE_VERSIONS,
    streams.ingest_incremental: tables_sql.REPLAYED_SUMMARY,
    streams.stream_clean_readings: streams_sql.FIRST_STAGED_READINGS,
    streams.stream_daily_summary: streams_sql.OBSERVATION_SUMMARY,
    streams.stream_current_conditions: streams_sql.CURRENT_CONDITIONS,
    streams.stream_fetch_health: streams_sql.FETCH_HEALTH,
    streams.stream_strong_wind_episodes: streams_sql.STRONG_WIND_EPISODES,
}

# Unrounded results whose last bits depend on the order of floating-point operations.
APPROXIMATE_QUERIES = {
    analytics.neighbour_temperature_check: analytics_sql.NEIGHBOUR_CHECK,
    analytics.temperature_grid: analytics_sql.TEMPERATURE_GRID,
}


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Yield a function that gets a query's rows. Queries run concurrently, as one leaves most cores idle."""

    def run_query(query, data_dir):
        return collect_as_dicts(query(spark, data_dir))

    tests = [test for test in request.session.items if "result_of" in test.fixturenames]
    cases = [
        (
            test.callspec.params["query"],
            request.getfixturevalue(test.callspec.params["data_dir"]),
        )
        for test in tests
    ]
    pool = ThreadPoolExecutor(5)
    futures = {case: pool.submit(run_query, *case) for case in cases}
    yield lambda *case: futures.pop(case).result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_query_matches_reference_sql(result_of, data_dir, query):
    assert_same_rows(
        result_of(query, data_dir), run_sql(data_dir, EXACT_QUERIES[query])
    )


@pytest.mark.parametrize("query", APPROXIMATE_QUERIES)
def test_query_matches_reference_sql_within_tolerance(result_of, data_dir, query):
    assert_same_rows(
        result_of(query, data_dir),
        run_sql(data_dir, APPROXIMATE_QUERIES[query]),
        tolerance=1e-9,
    )


@pytest.mark.parametrize("query", EXACT_QUERIES | APPROXIMATE_QUERIES)
def test_edge_case_tables_produce_rows_for_every_query(awkward_dir, query):
    assert run_sql(awkward_dir, (EXACT_QUERIES | APPROXIMATE_QUERIES)[query])


def test_loaded_readings_have_unique_ids_in_run_order(spark, data_dir):
    stored_rows = collect_as_dicts(
        tables.load_serving_tables(spark, data_dir).orderBy("id")
    )
    ids = [row.pop("id") for row in stored_rows]
    assert_same_rows(stored_rows, run_sql(data_dir, tables_sql.LOADED_READINGS))

    loaded_rows = run_sql(data_dir, tables_sql.LOADED_RUNS)
    run_id_by_key = {
        (row["city"], row["extracted_at"]): row["run_id"] for row in loaded_rows
    }
    run_ids = [run_id_by_key[row["city"], row["extracted_at"]] for row in stored_rows]
    assert run_ids == sorted(run_ids)
    assert len(set(ids)) == len(ids) and all(row_id > 0 for row_id in ids)


def test_appended_readings_have_higher_ids_than_existing_rows(spark, data_dir):
    stored_rows = collect_as_dicts(
        tables.append_new_readings(spark, data_dir).orderBy("id")
    )
    ids = [row.pop("id") for row in stored_rows]
    assert_same_rows(stored_rows, run_sql(data_dir, tables_sql.APPENDED_READINGS))

    appended_flags = [row["appended"] for row in stored_rows]
    assert appended_flags == sorted(appended_flags)
    assert len(set(ids)) == len(ids) and all(row_id > 0 for row_id in ids)


def test_assigned_ids_increase_with_extraction_time(spark, data_dir):
    rows = collect_as_dicts(
        readings.assign_row_ids(spark, data_dir).orderBy("extracted_at", "city")
    )
    ids = [row.pop("id") for row in rows]
    assert_same_rows(rows, run_sql(data_dir, readings_sql.CLEAN_READINGS))
    assert ids == sorted(set(ids)) and all(row_id > 0 for row_id in ids)
