"""Test the serving tables and their export with duplicates, interrupted writes and late data."""

from datetime import date

import pytest

from skyledger import clean_readings, daily_summary, schemas
from skyledger.audits.tables import INTEGRITY_CHECKS, check_table_integrity
from skyledger.operators.keys import DuplicateKeyError
from skyledger.queries.tables_sql import LOADED_READINGS, LOADED_RUNS
from skyledger.sinks.serving import READINGS, SUMMARY, ServingTables
from skyledger.sources.archive import validate_and_flatten_files
from tests.compare import snapshot_file_stats, values
from tests.faults import stopping
from tests.rows import make_archive_file, timestamp_at, create_df, make_staged_row

DAY_1, DAY_2 = date(2026, 1, 1), date(2026, 1, 2)


def readings(spark, *rows):
    return clean_readings(create_df(spark, rows))


def make_validated_archive_df(spark, *records):
    return validate_and_flatten_files(
        create_df(
            spark, [make_archive_file("a.json", records)], schemas.ARCHIVE_FILE_SCHEMA
        )
    )


def collect_daily_counts(tables):
    return values(tables.summary.read(), "city", "ingested_date", "total_readings")


def test_load_preserves_existing_rows_and_unaffected_partitions(spark, lake, tmp_path):
    tables = lake.tables
    tables_dir = tmp_path / "lake" / "tables"
    null_date_row = make_staged_row(extracted_at=None)
    tables.load(
        readings(
            spark,
            make_staged_row(),
            make_staged_row(hour=24),
            make_staged_row("B", 24),
            null_date_row,
        )
    )
    original_rows = values(tables.readings.read())
    stats_before = snapshot_file_stats(tables_dir / READINGS) | snapshot_file_stats(
        tables_dir / SUMMARY / f"ingested_date={DAY_1}"
    )

    tables.create()
    tables.load(
        readings(
            spark,
            make_staged_row(hour=24, temp_c=99.0),
            make_staged_row(hour=25),
            null_date_row,
        )
    )

    *existing_rows, new_row = values(tables.readings.read())
    assert existing_rows == original_rows
    assert timestamp_at(25) in new_row
    assert collect_daily_counts(tables) == [
        ("A", None, 1),
        ("A", DAY_1, 1),
        ("A", DAY_2, 2),
        ("B", DAY_2, 1),
    ]
    data_file_stats = {
        (file, stats)
        for file, stats in stats_before.items()
        if file.suffix == ".parquet"
    }
    assert data_file_stats <= snapshot_file_stats(tables_dir).items()
    assert tables.summary.read().select("id").distinct().count() == 4


def test_next_load_recovers_from_crash_before_summary_refresh(spark, lake):
    tables = lake.tables
    tables.load(readings(spark, make_staged_row()))
    with stopping(ServingTables, "refresh_summary"):
        tables.load(readings(spark, make_staged_row(hour=1)))
    assert values(check_table_integrity(tables), *INTEGRITY_CHECKS, "is_sound") == [
        (0, 0, 1, False)
    ]

    tables.load(readings(spark, make_staged_row(hour=24)))
    assert collect_daily_counts(tables) == [("A", DAY_1, 2), ("A", DAY_2, 1)]


def test_integrity_check_detects_duplicate_rows(spark, lake):
    lake.tables.load(readings(spark, make_staged_row(), make_staged_row(hour=24)))
    lake.tables.readings.append(lake.tables.readings.read([DAY_2]))
    violation_counts = values(
        check_table_integrity(lake.tables), "ingested_date", *INTEGRITY_CHECKS
    )
    assert violation_counts == [(DAY_1, 0, 0, 0), (DAY_2, 1, 1, 1)]


def test_constraint_violation_aborts_the_write(spark, lake):
    with pytest.raises(Exception, match="city: too_long"):
        lake.tables.load(readings(spark, make_staged_row(), make_staged_row("x" * 101)))
    assert lake.tables.readings.read().isEmpty()


def test_replace_summary_rejects_duplicate_keys(spark, lake):
    summary_df = daily_summary(readings(spark, make_staged_row()))
    lake.tables.replace_summary(summary_df)
    with pytest.raises(DuplicateKeyError):
        lake.tables.replace_summary(summary_df.union(summary_df))
    assert collect_daily_counts(lake.tables) == [("A", DAY_1, 1)]
    lake.tables.replace_summary(summary_df.limit(0))
    assert collect_daily_counts(lake.tables) == []
