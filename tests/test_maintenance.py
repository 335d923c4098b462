"""Test serving table compaction and repair, including recovery from interrupted jobs."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from skyledger import daily_summary
from skyledger.audits.tables import check_table_integrity
from skyledger.cli import main
from skyledger.plans.maintenance import (
    get_partition_stats,
    compact_partitions,
    repair_tables,
)
from skyledger.queries import tables, tables_sql
from skyledger.sinks.serving import READINGS, SUMMARY
from skyledger.sources.datasets import read_dataset
from skyledger.storage.lease import FolderBusyError, sole_writer
from skyledger.storage.tables import Table
from tests.compare import (
    assert_same_rows,
    snapshot_file_stats,
    collect_as_dicts,
    run_sql,
    values,
)
from tests.faults import stopping
from tests.rows import make_staged_row
from tests.test_serving_tables import DAY_1, DAY_2, readings


@pytest.fixture
def pieces(spark, lake):
    """Return tables with two appends each in the DAY_1 and null partitions, and one in DAY_2."""
    for city, hours in (("A", (0, 24)), ("B", (1,))):
        rows = [make_staged_row(city, hour) for hour in hours] + [
            make_staged_row(city, extracted_at=None)
        ]
        lake.tables.load(readings(spark, *rows))
    return lake.tables


def test_compaction_preserves_rows_and_allows_later_loads(
    spark, lake, pieces, tmp_path
):
    readings_dir = tmp_path / "lake" / "tables" / READINGS
    original_rows = values(pieces.readings.read())
    day_2_file_stats = snapshot_file_stats(readings_dir / f"ingested_date={DAY_2}")
    with sole_writer(pieces.folder), pytest.raises(FolderBusyError):
        compact_partitions(pieces)

    assert main(["merge", str(lake.folder)]) == 0
    partition_stats = values(
        get_partition_stats(pieces.readings), "ingested_date", "pieces", "files"
    )
    assert partition_stats == [(None, 1, 1), (DAY_1, 1, 1), (DAY_2, 1, 1)]
    compacted_stats = snapshot_file_stats(readings_dir)
    compact_partitions(pieces)
    assert (
        day_2_file_stats.items() <= compacted_stats.items()
        and snapshot_file_stats(readings_dir) == compacted_stats
    )

    pieces.load(
        readings(spark, make_staged_row("A", temp_c=99.0), make_staged_row("C"))
    )
    *existing_rows, new_row = values(pieces.readings.read())
    assert existing_rows == original_rows and "C" in new_row


def test_next_writer_recovers_partition_after_interrupted_compaction(spark, pieces):
    original_rows = values(pieces.readings.read())
    with stopping(Table, "replace_partition", after=True):
        compact_partitions(pieces)
    # Simulate the worst-case crash: a partition's old files are deleted before the new one is in place.
    pieces.readings.replace_partition(DAY_1, pieces.readings.read().limit(0))

    pieces.load(readings(spark, make_staged_row("A", temp_c=99.0)))
    assert values(pieces.readings.read()) == original_rows


def test_repaired_summary_matches_reference_sql(spark, data_dir):
    repaired_rows = collect_as_dicts(tables.repair_serving_tables(spark, data_dir))
    (max_id_row,) = run_sql(
        data_dir, "SELECT greatest(max(id), 0) AS id FROM stored_summary"
    )
    new_ids = [row["id"] for row in repaired_rows if row["action"] != "kept"]
    assert len(set(new_ids)) == len(new_ids) and all(
        row_id > max_id_row["id"] for row_id in new_ids
    )
    masked_rows = [
        row if row["action"] == "kept" else row | {"id": None} for row in repaired_rows
    ]
    assert_same_rows(masked_rows, run_sql(data_dir, tables_sql.REPAIRED_SUMMARY))


def test_interrupted_repair_loses_no_rows_and_is_idempotent(
    spark, lake, awkward_dir, tmp_path
):
    stored_df = read_dataset(spark, awkward_dir, "stored_readings")
    stored_df = stored_df.withColumnRenamed("run_id", "batch")
    lake.tables.adopt(stored_df, read_dataset(spark, awkward_dir, "stored_summary"))
    with stopping(Table, "replace_partition", after=True):
        repair_tables(lake)
    assert {row.action for row in repair_tables(lake).collect()} == {
        "kept",
        "replaced",
        "inserted",
    }

    (max_id,) = stored_df.agg(F.max("id")).first()
    repaired_df = lake.tables.readings.read()
    original_id = F.when(F.col("id") <= max_id, F.col("id"))
    expected = run_sql(awkward_dir, tables_sql.REPAIRED_READINGS)
    assert_same_rows(repaired_df.withColumn("id", original_id).drop("batch"), expected)
    unchanged_rows = values(repaired_df.filter(original_id.isNotNull()))
    quarantined_rows = values(lake.faulty_readings.read().drop("reason"))
    assert Counter(unchanged_rows + quarantined_rows) == Counter(values(stored_df))
    assert len(set(values(lake.faulty_readings.read(), "reason"))) == 3
    assert len(set(values(lake.faulty_summaries.read(), "reason"))) == 5
    assert check_table_integrity(lake.tables).filter("NOT is_sound").isEmpty()

    stats_before = snapshot_file_stats(tmp_path / "lake" / "reports")
    stats_before |= {
        f: s
        for f, s in snapshot_file_stats(tmp_path / "lake").items()
        if f.suffix == ".parquet"
    }
    assert main(["repair", str(lake.folder)]) == 0
    assert stats_before.items() <= snapshot_file_stats(tmp_path / "lake").items()


def test_repair_skips_valid_partitions_and_reload_does_not_reuse_ids(
    lake, pieces, tmp_path
):
    def snapshot_valid_partitions():
        tables_dir = tmp_path / "lake" / "tables"
        partition = f"ingested_date={DAY_1}"
        return [
            snapshot_file_stats(tables_dir / name / partition)
            for name in (READINGS, SUMMARY)
        ]

    pieces.readings.append(pieces.readings.read([DAY_2]))
    orphan_overrides = {"id": F.lit(10**15), "ingested_date": F.lit(date(2020, 1, 1))}
    pieces.summary.replace_partitions(
        pieces.summary.read([DAY_2]).withColumns(orphan_overrides)
    )
    stats_before = snapshot_valid_partitions()
    repair_tables(lake)
    assert snapshot_valid_partitions() == stats_before
    assert (pieces.readings.read().count(), pieces.summary.read().count()) == (5, 5)

    pieces.replace_summary(daily_summary(pieces.readings.read()))
    assert min(values(pieces.summary.read(), "id")) > (10**15,)
