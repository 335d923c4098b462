"""Tests that the transform stage shuffles each output once and splits large runs across files."""

import pytest

from skyledger.plans.transform import transform_runs
from skyledger.storage.tables import DerivedTable
from tests.compare import values
from tests.rows import timestamp_at, create_df, make_staged_row


@pytest.fixture
def shuffles(spark, lake, monkeypatch, capsys):
    """Transform a small run and a large run, and return the shuffle count for each table.

    The large run contains duplicate readings whose timestamps use a different format and offset.
    """
    shuffle_counts = {}
    original_replace_partitions = DerivedTable.replace_partitions

    def count_shuffles_and_write(table, df):
        df.explain()
        shuffle_counts[table.folder.uri] = capsys.readouterr().out.count(
            "Exchange hashpartitioning"
        )
        original_replace_partitions(table, df)

    monkeypatch.setattr(DerivedTable, "replace_partitions", count_shuffles_and_write)
    monkeypatch.setattr("skyledger.operators.spread.ROWS_PER_TASK", 10)
    rows = [make_staged_row(run_id="small"), make_staged_row("B", run_id="small")]
    for hour in range(48):
        equivalent_timestamp = timestamp_at(hour + 1).strftime("%Y%m%dT%H%M+01")
        rows.append(make_staged_row(hour=hour, run_id="large"))
        rows.append(
            make_staged_row(
                extracted_at=equivalent_timestamp, temp_c=21.0, run_id="large"
            )
        )
    transform_runs(lake, create_df(spark, rows))
    return shuffle_counts


def test_readings_are_deduplicated_and_partitioned_in_one_shuffle(lake, shuffles):
    readings_table = lake.run_readings
    assert shuffles[readings_table.folder.uri] == 1
    large_run_df = readings_table.read(["large"])
    small_run_df = readings_table.read(["small"])
    assert values(large_run_df, "extracted_at", "temp_c") == [
        (timestamp_at(hour), 21.0) for hour in range(48)
    ]
    assert len(large_run_df.inputFiles()) > len(small_run_df.inputFiles()) == 1


def test_summaries_are_aggregated_and_partitioned_in_one_shuffle(lake, shuffles):
    summaries_table = lake.run_summaries
    assert shuffles[summaries_table.folder.uri] == 1
    assert values(
        summaries_table.read(), "run_id", "city", "avg_temp_c", "total_readings"
    ) == [
        ("large", "A", 21.0, 24),
        ("large", "A", 21.0, 24),
        ("small", "A", 20.0, 1),
        ("small", "B", 20.0, 1),
    ]
