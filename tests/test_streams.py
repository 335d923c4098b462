"""Tests that streams match batch results regardless of micro-batch boundaries and restarts."""

import random
from datetime import timedelta
from itertools import groupby, pairwise

import pyarrow.parquet as pq
import pytest

from skyledger.plans.lake import Lake
from skyledger.queries import streams_sql, tables_sql
from skyledger.sinks.serving import ServingTables
from skyledger.sources.datasets import SCHEMAS, read_dataset, stream_dataset
from skyledger.storage.tables import DerivedTable, AppendTable, SnapshotTable
from skyledger.streaming.fetch_health import FetchHealthStream
from skyledger.streaming.ingest import IncrementalIngest
from skyledger.streaming.readings import (
    CleanReadingsStream,
    CurrentConditionsStream,
    DailySummaryStream,
)
from skyledger.streaming.wind_episodes import StrongWindEpisodeStream
from tests.compare import assert_same_rows, snapshot_file_stats, run_sql, values
from tests.faults import stopping
from tests.rows import create_arrow_table, timestamp_at, make_staged_row


class FileStreamSource:
    """A file-based streaming source that receives an input table one Parquet file at a time."""

    def __init__(self, spark, folder, name):
        self.name = name
        self.folder = folder / f"{name}.parquet"
        self.folder.mkdir()
        self.stream = stream_dataset(spark, str(folder), name)

    def deliver(self, rows):
        file_index = len(list(self.folder.iterdir()))
        temp_file = self.folder / ".draft"
        pq.write_table(create_arrow_table(rows, SCHEMAS[self.name]), temp_file)
        temp_file.rename(self.folder / f"{file_index}.parquet")


def split_into_three_batches(rows, sort_key):
    """Split rows into three batches by sort key, keeping ties together, or randomly if no key."""
    if sort_key:
        rows_by_key = groupby(sorted(rows, key=sort_key), sort_key)
        groups = [list(group) for _, group in rows_by_key]
    else:
        groups = [[row] for row in random.Random(3).sample(rows, len(rows))]
    boundaries = [len(groups) * i // 3 for i in range(4)]
    return [
        [row for group in groups[start:end] for row in group]
        for start, end in pairwise(boundaries)
    ]


@pytest.fixture
def interrupted(spark, tmp_path, awkward_dir):
    """Return a runner that streams a table to a job in three batches, interrupting the second."""

    def run(job_factory, name, stop_after, sort_key=None):
        rows = pq.read_table(f"{awkward_dir}/{name}.parquet").to_pylist()
        first_batch, second_batch, third_batch = split_into_three_batches(
            rows, sort_key
        )
        source = FileStreamSource(spark, tmp_path, name)
        source.deliver(first_batch)
        job_factory().catch_up(source.stream)
        source.deliver(second_batch)
        with stopping(*stop_after, after=True):
            job_factory().catch_up(source.stream)
        source.deliver(third_batch)
        return job_factory().catch_up(source.stream)

    return run


def test_incremental_ingest(spark, folder, interrupted, awkward_dir):
    result_df = interrupted(
        lambda: IncrementalIngest(Lake(spark, folder.uri)),
        "raw_files",
        stop_after=(ServingTables, "append_readings"),
        sort_key=lambda file: (file["landed_at"], file["file_path"]),
    )
    assert_same_rows(result_df, run_sql(awkward_dir, tables_sql.REPLAYED_SUMMARY))


def test_clean_readings(folder, interrupted, awkward_dir):
    result_df = interrupted(
        lambda: CleanReadingsStream(folder),
        "staged_observations",
        stop_after=(AppendTable, "append"),
        sort_key=lambda row: row["staged_at"],
    )
    assert_same_rows(result_df, run_sql(awkward_dir, streams_sql.FIRST_STAGED_READINGS))


def test_daily_summary(folder, interrupted, awkward_dir):
    result_df = interrupted(
        lambda: DailySummaryStream(folder),
        "raw_observations",
        (DerivedTable, "replace_partitions"),
    )
    assert_same_rows(result_df, run_sql(awkward_dir, streams_sql.OBSERVATION_SUMMARY))


def test_current_conditions(folder, interrupted, awkward_dir):
    result_df = interrupted(
        lambda: CurrentConditionsStream(folder),
        "staged_observations",
        (SnapshotTable, "publish"),
    )
    assert_same_rows(result_df, run_sql(awkward_dir, streams_sql.CURRENT_CONDITIONS))


def test_fetch_health(spark, folder, interrupted, awkward_dir):
    locations_df = read_dataset(spark, awkward_dir, "poll_locations")
    result_df = interrupted(
        lambda: FetchHealthStream(folder, locations_df),
        "api_responses",
        (SnapshotTable, "publish"),
    )
    assert_same_rows(result_df, run_sql(awkward_dir, streams_sql.FETCH_HEALTH))


def test_strong_wind_episodes(folder, interrupted, awkward_dir):
    result_df = interrupted(
        lambda: StrongWindEpisodeStream(folder),
        "staged_observations",
        (SnapshotTable, "publish"),
    )
    assert_same_rows(result_df, run_sql(awkward_dir, streams_sql.STRONG_WIND_EPISODES))


def test_running_stream_processes_rows_as_they_arrive(spark, folder, tmp_path):
    source = FileStreamSource(spark, tmp_path, "staged_observations")
    job = CurrentConditionsStream(folder)
    query = job.start(source.stream, every=timedelta(milliseconds=200))
    try:
        for hour, latest_hour in ((1, 1), (0, 1), (2, 2)):
            source.deliver([make_staged_row(hour=hour)])
            # The first call may return after a trigger that listed files before the new one landed.
            query.processAllAvailable()
            query.processAllAvailable()
            assert values(job.result(), "extracted_at") == [
                (timestamp_at(latest_hour),)
            ]
    finally:
        query.stop()


def test_late_row_merges_two_episodes_across_midnight(spark, folder, tmp_path):
    source = FileStreamSource(spark, tmp_path, "staged_observations")
    job = StrongWindEpisodeStream(folder)
    source.deliver(
        [make_staged_row(hour=hour, wind_speed=16.0) for hour in (3, 22, 26)]
    )
    assert job.catch_up(source.stream).count() == 3
    source.deliver([make_staged_row(hour=25, wind_speed=1.0)])
    assert job.catch_up(source.stream).count() == 3
    source.deliver(
        [
            make_staged_row(hour=24, wind_speed=14.995),
            make_staged_row(hour=26, wind_speed=30.0),
        ]
    )
    assert values(job.catch_up(source.stream)) == [
        ("A", "XX", timestamp_at(3), timestamp_at(3), 1, 16.0),
        ("A", "XX", timestamp_at(22), timestamp_at(26), 3, 30.0),
    ]


def test_late_row_rewrites_only_partitions_with_changed_episodes(
    spark, folder, tmp_path
):
    def snapshot_unaffected_partitions():
        episodes_path = tmp_path / "out" / "episodes"
        return [
            snapshot_file_stats(episodes_path / f"ingested_date=2026-01-0{day}")
            for day in (1, 9)
        ]

    source = FileStreamSource(spark, tmp_path, "staged_observations")
    job = StrongWindEpisodeStream(folder)
    source.deliver(
        [make_staged_row(hour=hour, wind_speed=16.0) for hour in (0, 71, 200)]
    )
    job.catch_up(source.stream)
    stats_before = snapshot_unaffected_partitions()
    source.deliver([make_staged_row(hour=72, wind_speed=16.0)])
    with stopping(DerivedTable, "replace_partitions", after=True):
        job.catch_up(source.stream)
    episodes = values(job.catch_up(source.stream), "started_at", "readings")
    assert episodes == [
        (timestamp_at(0), 1),
        (timestamp_at(71), 2),
        (timestamp_at(200), 1),
    ]
    assert all(stats_before) and snapshot_unaffected_partitions() == stats_before
