"""Registry of streaming jobs and their source tables."""

from pyspark.sql import DataFrame

from skyledger.sources.datasets import read_dataset, stream_dataset
from skyledger.storage.folders import Location
from skyledger.streaming.fetch_health import FetchHealthStream
from skyledger.streaming.job import StreamJob
from skyledger.streaming.readings import (
    CleanReadingsStream,
    CurrentConditionsStream,
    DailySummaryStream,
)
from skyledger.streaming.wind_episodes import StrongWindEpisodeStream

# Stream name -> (job class, source table).
STREAMS = {
    "clean_readings": (CleanReadingsStream, "staged_observations"),
    "current_conditions": (CurrentConditionsStream, "staged_observations"),
    "daily_summary": (DailySummaryStream, "raw_observations"),
    "fetch_health": (FetchHealthStream, "api_responses"),
    "strong_wind_episodes": (StrongWindEpisodeStream, "staged_observations"),
}


def open_stream(
    name: str, data_dir: str, folder: Location
) -> tuple[StreamJob, DataFrame]:
    """Return the named job and its input stream. Its checkpoint and tables go in ``folder``."""
    job_cls, source_table = STREAMS[name]
    stream_df = stream_dataset(folder.spark, data_dir, source_table)
    if job_cls is FetchHealthStream:
        return (
            job_cls(folder, read_dataset(folder.spark, data_dir, "poll_locations")),
            stream_df,
        )
    return job_cls(folder), stream_df
