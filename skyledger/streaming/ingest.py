"""Incremental ingestion of archive files into the serving tables."""

from pyspark.sql import DataFrame

from skyledger.plans.lake import Lake
from skyledger.plans.replay import backfill
from skyledger.sources.archive import validate_and_flatten_files
from skyledger.streaming.job import StreamJob


class IncrementalIngest(StreamJob):
    """Updates a lake's tables from a stream of JSON array files, in arrival order.

    Each micro-batch runs as a backfill. The tables are the only state, so a file arriving weeks
    late corrects the affected dates, and a duplicate file adds no rows.
    """

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake.folder / "ingest")
        self.lake = lake

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        backfill(self.lake, validate_and_flatten_files(batch_df))

    def result(self) -> DataFrame:
        return self.lake.tables.summary.read().drop("id")
