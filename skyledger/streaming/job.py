"""Base class for streaming jobs with a checkpoint, a trigger and a persisted result."""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.storage.folders import Location


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one directory.

    On restart, Spark replays the unfinished micro-batch with the same batch ID, so
    :meth:`apply_batch` must be idempotent, even after a partially completed attempt.
    """

    output_mode = "append"

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result."""

    def start(
        self, stream_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint. Without ``every``, process the available data and stop."""
        writer = self.prepare(stream_df).writeStream.outputMode(self.output_mode)
        if every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{every.total_seconds()} seconds")
        writer = writer.option("checkpointLocation", (self.folder / "progress").uri)
        return writer.foreachBatch(self.apply_batch).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all new data since the last checkpoint and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()
