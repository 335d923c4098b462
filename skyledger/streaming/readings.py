"""Streaming jobs that turn observations into readings, daily summaries and current conditions.

State is kept in date-partitioned tables rather than in Spark's state store. It needs no eviction,
and each micro-batch reads only the affected date partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators import cleaning
from skyledger.operators.flatten import flatten_with_rejects
from skyledger.operators.keys import keep_greatest
from skyledger.operators.summary import daily_summary
from skyledger.schemas import (
    FLAT_SCHEMA,
    LOCATION_KEY,
    TEXT,
    TIMESTAMP,
    VALUE_COLUMNS,
    struct,
)
from skyledger.sinks.serving import filter_new_readings, get_affected_dates
from skyledger.storage.folders import Location
from skyledger.storage.scratch import materialize, scratch_folder
from skyledger.storage.tables import DerivedTable, AppendTable, SnapshotTable
from skyledger.streaming.job import StreamJob


class CleanReadingsStream(StreamJob):
    """Cleans and deduplicates readings, keeping the first occurrence of each.

    Expects flattened rows in ``staged_at`` order.
    """

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        schema = struct(schemas.READING_SCHEMA, staged_at=TIMESTAMP)
        self.readings = AppendTable(folder / "readings", schema, "ingested_date")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return cleaning.normalize(
            cleaning.drop_incomplete(stream_df.select(*FLAT_SCHEMA.names, "staged_at"))
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        readings_df = cleaning.dedup_across_batches(batch_df, ["staged_at"])
        if not self.readings.is_empty():
            dates = get_affected_dates(cleaning.enrich(batch_df))
            readings_df = filter_new_readings(readings_df, self.readings.read(dates))
        self.readings.append(self.readings.balanced(readings_df))

    def result(self) -> DataFrame:
        return self.readings.read()


class DailySummaryStream(StreamJob):
    """Maintains the daily summary of all nested observations received, in any order.

    A later duplicate may supersede an earlier reading, which a running aggregate could not retract.
    Each micro-batch's readings are therefore stored, and the affected dates are recomputed.
    """

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        rejected_schema = struct(schemas.RAW_OBSERVATION_SCHEMA, reason=TEXT)
        self.set_aside = AppendTable(folder / "set_aside", rejected_schema)
        self.candidates = AppendTable(
            folder / "candidates", schemas.READING_SCHEMA, "ingested_date"
        )
        self.summary = DerivedTable(
            folder / "summary", schemas.SUMMARY, "ingested_date"
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        delivery_id = f"batch{batch_id}"
        with scratch_folder(self.folder.spark, "batch") as temp_dir:
            flattened_df = materialize(flatten_with_rejects(batch_df), temp_dir)
            rejected_df = flattened_df.filter("reason IS NOT NULL").select(
                "observation.*", "reason"
            )
            self.set_aside.append(self.set_aside.balanced(rejected_df), delivery_id)
            valid_df = cleaning.drop_incomplete(
                flattened_df.filter("reason IS NULL").select(*FLAT_SCHEMA.names)
            )
            cleaned_df = cleaning.clean_readings(valid_df)
            self.candidates.append(self.candidates.balanced(cleaned_df), delivery_id)
            dates = get_affected_dates(cleaning.enrich(cleaning.normalize(valid_df)))

        readings_df = cleaning.dedup_readings(self.candidates.read(dates))
        summary_df = daily_summary(cleaning.enrich(readings_df))
        self.summary.replace_partitions(self.summary.balanced(summary_df))

    def result(self) -> DataFrame:
        return self.summary.read()


class CurrentConditionsStream(StreamJob):
    """Maintains the latest reading per location from flattened rows arriving in any order."""

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self.current = SnapshotTable(folder / "current", schemas.READING_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        normalized_df = cleaning.normalize(
            cleaning.drop_incomplete(stream_df.select(*FLAT_SCHEMA.names))
        )
        return normalized_df.filter(F.col("extracted_at").isNotNull())

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = batch_df.unionByName(
            self.current.read().select(*FLAT_SCHEMA.names)
        )
        order_cols = [
            "extracted_at",
            *[name for name in VALUE_COLUMNS if name not in LOCATION_KEY],
        ]
        latest_df = keep_greatest(candidates_df, LOCATION_KEY, order_cols)
        self.current.publish(cleaning.enrich(latest_df), batch_id)

    def result(self) -> DataFrame:
        return self.current.read()
