"""Incremental sessionization of strong-wind readings into episodes."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR, to_micros, micros_between, epoch_period
from skyledger.functions.weather import STRONG_WIND
from skyledger.operators.cleaning import normalize
from skyledger.operators.sequences import running_count
from skyledger.schemas import DATE, DOUBLE, LONG, LOCATION_KEY, TEXT, TIMESTAMP, struct
from skyledger.sinks.serving import get_affected_dates
from skyledger.storage.folders import Location
from skyledger.storage.scratch import materialize, scratch_folder
from skyledger.storage.tables import DerivedTable, AppendTable, SnapshotTable
from skyledger.streaming.job import StreamJob

_LOCATION_KEY_SCHEMA = struct(city=TEXT, country=TEXT)
_WIND_READING_SCHEMA = struct(
    _LOCATION_KEY_SCHEMA,
    extracted_at=TIMESTAMP,
    wind_speed=DOUBLE,
    batch_id=LONG,
    ingested_date=DATE,
)
EPISODE_SCHEMA = struct(
    _LOCATION_KEY_SCHEMA,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    readings=LONG,
    peak_wind_speed=DOUBLE,
)


class StrongWindEpisodeStream(StreamJob):
    """Maintains strong-wind episodes per location from flattened rows arriving in any order.

    An episode continues while strong-wind readings are at most ``max_gap`` apart. These readings
    are stored by date to detect duplicate timestamps. A late reading may merge two stored episodes.

    Episodes are partitioned by end date, and only changed partitions are overwritten. Their new
    rows are committed to ``changes`` first, so a replayed batch reapplies that snapshot instead of
    double-counting its readings.
    """

    def __init__(self, folder: Location, max_gap: timedelta = 2 * HOUR) -> None:
        super().__init__(folder)
        self.max_gap = max_gap
        self.sightings = AppendTable(
            folder / "sightings", _WIND_READING_SCHEMA, "ingested_date"
        )
        schema = struct(EPISODE_SCHEMA, ingested_date=DATE)
        self.changes = SnapshotTable(folder / "changes", schema)
        self.episodes = DerivedTable(folder / "episodes", schema, "ingested_date")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        speed = F.col("wind_speed")
        event_time = F.col("extracted_at")
        # This loose bound on the unrounded speed can be pushed down to the scan. The exact
        # threshold is applied after rounding.
        prefiltered_df = stream_df.filter(
            F.col("city").isNotNull() & (speed > STRONG_WIND - 0.01)
        )
        strong_wind_df = normalize(prefiltered_df).filter(
            (speed >= STRONG_WIND) & event_time.isNotNull()
        )
        return strong_wind_df.select(
            *LOCATION_KEY,
            event_time,
            speed,
            event_time.cast("date").alias("ingested_date"),
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        readings_df = self.sightings.balanced(
            batch_df.withColumn("batch_id", F.lit(batch_id))
        )
        self.sightings.append(readings_df, f"batch{batch_id}")
        dates = get_affected_dates(batch_df)
        if not dates:
            return
        if self.changes.version() < batch_id:
            with scratch_folder(self.folder.spark, "episodes") as temp_dir:
                self.changes.publish(
                    self._changed_dates(dates, batch_id, temp_dir), batch_id
                )
        self.episodes.replace_partitions(self.episodes.balanced(self.changes.read()))

    def result(self) -> DataFrame:
        return self._stored().drop("ingested_date")

    def _stored(self) -> DataFrame:
        return self.episodes.read().filter(F.col("readings").isNotNull())

    def _changed_dates(
        self, dates: list[str], batch_id: int, temp_dir: Location
    ) -> DataFrame:
        """Return all episodes in the changed date partitions.

        Each partition also gets a placeholder row, so it is overwritten even if no episodes remain.
        """
        cutoff = F.lit(min(dates)).cast("timestamp") - self.max_gap
        stored_df = self._stored().filter(F.col("ingested_date") >= cutoff.cast("date"))
        intervals_df = self._pieces(self.sightings.read(dates), batch_id)
        merged_df = self._merged(
            intervals_df.unionByName(stored_df.drop("ingested_date"))
        )
        merged_df = materialize(
            merged_df.withColumn("ingested_date", F.to_date("ended_at")), temp_dir
        )
        diff_df = (
            merged_df.unionByName(stored_df)
            .groupBy(*merged_df.columns)
            .count()
            .filter("count = 1")
        )
        changed_dates_df = diff_df.select("ingested_date").distinct()
        episodes_df = merged_df.join(changed_dates_df, "ingested_date", "left_semi")
        return episodes_df.unionByName(changed_dates_df, allowMissingColumns=True)

    def _pieces(self, readings_df: DataFrame, batch_id: int) -> DataFrame:
        """Pre-aggregate the batch's readings into intervals, counting only new timestamps.

        Readings in the same ``max_gap`` time bucket always belong to the same episode, so each
        location has at most one interval per bucket regardless of its data volume.
        """
        deduped_df = readings_df.groupBy(*LOCATION_KEY, "extracted_at").agg(
            F.max("wind_speed").alias("wind_speed"),
            (F.min("batch_id") == batch_id).alias("is_new"),
            (F.max("batch_id") == batch_id).alias("in_batch"),
        )
        time_bucket = epoch_period(F.col("extracted_at"), self.max_gap).alias("period")
        return (
            deduped_df.filter("in_batch")
            .groupBy(*LOCATION_KEY, time_bucket)
            .agg(
                F.min("extracted_at").alias("started_at"),
                F.max("extracted_at").alias("ended_at"),
                F.count_if("is_new").alias("readings"),
                F.max("wind_speed").alias("peak_wind_speed"),
            )
            .drop("period")
        )

    def _merged(self, intervals_df: DataFrame) -> DataFrame:
        # Order by every non-key column so that only identical intervals can tie.
        window_spec = Window.partitionBy(*LOCATION_KEY).orderBy(
            *EPISODE_SCHEMA.names[len(LOCATION_KEY) :]
        )
        prev_max_end = F.max("ended_at").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_episode = micros_between(prev_max_end, F.col("started_at")) > to_micros(
            self.max_gap
        )
        return (
            intervals_df.withColumn(
                "episode", running_count(is_new_episode, window_spec)
            )
            .groupBy(*LOCATION_KEY, "episode")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("readings").alias("readings"),
                F.max("peak_wind_speed").alias("peak_wind_speed"),
            )
            .drop("episode")
        )
