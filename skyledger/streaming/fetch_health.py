"""Request failure, throttling and latency metrics over sliding windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.responses import classify_failure
from skyledger.schemas import DOUBLE, INT, LONG, TIMESTAMP, struct
from skyledger.storage.folders import Location
from skyledger.storage.tables import SnapshotTable
from skyledger.streaming.job import StreamJob

WINDOW_SCHEMA = struct(
    window_start=TIMESTAMP,
    requests=LONG,
    failures=LONG,
    throttled=LONG,
    avg_elapsed_ms=DOUBLE,
    max_elapsed_ms=INT,
    failure_rate=DOUBLE,
)

_TOO_MANY_REQUESTS = 429
# Stateful streams have no adaptive skew handling, so the join key is salted manually.
_NUM_SALT_BUCKETS = 16


class FetchHealthStream(StreamJob):
    """Aggregates request metrics for the given locations from responses arriving in any order.

    State is one small row per window (about 9,000 a year), so it needs no eviction.
    """

    output_mode = "complete"

    def __init__(
        self,
        folder: Location,
        locations: DataFrame,
        length: str = "3 hours",
        slide: str = "1 hour",
    ) -> None:
        super().__init__(folder)
        self.locations = locations
        self.window = F.window("responded_at", length, slide)
        self.windows = SnapshotTable(folder / "windows", WINDOW_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        requests_df = stream_df.select(
            "request_key",
            F.pmod(F.hash("response_id"), F.lit(_NUM_SALT_BUCKETS)).alias("salt"),
            "responded_at",
            "elapsed_ms",
            classify_failure().isNotNull().alias("failed"),
            (F.col("http_status") == _TOO_MANY_REQUESTS).alias("throttled"),
        )
        salt_col = F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1))).alias(
            "salt"
        )
        salted_keys_df = (
            self.locations.select("request_key")
            .distinct()
            .select("request_key", salt_col)
        )
        return (
            requests_df.join(salted_keys_df, ["request_key", "salt"], "left_semi")
            .groupBy(self.window)
            .agg(
                F.count(F.lit(1)).alias("requests"),
                F.count_if("failed").alias("failures"),
                F.count_if("throttled").alias("throttled"),
                F.avg("elapsed_ms").alias("avg_elapsed_ms"),
                F.max("elapsed_ms").alias("max_elapsed_ms"),
            )
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "failure_rate": F.col("failures") / F.col("requests"),
                }
            )
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Always write, even for a replayed batch: Spark commits its state as the rows are consumed.
        self.windows.publish(batch_df)

    def result(self) -> DataFrame:
        return self.windows.read()
