"""DataFrame transformations shared by the corpus operators."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.storage.folders import Location
from skyledger.storage.scratch import materialize, scratch_folder

MAX_RANGES = 200_000
MAX_BROADCAST_IDS = 1_000_000

_MIN_KEY = -(2**63)


def to_valid_utf8(column: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 with U+FFFD so that Python can decode it."""
    return F.make_valid_utf8(F.col(column).cast("string")).alias(column)


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame of up to ``MAX_BROADCAST_IDS`` rows.

    This avoids shuffling the texts it is joined to. Larger inputs fall back to a shuffle join.
    """
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def join_group_aggregates(
    df: DataFrame,
    aggregates: DataFrame,
    key: str,
    scratch: Location | None,
    how: str = "inner",
) -> DataFrame:
    """Join rows to their group aggregates on a potentially skewed join key.

    Spark splits a skewed join only if it shuffles both sides for that join. The aggregates are
    already partitioned by the key, so they are materialized first, which also gives Spark accurate
    size statistics.
    """
    return df.join(materialize(aggregates, scratch), key, how)


def with_exclusive_prefix_sum(
    df: DataFrame, order: Sequence[str], weight: str, scratch: Location | None = None
) -> DataFrame:
    """Add ``total_before``, the sum of the integer ``weight`` over all preceding rows in ``order``.

    The rows are range-partitioned and materialized. Each partition's running sum is offset by the
    totals of the preceding partitions, so only one total per partition is collected to the driver.
    """
    partitioned = df.repartitionByRange(*order).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, scratch)
    totals = dict(partitioned.groupBy("range").agg(F.sum(weight)).collect())
    preceding_totals = (
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    )
    offsets = F.from_json(
        F.lit(json.dumps([0, *accumulate(preceding_totals)])), "array<bigint>"
    )
    window = (
        Window.partitionBy("range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = (
        F.get(offsets, F.col("range")) + F.sum(weight).over(window) - F.col(weight)
    )
    return partitioned.withColumn("total_before", prefix_sum).drop("range")


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous ranges of an integer key with roughly equal total weight.

    Unlike Spark's sampled range boundaries, these depend only on the data, so per-range results
    are deterministic across runs. Null keys sort first.
    """

    first_keys: np.ndarray
    weights_before: np.ndarray

    @classmethod
    def measure(
        cls, df: DataFrame, key: str, weight: str, range_weight: int
    ) -> "KeyRanges":
        """Compute ranges of about ``range_weight`` each, or more to stay within ``MAX_RANGES``."""
        non_null_key = F.coalesce(F.col(key).cast("long"), F.lit(_MIN_KEY))
        weights = df.groupBy(non_null_key.alias("key")).agg(
            F.sum(weight).alias("weight")
        )
        with scratch_folder(df.sparkSession, "ranges") as scratch:
            prefix_sums = with_exclusive_prefix_sum(weights, ["key"], "weight", scratch)
            total_weight = prefix_sums.agg(F.sum("weight")).first()[0] or 0
            target_weight = max(range_weight, total_weight // MAX_RANGES + 1)
            ranges = prefix_sums.groupBy(F.expr(f"total_before div {target_weight}"))
            starts = ranges.agg(F.min("key"), F.min("total_before")).collect()
        boundaries = np.array(
            sorted(start[1:] for start in starts) or [(_MIN_KEY, 0)], np.int64
        )
        return cls(boundaries[:, 0].copy(), boundaries[:, 1].copy())

    def partition(self, df: DataFrame, key: str) -> DataFrame:
        """Repartition the rows so that partition ``i`` holds range ``i``."""
        split_points = self.first_keys[1:]

        @F.arrow_udf("int")
        def get_range_id(keys: pa.Array) -> pa.Array:
            range_ids = np.searchsorted(
                split_points, keys.fill_null(_MIN_KEY).to_numpy(), "right"
            )
            return pa.array(range_ids, pa.int32())

        with_range_ids = df.withColumn("range", get_range_id(F.col(key).cast("long")))
        return with_range_ids.repartitionById(len(self.first_keys), "range").drop(
            "range"
        )
