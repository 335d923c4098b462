"""Distributed surrogate key generation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.storage.folders import Location
from skyledger.storage.scratch import materialize


def assign_row_ids(
    df: DataFrame, first_id: int = 1, order: Sequence[str] = ()
) -> DataFrame:
    """Assign each row a new, unique ``id`` of at least ``first_id``, increasing with ``order``.

    Each partition uses its own id range, which avoids a single-task global sort but leaves gaps.
    End ``order`` with a unique key to keep the range partitions balanced and the ids deterministic
    across task retries. Materialize the result before reading it more than once.
    """
    df = df.drop("id")
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return df.select((F.monotonically_increasing_id() + first_id).alias("id"), "*")


def with_positions(
    df: DataFrame, order: Sequence[str] = (), scratch: Location | None = None
) -> DataFrame:
    """Materialize ``df`` and add a contiguous, zero-based ``position`` that follows ``order``.

    Rows are numbered within each sorted partition, then offset by the preceding partitions' sizes.
    """
    with_ids = assign_row_ids(df, 0, order)
    numbered = materialize(
        with_ids.withColumn("range", F.spark_partition_id()), scratch
    )
    stats = numbered.groupBy("range").agg(F.min("id"), F.count("id")).collect()
    offsets = [0] * (1 + max((part_id for part_id, _, _ in stats), default=0))
    rows_before = 0
    for part_id, first_id, row_count in sorted(stats):
        offsets[part_id] = rows_before - first_id
        rows_before += row_count
    position = F.col("id") + F.get(F.lit(offsets), F.col("range"))
    return numbered.withColumn("position", position).drop("id", "range")
