"""Size shuffles by row count to keep per-task memory bounded.

Adaptive query execution sizes tasks by compressed bytes. Narrow rows use twenty times as much
memory once a task holds them in several sorts and hash tables, so such steps use row counts instead.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.storage.scratch import materialize

ROWS_PER_TASK = 400_000

# By default, Spark assigns at most about thirty files to a scan task, however small they are.
_ROWS_PER_FILE = 50_000


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed for ``row_count`` rows, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_TASK)
    )


def materialize_in_chunks(df: DataFrame) -> DataFrame:
    """Materialize narrow rows in files small enough for each scan task to shuffle in memory."""
    return materialize(df, maxRecordsPerFile=str(_ROWS_PER_FILE))


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize narrow rows in chunks, counting them during the write to avoid a second scan."""
    observation = Observation()
    materialized = materialize_in_chunks(
        df.observe(observation, F.count(F.lit(1)).alias("rows"))
    )
    return materialized, observation.get["rows"]


class RunPartitioner:
    """Splits each run in ``df`` into the fewest partitions that each fit in a task.

    A single shuffle then both co-locates rows by key and keeps the number of files per run low.
    """

    COLUMNS = ("run_id", "part")

    def __init__(self, df: DataFrame) -> None:
        row_counts = dict(df.groupBy("run_id").count().collect())
        self._tasks = estimate_task_count(df.sparkSession, sum(row_counts.values()))
        runs_by_part_count = defaultdict(list)
        for run_id, row_count in row_counts.items():
            if row_count > ROWS_PER_TASK:
                runs_by_part_count[math.ceil(row_count / ROWS_PER_TASK)].append(run_id)
        cases = [
            F.when(F.col("run_id").isin(runs), n)
            for n, runs in runs_by_part_count.items()
        ]
        self._parts = F.coalesce(*cases, F.lit(1))

    def arrange(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Repartition by run and key hash so grouping by ``COLUMNS`` and ``key`` won't shuffle."""
        part = F.pmod(F.xxhash64(*key), self._parts)
        return df.withColumn("part", part).repartition(self._tasks, *self.COLUMNS)
