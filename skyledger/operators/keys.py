"""Key-based deduplication, null-safe joins and uniqueness checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique has duplicates."""


def keep_first(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row according to ``order_by``.

    Spark plans the rank filter as a window group limit that also runs before the shuffle, like a
    partial aggregate. Even a heavily skewed key therefore shuffles only one row per task.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def keep_greatest(
    df: DataFrame, key: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row by ``value_columns`` descending, nulls last.

    Only the key and value columns are returned.
    """
    return keep_first(
        df.select(*key, *value_columns), key, [F.desc(name) for name in value_columns]
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``key`` using null-safe equality. The key columns come from ``left``."""
    right_aliases = {name: f"_right_{name}" for name in key}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def require_unique(df: DataFrame, key: Sequence[str]) -> None:
    """Raise :class:`DuplicateKeyError` if any key occurs more than once."""
    duplicate = df.groupBy(*key).count().filter(F.col("count") > 1).first()
    if duplicate is not None:
        raise DuplicateKeyError(f"key is not unique: {duplicate.asDict()}")
