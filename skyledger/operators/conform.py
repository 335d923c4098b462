"""Validate readings against the serving tables' type and length constraints.

Values are never truncated or clamped.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import (
    STORED_MEASURE_TYPE,
    STORED_READING_SCHEMA,
    MAX_TEXT_LENGTHS,
)
from skyledger.session import built_once

MEASURE_LIMIT = 10 ** (STORED_MEASURE_TYPE.precision - STORED_MEASURE_TYPE.scale)
_MEASURE_COLUMNS = [
    field.name
    for field in STORED_READING_SCHEMA
    if field.dataType == STORED_MEASURE_TYPE
]


@built_once
def is_misfit() -> Column:
    """Return whether a reading violates any column constraint. Never null: null values always pass."""
    return F.coalesce(reduce(or_, _violation_conditions().values()), F.lit(False))


def find_constraint_violations(readings: DataFrame) -> DataFrame:
    """Return one row per reading and violation: ``too_long`` for text, ``overflow`` for numbers."""
    violations = [
        F.when(
            is_violated,
            F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("problem")),
        )
        for (name, kind), is_violated in _violation_conditions().items()
    ]
    return readings.filter(is_misfit()).select(
        "city", "extracted_at", F.inline(F.array_compact(F.array(*violations)))
    )


def enforce_column_constraints(readings: DataFrame) -> DataFrame:
    """Return the readings unchanged, with a lazy check that fails the write on any violation."""
    violation = F.coalesce(
        *[
            F.when(is_violated, f"{name}: {kind}")
            for (name, kind), is_violated in _violation_conditions().items()
        ]
    )
    message = F.concat(F.lit("a reading does not fit the table, "), violation)
    city_or_error = F.when(violation.isNull(), F.col("city")).otherwise(
        F.raise_error(message)
    )
    return readings.withColumn("city", city_or_error)


@built_once
def _violation_conditions() -> dict[tuple[str, str], Column]:
    too_long = {
        (name, "too_long"): F.length(name) > max_length
        for name, max_length in MAX_TEXT_LENGTHS.items()
    }
    overflow = {
        (name, "overflow"): F.abs(name) >= MEASURE_LIMIT for name in _MEASURE_COLUMNS
    }
    return too_long | overflow
