"""Rounding helpers and deterministic means that do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinity. Uses comparisons to allow Parquet predicate pushdown."""
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def round2(value: Column) -> Column:
    """Round the decimal representation to two places, ties away from zero; null if not finite.

    Spark's ``round`` rounds the same way, but converts every value to a string. Only values close
    to a tie need that, so the rest use an arithmetic fast path with the same result.
    """
    hundredths = to_hundredths(value)
    can_use_fast_path = (F.abs(value) < 1e9) & (F.abs(value * 100 - hundredths) < 0.499)
    return F.when(can_use_fast_path, _normalize_negative_zero(hundredths / 100)).when(
        is_finite(value), F.round(value, 2)
    )


def to_hundredths(value: Column) -> Column:
    """Convert a value with two decimal places to a whole number of hundredths.

    Doubles represent whole numbers exactly up to 2**53, so sums and differences of hundredths are
    exact in any order. Unlike integers, they do not overflow on an outlier from a faulty station.
    """
    return F.rint(value.cast("double") * 100)


def mean_from_hundredths(total_hundredths: Column, count: Column) -> Column:
    """Compute the mean from a sum of hundredths, rounded to two places, ties away from zero."""
    dividend = 2 * F.abs(total_hundredths) + count
    divisor = 2.0 * count
    whole_hundredths = (dividend - dividend % divisor) / divisor
    return F.when(
        count > 0,
        _normalize_negative_zero(F.signum(total_hundredths) * whole_hundredths / 100),
    )


def rounded_mean(value: Column) -> Column:
    """Aggregate values with two decimal places into their exact mean, rounded to two places."""
    return mean_from_hundredths(F.sum(to_hundredths(value)), F.count(value))


def _normalize_negative_zero(value: Column) -> Column:
    return value + 0.0
