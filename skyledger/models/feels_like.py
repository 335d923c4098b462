"""Per-country linear regression of feels-like temperature on temperature, humidity and wind speed."""

from collections.abc import Callable
from functools import reduce
from itertools import combinations_with_replacement
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import to_hundredths

# Only readings with every measure in these ranges are used for fitting.
VALID_RANGES = {
    "temp_c": (-90, 70),
    "humidity": (0, 100),
    "wind_speed": (0, 120),
    "feels_like": (-90, 70),
}

_COEFFICIENT_COLUMNS = {
    "temp_c": "temp_coef",
    "humidity": "humidity_coef",
    "wind_speed": "wind_coef",
}
_TARGET = "feels_like"
# Treat the feature correlation matrix as singular if its determinant is within rounding error of 0.
_SINGULARITY_TOLERANCE = 1e-14


def fit_feels_like(readings: DataFrame, min_readings: int = 30) -> DataFrame:
    """Fit ordinary least squares per country, reporting the RMSE of the fit and of the heat index.

    One aggregation computes each country's sums of products, and the normal equations are solved
    with column expressions. The coefficients are null when there is no unique solution.
    """
    range_checks = [
        F.col(name).between(*bounds) for name, bounds in VALID_RANGES.items()
    ]
    valid_readings = readings.filter(reduce(and_, range_checks))
    moments = _compute_moments(valid_readings).filter(F.col("readings") >= min_readings)

    def determinant(columns: list[str]) -> Column:
        (a, b, c), (d, e, f), (g, h, i) = (
            [_covariance(x, y) for y in columns] for x in _COEFFICIENT_COLUMNS
        )
        return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

    cov_det = determinant(list(_COEFFICIENT_COLUMNS))
    is_invertible = cov_det > _SINGULARITY_TOLERANCE * reduce(
        Column.__mul__, [_covariance(x, x) for x in _COEFFICIENT_COLUMNS]
    )
    coefficients = {
        coef_name: F.when(
            is_invertible,
            determinant([_TARGET if y == x else y for y in _COEFFICIENT_COLUMNS])
            / cov_det,
        )
        for x, coef_name in _COEFFICIENT_COLUMNS.items()
    }

    def weighted_sum(term: Callable[[str], Column]) -> Column:
        return reduce(
            add,
            [
                F.col(coef_name) * term(x)
                for x, coef_name in _COEFFICIENT_COLUMNS.items()
            ],
        )

    residual_variance = _covariance(_TARGET, _TARGET) - weighted_sum(
        lambda x: _covariance(x, _TARGET)
    )
    return moments.withColumns(coefficients).select(
        "country",
        "readings",
        (_mean(_TARGET) - weighted_sum(_mean)).alias("intercept"),
        *coefficients,
        F.sqrt(F.when(residual_variance < 0, 0.0).otherwise(residual_variance)).alias(
            "rmse"
        ),
        "heat_index_rmse",
    )


def _compute_moments(readings: DataFrame) -> DataFrame:
    """Compute means and covariances per country.

    Centring uses exact integer arithmetic to avoid catastrophic cancellation. Values are scaled to
    hundredths, then summed as longs within each partition and as wide decimals across partitions.
    """
    hundredths = {
        name: to_hundredths(F.col(name)).cast("long")
        for name in (*VALID_RANGES, "heat_index")
    }
    pairs = list(combinations_with_replacement(sorted(VALID_RANGES), 2))
    heat_index_error = hundredths[_TARGET] - hundredths["heat_index"]
    terms = {
        "readings": F.lit(1),
        "squared_miss": heat_index_error * heat_index_error,
        **{name: hundredths[name] for name in VALID_RANGES},
        **{f"{x}_{y}": hundredths[x] * hundredths[y] for x, y in pairs},
    }
    sums = (
        readings.withColumn("task", F.spark_partition_id())
        .groupBy("country", "task")
        .agg(*[F.sum(term).alias(name) for name, term in terms.items()])
        .groupBy("country")
        .agg(*[F.sum(F.col(name).cast("decimal(19,0)")).alias(name) for name in terms])
    )

    count = F.col("readings")
    scale = count.cast("double") * 100
    centred_sums = {
        (x, y): count * F.col(f"{x}_{y}") - F.col(x) * F.col(y) for x, y in pairs
    }
    return sums.select(
        "country",
        count.cast("long"),
        *[(F.col(name) / scale).alias(f"mean_{name}") for name in VALID_RANGES],
        *[
            (total / scale / scale).alias(f"cov_{x}_{y}")
            for (x, y), total in centred_sums.items()
        ],
        F.sqrt(F.col("squared_miss") / scale / 100).alias("heat_index_rmse"),
    )


def _mean(name: str) -> Column:
    return F.col(f"mean_{name}")


def _covariance(x: str, y: str) -> Column:
    return F.col(f"cov_{min(x, y)}_{max(x, y)}")
