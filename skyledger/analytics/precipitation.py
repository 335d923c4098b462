"""Rain and snow amounts in millimetres, which are only available in the raw archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.json_values import strict_cast
from skyledger.functions.numbers import is_finite
from skyledger.functions.times import MEASUREMENT_EPOCH_RANGE, epoch_hour
from skyledger.operators.keys import keep_greatest
from skyledger.schemas import DOUBLE, LONG, struct
from skyledger.sources.archive import explode_records

_PAST_HOUR_FIELD = "1h"
_AMOUNT_SCHEMA = struct(**{_PAST_HOUR_FIELD: DOUBLE})
_RECORD_SCHEMA = struct(id=LONG, dt=LONG, rain=_AMOUNT_SCHEMA, snow=_AMOUNT_SCHEMA)


def compute_daily_precipitation(files: DataFrame) -> DataFrame:
    """Return observed hours, wet hours, totals and hourly peak per place and UTC measurement date.

    Records are deduplicated to the latest per place and clock hour. Missing, negative, non-numeric
    and non-finite amounts are treated as 0.
    """
    record = F.col("record")
    measurements = explode_records(files, _RECORD_SCHEMA).select(
        strict_cast(record["id"], LONG).alias("place_id"),
        strict_cast(record["dt"], LONG).alias("dt"),
        *[
            _parse_amount_mm(record[kind][_PAST_HOUR_FIELD]).alias(kind)
            for kind in ("rain", "snow")
        ],
    )
    measured_at = F.timestamp_seconds("dt")
    total_mm = F.col("rain") + F.col("snow")
    valid_measurements = measurements.filter(
        F.col("place_id").isNotNull() & F.col("dt").between(*MEASUREMENT_EPOCH_RANGE)
    )
    latest_per_hour = keep_greatest(
        valid_measurements.withColumn("hour", epoch_hour(measured_at)),
        ["place_id", "hour"],
        ["dt", "rain", "snow"],
    )
    return latest_per_hour.groupBy(
        "place_id", measured_at.cast("date").alias("measured_date")
    ).agg(
        F.count("*").alias("hours"),
        F.count_if(total_mm > 0).alias("wet_hours"),
        _deterministic_sum("rain").alias("rain_mm"),
        _deterministic_sum("snow").alias("snow_mm"),
        F.max(total_mm).alias("peak_hour_mm"),
    )


def _parse_amount_mm(value: Column) -> Column:
    amount = strict_cast(value, DOUBLE)
    return F.when(is_finite(amount) & (amount > 0), amount).otherwise(0.0)


def _deterministic_sum(column: str) -> Column:
    """Sum a day's amounts (at most 24) in sorted order, so row order cannot affect the result."""
    return F.aggregate(
        F.sort_array(F.collect_list(column)), F.lit(0.0), lambda acc, x: acc + x
    )
