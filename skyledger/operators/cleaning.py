"""Clean flat observations into readings: parse, round, filter, deduplicate and enrich."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import weather
from skyledger.functions.numbers import is_finite, round2
from skyledger.functions.times import parse_instant
from skyledger.operators.keys import keep_first, keep_greatest
from skyledger.schemas import (
    FLAT_SCHEMA,
    LOCATION_KEY,
    READING_SCHEMA,
    READING_KEY,
    VALUE_COLUMNS,
)
from skyledger.session import built_once

# Measures that are rounded to two decimal places.
ROUNDED_COLUMNS = ("temp_c", "feels_like", "wind_speed")

_DERIVED_COLUMN_SOURCES = {
    "heat_index": ("temp_c", "humidity"),
    "is_raining": ("weather_main",),
    "wind_category": ("wind_speed",),
    "ingested_date": ("extracted_at",),
}


@dataclass(frozen=True)
class CleaningRules:
    """Required columns, deduplication key, and rain and wind classification settings."""

    required: tuple[str, ...] = ("city", "temp_c", "humidity")
    key: tuple[str, ...] = READING_KEY
    rain_conditions: tuple[str, ...] = weather.RAIN_CONDITIONS
    moderate_wind: float = weather.MODERATE_WIND
    strong_wind: float = weather.STRONG_WIND


DEFAULT_CLEANING_RULES = CleaningRules()


def parse_extracted_at(flat: DataFrame) -> DataFrame:
    """Parse ``extracted_at`` as a timestamp. Unparseable values become null; no rows are dropped."""
    return flat.withColumn("extracted_at", _parse_poll_time())


def round_measures(df: DataFrame) -> DataFrame:
    """Round temperatures and wind speed to two decimal places; NaN and infinities become null."""
    return df.withColumns(_rounded_measures())


def normalize(flat: DataFrame) -> DataFrame:
    """Parse timestamps and round measures so that equivalent observations compare equal."""
    return round_measures(parse_extracted_at(flat))


@built_once
def is_complete(rules: CleaningRules = DEFAULT_CLEANING_RULES) -> Column:
    """Return whether a row has every required value. Never null."""
    not_null_checks = [F.col(name).isNotNull() for name in rules.required]
    finite_checks = [
        is_finite(F.col(name)) for name in rules.required if name in ROUNDED_COLUMNS
    ]
    return reduce(and_, not_null_checks + finite_checks, F.lit(True))


def drop_incomplete(
    df: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Drop rows missing a required value, using filters that support Parquet predicate pushdown."""
    return df.filter(is_complete(rules))


@built_once
def derived_columns(rules: CleaningRules = DEFAULT_CLEANING_RULES) -> dict[str, Column]:
    """Return expressions for the four reading columns derived from a normalized row."""
    return {
        "heat_index": round2(
            weather.discomfort_index(F.col("temp_c"), F.col("humidity"))
        ),
        "is_raining": weather.is_raining(F.col("weather_main"), rules.rain_conditions),
        "wind_category": weather.wind_category(
            F.col("wind_speed"), rules.moderate_wind, rules.strong_wind
        ),
        "ingested_date": F.col("extracted_at").cast("date"),
    }


def enrich(df: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES) -> DataFrame:
    """Add the heat index, rain flag, wind category and ingestion date to normalized rows."""
    return df.withColumns(derived_columns(rules))


def dedup_readings(
    df: DataFrame,
    within: Sequence[str] = (),
    columns: Sequence[str] = tuple(FLAT_SCHEMA.names),
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Deduplicate readings in each ``within`` group, keeping the row with the greatest values.

    Duplicates are compared column by column in schema order. Columns after the last one requested
    in ``columns`` cannot affect the result, so they are pruned from the scan and the shuffle.
    """
    value_columns = [name for name in FLAT_SCHEMA.names if name not in rules.key]
    last_requested_index = max(
        (i for i, name in enumerate(value_columns) if name in columns), default=0
    )
    deduplicated = keep_greatest(
        df, [*rules.key, *within], value_columns[: last_requested_index + 1]
    )
    return deduplicated.select(*within, *columns)


def clean_readings(
    flat: DataFrame,
    within: Sequence[str] = (),
    columns: Sequence[str] = tuple(READING_SCHEMA.names),
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
    arrange: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return complete, rounded and enriched readings, deduplicated by city and timestamp.

    ``within`` lists batch columns, such as ``run_id``, to clean each batch independently. Requesting
    only the needed ``columns`` gives the same values with a narrower scan and shuffle.
    ``arrange`` may repartition the normalized rows by ``within``, which is then the only shuffle.
    """
    source_columns = {
        source
        for name in columns
        for source in _DERIVED_COLUMN_SOURCES.get(name, (name,))
    }
    df = normalize(drop_incomplete(flat, rules))
    df = dedup_readings(
        arrange(df) if arrange else df, within, sorted(source_columns), rules
    )
    derived = {
        name: expr for name, expr in derived_columns(rules).items() if name in columns
    }
    return df.withColumns(derived).select(*within, *columns)


def get_timestamped_readings(flat: DataFrame, *columns: str) -> DataFrame:
    """Return the location, timestamp and ``columns`` of cleaned readings with a non-null timestamp."""
    readings = clean_readings(flat, columns=[*LOCATION_KEY, "extracted_at", *columns])
    return readings.filter(F.col("extracted_at").isNotNull())


def dedup_across_batches(df: DataFrame, arrival_order: Sequence[str]) -> DataFrame:
    """Deduplicate and enrich normalized rows from multiple batches, as if loaded sequentially.

    Each reading comes from the earliest batch with a complete row for its key. Ties within that
    batch go to the row with the greatest values. Both rules are applied in a single shuffle.
    """
    order_by = [F.asc(name) for name in arrival_order] + [
        F.desc(name) for name in VALUE_COLUMNS
    ]
    return enrich(keep_first(drop_incomplete(df), READING_KEY, order_by))


@built_once
def _parse_poll_time() -> Column:
    return parse_instant(F.col("extracted_at"))


@built_once
def _rounded_measures() -> dict[str, Column]:
    return {name: round2(F.col(name)) for name in ROUNDED_COLUMNS}
