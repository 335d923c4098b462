"""Weather indicators derived from a reading."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Primary conditions that count as rain.
RAIN_CONDITIONS = ("Rain", "Drizzle", "Thunderstorm")

# Lower bounds, in m/s, of the "moderate" and "strong" wind categories.
MODERATE_WIND = 5.0
STRONG_WIND = 15.0

# Plausible ranges for measurements at the Earth's surface.
PLAUSIBLE_TEMP_C = (-90, 60)
VALID_HUMIDITY = (0, 100)

COMPASS_SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def primary_condition(conditions: Column) -> Column:
    """Return an observation's first condition, or null if it has none."""
    return F.get(conditions, 0)


def discomfort_index(temp_c: Column, humidity: Column) -> Column:
    """Compute Thom's discomfort index in degrees Celsius (Weatherwise 12, 1959), unrounded."""
    dryness = 1 - humidity / 100
    return temp_c - 0.55 * dryness * (temp_c - 14.5)


def is_raining(
    condition: Column, rain_conditions: Sequence[str] = RAIN_CONDITIONS
) -> Column:
    """Check whether the condition exactly matches a rain condition; null if it is null."""
    return condition.isin(*rain_conditions)


def wind_category(
    speed: Column,
    moderate_threshold: float = MODERATE_WIND,
    strong_threshold: float = STRONG_WIND,
) -> Column:
    """Classify wind as ``calm``, ``moderate`` or ``strong``. Null falls through to ``strong``."""
    category = F.when(speed < moderate_threshold, "calm").when(
        speed < strong_threshold, "moderate"
    )
    return F.coalesce(category, F.lit("strong"))


def compass_sector(degrees: Column) -> Column:
    """Map a wind direction to its 45-degree sector, or ``unknown`` if null or outside 0 to 360."""
    sector_index = (F.floor((degrees + 22.5) / 45) % len(COMPASS_SECTORS)).cast("int")
    sector = F.get(F.lit(list(COMPASS_SECTORS)), sector_index)
    return F.when(degrees.between(0, 360), sector).otherwise("unknown")
