"""Helpers for poll timestamps, run IDs and hourly buckets. The session time zone must be UTC."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# A run ID is the run's UTC start time, to the second. Archive file names include the run ID.
RUN_ID_FORMAT = "yyyyMMdd_HHmmss"
ARCHIVE_FILE_PATTERN = r"(?:^|/)weather_([0-9]{8}_[0-9]{6})\.json\z"

# Valid range of measurement times in epoch seconds: from 1970 to the start of 2100.
MEASUREMENT_EPOCH_RANGE = (0, 4_102_444_800)

_COMMON_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?\z"
_ISO_TIMESTAMP_PATTERN = (
    r"^(?<y>\d{4})(?<dash>-?)(?<mo>\d\d)\k<dash>(?<d>\d\d)"
    r"(?:[T ](?<h>\d\d)(?:(?<colon>:?)(?<mi>\d\d)(?:\k<colon>(?<s>\d\d)(?:[.,](?<f>\d++))?)?)?"
    r"(?<zone>Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 calendar date and time, in UTC unless it has an offset; null if invalid.

    A plain cast would also accept truncated numbers and zone names, producing spurious timestamps.
    Less common formats (no separators, no seconds, a decimal comma) are normalized before casting.
    """
    reformatted = F.regexp_replace(
        text, _ISO_TIMESTAMP_PATTERN, "${y}-${mo}-${d}T${h}:${mi}:${s}.${f}0${zone}"
    )
    normalized = F.regexp_replace(reformatted, "(?<=[T:])(?=[:.])", "00")
    parseable = F.when(text.rlike(_COMMON_TIMESTAMP_PATTERN), text).when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), normalized
    )
    return parseable.try_cast("timestamp")


def format_instant(instant: Column) -> Column:
    """Format a timestamp as ISO 8601 without a time zone, omitting fractional seconds if zero."""
    return F.replace(
        F.date_format(instant, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit(".000000")
    )


def format_run_id(started_at: Column) -> Column:
    """Format a run's start time as its run ID."""
    return F.date_format(started_at, RUN_ID_FORMAT)


def run_id_of_file(file_path: Column) -> Column:
    """Extract the run ID from a path ending in ``weather_<run_id>.json``; null for other paths."""
    return F.nullif(F.regexp_extract(file_path, ARCHIVE_FILE_PATTERN, 1), F.lit(""))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def floor_divide(microseconds: Column, unit: timedelta) -> Column:
    """Convert microseconds to a whole number of ``unit`` intervals, rounding down."""
    remainder = F.pmod(microseconds, F.lit(to_micros(unit)))
    return F.call_function("div", microseconds - remainder, F.lit(to_micros(unit)))


def epoch_period(instant: Column, period: timedelta) -> Column:
    """Return the index of the period containing the instant, counted from the epoch."""
    return floor_divide(F.unix_micros(instant), period)


def epoch_hour(instant: Column) -> Column:
    """Return the index of the UTC hour containing the instant, counted from the epoch."""
    return epoch_period(instant, HOUR)


def hour_start(hour: Column) -> Column:
    """Return the start timestamp of an epoch hour."""
    return F.timestamp_seconds(hour * 3600)
