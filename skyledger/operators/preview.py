"""Preview result rows for manual inspection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import READING_KEY, SUMMARY_KEY

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def preview_rows(
    readings: DataFrame,
    summary: DataFrame,
    reading_limit: int = 5,
    summary_limit: int = 20,
) -> DataFrame:
    """Return the latest readings and summary rows, each serialized in full as JSON."""
    latest_readings = _preview_latest_rows(
        readings, "reading", READING_KEY, reading_limit
    )
    latest_summaries = _preview_latest_rows(
        summary, "summary", SUMMARY_KEY[::-1], summary_limit
    )
    return latest_readings.unionByName(latest_summaries)


def _preview_latest_rows(
    df: DataFrame, kind: str, sort_columns: Sequence[str], limit: int
) -> DataFrame:
    latest_rows = df.orderBy(*map(F.desc, sort_columns)).limit(limit)
    row_json = F.to_json(F.struct(*df.columns), _JSON_OPTIONS)
    return latest_rows.select(
        F.lit(kind).alias("kind"), *SUMMARY_KEY, row_json.alias("row_json")
    )
