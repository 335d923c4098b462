"""DuckDB SQL equivalents of the queries in :mod:`skyledger.queries.tables`, excluding row ids."""

from skyledger.queries.archive_sql import VALID_FILE_ROWS
from skyledger.queries.readings_sql import (
    CLEAN_READINGS,
    FLAT_COLUMNS_SQL,
    VIOLATES_CONSTRAINTS,
    READING_COLUMNS_SQL,
    STAGED_ROWS,
    clean_readings_sql,
    summary_sql,
)
from skyledger.schemas import SUMMARY

_KEY_JOIN_CONDITION = (
    "a.city = b.city AND a.extracted_at IS NOT DISTINCT FROM b.extracted_at"
)


def _cast_measures_sql(*measures: str) -> str:
    return ", ".join(f"CAST({name} AS DECIMAL(6, 2)) AS {name}" for name in measures)


def loaded_readings_sql(flat_query: str, batch_column: str, order_by: str) -> str:
    """Build SQL for the readings stored by loading batches in order, rejecting invalid batches."""
    return f"""
        SELECT * FROM (
            SELECT * FROM ({clean_readings_sql(flat_query, batch_column)})
            QUALIFY NOT bool_or(humidity NOT BETWEEN 0 AND 100 OR {VIOLATES_CONSTRAINTS})
                OVER (PARTITION BY {batch_column}))
        QUALIFY row_number() OVER (PARTITION BY city, extracted_at ORDER BY {order_by}) = 1"""


def stored_readings(readings_query: str) -> str:
    """Build SQL that casts readings to the serving table's types."""
    measures = _cast_measures_sql("temp_c", "feels_like", "wind_speed", "heat_index")
    return f"SELECT * REPLACE ({measures}) FROM (SELECT {READING_COLUMNS_SQL} FROM ({readings_query}))"


def stored_summary(readings_query: str) -> str:
    """Build SQL that summarizes readings and casts the result to the serving table's types."""
    measures = _cast_measures_sql(
        "avg_temp_c", "max_temp_c", "min_temp_c", "avg_humidity", "avg_wind_speed"
    )
    return f"""
        SELECT * REPLACE ({measures}, CAST(rainy_readings AS INT) AS rainy_readings,
            CAST(total_readings AS INT) AS total_readings)
        FROM ({summary_sql(readings_query)})"""


def _merged(existing_query: str, incoming_query: str) -> str:
    return f"""
        SELECT {READING_COLUMNS_SQL}, false AS appended FROM ({existing_query})
        UNION ALL
        SELECT {READING_COLUMNS_SQL}, true FROM ({incoming_query}) a ANTI JOIN ({existing_query}) b ON {_KEY_JOIN_CONDITION}"""


def _extended_summary_sql(
    summary_query: str, readings_query: str, extra_measures: str
) -> str:
    return f"""
        SELECT a.*, b.* EXCLUDE (city, country, ingested_date)
        FROM ({summary_query}) a
        JOIN (
            SELECT city, country, ingested_date, {extra_measures} FROM ({readings_query}) GROUP BY ALL) b
        ON a.city = b.city AND a.country IS NOT DISTINCT FROM b.country
            AND a.ingested_date IS NOT DISTINCT FROM b.ingested_date"""


RUN_READINGS = f"""
    SELECT run_id, {READING_COLUMNS_SQL} FROM ({clean_readings_sql(STAGED_ROWS, "run_id")})
    QUALIFY bool_and(humidity BETWEEN 0 AND 100) OVER (PARTITION BY run_id)"""
RUN_SUMMARIES = summary_sql(RUN_READINGS, "run_id, city, country, ingested_date")

LOADED_RUNS = loaded_readings_sql(STAGED_ROWS, "run_id", "run_id")
LOADED_READINGS = stored_readings(LOADED_RUNS)
VALID_DATES = f"""
    SELECT ingested_date, count(*) AS readings, count(DISTINCT (city, country)) AS summary_rows,
        0::BIGINT AS repeated_keys, 0::BIGINT AS repeated_ids, 0::BIGINT AS stale_summaries,
        true AS is_sound
    FROM ({LOADED_RUNS}) GROUP BY ingested_date"""

_REPLAYED_ROWS = loaded_readings_sql(
    VALID_FILE_ROWS, "file_path", "landed_at, file_path"
)
REPLAYED_READINGS = stored_readings(_REPLAYED_ROWS)
REPLAYED_SUMMARY = stored_summary(_REPLAYED_ROWS)

CONSTRAINT_VIOLATIONS = f"""
    SELECT city, extracted_at, column_name, problem
    FROM ({CLEAN_READINGS}), LATERAL (VALUES
        ('city', 'too_long', length(city) > 100),
        ('country', 'too_long', length(country) > 10),
        ('weather_main', 'too_long', length(weather_main) > 50),
        ('weather_desc', 'too_long', length(weather_desc) > 100),
        ('temp_c', 'overflow', abs(temp_c) >= 10000),
        ('feels_like', 'overflow', abs(feels_like) >= 10000),
        ('wind_speed', 'overflow', abs(wind_speed) >= 10000),
        ('heat_index', 'overflow', abs(heat_index) >= 10000)) limits(column_name, problem, broken)
    WHERE broken"""

_BACKFILLED_READINGS = _merged(CLEAN_READINGS, _REPLAYED_ROWS)
_BACKFILL_AGGREGATES = (
    "count(*) FILTER (appended) AS added_readings, bool_and(appended) AS is_new"
)
BACKFILL_ADDITIONS = f"""
    SELECT * FROM ({_extended_summary_sql(summary_sql(_BACKFILLED_READINGS), _BACKFILLED_READINGS, _BACKFILL_AGGREGATES)})
    WHERE added_readings > 0"""

_IN_LATEST_BATCH = (
    "staged_at::DATE = (SELECT max(staged_at)::DATE FROM staged_observations)"
)
_HISTORY = clean_readings_sql(
    f"SELECT {FLAT_COLUMNS_SQL} FROM staged_observations WHERE NOT {_IN_LATEST_BATCH}"
)
_BATCH = clean_readings_sql(
    f"SELECT {FLAT_COLUMNS_SQL} FROM staged_observations WHERE {_IN_LATEST_BATCH}"
)

APPENDED_READINGS = _merged(_HISTORY, _BATCH)
REPLACED_SUMMARY = summary_sql(_BATCH)
REFRESHED_SUMMARY = f"""
    SELECT *, EXISTS (
        SELECT 1 FROM ({_BATCH}) b WHERE a.ingested_date IS NOT DISTINCT FROM b.ingested_date
    ) AS refreshed
    FROM ({summary_sql(APPENDED_READINGS)}) a"""

EXPORTED_SUMMARY = _extended_summary_sql(
    stored_summary(LOADED_RUNS),
    LOADED_RUNS,
    "count(*) AS stored_readings, max(extracted_at) AS last_extracted_at",
)

COMPACTED_READINGS = f"""
    SELECT id, {READING_COLUMNS_SQL}, count(DISTINCT run_id) OVER (PARTITION BY ingested_date) AS pieces_before,
        CAST(1 AS BIGINT) AS files_after
    FROM stored_readings"""

# Both repair queries return null for rows that need a newly assigned id.
REPAIRED_READINGS = f"""
    SELECT CASE WHEN count(*) OVER (PARTITION BY id) = 1 THEN id END AS id, {READING_COLUMNS_SQL}
    FROM (
        SELECT * FROM stored_readings
        QUALIFY row_number() OVER (PARTITION BY city, extracted_at ORDER BY run_id, id NULLS LAST,
            {READING_COLUMNS_SQL.replace(",", " DESC NULLS LAST,")} DESC NULLS LAST) = 1)"""

REPAIRED_SUMMARY = f"""
    WITH fresh AS ({stored_summary(REPAIRED_READINGS)}),
    old AS (
        SELECT *, count(*) OVER (PARTITION BY city, country, ingested_date) AS with_key,
            count(id) OVER (PARTITION BY id) AS with_id
        FROM stored_summary),
    kept AS (
        SELECT id, fresh.* FROM fresh JOIN old ON with_key = 1 AND with_id = 1 AND
            {" AND ".join(f"fresh.{c} IS NOT DISTINCT FROM old.{c}" for c in SUMMARY.names)})
    SELECT *, 'kept' AS action FROM kept
    UNION ALL
    SELECT NULL, *, CASE WHEN EXISTS (
        FROM old WHERE old.city IS NOT DISTINCT FROM rest.city
            AND old.country IS NOT DISTINCT FROM rest.country
            AND old.ingested_date IS NOT DISTINCT FROM rest.ingested_date)
        THEN 'replaced' ELSE 'inserted' END
    FROM (FROM fresh EXCEPT SELECT * EXCLUDE (id) FROM kept) rest"""
