"""DuckDB SQL equivalents of the queries in :mod:`skyledger.queries.extraction`."""

from skyledger.queries.archive_sql import validated_records_sql, typed_json_field
from skyledger.queries.readings_sql import (
    FLAT_COLUMNS_SQL,
    VIOLATES_CONSTRAINTS,
    clean_readings_sql,
)
from skyledger.queries.tables_sql import loaded_readings_sql, stored_summary

RUN_NAMES = """
    SELECT response_id, run_started_at, strftime(run_started_at, '%Y%m%d_%H%M%S') AS run_id
    FROM api_responses"""

REQUESTS = f"""
    SELECT *,
        CASE WHEN http_status IS NULL AND starts_with(error_text, 'Timeout') THEN 'timeout'
            WHEN http_status IS NULL THEN 'transport'
            WHEN http_status BETWEEN 400 AND 499 THEN 'client_error'
            WHEN http_status BETWEEN 500 AND 599 THEN 'server_error'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_body'
            WHEN json_type(body) <> 'OBJECT' THEN 'bad_body' END AS error
    FROM api_responses JOIN ({RUN_NAMES}) USING (response_id, run_started_at)
    WHERE request_key IN (SELECT request_key FROM poll_locations)"""

FAILED_REQUESTS = f"""
    SELECT response_id, run_id, request_key, http_status, error FROM ({REQUESTS})
    WHERE error IS NOT NULL"""

TIMESTAMPED_RECORDS = f"""
    WITH successes AS MATERIALIZED (SELECT * FROM ({REQUESTS}) WHERE error IS NULL)
    SELECT run_id,
        strftime(responded_at, '%Y-%m-%dT%H:%M:%S')
            || CASE WHEN epoch_us(responded_at) % 1000000 = 0
                THEN '' ELSE strftime(responded_at, '.%f') END AS extracted_at,
        {typed_json_field("name", "VARCHAR", "body")} AS city,
        json_merge_patch(body, json_object('_extracted_at', extracted_at))::VARCHAR AS payload
    FROM successes"""

ARCHIVED_COUNTS = (
    f"SELECT run_id, count(*) AS records FROM ({TIMESTAMPED_RECORDS}) GROUP BY run_id"
)

EXTRACTION_RESULTS = f"""
    SELECT run_id, coalesce(records, 0) AS records, records IS NOT NULL AS passed
    FROM (SELECT DISTINCT run_id FROM ({RUN_NAMES})) LEFT JOIN ({ARCHIVED_COUNTS}) USING (run_id)"""

_VALIDATED_RECORDS = validated_records_sql(
    f"SELECT run_id, payload AS record FROM ({TIMESTAMPED_RECORDS})"
)
_STORED_ROWS = f"""
    SELECT run_id, {FLAT_COLUMNS_SQL} FROM ({_VALIDATED_RECORDS}) QUALIFY count(reason) OVER (PARTITION BY run_id) = 0"""
_LOADED_READINGS = loaded_readings_sql(_STORED_ROWS, "run_id", "run_id")

SUMMARY_AFTER_RUNS = stored_summary(_LOADED_READINGS)

RUN_OUTCOMES = f"""
    WITH readings AS ({clean_readings_sql(_STORED_ROWS, "run_id")})
    SELECT run_id, records AS cities_count,
        CASE WHEN NOT passed THEN 'extract'
            WHEN run_id NOT IN (SELECT run_id FROM ({_STORED_ROWS})) THEN 'store'
            WHEN run_id NOT IN (SELECT run_id FROM readings) OR run_id IN (
                SELECT run_id FROM readings WHERE humidity NOT BETWEEN 0 AND 100) THEN 'transform'
            WHEN run_id IN (SELECT run_id FROM readings WHERE {VIOLATES_CONSTRAINTS}) THEN 'load'
            END AS failed_stage,
        coalesce(added, 0) AS readings_loaded
    FROM ({EXTRACTION_RESULTS})
    LEFT JOIN (SELECT run_id, count(*) AS added FROM ({_LOADED_READINGS}) GROUP BY run_id) USING (run_id)"""
