"""DuckDB SQL equivalents of the queries in :mod:`skyledger.queries.audits`."""

from skyledger.queries.archive_sql import (
    PARSED_FILES,
    RECORDS,
    RUN_ID_FROM_PATH,
    VALID_FILE_ROWS,
    typed_json_field,
)
from skyledger.queries.extraction_sql import REQUESTS
from skyledger.queries.readings_sql import (
    FLAT_COLUMNS_SQL,
    IS_COMPLETE,
    VIOLATES_CONSTRAINTS,
    STAGED_ROWS,
    VALUE_COLUMNS_SQL,
    enriched_rows_sql,
    parse_timestamp_sql,
    clean_readings_sql,
)
from skyledger.queries.streams_sql import FIRST_STAGED_READINGS

FILE_AUDIT = f"""
    WITH sound AS ({VALID_FILE_ROWS}),
    readings AS ({clean_readings_sql("SELECT * FROM sound", "file_path")})
    SELECT file_path, {RUN_ID_FROM_PATH} AS run_id, CAST(len(elements) AS INT) AS records,
        CASE WHEN elements IS NULL THEN 'unreadable'
            WHEN len(elements) = 0 THEN 'empty'
            WHEN file_path NOT IN (SELECT file_path FROM sound) THEN 'bad_record'
            WHEN file_path NOT IN (SELECT file_path FROM readings) OR file_path IN (
                SELECT file_path FROM readings WHERE humidity NOT BETWEEN 0 AND 100) THEN 'quality'
            WHEN file_path IN (SELECT file_path FROM readings WHERE {VIOLATES_CONSTRAINTS}) THEN 'misfit'
            ELSE 'ok' END AS outcome,
        CASE WHEN len(elements) > 0 THEN nullif(
            first_value(file_path) OVER (PARTITION BY file_text ORDER BY landed_at, file_path),
            file_path) END AS copy_of
    FROM ({PARSED_FILES})"""

SCHEMA_DRIFT = f"""
    WITH objects AS (SELECT * FROM ({RECORDS}) WHERE json_type(record) = 'OBJECT'),
    top AS (
        SELECT (file_path, record_index) AS id, landed_at, e.key AS path, e.type, e.value
        FROM objects, json_each(record) e),
    parents AS (
        SELECT id, landed_at, path || '.' AS prefix, value FROM top WHERE type = 'OBJECT'
        UNION ALL
        SELECT top.id, landed_at, top.path || '[].', e.value FROM top, json_each(top.value) e
        WHERE top.type = 'ARRAY' AND e.type = 'OBJECT'),
    fields AS (
        SELECT id, landed_at, path, type FROM top
        UNION ALL
        SELECT parents.id, landed_at, prefix || e.key, e.type
        FROM parents, json_each(parents.value) e)
    SELECT path AS field_path,
        CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
        count(DISTINCT id) AS records,
        count(DISTINCT id) / (SELECT count(*) FROM objects) AS share,
        min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
    FROM fields GROUP BY 1, 2"""


def _versions_by_key_sql(flat_sql: str) -> str:
    value_exprs = ", ".join(
        f"nullif({name}::VARCHAR, 'nan')" for name in VALUE_COLUMNS_SQL.split(", ")
    )
    return f"""
        SELECT city, {parse_timestamp_sql("extracted_at")} AS polled_at,
            list_sort(list(DISTINCT [{value_exprs}])) AS versions
        FROM ({flat_sql}) GROUP BY ALL"""


RECONCILIATION = f"""
    SELECT coalesce(a.polled_at, s.polled_at)::DATE AS ingested_date,
        count(*) FILTER (s.versions IS NULL) AS only_archived,
        count(*) FILTER (a.versions IS NULL) AS only_staged,
        count(*) FILTER (a.versions::VARCHAR = s.versions::VARCHAR) AS matching,
        count(*) FILTER (a.versions::VARCHAR <> s.versions::VARCHAR) AS differing
    FROM ({_versions_by_key_sql(VALID_FILE_ROWS)}) a FULL JOIN ({_versions_by_key_sql(STAGED_ROWS)}) s
    ON a.city IS NOT DISTINCT FROM s.city AND a.polled_at IS NOT DISTINCT FROM s.polled_at
    GROUP BY 1"""

CLEANING_FUNNEL = f"""
    WITH parsed AS (
        SELECT run_id, city, {parse_timestamp_sql("extracted_at")} AS polled_at, {IS_COMPLETE} AS complete,
            min(staged_at) OVER (PARTITION BY run_id) AS run_staged_at
        FROM staged_observations),
    fates AS (
        SELECT *, CASE WHEN NOT complete THEN 'incomplete'
            WHEN row_number() OVER (PARTITION BY complete, city, polled_at, run_id) > 1
                THEN 'repeated'
            WHEN run_id > min(run_id) OVER (PARTITION BY complete, city, polled_at) THEN 'seen'
            ELSE 'new' END AS fate
        FROM parsed)
    SELECT run_id, count(*) AS staged_rows,
        count(*) FILTER (fate = 'incomplete') AS incomplete_rows,
        count(*) FILTER (fate = 'repeated') AS repeated_rows,
        count(*) FILTER (fate = 'seen') AS seen_before,
        count(*) FILTER (fate = 'new') AS new_readings,
        count(*) FILTER (fate = 'new' AND polled_at IS NULL) AS undated_readings,
        count(*) FILTER (fate = 'new' AND polled_at < run_staged_at - INTERVAL 1 HOUR)
            AS late_readings
    FROM fates GROUP BY run_id"""

_CONFLICTING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in VALUE_COLUMNS_SQL.split(", ")
)
CONFLICTING_DUPLICATES = f"""
    SELECT city, extracted_at, count(*) AS copies, count(DISTINCT ({VALUE_COLUMNS_SQL})) AS versions,
        count(DISTINCT run_id) AS runs, concat_ws(',', {_CONFLICTING_COLUMNS}) AS differing_columns
    FROM ({enriched_rows_sql(STAGED_ROWS)}) GROUP BY city, extracted_at HAVING versions > 1"""


def _column_profile_sql(name: str) -> str:
    is_text = name in (
        "city",
        "country",
        "weather_main",
        "weather_desc",
        "extracted_at",
    )
    value_expr = (
        name if is_text else f"CASE WHEN isfinite({name}::DOUBLE) THEN {name} END"
    )
    numeric_expr, text_expr = ("NULL", value_expr) if is_text else (value_expr, "NULL")
    return f"""
        SELECT staged_at::DATE AS staged_date, '{name}' AS column_name, count(*) AS total_rows,
            count(*) - count({value_expr}) AS missing, count(DISTINCT {value_expr}) AS distinct_values,
            min({numeric_expr})::DOUBLE AS min_value, max({numeric_expr})::DOUBLE AS max_value,
            max(length({text_expr}::VARCHAR))::INT AS max_length
        FROM staged_observations GROUP BY 1"""


COLUMN_PROFILE = " UNION ALL ".join(
    map(_column_profile_sql, FLAT_COLUMNS_SQL.split(", "))
)

NAME_COLLISIONS = f"""
    WITH seen AS (
        SELECT name, id, o.sys.country AS country, ({parse_timestamp_sql("_extracted_at")})::DATE AS day
        FROM raw_observations o WHERE name IS NOT NULL AND id IS NOT NULL),
    days AS (SELECT DISTINCT name, id, day FROM seen)
    SELECT name AS city, id AS place_id, count(*) OVER (PARTITION BY name) AS namesakes,
        (SELECT country FROM seen s WHERE s.name = p.name AND s.id = p.id AND country IS NOT NULL
            GROUP BY country ORDER BY count(*) DESC, country LIMIT 1) AS country,
        (SELECT count(DISTINCT day) FROM days a JOIN days b USING (name, day)
            WHERE name = p.name AND a.id = p.id AND b.id <> a.id) AS shared_days
    FROM (SELECT DISTINCT name, id FROM seen) p QUALIFY namesakes > 1"""

DISTINCT_MEASUREMENTS = f"""
    SELECT id AS place_id, make_timestamp(dt * 1000000) AS measured_at,
        count(DISTINCT polled_at) AS polls,
        min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at,
        first(degrees ORDER BY polled_at, degrees DESC) FILTER (isfinite(degrees)) AS temp_c,
        epoch(date_trunc('second', max(polled_at)))::BIGINT - dt AS max_age_seconds,
        max_age_seconds > 10800 AS is_stale
    FROM (
        SELECT id, dt, o.main.temp AS degrees, {parse_timestamp_sql("_extracted_at")} AS polled_at
        FROM raw_observations o)
    WHERE id IS NOT NULL AND dt BETWEEN 0 AND 4102444800 AND polled_at IS NOT NULL
    GROUP BY id, dt"""

REQUEST_KEY_HEALTH = f"""
    WITH ordered AS (
        SELECT *,
            row_number() OVER (PARTITION BY request_key ORDER BY responded_at, response_id) AS n
        FROM ({REQUESTS})),
    records AS MATERIALIZED (
        SELECT request_key, any_value(times_listed) AS times_listed,
            count(n) AS requests, count(error) AS failures,
            count(n) - coalesce(max(n) FILTER (error IS NULL), 0) AS trailing_failures,
            max(responded_at) FILTER (error IS NULL) AS last_success_at,
            arg_max(body, n) FILTER (error IS NULL) AS record
        FROM (SELECT request_key, count(*) AS times_listed FROM poll_locations GROUP BY 1)
        LEFT JOIN ordered USING (request_key) GROUP BY request_key)
    SELECT *, CASE WHEN city IS NOT NULL THEN count(*) OVER (PARTITION BY city) END AS keys_for_city
    FROM (SELECT * EXCLUDE (record), {typed_json_field("name", "VARCHAR")} AS city FROM records)"""

RUN_SCHEDULE = """
    WITH requests AS (
        SELECT *, date_trunc('hour', run_started_at) AS hour_start FROM api_responses),
    hours AS (
        SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR))
            AS hour_start
        FROM requests)
    SELECT hour_start, count(DISTINCT run_started_at) AS runs, count(response_id) AS requests,
        max(responded_at) AS finished_at,
        CASE WHEN runs = 0 THEN 'missed'
            WHEN finished_at >= hour_start + INTERVAL 1 HOUR THEN 'overran'
            WHEN runs > 1 THEN 'repeated' ELSE 'on_schedule' END AS status
    FROM hours LEFT JOIN requests USING (hour_start) GROUP BY hour_start"""

DELIVERY_DELAYS = f"""
    SELECT ingested_date, count(*) AS readings,
        count(*) FILTER (staged_at::DATE <= ingested_date) AS same_day,
        count(*) FILTER (staged_at::DATE = ingested_date + 1) AS next_day,
        count(*) FILTER (staged_at::DATE > ingested_date + 1) AS later,
        max(staged_at) AS last_gained_at
    FROM ({FIRST_STAGED_READINGS}) WHERE ingested_date IS NOT NULL GROUP BY ingested_date"""
