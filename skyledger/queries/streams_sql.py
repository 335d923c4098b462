"""DuckDB SQL equivalents of the final outputs of :mod:`skyledger.queries.streams`."""

from skyledger.queries.archive_sql import FLAT_OBSERVATIONS
from skyledger.queries.extraction_sql import REQUESTS
from skyledger.queries.readings_sql import (
    FLAT_ROWS,
    DEDUP_ORDER_BY,
    READING_COLUMNS_SQL,
    STAGED_ROWS,
    enriched_rows_sql,
    parse_timestamp_sql,
    clean_readings_sql,
    round2_sql,
    summary_sql,
)

FIRST_STAGED_READINGS = f"""
    SELECT {READING_COLUMNS_SQL}, staged_at FROM ({enriched_rows_sql(STAGED_ROWS)})
    QUALIFY row_number() OVER (
        PARTITION BY city, extracted_at ORDER BY staged_at, {DEDUP_ORDER_BY}) = 1"""

OBSERVATION_SUMMARY = summary_sql(clean_readings_sql(FLAT_OBSERVATIONS))

CURRENT_CONDITIONS = f"""
    SELECT * FROM ({enriched_rows_sql(FLAT_ROWS)}) WHERE extracted_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY city, country ORDER BY extracted_at DESC, {DEDUP_ORDER_BY}) = 1"""

FETCH_HEALTH = f"""
    SELECT window_start, count(*) AS requests, count(error) AS failures,
        count(*) FILTER (http_status = 429) AS throttled, avg(elapsed_ms) AS avg_elapsed_ms,
        max(elapsed_ms) AS max_elapsed_ms, count(error) / count(*) AS failure_rate
    FROM (
        SELECT *, date_trunc('hour', responded_at) - to_hours(unnest([0, 1, 2])) AS window_start
        FROM ({REQUESTS}))
    GROUP BY window_start"""

STRONG_WIND_EPISODES = f"""
    WITH instants AS (
        SELECT city, country, {parse_timestamp_sql("extracted_at")} AS polled_at,
            max({round2_sql("wind_speed")}) AS speed
        FROM staged_observations WHERE city IS NOT NULL
        GROUP BY 1, 2, 3 HAVING speed >= 15 AND polled_at IS NOT NULL),
    marked AS (
        SELECT *, polled_at > lag(polled_at) OVER w + INTERVAL 2 HOUR AS after_lull
        FROM instants WINDOW w AS (PARTITION BY city, country ORDER BY polled_at))
    SELECT city, country, min(polled_at) AS started_at, max(polled_at) AS ended_at,
        count(*) AS readings, max(speed) AS peak_wind_speed
    FROM (
        SELECT *, count(*) FILTER (after_lull) OVER w AS episode
        FROM marked WINDOW w AS (PARTITION BY city, country ORDER BY polled_at))
    GROUP BY city, country, episode"""
