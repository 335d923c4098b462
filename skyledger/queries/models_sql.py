"""DuckDB SQL equivalents of the deterministic outputs of :mod:`skyledger.queries.models`.

Instead of a model prediction, held-out rows carry the ``baseline`` that the model should beat.
"""

from skyledger.queries.readings_sql import (
    CLEAN_READINGS,
    PARSED_ROWS,
    TIMESTAMPED_READINGS,
    exact_mean_sql,
)


def _readings_cte(condition: str) -> str:
    return f"""
        WITH readings AS MATERIALIZED (
            SELECT *, dense_rank() OVER (ORDER BY ingested_date DESC) <= 5 AS held_out
            FROM ({TIMESTAMPED_READINGS}) WHERE {condition})"""


CLIMATE_FEATURES = f"""
    SELECT city, country, avg(temp_c) AS mean_temp_c, stddev_pop(temp_c) AS sd_temp_c,
        avg(humidity) AS mean_humidity, count(*) FILTER (is_raining) / count(*) AS rain_share
    FROM ({CLEAN_READINGS}) WHERE temp_c BETWEEN -90 AND 60 AND humidity BETWEEN 0 AND 100
    GROUP BY city, country HAVING count(*) >= 24"""

HELD_OUT_DAYS = f"""
    {_readings_cte("temp_c BETWEEN -90 AND 60")},
    days AS (
        SELECT city, country, ingested_date, held_out, {exact_mean_sql("temp_c")} AS mean
        FROM readings GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT hour(extracted_at)) >= 18)
    SELECT a.city, a.country, a.ingested_date, a.mean AS actual_temp_c, b.mean AS previous_temp_c,
        b.mean AS baseline
    FROM days a JOIN days b ON a.city = b.city AND a.country IS NOT DISTINCT FROM b.country
        AND a.ingested_date = b.ingested_date + 1
    WHERE a.held_out"""

HELD_OUT_HOURS = f"""
    {_readings_cte("is_raining IS NOT NULL")},
    hours AS (
        SELECT city, country, date_trunc('hour', extracted_at) AS hour_start, held_out,
            bool_or(is_raining) AS rained
        FROM readings GROUP BY ALL)
    SELECT a.city, a.country, a.hour_start, b.rained AS rained_before, a.rained,
        coalesce(avg(a.rained::INT) FILTER (NOT a.held_out) OVER (PARTITION BY b.rained), 0.5e0)
            AS baseline
    FROM hours a JOIN hours b ON a.city = b.city AND a.country IS NOT DISTINCT FROM b.country
        AND a.hour_start = b.hour_start + INTERVAL 1 HOUR
    QUALIFY a.held_out"""

HELD_OUT_AND_MISSING_HUMIDITY = f"""
    {_readings_cte("humidity BETWEEN 0 AND 100")}
    SELECT city, extracted_at, humidity,
        coalesce(avg(humidity) FILTER (NOT held_out) OVER (PARTITION BY weather_main),
            avg(humidity) FILTER (NOT held_out) OVER (), 50) AS baseline
    FROM readings QUALIFY held_out
    UNION ALL
    SELECT DISTINCT city, extracted_at, NULL, NULL
    FROM ({PARSED_ROWS}) ANTI JOIN ({CLEAN_READINGS}) USING (city, extracted_at)
    WHERE city IS NOT NULL AND extracted_at IS NOT NULL AND isfinite(temp_c)"""
