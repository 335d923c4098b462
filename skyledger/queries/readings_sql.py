"""DuckDB SQL equivalents of the queries in :mod:`skyledger.queries.readings`, and shared SQL."""

VALUE_COLUMNS_SQL = (
    "country, temp_c, feels_like, humidity, pressure, wind_speed, wind_deg, "
    "weather_main, weather_desc, visibility"
)
FLAT_COLUMNS_SQL = f"city, {VALUE_COLUMNS_SQL}, extracted_at"
READING_COLUMNS_SQL = (
    f"{FLAT_COLUMNS_SQL}, heat_index, is_raining, wind_category, ingested_date"
)
DEDUP_ORDER_BY = ", ".join(
    f"{name} DESC NULLS LAST" for name in VALUE_COLUMNS_SQL.split(", ")
)
IS_COMPLETE = (
    "city IS NOT NULL AND coalesce(isfinite(temp_c), false) AND humidity IS NOT NULL"
)
VIOLATES_CONSTRAINTS = """coalesce(
    length(city) > 100 OR length(country) > 10 OR length(weather_main) > 50
    OR length(weather_desc) > 100
    OR greatest(abs(temp_c), abs(feels_like), abs(wind_speed), abs(heat_index)) >= 10000, false)"""


def to_decimal_sql(expr: str) -> str:
    """Build SQL that casts a double to a decimal via its string representation."""
    return f"TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(36, 20))"


def round2_sql(expr: str) -> str:
    """Build SQL that rounds a double's decimal representation to two places; null if not finite."""
    return f"CAST(CAST(round({to_decimal_sql(expr)}, 2) AS VARCHAR) AS DOUBLE)"


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses an ISO 8601 string without a UTC offset as a timestamp."""
    return f"CASE WHEN {expr} LIKE '____-__-__%' THEN TRY_CAST({expr} AS TIMESTAMP) END"


def exact_mean_sql(expr: str, over_clause: str = "") -> str:
    """Build SQL for the exact mean of a measure with two decimal places.

    Uses integer arithmetic and rounds half away from zero.
    """
    sum_expr = (
        f"sum(CAST(round(CAST({expr} AS DOUBLE) * 100) AS HUGEINT)) {over_clause}"
    )
    count_expr = f"nullif(count({expr}) {over_clause}, 0)"
    return f"CAST(sign({sum_expr}) * ((2 * abs({sum_expr}) + {count_expr}) // (2 * {count_expr})) AS DOUBLE) / 100"


def rounded_rows_sql(flat_sql: str) -> str:
    """Build SQL that rounds temperatures and wind speed in flattened rows."""
    rounded_exprs = ", ".join(
        f"{round2_sql(name)} AS {name}"
        for name in ("temp_c", "feels_like", "wind_speed")
    )
    return f"SELECT * REPLACE ({rounded_exprs}) FROM ({flat_sql})"


def enriched_rows_sql(flat_sql: str) -> str:
    """Build SQL that parses, rounds and enriches complete flattened rows, keeping duplicates."""
    heat_index_expr = round2_sql(
        "temp_c - 0.55e0 * (1 - humidity / 100e0) * (temp_c - 14.5e0)"
    )
    return f"""
        SELECT *,
            {heat_index_expr} AS heat_index,
            weather_main IN ('Rain', 'Drizzle', 'Thunderstorm') AS is_raining,
            CASE WHEN wind_speed < 5 THEN 'calm' WHEN wind_speed < 15 THEN 'moderate'
                ELSE 'strong' END AS wind_category,
            CAST(extracted_at AS DATE) AS ingested_date
        FROM (
            SELECT * REPLACE ({parse_timestamp_sql("extracted_at")} AS extracted_at)
            FROM ({rounded_rows_sql(flat_sql)}) WHERE {IS_COMPLETE})"""


def clean_readings_sql(flat_sql: str, batch_key: str = "NULL") -> str:
    """Build SQL that cleans flattened rows and deduplicates them within each ``batch_key``."""
    return f"""
        SELECT * FROM ({enriched_rows_sql(flat_sql)})
        QUALIFY row_number() OVER (
            PARTITION BY {batch_key}, city, extracted_at ORDER BY {DEDUP_ORDER_BY}) = 1"""


SUMMARY_AGGREGATES = f"""
    {exact_mean_sql("temp_c")} AS avg_temp_c,
    max(temp_c) AS max_temp_c,
    min(temp_c) AS min_temp_c,
    {exact_mean_sql("humidity")} AS avg_humidity,
    {exact_mean_sql("wind_speed")} AS avg_wind_speed,
    CAST(sum(CAST(is_raining AS INT)) AS BIGINT) AS rainy_readings,
    count(*) AS total_readings"""


def summary_sql(readings_sql: str, key: str = "city, country, ingested_date") -> str:
    """Build SQL that groups readings by ``key`` and computes the seven summary aggregates."""
    return f"SELECT {key}, {SUMMARY_AGGREGATES} FROM ({readings_sql}) GROUP BY {key}"


STAGED_ROWS = "SELECT * FROM staged_observations"
FLAT_ROWS = f"SELECT {FLAT_COLUMNS_SQL} FROM staged_observations"
PARSED_ROWS = f"SELECT * REPLACE ({parse_timestamp_sql('extracted_at')} AS extracted_at) FROM ({FLAT_ROWS})"
ROUNDED_ROWS = rounded_rows_sql(FLAT_ROWS)
COMPLETE_ROWS = f"{FLAT_ROWS} WHERE {IS_COMPLETE}"

CLEAN_READINGS = clean_readings_sql(FLAT_ROWS)
TIMESTAMPED_READINGS = (
    f"SELECT * FROM ({CLEAN_READINGS}) WHERE extracted_at IS NOT NULL"
)
DISTINCT_ROWS = f"SELECT {FLAT_COLUMNS_SQL} FROM ({CLEAN_READINGS})"
HEAT_INDEXES = (
    f"SELECT city, extracted_at, temp_c, humidity, heat_index FROM ({CLEAN_READINGS})"
)
RAIN_FLAGS = (
    f"SELECT city, extracted_at, weather_main, is_raining FROM ({CLEAN_READINGS})"
)
WIND_CATEGORIES = (
    f"SELECT city, extracted_at, wind_speed, wind_category FROM ({CLEAN_READINGS})"
)
READING_DATES = f"SELECT city, extracted_at, ingested_date FROM ({CLEAN_READINGS})"

DAILY_SUMMARY = summary_sql(CLEAN_READINGS)
_DAILY_KEY = "city, country, ingested_date"
DAILY_AVERAGES = f"SELECT {_DAILY_KEY}, avg_temp_c, avg_humidity, avg_wind_speed FROM ({DAILY_SUMMARY})"
DAILY_EXTREMES = f"SELECT {_DAILY_KEY}, max_temp_c, min_temp_c FROM ({DAILY_SUMMARY})"
DAILY_RAINY_READINGS = f"SELECT {_DAILY_KEY}, rainy_readings FROM ({DAILY_SUMMARY})"
DAILY_TOTAL_READINGS = f"SELECT {_DAILY_KEY}, total_readings FROM ({DAILY_SUMMARY})"

QUALITY_RESULTS = f"""
    SELECT run_id,
        count(city) AS readings,
        count(city) - count(temp_c) AS null_temperatures,
        count(*) FILTER (humidity < 0 OR humidity > 100) AS bad_humidity,
        readings > 0 AND null_temperatures = 0 AND bad_humidity = 0 AS passed
    FROM (SELECT DISTINCT run_id FROM staged_observations)
    LEFT JOIN ({clean_readings_sql(STAGED_ROWS, "run_id")}) USING (run_id)
    GROUP BY run_id"""
