"""DuckDB SQL equivalents of the queries in :mod:`skyledger.queries.analytics`."""

from skyledger.queries.archive_sql import RECORDS, typed_json_field
from skyledger.queries.readings_sql import (
    DAILY_SUMMARY,
    SUMMARY_AGGREGATES,
    TIMESTAMPED_READINGS,
    exact_mean_sql,
    parse_timestamp_sql,
    to_decimal_sql,
    round2_sql,
)

_READINGS_CTE = f"WITH readings AS MATERIALIZED ({TIMESTAMPED_READINGS})"
_LOCATION_JOIN_CONDITION = (
    "a.city = b.city AND a.country IS NOT DISTINCT FROM b.country"
)
_LOCATION_TIME_WINDOW = "PARTITION BY city, country ORDER BY extracted_at"


def _haversine_km(a: str, b: str) -> str:
    return f"""2 * 6371 * asin(sqrt(least(1, sin(radians({b}.lat - {a}.lat) / 2) ** 2
        + cos(radians({a}.lat)) * cos(radians({b}.lat))
        * sin(radians({b}.lon - {a}.lon) / 2) ** 2)))"""


def _snapshots_sql(predicate: str, tiebreaker: str) -> str:
    return f"""
        SELECT * FROM (
            SELECT id, o.coord.lat AS lat, o.coord.lon AS lon, o.main.temp AS temp_c,
                weather[1].main AS condition, {parse_timestamp_sql("_extracted_at")} AS polled_at,
                date_trunc('hour', polled_at) AS hour_start
            FROM raw_observations o)
        WHERE id IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180 AND polled_at IS NOT NULL
            AND {predicate}
        QUALIFY row_number() OVER (
            PARTITION BY id, hour_start ORDER BY polled_at DESC, {tiebreaker}) = 1"""


_TEMPERATURE_SNAPSHOTS = _snapshots_sql(
    "isfinite(temp_c)", "temp_c DESC, lat DESC, lon DESC"
)
_RAIN_CELLS = _snapshots_sql(
    "condition IN ('Rain', 'Drizzle', 'Thunderstorm')", "lat DESC, lon DESC"
)

PERIOD_ROLLUP = f"""
    {_READINGS_CTE}
    SELECT period, period_start,
        CASE grouping(city, country)
            WHEN 0 THEN 'city' WHEN 2 THEN 'country' ELSE 'all' END AS scope,
        city, country, {SUMMARY_AGGREGATES}, count(DISTINCT (city, country)) AS places
    FROM (
        SELECT *, 'week' AS period, date_trunc('week', ingested_date)::DATE AS period_start
        FROM readings
        UNION ALL
        SELECT *, 'month', date_trunc('month', ingested_date)::DATE FROM readings)
    GROUP BY period, period_start, ROLLUP (country, city)"""

HOTTEST_CITIES = f"""
    SELECT country, ingested_date, row_number() OVER (
            PARTITION BY country, ingested_date ORDER BY max_temp_c DESC, avg_temp_c DESC, city
        )::INT AS city_rank,
        city, max_temp_c, avg_temp_c, total_readings
    FROM ({DAILY_SUMMARY}) WHERE ingested_date IS NOT NULL QUALIFY city_rank <= 3"""

DEGREE_DAYS = f"""
    SELECT city, country, ingested_date,
        greatest(-excess, 0)::DOUBLE AS heating, greatest(excess, 0)::DOUBLE AS cooling,
        (sum(greatest(-excess, 0)) OVER so_far)::DOUBLE AS heating_to_date,
        (sum(greatest(excess, 0)) OVER so_far)::DOUBLE AS cooling_to_date,
        (count(*) OVER so_far)::INT AS days_counted
    FROM (
        SELECT *, (max_temp_c::DECIMAL(20, 2) + min_temp_c::DECIMAL(20, 2)) * 0.5 - 18 AS excess
        FROM ({DAILY_SUMMARY}) WHERE ingested_date IS NOT NULL)
    WINDOW so_far AS (
        PARTITION BY city, country, date_trunc('month', ingested_date) ORDER BY ingested_date)"""

WIND_ROSE = f"""
    {_READINGS_CTE}
    SELECT city, country,
        CASE WHEN wind_deg IS NULL OR wind_deg NOT BETWEEN 0 AND 360 THEN 'unknown'
            WHEN wind_deg <= 22 THEN 'N' WHEN wind_deg <= 67 THEN 'NE' WHEN wind_deg <= 112 THEN 'E'
            WHEN wind_deg <= 157 THEN 'SE' WHEN wind_deg <= 202 THEN 'S'
            WHEN wind_deg <= 247 THEN 'SW' WHEN wind_deg <= 292 THEN 'W'
            WHEN wind_deg <= 337 THEN 'NW' ELSE 'N' END AS sector,
        wind_category, count(*) AS readings, max(wind_speed) AS max_wind_speed,
        count(*) / sum(count(*)) OVER (PARTITION BY city, country) AS share
    FROM readings WHERE wind_speed IS NOT NULL GROUP BY city, country, sector, wind_category"""

LOCAL_DAY_SUMMARY = f"""
    WITH measured AS (
        SELECT id, dt, timezone, o.sys.sunrise AS sunrise, o.sys.sunset AS sunset,
            {round2_sql("o.main.temp")} AS temp_c
        FROM raw_observations o
        WHERE id IS NOT NULL AND isfinite(o.main.temp) AND dt BETWEEN 0 AND 4102444800
            AND timezone BETWEEN -86400 AND 86400
        QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY o.main.temp DESC, timezone DESC,
            sunrise DESC NULLS LAST, sunset DESC NULLS LAST) = 1)
    SELECT id AS place_id, make_timestamp((dt + timezone) * 1000000)::DATE AS local_date,
        count(*) AS measurements, min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c,
        {exact_mean_sql("temp_c")} AS avg_temp_c,
        {exact_mean_sql("by_day")} AS daylight_temp_c, {exact_mean_sql("by_night")} AS night_temp_c
    FROM (
        SELECT *, CASE WHEN sunrise <= dt AND dt < sunset THEN temp_c END AS by_day,
            CASE WHEN by_day IS NULL AND sunrise IS NOT NULL AND sunset IS NOT NULL
                THEN temp_c END AS by_night
        FROM measured)
    GROUP BY 1, 2"""

CONDITION_MIX = """
    WITH observed AS (
        SELECT *, count(*) OVER (PARTITION BY country) AS total
        FROM (SELECT DISTINCT name, o.sys.country AS country, _extracted_at, weather
            FROM raw_observations o))
    SELECT country, weather_main, count(*) AS observations,
        count(*) FILTER (weather[1].main = weather_main) AS as_primary,
        observations - as_primary AS hidden, observations / any_value(total) AS share
    FROM (SELECT *, unnest(list_distinct([c.main FOR c IN weather])) AS weather_main FROM observed)
    WHERE weather_main IS NOT NULL GROUP BY country, weather_main"""

POLLING_GAPS = f"""
    {_READINGS_CTE},
    polled AS (
        SELECT DISTINCT city, country, date_trunc('hour', extracted_at) AS hour FROM readings),
    latest AS (SELECT max(hour) AS hour FROM polled),
    expected AS (
        SELECT city, country,
            unnest(generate_series(min(hour), (SELECT hour FROM latest), INTERVAL 1 HOUR)) AS hour
        FROM polled GROUP BY city, country),
    missing AS (
        SELECT *, hour - to_hours(row_number() OVER (PARTITION BY city, country ORDER BY hour))
            AS stretch
        FROM expected a ANTI JOIN polled b ON {_LOCATION_JOIN_CONDITION} AND a.hour = b.hour)
    SELECT city, country, min(hour) AS first_missing_hour, max(hour) AS last_missing_hour,
        count(*) AS missing_hours, max(hour) = (SELECT hour FROM latest) AS ongoing
    FROM missing GROUP BY city, country, stretch"""

HOURLY_SERIES = f"""
    {_READINGS_CTE},
    keyed AS (SELECT *, [city, country] AS place FROM readings),
    hours AS (
        SELECT place, unnest(generate_series(
            date_trunc('hour', min(extracted_at)), max(extracted_at), INTERVAL 1 HOUR))
            AS hour_start
        FROM keyed GROUP BY place),
    spans AS (
        SELECT hour_start, a, b, epoch_us(b.extracted_at) - epoch_us(a.extracted_at) AS gap,
            (epoch_us(hour_start) - epoch_us(a.extracted_at)) / greatest(gap, 1) AS progress
        FROM hours
        ASOF JOIN keyed a ON hours.place = a.place AND hour_start >= a.extracted_at
        ASOF JOIN keyed b ON hours.place = b.place AND hour_start <= b.extracted_at)
    SELECT a.city AS city, a.country AS country, hour_start,
        a.temp_c + (b.temp_c - a.temp_c) * progress AS temp_c,
        a.humidity + (b.humidity::DOUBLE - a.humidity) * progress AS humidity,
        a.weather_main AS weather_main, gap // 1000000 AS gap_seconds
    FROM spans WHERE gap <= 6 * 3600e6"""

ROLLING_DAY_MEASURES = f"""
    {_READINGS_CTE}
    SELECT city, extracted_at, country, count(*) OVER last_day AS readings_24h,
        count(*) FILTER (is_raining) OVER last_day AS rainy_24h,
        min(temp_c) OVER last_day AS min_temp_24h, max(temp_c) OVER last_day AS max_temp_24h,
        {exact_mean_sql("temp_c", "OVER last_day")} AS avg_temp_24h,
        pressure::BIGINT - arg_max(pressure, extracted_at) OVER earlier AS pressure_change_3h
    FROM readings
    WINDOW last_day AS (
            {_LOCATION_TIME_WINDOW} RANGE BETWEEN to_microseconds(86399999999) PRECEDING AND CURRENT ROW),
        earlier AS (
            {_LOCATION_TIME_WINDOW}
            RANGE BETWEEN INTERVAL 5 HOUR PRECEDING AND INTERVAL 3 HOUR PRECEDING)"""

HEAT_SPELLS = f"""
    {_READINGS_CTE}
    SELECT city, country, min(ingested_date) AS first_date, max(ingested_date) AS last_date,
        count(DISTINCT ingested_date)::INT AS days, max(heat_index) AS peak_heat_index,
        first(extracted_at ORDER BY heat_index DESC, extracted_at) AS peak_at
    FROM (
        SELECT *, ingested_date
            - (dense_rank() OVER (PARTITION BY city, country ORDER BY ingested_date))::INT AS spell
        FROM readings WHERE heat_index >= 27)
    GROUP BY city, country, spell HAVING days >= 3"""

RAIN_SPELLS = f"""
    {_READINGS_CTE},
    marked AS (
        SELECT *, coalesce(lag(is_raining) OVER ({_LOCATION_TIME_WINDOW})
            AND extracted_at <= lag(extracted_at) OVER ({_LOCATION_TIME_WINDOW}) + INTERVAL 2 HOUR, false)
            AS goes_on
        FROM readings WHERE is_raining IS NOT NULL)
    SELECT city, country, min(extracted_at) AS started_at, max(extracted_at) AS ended_at,
        count(*) AS readings, count(*) FILTER (weather_main = 'Thunderstorm') AS thunder_readings,
        min(visibility) AS min_visibility
    FROM (
        SELECT *, count(*) FILTER (NOT goes_on) OVER ({_LOCATION_TIME_WINDOW}) AS spell
        FROM marked WHERE is_raining)
    GROUP BY city, country, spell"""

SUSPECT_TEMPERATURES = f"""
    {_READINGS_CTE},
    stepped AS (
        SELECT *, temp_c::DECIMAL(6, 2) AS degrees,
            degrees - lag(degrees) OVER w AS over_previous,
            degrees - lead(degrees) OVER w AS over_next,
            lag(extracted_at) OVER w >= extracted_at - INTERVAL 2 HOUR
                AND lead(extracted_at) OVER w <= extracted_at + INTERVAL 2 HOUR AS surrounded
        FROM readings WHERE temp_c BETWEEN -90 AND 60 WINDOW w AS ({_LOCATION_TIME_WINDOW})),
    numbered AS (
        SELECT *, count(*) FILTER (over_previous <> 0) OVER ({_LOCATION_TIME_WINDOW}) AS run FROM stepped)
    SELECT city, extracted_at, country, temp_c, 'out_of_range' AS reason
    FROM readings WHERE temp_c NOT BETWEEN -90 AND 60
    UNION ALL
    SELECT city, extracted_at, country, temp_c, 'spike' FROM stepped
    WHERE surrounded
        AND (least(over_previous, over_next) > 10 OR greatest(over_previous, over_next) < -10)
    UNION ALL
    SELECT city, extracted_at, country, temp_c, 'stuck' FROM numbered
    WINDOW w AS (PARTITION BY city, country, run)
    QUALIFY count(*) OVER w >= 6
        AND max(extracted_at) OVER w >= min(extracted_at) OVER w + INTERVAL 6 HOUR"""

TEMPERATURE_ANOMALIES = f"""
    {_READINGS_CTE}
    SELECT city, extracted_at, country, temp_c, normal / 1000 AS normal_temp_c,
        (thousandths - normal) / 1000 AS anomaly, baseline_days
    FROM (
        SELECT *, round(temp_c * 1000) AS thousandths, median(thousandths) OVER w AS normal,
            count(DISTINCT ingested_date) OVER w AS baseline_days
        FROM readings WINDOW w AS (PARTITION BY city, country, hour(extracted_at)))
    WHERE baseline_days >= 7 AND abs(thousandths - normal) >= 8000"""

NEIGHBOUR_CHECK = f"""
    WITH snapshots AS MATERIALIZED ({_TEMPERATURE_SNAPSHOTS}),
    around AS (
        SELECT a.id, a.hour_start, a.temp_c, count(b.id) AS n, list_sort(list(b.temp_c)) AS temps
        FROM snapshots a LEFT JOIN snapshots b
        ON a.hour_start = b.hour_start AND a.id <> b.id AND {_haversine_km("a", "b")} <= 50
        GROUP BY ALL),
    middles AS (
        SELECT *, CASE WHEN n >= 3
            THEN {to_decimal_sql("temps[(n + 1) // 2]")} + {to_decimal_sql("temps[n // 2 + 1]")} END AS twice
        FROM around)
    SELECT id AS place_id, hour_start, temp_c, n AS neighbours,
        twice::DOUBLE / 2 AS neighbour_temp_c,
        abs({to_decimal_sql("temp_c")} + {to_decimal_sql("temp_c")} - twice) > 10 AS is_suspect
    FROM middles"""

TEMPERATURE_GRID = f"""
    WITH snapshots AS MATERIALIZED ({_TEMPERATURE_SNAPSHOTS}),
    grid_rows AS MATERIALIZED (
        SELECT s, i / 4 AS lat
        FROM (SELECT DISTINCT lat, lon FROM snapshots) s, range(-359, 360) r(i)
        WHERE abs(i / 4 - s.lat) < 0.5),
    reached AS MATERIALIZED (
        SELECT s, node, {_haversine_km("s", "node")} AS km
        FROM (SELECT s, {{'lat': lat, 'lon': j / 4}} AS node FROM grid_rows, range(-720, 720) c(j))
        WHERE km <= 50)
    SELECT hour_start, node.lat::DECIMAL(5, 2) AS grid_lat, node.lon::DECIMAL(5, 2) AS grid_lon,
        count(*) AS sources,
        sum(temp_c / greatest(km, 1) ** 2) / sum(1 / greatest(km, 1) ** 2) AS temp_c
    FROM snapshots JOIN reached ON lat = s.lat AND lon = s.lon GROUP BY 1, 2, 3"""

RAIN_SYSTEMS = f"""
    WITH RECURSIVE cells AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY hour_start, id) AS cell FROM ({_RAIN_CELLS})),
    links AS MATERIALIZED (
        SELECT a.cell AS source, b.cell AS target
        FROM (SELECT *, hour_start + to_hours(unnest([-1, 0, 1])) AS near FROM cells) a
        JOIN cells b ON b.hour_start = a.near AND {_haversine_km("a", "b")} <= 30),
    reached(origin, cell) AS (
        SELECT source, source FROM links GROUP BY source HAVING min(target) = source
        UNION
        SELECT origin, target FROM reached JOIN links ON source = cell)
    SELECT min(hour_start) AS first_hour, arg_min(id, cell) AS first_place_id,
        max(hour_start) AS last_hour, count(DISTINCT id) AS places, count(*) AS cells
    FROM cells JOIN (SELECT cell, min(origin) AS system FROM reached GROUP BY cell) USING (cell)
    GROUP BY system"""

EXACT_DISTINCT_MEASUREMENTS = f"""
    SELECT ['country_day', 'country', 'day', 'all'][grouping(country, ingested_date) + 1] AS scope,
        country, ingested_date, count(*) AS polls, count(DISTINCT id) AS places,
        count(DISTINCT (id, dt)) AS measurements
    FROM (
        SELECT id, dt, o.sys.country AS country, ({parse_timestamp_sql("_extracted_at")})::DATE AS ingested_date
        FROM raw_observations o)
    WHERE id IS NOT NULL AND dt IS NOT NULL AND ingested_date IS NOT NULL
    GROUP BY CUBE (country, ingested_date) HAVING polls > 0"""


def _precipitation_mm(precip_type: str) -> str:
    amount = typed_json_field(f"{precip_type}.1h", "DOUBLE")
    return f"CASE WHEN isfinite({amount}) AND {amount} > 0 THEN {amount} ELSE 0 END AS {precip_type}"


DAILY_PRECIPITATION = f"""
    SELECT place_id, DATE '1970-01-01' + CAST(dt // 86400 AS INT) AS measured_date,
        count(*) AS hours, count(*) FILTER (rain + snow > 0) AS wet_hours,
        sum(rain ORDER BY rain) AS rain_mm, sum(snow ORDER BY snow) AS snow_mm,
        max(rain + snow) AS peak_hour_mm
    FROM (
        SELECT * FROM (
            SELECT {typed_json_field("id", "BIGINT")} AS place_id, {typed_json_field("dt", "BIGINT")} AS dt,
                {_precipitation_mm("rain")}, {_precipitation_mm("snow")}
            FROM ({RECORDS}))
        WHERE place_id IS NOT NULL AND dt BETWEEN 0 AND 4102444800
        QUALIFY row_number() OVER (
            PARTITION BY place_id, dt // 3600 ORDER BY dt DESC, rain DESC, snow DESC) = 1)
    GROUP BY ALL"""

PLACE_VERSIONS = f"""
    WITH polls AS (
        SELECT id AS place_id, {parse_timestamp_sql("_extracted_at")} AS polled_at, max({{
            'city': name, 'country': sys.country, 'lat': coord.lat, 'lon': coord.lon,
            'timezone': timezone}}) AS description
        FROM raw_observations
        WHERE id IS NOT NULL AND name IS NOT NULL AND sys.country IS NOT NULL
            AND timezone IS NOT NULL AND abs(coord.lat) <= 90 AND abs(coord.lon) <= 180
        GROUP BY ALL),
    changes AS (
        SELECT *, description IS DISTINCT FROM lag(description) OVER in_order AS is_new
        FROM polls WHERE polled_at IS NOT NULL
        WINDOW in_order AS (PARTITION BY place_id ORDER BY polled_at)),
    versions AS (
        SELECT place_id, description, min(polled_at) AS valid_from, count(*) AS polls
        FROM (
            SELECT *, count_if(is_new) OVER (PARTITION BY place_id ORDER BY polled_at) AS number
            FROM changes)
        GROUP BY place_id, description, number)
    SELECT place_id, valid_from,
        lead(valid_from) OVER (PARTITION BY place_id ORDER BY valid_from) AS valid_to,
        description.*, polls
    FROM versions"""
