"""DuckDB SQL equivalents of the queries in :mod:`skyledger.queries.archive`."""

from skyledger.queries.readings_sql import FLAT_COLUMNS_SQL

_JSON_TYPES = {
    "VARCHAR": "'VARCHAR'",
    "DOUBLE": "'UBIGINT', 'BIGINT', 'DOUBLE'",
    "INT": "'UBIGINT', 'BIGINT'",
    "BIGINT": "'UBIGINT', 'BIGINT'",
}

# (column name, JSON path, SQL type, whether the key is optional)
_FLAT_FIELDS = (
    ("city", "name", "VARCHAR", False),
    ("country", "sys.country", "VARCHAR", False),
    ("temp_c", "main.temp", "DOUBLE", False),
    ("feels_like", "main.feels_like", "DOUBLE", False),
    ("humidity", "main.humidity", "INT", False),
    ("pressure", "main.pressure", "INT", False),
    ("wind_speed", "wind.speed", "DOUBLE", False),
    ("wind_deg", "wind.deg", "INT", True),
    ("weather_main", "weather[0].main", "VARCHAR", False),
    ("weather_desc", "weather[0].description", "VARCHAR", False),
    ("visibility", "visibility", "INT", True),
    ("extracted_at", "_extracted_at", "VARCHAR", False),
)


def typed_json_field(path: str, sql_type: str, record: str = "record") -> str:
    """Build SQL that extracts a JSON path as ``sql_type``, yielding null on a type mismatch."""
    return f"""CASE WHEN json_type({record}, '$.{path}') IN ({_JSON_TYPES[sql_type]})
        THEN TRY_CAST(json_extract_string({record}, '$.{path}') AS {sql_type}) END"""


def validated_records_sql(records_sql: str) -> str:
    """Build a query that adds flat columns and a rejection ``reason`` for each JSON ``record``."""
    columns = ", ".join(
        f"{typed_json_field(path, sql_type)} AS {name}"
        for name, path, sql_type, _ in _FLAT_FIELDS
    )
    checks = " ".join(
        f"""WHEN {name} IS NULL
            AND coalesce(json_type(record, '$.{path}') <> 'NULL', {not optional}) THEN '{path}'"""
        for name, path, _, optional in _FLAT_FIELDS
    )
    return f"""
        SELECT *, CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            {checks} END AS reason
        FROM (SELECT *, {columns} FROM ({records_sql}))"""


def _struct_sql(prefix: str, record: str = "record", **field_types: str) -> str:
    path_prefix = f"{prefix}." if prefix else ""
    fields = ", ".join(
        f"'{n}': {typed_json_field(path_prefix + n, sql_type, record)}"
        for n, sql_type in field_types.items()
    )
    path = f"$.{prefix}" if prefix else "$"
    return f"CASE WHEN json_type({record}, '{path}') = 'OBJECT' THEN {{{fields}}} END"


RUN_ID_FROM_PATH = (
    r"nullif(regexp_extract(file_path, '(^|/)weather_(\d{8}_\d{6})\.json$', 2), '')"
)

PARSED_FILES = """
    SELECT *, CASE WHEN json_valid(file_text) THEN
        CASE WHEN json_type(file_text) = 'ARRAY' THEN json_extract(file_text, '$[*]') END
        END AS elements
    FROM raw_files"""

RECORDS = f"""
    SELECT file_path, landed_at, CAST(generate_subscripts(elements, 1) - 1 AS INT) AS record_index,
        unnest(elements) AS record
    FROM ({PARSED_FILES})"""

REJECTED_RECORDS = f"""
    SELECT file_path, record_index, reason FROM ({validated_records_sql(RECORDS)})
    WHERE reason IS NOT NULL
    UNION ALL
    SELECT file_path, NULL, 'unreadable_file' FROM ({PARSED_FILES}) WHERE elements IS NULL"""

VALID_FILE_ROWS = f"""
    SELECT file_path, landed_at, record_index, {FLAT_COLUMNS_SQL} FROM ({validated_records_sql(RECORDS)})
    QUALIFY count(reason) OVER (PARTITION BY file_path) = 0"""

STAGED_FILES = f"""
    SELECT file_path, record_index, {RUN_ID_FROM_PATH} AS run_id, {FLAT_COLUMNS_SQL} FROM ({VALID_FILE_ROWS})"""

_CONDITION_STRUCT = _struct_sql(
    "", "c", id="INT", main="VARCHAR", description="VARCHAR", icon="VARCHAR"
)
_MAIN_STRUCT = _struct_sql(
    "main",
    **dict.fromkeys(("temp", "feels_like", "temp_min", "temp_max"), "DOUBLE"),
    **dict.fromkeys(("pressure", "humidity", "sea_level", "grnd_level"), "INT"),
)
_SYS_STRUCT = _struct_sql(
    "sys", type="INT", id="BIGINT", country="VARCHAR", sunrise="BIGINT", sunset="BIGINT"
)

TYPED_RECORDS = f"""
    SELECT file_path, record_index,
        {_struct_sql("coord", lon="DOUBLE", lat="DOUBLE")} AS coord,
        CASE WHEN json_type(record, '$.weather') = 'ARRAY'
            THEN [{_CONDITION_STRUCT} FOR c IN json_extract(record, '$.weather[*]')] END AS weather,
        {typed_json_field("base", "VARCHAR")} AS base,
        {_MAIN_STRUCT} AS main,
        {typed_json_field("visibility", "INT")} AS visibility,
        {_struct_sql("wind", speed="DOUBLE", deg="INT", gust="DOUBLE")} AS wind,
        {_struct_sql("clouds", all="INT")} AS clouds,
        {typed_json_field("dt", "BIGINT")} AS dt,
        {_SYS_STRUCT} AS sys,
        {typed_json_field("timezone", "INT")} AS timezone,
        {typed_json_field("id", "BIGINT")} AS id,
        {typed_json_field("name", "VARCHAR")} AS name,
        {typed_json_field("cod", "INT")} AS cod,
        {typed_json_field("_extracted_at", "VARCHAR")} AS _extracted_at
    FROM ({RECORDS}) WHERE json_type(record) = 'OBJECT'"""

COMPACTED_RECORDS = f"""
    SELECT file_path, record_index, CAST(landed_at AS DATE) AS archive_date,
        {typed_json_field("name", "VARCHAR")} AS city, {typed_json_field("_extracted_at", "VARCHAR")} AS extracted_at,
        CAST(record AS VARCHAR) AS payload
    FROM ({RECORDS})"""

FLAT_OBSERVATIONS = """
    SELECT run_id, name AS city, o.sys.country AS country, o.main.temp AS temp_c,
        o.main.feels_like AS feels_like, o.main.humidity AS humidity, o.main.pressure AS pressure,
        o.wind.speed AS wind_speed, o.wind.deg AS wind_deg, weather[1].main AS weather_main,
        weather[1].description AS weather_desc, visibility, _extracted_at AS extracted_at
    FROM raw_observations o
    WHERE o.main IS NOT NULL AND o.sys IS NOT NULL AND o.wind IS NOT NULL
        AND weather[1] IS NOT NULL"""

PRIMARY_CONDITIONS = """
    SELECT name AS city, _extracted_at AS extracted_at, weather[1].main AS weather_main,
        weather[1].description AS weather_desc
    FROM raw_observations"""

MIRROR_MANIFEST = """
    SELECT file_path, 'raw/weather/' || file_path AS target_key, strlen(file_text) AS byte_count,
        sha256(file_text) AS sha256
    FROM raw_files"""
