"""Explicit schemas and key columns. The library never infers types from the data."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()
STORED_MEASURE_TYPE = DecimalType(6, 2)


def struct(*parts: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``parts`` followed by the named, nullable ``fields``."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def _stored(schema: StructType) -> StructType:
    storage_types = {DOUBLE: STORED_MEASURE_TYPE, LONG: INT}
    return struct(**{f.name: storage_types.get(f.dataType, f.dataType) for f in schema})


LOCATION_SCHEMA = struct(request_key=TEXT)

RESPONSE_SCHEMA = struct(
    response_id=LONG,
    run_started_at=TIMESTAMP,
    request_key=TEXT,
    responded_at=TIMESTAMP,
    elapsed_ms=INT,
    http_status=INT,
    error_text=TEXT,
    body=TEXT,
)

ARCHIVE_FILE_SCHEMA = struct(file_path=TEXT, landed_at=TIMESTAMP, file_text=TEXT)

# A weather API response body, plus its extraction timestamp.
OBSERVATION_SCHEMA = struct(
    coord=struct(lon=DOUBLE, lat=DOUBLE),
    weather=ArrayType(struct(id=INT, main=TEXT, description=TEXT, icon=TEXT)),
    base=TEXT,
    main=struct(
        temp=DOUBLE,
        feels_like=DOUBLE,
        temp_min=DOUBLE,
        temp_max=DOUBLE,
        pressure=INT,
        humidity=INT,
        sea_level=INT,
        grnd_level=INT,
    ),
    visibility=INT,
    wind=struct(speed=DOUBLE, deg=INT, gust=DOUBLE),
    clouds=struct(all=INT),
    dt=LONG,
    sys=struct(type=INT, id=LONG, country=TEXT, sunrise=LONG, sunset=LONG),
    timezone=INT,
    id=LONG,
    name=TEXT,
    cod=INT,
    _extracted_at=TEXT,
)
RAW_OBSERVATION_SCHEMA = struct(struct(run_id=TEXT), OBSERVATION_SCHEMA)

# A reading's value columns. Their order defines the tie-break between duplicate readings.
_VALUES_SCHEMA = struct(
    country=TEXT,
    temp_c=DOUBLE,
    feels_like=DOUBLE,
    humidity=INT,
    pressure=INT,
    wind_speed=DOUBLE,
    wind_deg=INT,
    weather_main=TEXT,
    weather_desc=TEXT,
    visibility=INT,
)
VALUE_COLUMNS = tuple(_VALUES_SCHEMA.names)

FLAT_SCHEMA = struct(struct(city=TEXT), _VALUES_SCHEMA, extracted_at=TEXT)
STAGED_OBSERVATION_SCHEMA = struct(FLAT_SCHEMA, run_id=TEXT, staged_at=TIMESTAMP)

READING_SCHEMA = struct(
    struct(city=TEXT),
    _VALUES_SCHEMA,
    extracted_at=TIMESTAMP,
    heat_index=DOUBLE,
    is_raining=BOOLEAN,
    wind_category=TEXT,
    ingested_date=DATE,
)

SUMMARY = struct(
    city=TEXT,
    country=TEXT,
    ingested_date=DATE,
    avg_temp_c=DOUBLE,
    max_temp_c=DOUBLE,
    min_temp_c=DOUBLE,
    avg_humidity=DOUBLE,
    avg_wind_speed=DOUBLE,
    rainy_readings=LONG,
    total_readings=LONG,
)

STORED_READING_SCHEMA = _stored(READING_SCHEMA)
STORED_SUMMARY_SCHEMA = _stored(SUMMARY)
COPIED_READING_SCHEMA = struct(struct(id=LONG), STORED_READING_SCHEMA, run_id=TEXT)
COPIED_SUMMARY_SCHEMA = struct(struct(id=LONG), STORED_SUMMARY_SCHEMA)

# Maximum lengths of the serving tables' text columns, in Unicode code points.
MAX_TEXT_LENGTHS = {
    "city": 100,
    "country": 10,
    "weather_main": 50,
    "weather_desc": 100,
    "wind_category": 20,
}

LOCATION_KEY = ("city", "country")
# The timestamp is first because Spark sorts on a prefix of the first column, and ties are rare.
READING_KEY = ("extracted_at", "city")
SUMMARY_KEY = (*LOCATION_KEY, "ingested_date")
