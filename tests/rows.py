"""Factories for small test inputs. All locations, request keys and API responses are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger import schemas
from skyledger.sources.datasets import SCHEMAS

START_TIME = datetime(2026, 1, 1)
RUN_ID = "20260101_000000"


def timestamp_at(hours=0, **timedelta_kwargs):
    return START_TIME + timedelta(hours=hours, **timedelta_kwargs)


def make_staged_row(city="A", hour=0, **overrides):
    return {
        "city": city,
        "country": "XX",
        "temp_c": 20.0,
        "feels_like": 19.0,
        "humidity": 50,
        "pressure": 1000,
        "wind_speed": 3.0,
        "wind_deg": 90,
        "weather_main": "Clear",
        "weather_desc": "clear sky",
        "visibility": 9000,
        "extracted_at": timestamp_at(hour).isoformat(),
        "run_id": RUN_ID,
        "staged_at": START_TIME,
    } | overrides


def make_api_payload(
    name="A", temp=20.0, humidity=50, lat=10.0, lon=20.0, condition="Clear", **overrides
):
    return {
        "coord": {"lon": lon, "lat": lat},
        "weather": [
            {"id": 1, "main": condition, "description": "as it says", "icon": "w1"}
        ],
        "main": {
            "temp": temp,
            "feels_like": 19.0,
            "pressure": 1000,
            "humidity": humidity,
        },
        "visibility": 9000,
        "wind": {"speed": 3.0, "deg": 90},
        "dt": 1_767_225_600,
        "sys": {"country": "XX", "sunrise": 1_767_247_200, "sunset": 1_767_290_400},
        "timezone": 0,
        "id": 1,
        "name": name,
        "cod": 200,
    } | overrides


def make_record(name="A", hour=0, **overrides):
    return {"_extracted_at": timestamp_at(hour).isoformat()} | make_api_payload(
        name, **overrides
    )


def make_observation(name="A", hour=0, **overrides):
    return {"run_id": RUN_ID} | make_record(name, hour, **overrides)


def make_archive_file(path, content, landed=0):
    text = content if isinstance(content, str) else json.dumps(content, indent=2)
    return {"file_path": path, "landed_at": timestamp_at(landed), "file_text": text}


def make_response(index, key="A", hour=0, body=None, **overrides):
    return {
        "response_id": index,
        "run_started_at": timestamp_at(hour),
        "request_key": key,
        "responded_at": timestamp_at(hour, seconds=index),
        "elapsed_ms": 100,
        "http_status": 200,
        "error_text": None,
        "body": (
            body if isinstance(body, str) else json.dumps(body or make_api_payload(key))
        ),
    } | overrides


def create_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(schema, timestamp_utc=False)
    )


def create_df(spark, rows, schema=schemas.STAGED_OBSERVATION_SCHEMA):
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_tables(data_dir, **tables):
    """Write each input table as Parquet (empty if not provided) and return the directory path."""
    for name, schema in SCHEMAS.items():
        table = create_arrow_table(tables.get(name, []), schema)
        pq.write_table(table, Path(data_dir) / f"{name}.parquet")
    return str(data_dir)
