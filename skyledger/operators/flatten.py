"""Flatten nested observations, either decoded or raw JSON, into the twelve flat columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skyledger.functions.json_values import strict_cast
from skyledger.functions.weather import primary_condition
from skyledger.schemas import DOUBLE, FLAT_SCHEMA, INT, OBSERVATION_SCHEMA, TEXT, struct
from skyledger.session import built_once

# The subset of observation fields needed for flattening.
FLATTEN_INPUT_SCHEMA = struct(
    name=TEXT,
    sys=struct(country=TEXT),
    main=struct(temp=DOUBLE, feels_like=DOUBLE, humidity=INT, pressure=INT),
    wind=struct(speed=DOUBLE, deg=INT),
    weather=ArrayType(struct(main=TEXT, description=TEXT)),
    visibility=INT,
    _extracted_at=TEXT,
)
# The source path of each flat column, in validation order.
FIELD_PATHS = {
    "city": "name",
    "country": "sys.country",
    "temp_c": "main.temp",
    "feels_like": "main.feels_like",
    "humidity": "main.humidity",
    "pressure": "main.pressure",
    "wind_speed": "wind.speed",
    "wind_deg": "wind.deg",
    "weather_main": "weather[0].main",
    "weather_desc": "weather[0].description",
    "visibility": "visibility",
    "extracted_at": "_extracted_at",
}
# Flat columns whose source field may be missing from an observation.
OPTIONAL_COLUMNS = ("wind_deg", "visibility")


def flatten_observations(observations: DataFrame) -> DataFrame:
    """Flatten decoded observations, passing any extra columns through ahead of the flat columns.

    Only the primary weather condition is kept. Rows returned by :func:`unflattenable` are dropped.
    """
    passthrough_columns = [
        name for name in observations.columns if name not in OBSERVATION_SCHEMA.names
    ]
    flat_columns = [F.expr(path).alias(name) for name, path in FIELD_PATHS.items()]
    return observations.filter(_missing_field_reason().isNull()).select(
        *passthrough_columns, *flat_columns
    )


def unflattenable(observations: DataFrame) -> DataFrame:
    """Return decoded observations missing a required struct; ``reason`` names the first one."""
    return observations.withColumn("reason", _missing_field_reason()).filter(
        F.col("reason").isNotNull()
    )


def flatten_with_rejects(observations: DataFrame) -> DataFrame:
    """Flatten valid rows and keep rejected rows with a ``reason`` and the original ``observation``."""
    reason = _missing_field_reason()
    return observations.select(
        *[
            F.when(reason.isNull(), F.expr(path)).alias(name)
            for name, path in FIELD_PATHS.items()
        ],
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.struct("*")).alias("observation"),
    )


def flatten_records(records: DataFrame) -> DataFrame:
    """Replace ``record`` (see :data:`FLATTEN_INPUT_SCHEMA`) with the flat columns and a ``reason``.

    ``reason`` is ``not_object``, or the first path that is required but missing or that has the
    wrong JSON type. It is null for a valid record; an explicit JSON null is a valid field value.
    """
    flat, reason = _flat_struct_and_reason()
    validated = records.withColumn("flat", flat).withColumn("reason", reason)
    return validated.select(
        *records.drop("record", *FLAT_SCHEMA.names).columns, "flat.*", "reason"
    )


def flatten_record_array(records: Column) -> Column:
    """Map each array element to a ``flat`` struct and a ``reason``, as in :func:`flatten_records`."""

    def validate_record(record: Column, flat: Column) -> Column:
        return F.struct(
            flat.alias("flat"), _rejection_reason(record, flat).alias("reason")
        )

    return F.zip_with(
        records, F.transform(records, _build_flat_struct), validate_record
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Replace the observation in ``record`` with its typed fields and an ``is_object`` flag."""
    decoded_columns = _nested_fields() | {"is_object": F.col("record").isNotNull()}
    return records.withColumns(decoded_columns).drop("record")


@built_once
def _nested_fields() -> dict[str, Column]:
    return {
        f.name: strict_cast(F.col("record")[f.name], f.dataType)
        for f in OBSERVATION_SCHEMA
    }


@built_once
def _flat_struct_and_reason() -> tuple[Column, Column]:
    return _build_flat_struct(F.col("record")), _rejection_reason(
        F.col("record"), F.col("flat")
    )


def _build_flat_struct(record: Column) -> Column:
    return F.struct(
        *[
            strict_cast(
                _get_nested_field(record, FIELD_PATHS[f.name]), f.dataType
            ).alias(f.name)
            for f in FLAT_SCHEMA
        ]
    )


def _rejection_reason(record: Column, flat: Column) -> Column:
    reason = F.when(record.isNull(), "not_object")
    for name, path in FIELD_PATHS.items():
        value = _get_nested_field(record, path)
        is_allowed_null = F.is_variant_null(value)
        if name in OPTIONAL_COLUMNS:
            is_allowed_null |= value.isNull()
        reason = reason.when(flat[name].isNull() & ~is_allowed_null, path)
    return reason


def _get_nested_field(record: Column, path: str) -> Column:
    for segment in path.split("."):
        name = segment.removesuffix("[0]")
        record = record[name] if name == segment else primary_condition(record[name])
    return record


def _missing_field_reason() -> Column:
    return (
        F.when(F.col("sys").isNull(), "missing_sys")
        .when(F.col("main").isNull(), "missing_main")
        .when(F.col("wind").isNull(), "missing_wind")
        .when(primary_condition(F.col("weather")).isNull(), "missing_weather")
    )
