"""Strict JSON parsing on top of Spark's variant type.

Parsing directly into a struct loses information that validation needs: it coerces numbers to
strings, cannot distinguish a missing key from a null, and lets one type mismatch affect other
fields. A variant preserves each value's JSON type. Text is therefore parsed once into variants,
structured with :func:`apply_schema_shape`, and only then converted with :func:`strict_cast`.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StringType, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a string literal, a bracket, brace or comma, or a run of any other characters.
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[\[\]{},]|[^"\[\]{},]++'

# Maps variant type names to JSON type names. All other types are numbers.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def parse_object(text: Column) -> Column:
    """Parse text as a variant, or return null unless it is exactly one valid JSON object."""
    value = _parse_single_value(
        text, "variant", "[%]", lambda sentinel: F.get(array_elements(sentinel), 0)
    )
    return _evaluate_once(value, lambda parsed: F.when(is_object(parsed), parsed))


def parse_keys(text: Column, *keys: str) -> Column:
    """Like :func:`parse_object`, but extract only these top-level keys as a struct of variants."""
    fields = ",".join(f"`{key}`:variant" for key in keys)
    return _parse_single_value(
        text,
        f"struct<{fields}>",
        f'{{"{keys[0]}":%}}',
        lambda sentinel: sentinel[keys[0]],
    )


def parse_array(text: Column) -> Column:
    """Parse text as a variant array, or return null unless it is exactly one valid JSON array."""
    return _parse_single_value(
        text, "array<variant>", "[%]", lambda sentinel: F.get(sentinel, 0)
    )


def extract_element_json(text: Column, parsed: Column) -> Column:
    """Return compact JSON for each array element, given text and its :func:`parse_array` result.

    Objects are copied from the text, so that keys keep their order and ``55.0`` stays ``55.0``.
    """
    return F.zip_with(
        parsed,
        F.from_json(text, "array<string>", _STRICT_JSON_OPTIONS),
        lambda element, raw_json: F.when(is_object(element), raw_json).otherwise(
            F.to_json(element)
        ),
    )


def drop_key(text: Column, key: str) -> Column:
    """Drop a top-level key from a valid, trimmed, one-line JSON object; keep the rest verbatim."""

    def delimit_members(acc: Column, token: Column) -> Column:
        depth = (
            acc["depth"] + token.isin(*"[{").cast("int") - token.isin(*"]}").cast("int")
        )
        output_token = F.when((token == ",") & (depth == 0), "\n").otherwise(token)
        return F.struct(
            F.concat(acc["lines"], output_token).alias("lines"), depth.alias("depth")
        )

    def wrap_in_braces(content: Column) -> Column:
        return F.concat(F.lit("{"), content, F.lit("}"))

    tokens = F.regexp_extract_all(
        F.substr(text, F.lit(2), F.length(text) - 2), F.lit(_TOKEN_PATTERN), 0
    )
    initial_state = F.struct(F.lit("").alias("lines"), F.lit(0).alias("depth"))
    members = F.split(
        F.aggregate(tokens, initial_state, delimit_members)["lines"], "\n"
    )
    remaining = F.filter(
        members,
        lambda member: ~F.array_contains(
            F.json_object_keys(wrap_in_braces(member)), key
        ),
    )
    return wrap_in_braces(F.array_join(remaining, ","))


def object_entries(value: Column) -> Column:
    """Return an object's ``(key, value)`` entries, or null for any other JSON type."""
    return F.map_entries(value.try_cast("map<string,variant>"))


def array_elements(value: Column) -> Column:
    """Return an array's elements, or null for any other JSON type."""
    return value.try_cast("array<variant>")


def is_object(value: Column) -> Column:
    """Check whether the variant is a JSON object. Never returns null."""
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def json_type(value: Column) -> Column:
    """Return the type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    type_names = F.create_map(
        *[F.lit(text) for pair in _JSON_TYPES.items() for text in pair]
    )
    sql_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.coalesce(F.try_element_at(type_names, sql_type), F.lit("number"))


def apply_schema_shape(value: Column, schema: StructType) -> Column:
    """Cast a variant to the schema's structs and arrays, leaving each scalar as a variant.

    Fields with a mismatched structure become null. For scalars, SQL null means the field is
    missing, not that it is JSON null.
    """
    return F.try_variant_get(value, "$", _with_variant_scalars(schema))


def strict_cast(value: Column, data_type: DataType) -> Column:
    """Cast the output of :func:`apply_schema_shape` without type coercion.

    Missing, null and mismatched values become null. Doubles accept any number, integers only
    in-range integer literals, and strings only strings. Within a struct or array, only the
    mismatched field or element becomes null.
    """
    if isinstance(data_type, StructType):
        fields = [
            strict_cast(value[f.name], f.dataType).alias(f.name) for f in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: strict_cast(element, data_type.elementType)
        )

    variant_type = F.schema_of_variant(value)
    if isinstance(data_type, StringType):
        type_matches = variant_type == "STRING"
    elif isinstance(data_type, DoubleType):
        type_matches = F.substring_index(variant_type, "(", 1).isin(
            "BIGINT", "DECIMAL", "DOUBLE"
        )
    else:
        type_matches = variant_type == "BIGINT"
    return F.when(type_matches, value.try_cast(data_type.simpleString()))


def _with_variant_scalars(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        fields = [f"`{f.name}`:{_with_variant_scalars(f.dataType)}" for f in data_type]
        return f"struct<{','.join(fields)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{_with_variant_scalars(data_type.elementType)}>"
    return "variant"


def _parse_single_value(
    text: Column,
    ddl_type: str,
    sentinel_template: str,
    extract_hash: Callable[[Column], Column],
) -> Column:
    """Parse exactly one JSON value of ``ddl_type``, returning null if there is trailing content.

    Spark stops reading after the first value, so the text is parsed as ``[text, sentinel]`` and
    accepted only if the sentinel is the second and last element. The ``%`` in the template is
    replaced with the text's hash, so trailing content cannot match the sentinel by accident.
    """
    text_hash = F.xxhash64(text)
    prefix, suffix = sentinel_template.split("%")
    wrapped_text = F.concat(
        F.lit("["),
        text,
        F.lit(f",{prefix}"),
        text_hash.cast("string"),
        F.lit(f"{suffix}]"),
    )

    def unwrap_if_valid(pair: Column) -> Column:
        is_valid = (F.size(pair) == 2) & (
            extract_hash(F.get(pair, 1)).try_cast("bigint") == text_hash
        )
        return F.when(is_valid, F.get(pair, 0))

    return _evaluate_once(
        F.from_json(wrapped_text, f"array<{ddl_type}>", _STRICT_JSON_OPTIONS),
        unwrap_if_valid,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)
