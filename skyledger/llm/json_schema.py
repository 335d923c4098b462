"""JSON Schema validation of variant columns using column expressions."""

import json
import operator
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.json_values import array_elements, json_type

# Maps each limit keyword to its JSON type and the comparison that detects a violation.
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "exclusiveMinimum": ("number", operator.le),
    "exclusiveMaximum": ("number", operator.ge),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
}
_ASSERTION_KEYWORDS = (
    "type enum const pattern required properties additionalProperties items".split()
)
_ANNOTATION_KEYWORDS = "$schema title description default examples format".split()


def to_canonical_json(value: Column) -> Column:
    """Serialize a variant as compact JSON with sorted keys and normalized strings and numbers.

    The second pass normalizes numbers parsed from exponents: ``1e2`` gives ``100.0``, then ``100``.
    """
    return F.to_json(F.parse_json(F.to_json(value)))


def find_schema_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Validate a variant and return an array with ``<path>: <keyword>`` for each violation.

    A missing value has no violations. Unsupported keywords raise an error rather than letting
    values pass unchecked.
    """
    unsupported = schema.keys() - {
        *_LIMIT_KEYWORDS,
        *_ASSERTION_KEYWORDS,
        *_ANNOTATION_KEYWORDS,
    }
    if not isinstance(schema.get("additionalProperties", True), bool):
        unsupported.add("additionalProperties")
    if unsupported:
        raise ValueError(f"unsupported keywords at {path}: {sorted(unsupported)}")

    empty_array = F.array().cast("array<string>")
    messages = [
        F.when(is_violated, f"{path}: {keyword}")
        for keyword, is_violated in _build_keyword_checks(value, schema)
    ]
    violations = [F.array_compact(F.array(*messages).cast("array<string>"))]
    for name, subschema in schema.get("properties", {}).items():
        violations.append(
            find_schema_violations(
                _get_property(value, name), subschema, f"{path}.{name}"
            )
        )
    if "items" in schema:
        item_violations = F.transform(
            array_elements(value),
            lambda x: find_schema_violations(x, schema["items"], f"{path}[]"),
        )
        violations.append(
            F.coalesce(F.array_distinct(F.flatten(item_violations)), empty_array)
        )
    return F.when(value.isNotNull(), F.concat(*violations)).otherwise(empty_array)


def _build_keyword_checks(
    value: Column, schema: Mapping
) -> Iterator[tuple[str, Column]]:
    value_type = json_type(value)
    number = value.try_cast("double")
    text = value.try_cast("string")
    if "type" in schema:
        allowed_types = (
            [schema["type"]]
            if isinstance(schema["type"], str)
            else list(schema["type"])
        )
        is_integer = (
            F.lit("integer" in allowed_types)
            & (value_type == "number")
            & (number % 1 == 0)
        )
        yield "type", ~(value_type.isin(allowed_types) | is_integer)
    for keyword in ("enum", "const"):
        if keyword in schema:
            choices = schema["enum"] if keyword == "enum" else [schema["const"]]
            canonical_choices = [
                to_canonical_json(F.parse_json(F.lit(json.dumps(choice))))
                for choice in choices
            ]
            yield keyword, ~to_canonical_json(value).isin(canonical_choices)
    measures = {
        "number": number,
        "string": F.length(text),
        "array": F.array_size(array_elements(value)),
    }
    for keyword, (target_type, violates) in _LIMIT_KEYWORDS.items():
        if keyword in schema:
            yield keyword, (value_type == target_type) & violates(
                measures[target_type], schema[keyword]
            )
    if "pattern" in schema:
        yield "pattern", (value_type == "string") & ~text.rlike(schema["pattern"])
    for name in schema.get("required", ()):
        yield f"required {name}", (value_type == "object") & _get_property(
            value, name
        ).isNull()
    if not schema.get("additionalProperties", True):
        declared_keys = list(schema.get("properties", ()))
        keys = F.map_keys(value.try_cast("map<string,variant>"))
        yield "additionalProperties", F.exists(
            keys, lambda key: ~key.isin(declared_keys)
        )


def _get_property(value: Column, name: str) -> Column:
    return F.try_element_at(value.try_cast("map<string,variant>"), F.lit(name))
