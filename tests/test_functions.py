"""Check column expressions against plain Python results on edge cases."""

import math
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from skyledger.functions import geo, json_values, numbers, times, weather
from skyledger.schemas import DOUBLE, INT, TEXT, struct


def evaluate(spark, expression, inputs, data_type="string"):
    input_df = spark.createDataFrame(
        list(enumerate(inputs)), f"position int, value {data_type}"
    )
    results = input_df.select("position", expression(F.col("value"))).collect()
    return [result for _, result in sorted(results, key=lambda row: row.position)]


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, expression, cases, data_type), strict=True))
        == cases
    )


def round_half_up(value):
    return float(Decimal(str(value)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_round2_matches_decimal_half_up_rounding(spark):
    rng = random.Random(1)
    ties = [(10 * hundredths + 5) / 1000 for hundredths in range(-3000, 3000)]
    near_ties = [math.nextafter(tie, rng.choice((-100, 100))) for tie in ties]
    random_values = [
        rng.uniform(-1, 1) * 10 ** rng.randint(-3, 15) for _ in range(3000)
    ]
    inputs = ties + near_ties + random_values
    assert evaluate(spark, numbers.round2, inputs, "double") == [
        round_half_up(v) for v in inputs
    ]


def test_round2_returns_null_for_non_finite_values(spark):
    inputs = [math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, numbers.round2, inputs, "double") == [None] * 4


def test_rounded_mean_is_exact_after_repartitioning(spark):
    rng = random.Random(2)
    groups = [
        [rng.randint(-4000, 4000) / 100 for _ in range(2 + n % 5)] for n in range(500)
    ]
    rows = [
        (group_id, value) for group_id, group in enumerate(groups) for value in group
    ]
    repartitioned_df = spark.createDataFrame(
        rows, "number int, value double"
    ).repartition(7)
    means = dict(
        repartitioned_df.groupBy("number")
        .agg(numbers.rounded_mean(F.col("value")))
        .collect()
    )
    expected = [
        round_half_up(sum(Decimal(str(v)) for v in group) / len(group))
        for group in groups
    ]
    assert means == dict(enumerate(expected))


def test_parse_instant_converts_iso_8601_to_utc(spark):
    noon = datetime(2026, 1, 2, 12)
    cases = {
        "2026-01-02T12:00:00": noon,
        "2026-01-02T12:00:00.000000": noon,
        "2026-01-02T12:00:00.000001": noon.replace(microsecond=1),
        "2026-01-02T12:00:00,5": noon.replace(microsecond=500_000),
        "2026-01-02T12:00:00Z": noon,
        "2026-01-02T17:30:00+05:30": noon,
        "2026-01-02T17:30+0530": noon,
        "20260102T120000": noon,
        "2026-01-02": datetime(2026, 1, 2),
        "20260102": datetime(2026, 1, 2),
        "2026-01-02T12Z": noon,
        "2026-01-02 04:00-08": noon,
        **dict.fromkeys(
            ["2026-01-05T10:3", "2026-01-05T1", "2026-01-05T", "2026-01-5"]
        ),
        **dict.fromkeys(
            ["2026-01-05T10:30:00 PST", "2026-01-05T10:30:00 Asia/Kolkata"]
        ),
        **dict.fromkeys(["2026-0105", "2026-01-05T10:3000"]),
        **dict.fromkeys(["12:00:00", "2026", "2026-02-30T12:00:00", "now", "", None]),
    }
    assert_expression_results(spark, times.parse_instant, cases)


def test_format_instant_omits_zero_microseconds(spark):
    cases = {
        datetime(2026, 1, 2, 3, 4, 5): "2026-01-02T03:04:05",
        datetime(2026, 1, 2, 3, 4, 5, 100): "2026-01-02T03:04:05.000100",
    }
    assert_expression_results(spark, times.format_instant, cases, "timestamp")


def test_run_id_is_extracted_from_basename_only(spark):
    cases = {
        "weather_20260101_120000.json": "20260101_120000",
        "east/resent/weather_20260101_120000.json": "20260101_120000",
        "east/old_weather_20260101_120000.json": None,
        "weather_20260101_120000.json/part": None,
        "weather_20260101_120000.json\n": None,
    }
    assert_expression_results(spark, times.run_id_of_file, cases)


# Synthetic test inputs, deliberately malformed or not JSON objects.
INVALID_JSON_OBJECTS = (
    *("", " ", "null", "7", '"{}"', "[]", "[{}]", "<html>", '{"name": "cut'),
    *("{} {}", "{},{}", "{}]", '{},{"name":1}]', '{"a": 1,}', "{'a': 1}"),
    *(
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\\x"}',
        '{"a": "raw\nbreak"}',
        '{"a": {"b": [1}}',
    ),
)


@pytest.mark.parametrize(
    "parse",
    [json_values.parse_object, lambda text: json_values.parse_keys(text, "name")],
    ids=["whole", "skimmed"],
)
def test_object_parsers_require_a_single_json_object(spark, parse):
    valid_objects = ("{}", ' {"name": null}\n', '{"name": 1, "name": {"a": []}}')
    cases = dict.fromkeys(valid_objects, True) | dict.fromkeys(
        (*INVALID_JSON_OBJECTS, None), False
    )
    assert_expression_results(spark, lambda text: parse(text).isNotNull(), cases)


def test_parse_array_requires_a_single_json_array(spark):
    invalid_arrays = (
        "",
        "{}",
        "null",
        "[1, 2",
        "[1] x",
        "[1],[2]",
        "[1]]",
        "[1,]",
        '"[]"',
    )
    cases = {"[]": 0, ' [null, 1, "a", [], {}] ': 5} | dict.fromkeys(invalid_arrays)
    assert_expression_results(
        spark, lambda text: F.array_size(json_values.parse_array(text)), cases
    )


def test_json_values_are_never_coerced(spark):
    def cast_to_each_type(literal):
        record = json_values.parse_object(
            F.format_string('{"v": "first", "v": %s}', literal)
        )
        value = json_values.apply_schema_shape(record, struct(v=TEXT))["v"]
        return F.struct(
            *[
                json_values.strict_cast(value, data_type)
                for data_type in (INT, DOUBLE, TEXT)
            ]
        )

    cases = {
        "7": (7, 7.0, None),
        "7.0": (None, 7.0, None),
        "7e0": (None, 7.0, None),
        "2147483648": (None, 2147483648.0, None),
        '"7"': (None, None, "7"),
        '"\\u00f8"': (None, None, "ø"),
        **dict.fromkeys(["true", "null", "[7]", '{"v": 7}'], (None, None, None)),
    }
    assert_expression_results(spark, cast_to_each_type, cases)


def test_type_mismatch_nulls_only_the_affected_field(spark):
    schema = struct(a=INT, b=struct(c=TEXT))

    def parse_with_schema(text):
        return json_values.strict_cast(
            json_values.apply_schema_shape(json_values.parse_object(text), schema),
            schema,
        )

    cases = {
        '{"a": "x", "b": {"c": "y"}}': (None, ("y",)),
        '{"a": 1, "A": 2, "b": []}': (1, None),
    }
    assert_expression_results(spark, parse_with_schema, cases)


def test_compass_sectors_are_centred_on_their_direction(spark):
    cases = {0: "N", 22: "N", 23: "NE", 180: "S", 337: "NW", 338: "N", 360: "N"}
    invalid_cases = dict.fromkeys([-1, 361, None], "unknown")
    assert_expression_results(
        spark, weather.compass_sector, cases | invalid_cases, "int"
    )


def test_great_circle_distance_handles_antimeridian_and_poles(spark):
    def compute_distance(coordinates):
        return geo.great_circle_distance_km(*[coordinates[i] for i in range(4)])

    one_degree_apart = [
        [0.0, 179.5, 0.0, -179.5],
        [89.5, 0.0, 89.5, 180.0],
        [5.0, 9.0, 6.0, 9.0],
    ]
    distances = evaluate(spark, compute_distance, one_degree_apart, "array<double>")
    assert distances == pytest.approx([math.radians(1) * geo.EARTH_RADIUS_KM] * 3)
