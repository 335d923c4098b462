"""Tests for linking, ordering, validating and serializing tool calls. All data is synthetic."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from skyledger.llm.json_schema import to_canonical_json, find_schema_violations
from skyledger.llm.tool_calls import link_tool_calls, serialize_conversations
from tests.compare import values
from tests.llm.corpus import create_df, add_conflicting_columns

FORECAST_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "days": {"type": ["integer", "null"], "minimum": 1, "exclusiveMaximum": 8},
        "unit": {"enum": ["C", 1]},
        "a.b": {
            "maxItems": 2,
            "items": {"required": ["x"], "properties": {"x": {"const": True}}},
        },
    },
}
VALIDATION_CASES = {
    '{"city": "Oslo", "days": 7.0, "unit": 1.0, "a.b": [{"x": true}, 5]}': [],
    '{"city": "Oslo", "days": null, "unit": "C"}': [],
    '{"city": null, "days": "3"}': ["$.city: type", "$.days: type"],
    '{"city": "o", "unit": "1"}': [
        "$.city: minLength",
        "$.city: pattern",
        "$.unit: enum",
    ],
    '{"city": "Oslo", "days": 0.5}': ["$.days: type", "$.days: minimum"],
    '{"City": 1, "days": 8}': [
        "$: required city",
        "$: additionalProperties",
        "$.days: exclusiveMaximum",
    ],
    '{"city": "Oslo", "a.b": [{}, {}, {"x": 1}]}': [
        "$.a.b: maxItems",
        "$.a.b[]: required x",
        "$.a.b[].x: const",
    ],
    "[]": ["$: type"],
}
TABLE_SCHEMAS = (
    "conv_id long, turn long, role string, text string",
    "conv_id long, turn long, call_id string, name string, arguments string,"
    " depends_on array<string>",
    "conv_id long, call_id string, content string",
)


def run_link_tool_calls(spark, turns=(), calls=(), results=()):
    input_dfs = [
        add_conflicting_columns(
            create_df(spark, rows, schema), "link", "step", "problems", "position", "id"
        )
        for rows, schema in zip((turns, calls, results), TABLE_SCHEMAS)
    ]
    return link_tool_calls(
        *input_dfs, {"forecast": FORECAST_SCHEMA, "any": {}}, part_messages=3
    )


def test_reports_schema_violations(spark):
    violations_df = create_df(spark, enumerate(VALIDATION_CASES)).select(
        find_schema_violations(F.parse_json("text"), FORECAST_SCHEMA)
    )
    assert [violations for (violations,) in violations_df.collect()] == list(
        VALIDATION_CASES.values()
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_schema_violations(F.col("x"), {"properties": {"a": {"oneOf": []}}})


def test_equivalent_json_has_same_canonical_form(spark):
    json_strings = ['{"b":[100,"é/"],"a":{"y":0.5,"x":null}}']
    json_strings += [' { "a" : {"x":null, "y":0.50},\n"b":[1e2, "\\u00e9\\/"] }']
    canonical_df = create_df(spark, enumerate(json_strings)).select(
        to_canonical_json(F.parse_json("text"))
    )
    assert values(canonical_df) == [('{"a":{"x":null,"y":0.5},"b":[100,"é/"]}',)] * 2


def test_serializes_conversation_as_canonical_json_in_bounded_parts(spark):
    long_text = '["quoted"]\n' * 50_000
    turns = [
        (1, 1, "assistant", long_text),
        (1, 0, "user", "Rain?"),
        (1, 0, "user", "Rain?"),
    ]
    calls = [(1, 1, "c", "forecast", '{"days": 2.0, "city": "Oslo"}', None)] * 2
    messages_df = run_link_tool_calls(spark, turns, calls, [(1, "c", None)] * 2)
    function = {"name": "forecast", "arguments": {"days": 2, "city": "Oslo"}}
    call = {"id": "c", "type": "function", "function": function}
    expected = [
        {"role": "user", "content": "Rain?"},
        {"role": "assistant", "tool_calls": [call]},
        {"role": "tool", "tool_call_id": "c", "content": None},
        {"role": "assistant", "content": long_text},
    ]
    assert values(serialize_conversations(messages_df)) == [
        (
            1,
            n,
            len(part),
            [],
            json.dumps({"messages": part}, sort_keys=True, separators=",:"),
        )
        for n, part in enumerate([expected[:3], expected[3:]])
    ]


def test_calls_are_topologically_sorted_in_random_dags(spark):
    rng = random.Random(17)
    calls, expected = [], []
    for conv_id in [None, *range(20)]:
        depth = {}
        for call_id in rng.sample("abcdefg", 7):
            dependencies = rng.sample(list(depth), min(len(depth), rng.randrange(3)))
            depth[call_id] = max(
                (depth[dependency] + 1 for dependency in dependencies), default=0
            )
            calls.append((conv_id, 0, call_id, "any", "{}", dependencies))
        sorted_ids = sorted(
            2 * list(depth), key=lambda call_id: (depth[call_id], call_id)
        )
        expected += [
            (conv_id, position, call_id, [])
            for position, call_id in enumerate(sorted_ids)
        ]
    messages_df = run_link_tool_calls(
        spark, calls=calls, results=[(call[0], call[2], "ok") for call in calls]
    )
    assert values(messages_df, "conv_id", "position", "call_id", "problems") == expected


def test_invalid_rows_are_retained_and_flagged(spark):
    calls = {
        ("a", "any", "{}", ("b",)): ["cyclic_dependency"],
        ("b", "any", "{}", ("a",)): ["cyclic_dependency"],
        ("behind", "any", "{}", ("a",)): ["cyclic_dependency"],
        ("early", "any", "{}", ("late", None)): [
            "unknown_dependency",
            "later_dependency",
        ],
        ("cut", None, '{"a": 1} x', None): ["unknown_tool", "invalid_arguments"],
        ("twice", "forecast", "{}", ()): [
            "$: required city",
            "reused_id",
            "conflicting_results",
        ],
        ("twice", "any", None, ()): [
            "invalid_arguments",
            "reused_id",
            "conflicting_results",
        ],
        (None, "any", "{}", None): ["missing_id"],
    }
    rows = [(1, 0, *call) for call in calls] + [(1, 1, "late", "any", "{}", ["cut"])]
    results = [(1, call[0], call[1]) for call in calls] + [(2, "a", "in another chat")]
    messages_df = run_link_tool_calls(spark, [(1, None, None, None)], rows, results)

    expected = [(call[0], problems) for call, problems in calls.items()]
    expected += [(call[0], []) for call in calls if call[0]] + [
        ("late", ["missing_result"])
    ]
    expected += [(None, ["orphan_result"]), ("a", ["orphan_result"])]
    expected += [(None, ["missing_role", "missing_turn"])]
    assert sorted(values(messages_df, "call_id", "problems"), key=str) == sorted(
        expected, key=str
    )
    turns = [
        turn for _, turn in values(messages_df.where("conv_id = 1"), "position", "turn")
    ]
    assert turns == [0] * 15 + [1, None, None]


def test_query_plan_uses_hash_joins_and_no_python_udfs(spark, capsys):
    rows = {"calls": [(1, 0, "c", "any", "{}", None)], "results": [(1, "c", "ok")]}
    serialize_conversations(run_link_tool_calls(spark, **rows)).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and not re.findall(
        "Python|Arrow|Pandas|NestedLoop", plan
    )
    assert plan.count("hashpartitioning(conv_id") == 1


def test_empty_tables_produce_no_conversations(spark):
    assert serialize_conversations(run_link_tool_calls(spark)).collect() == []
