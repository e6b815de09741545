"""Tests for linking and formatting tool calls. All chat messages are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from lakemarts.llm.json_schema import schema_violations
from lakemarts.llm.tool_calls import MESSAGE_SCHEMA, format_tool_chats
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, get_physical_plan, values

COLUMNS = ", ".join(f"{name} {data_type}" for name, data_type in MESSAGE_SCHEMA.items())
FORECAST_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "days": {"type": ["integer", "null"], "minimum": 1, "exclusiveMaximum": 8},
        "unit": {"enum": ["C", 1]},
        "stops": {"type": "array", "maxItems": 2, "items": {"required": ["at"]}},
    },
}
TOOLS = {"forecast": FORECAST_SCHEMA, "any": {}}


def make_message(conv_id, turn, *calls, role="assistant", text=None):
    """Build a message row. Each call is an (id, arguments) or (id, arguments, tool) tuple."""
    tool_calls = [
        dict(zip(("id", "arguments", "name"), (*call, "any"))) for call in calls
    ]
    return conv_id, turn, role, text, tool_calls or None, None


def make_tool_response(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def format_messages(spark, *messages):
    messages_df = with_conflicting_columns(
        make_df(spark, COLUMNS, messages), "key", "json", "id", "calls"
    )
    return {
        (row.conv_id, row.turn): row
        for row in format_tool_chats(messages_df, TOOLS).collect()
    }


def make_dependency_arguments(*call_ids):
    return json.dumps({"from": [f"${{{call_id}}}" for call_id in call_ids]})


def test_calls_are_sorted_by_dependency_and_linked_to_results(spark):
    calls = [
        ("d", make_dependency_arguments("b", "c")),
        ("c", make_dependency_arguments("a")),
        ("e", "{}"),
        ("b", make_dependency_arguments("a")),
        ("a", "{}"),
    ]
    responses = [
        make_tool_response(1, 2 + i, call_id, f"of {call_id}")
        for i, call_id in enumerate("abcde")
    ]
    other_conversation = [
        make_message(2, 1, ("a", "{}")),
        make_tool_response(2, 2, "a", "another"),
    ]
    later_turns = [
        make_message(1, 9, ("f", make_dependency_arguments("d"))),
        make_tool_response(1, 10, "f"),
    ]
    rows = format_messages(
        spark, make_message(1, 1, *calls), *responses, *other_conversation, *later_turns
    )
    assert rows.keys() == {(1, 1), (1, 9), (2, 1)}
    assert all(row.problems == [] for row in rows.values())
    assert rows[1, 1].call_ids == list("eacbd")
    call_results = [
        (call["id"], call["result"])
        for call in json.loads(rows[1, 1].json)["tool_calls"]
    ]
    assert call_results == [(call_id, f"of {call_id}") for call_id in "eacbd"]


def test_json_is_canonical(spark):
    text = 'é "quoted" \\ \n\t🙂' + "long " * 100_000
    arguments = ' { "z" : [1.50, {"b": null, "a": "\\u00e9"}], "a": 2.0 } '
    rows = format_messages(
        spark,
        make_message(1, 1, ("a", arguments), text=text),
        make_tool_response(1, 2, "a", None),
    )
    call = {"id": "a", "name": "any", "result": ""}
    call["arguments"] = {"z": [1.5, {"b": None, "a": "é"}], "a": 2}
    message = {"role": "assistant", "content": text, "tool_calls": [call]}
    expected_json = json.dumps(
        message, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert rows[1, 1].json == expected_json


def test_reports_validation_errors_without_dropping_messages(spark):
    answered_calls = {
        1: [
            ("a", make_dependency_arguments("b")),
            ("b", make_dependency_arguments("a")),
            ("c", "{}"),
        ],
        2: [("a", make_dependency_arguments("nowhere"))],
        3: [
            ("a", "{broken"),
            ("b", "{}", "unheard of"),
            ("c", '{"days": 3}', "forecast"),
        ],
    }
    messages = [
        make_message(conv_id, 1, *calls) for conv_id, calls in answered_calls.items()
    ]
    messages += [
        make_tool_response(conv_id, 2, call[0])
        for conv_id, calls in answered_calls.items()
        for call in calls
    ]
    messages += [
        make_tool_response(4, 0, "a"),
        make_message(4, 1, ("a", make_dependency_arguments("b")), (None, None)),
    ]
    messages += [
        make_message(4, 2, ("b", "{}"), ("b", "{}")),
        make_tool_response(4, 3, "b"),
        make_tool_response(4, 4, "b"),
    ]
    rows = format_messages(spark, *messages)
    assert {key: row.problems for key, row in rows.items()} == {
        (1, 1): ["a: cyclic dependency", "b: cyclic dependency"],
        (2, 1): ["a: unknown dependency"],
        (3, 1): ["a: malformed arguments", "b: unknown tool", "c: $.city: required"],
        (4, 0): ["result without a call"],
        (4, 1): ["a: no result", "a: unknown dependency", "no id"],
        (4, 2): ["b: repeated id"],
        (4, 4): ["result without a call"],
    }
    assert rows[1, 1].call_ids == ["c", "a", "b"]
    assert json.loads(rows[3, 1].json)["tool_calls"][0]["arguments"] == "{broken"


def test_handles_nulls_and_duplicate_rows(spark):
    rows = format_messages(
        spark,
        *[make_message(1, 1, ("a", "{}")), make_tool_response(1, 2, "a")] * 2,
        make_message(1, 3, role="user", text=""),
        (1, 4, "assistant", None, [None], None),
        (None,) * 6,
        make_message(None, 1, ("a", "{}")),
        make_tool_response(None, 2, "a"),
    )
    assert {key: (row.copies, row.problems) for key, row in rows.items()} == {
        (1, 1): (2, []),
        (1, 3): (1, []),
        (1, 4): (1, ["no id", "unknown tool"]),
        (None, None): (1, ["no role"]),
        (None, 1): (1, ["a: no result"]),
        (None, 2): (1, ["result without a call"]),
    }
    assert (rows[1, 3].json, rows[None, None].json) == (
        '{"content":"","role":"user"}',
        "{}",
    )


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    result_df = format_tool_chats(make_df(spark, COLUMNS, []), TOOLS)
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    assert result_df.collect() == []


def test_validates_json_schema_keywords(spark):
    expected = {
        '{"city": "Oslo", "days": 7.0, "unit": 1.0, "stops": [{"at": null}, 5]}': [],
        '{"city": "Oslo", "days": null}': [],
        "[]": ["$: type"],
        '{"City": "Oslo"}': ["$.city: required", "$: additionalProperties"],
        '{"city": null, "days": "3"}': ["$.city: type", "$.days: type"],
        '{"city": "o", "days": 1.5}': [
            "$.city: pattern",
            "$.city: minLength",
            "$.days: type",
        ],
        '{"city": "Oslo", "days": 8, "unit": "1"}': [
            "$.days: exclusiveMaximum",
            "$.unit: enum",
        ],
        '{"city": "Oslo", "days": 0, "stops": {}}': [
            "$.days: minimum",
            "$.stops: type",
        ],
        '{"city": "Oslo", "stops": [{}, {}, {}]}': [
            "$.stops: maxItems",
            "$.stops[].at: required",
        ],
    }
    input_df = make_df(spark, "text string", [(text,) for text in expected]).coalesce(1)
    violations_df = input_df.select(
        schema_violations(F.parse_json("text"), FORECAST_SCHEMA).alias("found")
    )
    assert dict(zip(expected, values(violations_df, "found"))) == expected
    with pytest.raises(ValueError, match="oneOf"):
        schema_violations(F.col("text"), {"oneOf": []})
