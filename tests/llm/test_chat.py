"""Linking tool calls. All conversations are made up for the tests."""

import json
import random

import pyarrow as pa
import pytest

from tallyhouse.llm.chat import link_tool_calls, build_transcripts
from tallyhouse.llm.messages import (
    matches_schema,
    parse_message_entries,
    check_schema_supported,
)
from tests.llm.corpus import table
from tests.support.tables import to_tuples

MESSAGE_FIELDS = {"conv_id": pa.int64(), "turn": pa.int64()} | dict.fromkeys(
    ["role", "text", "kind", "place", "call_id"], pa.string()
)
ADD_TOOL_SCHEMA = {
    "type": "object",
    "properties": {"x": {"type": "integer", "minimum": 0}},
    "required": ["x"],
    "additionalProperties": False,
}
TOOLS = {"add": ADD_TOOL_SCHEMA}


def format_tool_call(call_id, x=1, name="add"):
    argument = {"$result": x} if isinstance(x, str) else x
    payload = {"name": name, "id": call_id, "arguments": {"x": argument}}
    return f"<tool_call>{json.dumps(payload)}</tool_call>"


def result(call_id, content="ok"):
    return json.dumps({"tool_call_id": call_id, "content": content})


CHAT_LOGS = {
    1: [
        ("user", "Sum up"),
        ("tool", result("c", "logged early")),
        (
            "assistant",
            "On it. "
            + format_tool_call("c", "b")
            + format_tool_call("b", "a")
            + format_tool_call("a"),
        ),
        ("tool", result("b")),
        ("tool", result("a")),
        ("assistant", format_tool_call("d", "c")),
        ("tool", result("d")),
    ],
    2: [
        (
            "assistant",
            format_tool_call("a", -1)
            + format_tool_call("b", "later")
            + format_tool_call("e", name="guess"),
        ),
        ("tool", result("a")),
        ("tool", result("a", "again")),
        ("tool", result("c")),
        ("assistant", format_tool_call("e") + format_tool_call("later")),
    ],
}
EDGE_CASE_ROWS = [
    (None, None, None, None),
    (None, 0, "user", ""),
    (3, 0, "user", "x" * 1_000_000),
    *[(3, 0, "system", "tied and repeated")] * 2,
]


@pytest.fixture(scope="module")
def linked(spark):
    rows = [
        (conv_id, turn, *message)
        for conv_id, log in CHAT_LOGS.items()
        for turn, message in enumerate(log)
    ]
    rows += [(4, turn, "user", str(turn)) for turn in range(1200)]
    return link_tool_calls(
        table(spark, MESSAGE_FIELDS, (rows + EDGE_CASE_ROWS)[::-1]), TOOLS
    )


def outline(linked_df, conv_id):
    rows = (
        linked_df.filter(linked_df.conv_id.eqNullSafe(conv_id))
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in rows] == list(range(len(rows)))
    bodies = [json.loads(row.body) for row in rows]
    labels = [
        b.get("tool_call_id") or b.get("tool_call", {}).get("id") or b["role"]
        for b in bodies
    ]
    return [
        " ".join([row.kind, str(label), *row.problems])
        for row, label in zip(rows, labels)
    ]


def test_orders_calls_after_dependencies_and_results_after_calls(linked):
    exchanges = [
        f"{kind} {call_id}" for call_id in "abcd" for kind in ("call", "result")
    ]
    assert outline(linked, 1) == ["prose user", "prose assistant", *exchanges]


def test_flags_invalid_entries_without_dropping_them(linked):
    assert outline(linked, 2) == [
        "call a invalid_arguments",
        "result a",
        "result a duplicate_result",
        "call b unresolved_reference unanswered",
        "call e unknown_tool unanswered",
        "result c orphan_result",
        "call e duplicate_id",
        "call later unanswered",
    ]


def test_handles_nulls_ties_and_duplicate_rows(linked):
    assert outline(linked, None) == ["prose user", "prose None missing_role"]
    assert outline(linked, 3) == ["prose system", "prose user"]


def test_serializes_long_conversation_whole_or_in_parts(linked):
    conversation_df = linked.filter("conv_id = 4")
    assert to_tuples(build_transcripts(conversation_df), "part", "n_entries") == [
        (0, 1200)
    ]
    parts = sorted(
        to_tuples(build_transcripts(conversation_df, 512), "part", "n_entries", "json")
    )
    assert [size for _, size, _ in parts] == [512, 512, 176]
    contents = [
        message["content"]
        for *_, text in parts
        for message in json.loads(text)["messages"]
    ]
    assert contents == [str(turn) for turn in range(1200)]


def test_keeps_call_and_result_in_same_part(linked):
    parts_df = build_transcripts(linked.filter("conv_id = 1"), max_exchanges=1).orderBy(
        "part"
    )
    assert to_tuples(parts_df, "n_entries", "n_calls") == [(1, 0)] * 2 + [(2, 1)] * 4


def test_random_logs_with_reused_ids_match_sequential_reference(spark):
    rng, rows, expected = random.Random(1), [], {}
    for conv_id in range(60):
        exchanges, latest_exchanges, pending_results = [], {}, {}
        for turn in range(400 if conv_id == 0 else 12):
            call_id, role = rng.choice("abc"), rng.choice(["user", "assistant", "tool"])
            text_by_role = {
                "assistant": format_tool_call(call_id, turn),
                "tool": result(call_id, turn),
            }
            rows.append((conv_id, turn, role, text_by_role.get(role, str(turn))))
            bodies = [
                entry.body for entry in parse_message_entries(*rows[-1][2:], TOOLS)
            ]
            if role == "tool" and call_id in latest_exchanges:
                latest_exchanges[call_id] += bodies
                continue
            exchanges.append(bodies)
            if role == "tool":
                pending_results.setdefault(call_id, []).append(bodies)
            elif role == "assistant":
                bodies += [
                    pending.pop() for pending in pending_results.pop(call_id, [])
                ]
                latest_exchanges[call_id] = bodies
        expected[conv_id] = '{"messages":[%s]}' % ",".join(sum(exchanges, []))
    transcripts_df = build_transcripts(
        link_tool_calls(table(spark, MESSAGE_FIELDS, rows), TOOLS)
    )
    assert dict(to_tuples(transcripts_df, "conv_id", "json")) == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        build_transcripts(
            link_tool_calls(table(spark, MESSAGE_FIELDS, []), TOOLS)
        ).count()
        == 0
    )


def test_equivalent_calls_serialize_identically():
    texts = [
        '<tool_call>{"id": 7, "name": "add", "arguments": {"y": "\\u00e9", "x": 1.0}}</tool_call>',
        '<tool_call>{"arguments": "{\\"x\\": 1, \\"y\\": \\"é\\"}", "name": "add", "id": "7"}',
    ]
    assert {
        parse_message_entries("assistant", text, TOOLS)[0].body for text in texts
    } == {
        '{"role":"assistant","tool_call":{"arguments":{"x":1,"y":"é"},"id":"7","name":"add"}}'
    }


def test_orders_calls_with_circular_references_last():
    entries = parse_message_entries(
        "assistant",
        format_tool_call("a", "b") + format_tool_call("b", "a") + format_tool_call("c"),
        TOOLS,
    )
    assert [(entry.call_id, *entry.problems) for entry in entries] == [
        ("c",),
        ("a", "circular_reference"),
        ("b", "circular_reference"),
    ]


@pytest.mark.parametrize(
    "broken",
    [
        "",
        "{",
        "[]",
        "7",
        '{"id": null, "name": "add"}',
        '{"id": 1, "name": "a", "arguments": NaN}',
    ],
)
def test_keeps_malformed_json_as_prose(broken):
    assert parse_message_entries("assistant", f"<tool_call>{broken}", TOOLS)[
        0
    ].problems == ["malformed_call"]
    assert parse_message_entries("tool", broken, TOOLS)[0].problems == [
        "malformed_result"
    ]


@pytest.mark.parametrize(
    "schema, good, bad",
    [
        (ADD_TOOL_SCHEMA, {"x": 0}, {"x": True}),
        (ADD_TOOL_SCHEMA, {"x": {"$result": "a"}}, {}),
        (ADD_TOOL_SCHEMA, {"x": 5}, {"x": 5, "y": 5}),
        ({"type": ["string", "null"], "maxLength": 2}, None, "abc"),
        ({"enum": [1, "a"]}, 1, True),
        ({"items": {"pattern": "^a"}, "minItems": 1}, ["ab", 3], ["ba"]),
        ({"anyOf": [{"type": "string"}, {"exclusiveMaximum": 1}]}, 0.5, 1),
        ({"oneOf": [{"type": "integer"}, {"minimum": 2}]}, 1, 3),
        ({"allOf": [{"multipleOf": 0.1}, {"not": {"const": 0}}]}, 0.3, 0),
        (
            {"items": {"$ref": "#/$defs/sum"}, "$defs": {"sum": ADD_TOOL_SCHEMA}},
            [{"x": 1}],
            [{"x": -1}],
        ),
        ({"items": {"$ref": "#"}, "uniqueItems": True}, [[1, True]], [[1, 1]]),
    ],
)
def test_validates_json_schema_keywords(schema, good, bad):
    check_schema_supported(schema)
    assert matches_schema(good, schema) and not matches_schema(bad, schema)


@pytest.mark.parametrize(
    "schema",
    [{"properties": {"x": {"contains": {}}}}, {"$ref": "other.json"}, {"items": [{}]}],
)
def test_rejects_unsupported_schema(spark, schema):
    with pytest.raises(ValueError):
        link_tool_calls(table(spark, MESSAGE_FIELDS, []), {"add": schema})
