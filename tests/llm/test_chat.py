"""Tests for chat transcript formatting. All conversation turns are synthetic."""

from __future__ import annotations

import json
import random
from collections import defaultdict

import pytest

from clientmart.llm import queries
from clientmart.llm.chat import format_chats
from clientmart.llm.documents import BROADCAST_ROWS_SETTING
from clientmart.llm.json_text import canonical_json, parse_object
from clientmart.llm.schemas import check_schema, schema_errors
from clientmart.llm.tool_calls import parse_turn
from clientmart.operators.sequences import MAX_WINDOW_ROWS_SETTING
from tests.llm.support import make_df, read_parquet_rows, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TOOLS = {
    "add": {
        "type": "object",
        "required": ["x"],
        "properties": {
            "x": {"type": "integer", "maximum": 9},
            "tags": {"type": "array", "items": {"type": "string", "pattern": "^#"}},
            "mode": {"enum": [1, "fast"]},
        },
        "additionalProperties": False,
    }
}
DEEPLY_NESTED_JSON = "[" * 50_000 + "]" * 50_000
TEXT_WITH_TOOL_TAGS = "docs say <tool_response> and </tool_response> or <tool_call> and </tool_call> wrap it"


def make_tool_call(call_id, x=1, name="add"):
    return f"<tool_call>{json.dumps({'name': name, 'id': call_id, 'arguments': {'x': x}})}</tool_call>"


def result(call_id, content="ok"):
    return json.dumps({"id": call_id, "content": content})


def summarize_transcript(row):
    def summarize_message(message):
        call_ids = [call["id"] for call in message.get("tool_calls", [])]
        return message.get("tool_call_id") or call_ids or message["content"]

    return [
        summarize_message(message) for message in json.loads(row.transcript)["messages"]
    ]


@pytest.fixture(scope="module")
def chats(spark):
    turns = [
        (1, 0, "user", "hi"),
        (1, 1, "tool", result("b")),
        (
            1,
            2,
            "assistant",
            "so "
            + make_tool_call("c", {"$result": "b"})
            + make_tool_call("b", {"$result": "a"})
            + make_tool_call("a")
            + make_tool_call("d"),
        ),
        (
            1,
            3,
            "tool",
            "".join(
                f"<tool_response>{result(call_id)}</tool_response>" for call_id in "dc"
            ),
        ),
        (1, 4, " Assistant", "done"),
        (1, 5, "tool", result("a")),
        (1, 5, "tool", result("a")),
        (
            2,
            0,
            "assistant",
            make_tool_call("a", 10)
            + make_tool_call("b", name="sub")
            + make_tool_call("c", {"$result": "c"}),
        ),
        (
            2,
            1,
            "assistant",
            make_tool_call("a")
            + make_tool_call("d", {"$result": "e"})
            + make_tool_call("f", {"$result": "z"})
            + "<tool_call>{",
        ),
        (2, 2, "assistant", make_tool_call("e")),
        *(
            (2, 3 + i, "tool", result(call_id, i))
            for i, call_id in enumerate("abcdeay")
        ),
        (2, 20, "tool", "no json"),
        (3, None, None, None),
        (3, 1, "user", "tie a"),
        (3, 1, "user", "tie b"),
        (3, 2, "user", make_tool_call("quoted") + '\x1f"é' * 100_000),
        (4, 0, "assistant", make_tool_call("a") + make_tool_call("b")),
        (4, 2000, "tool", f'{{"id": "a", "content": {DEEPLY_NESTED_JSON}}}'),
        (4, 4000, "tool", result("b", TEXT_WITH_TOOL_TAGS)),
        (None, 0, "user", "alone"),
        (None, 1, "user", "alone too"),
    ]
    return format_chats(
        with_conflicting_columns(make_df(spark, turns, TURNS_SCHEMA)), TOOLS
    ).collect()


def test_calls_are_ordered_and_followed_by_their_results(chats):
    (row,) = (row for row in chats if row.conv_id == 1)
    assert summarize_transcript(row) == [
        "hi",
        ["a", "d"],
        "a",
        "d",
        ["b"],
        "b",
        ["c"],
        "c",
        "done",
    ]
    assert (row.n_messages, row.n_calls, row.n_linked, row.valid) == (9, 4, 4, True)


def test_reports_all_validation_errors(chats):
    (row,) = (row for row in chats if row.conv_id == 2)
    assert not row.valid
    assert {tuple(problem) for problem in row.problems} == {
        (0, "a", "invalid_arguments: $.x is out of range"),
        (0, "b", "unknown_tool"),
        (0, "c", "dependency_cycle"),
        (1, "a", "repeated_call"),
        (1, "e", "dependency_on_later_turn"),
        (1, "z", "unknown_dependency"),
        (1, "f", "missing_result"),
        (1, None, "malformed_call"),
        (8, "a", "repeated_result"),
        (9, "y", "result_without_call"),
        (20, None, "malformed_result"),
    }


def test_handles_edge_case_rows_and_emits_canonical_json(chats):
    assert all(
        row.transcript == canonical_json(parse_object(row.transcript)) for row in chats
    )
    assert sorted(
        summarize_transcript(row) for row in chats if row.conv_id is None
    ) == [["alone"], ["alone too"]]
    (row,) = (row for row in chats if row.conv_id == 3)
    assert json.loads(row.transcript)["messages"][0] == {
        "content": "",
        "role": "unknown",
    }
    assert (row.n_messages, row.n_calls, row.valid) == (4, 0, True)


def test_handles_sparse_turn_numbers_and_deeply_nested_json(chats):
    (row,) = (row for row in chats if row.conv_id == 4)
    assert (row.section, row.n_linked, row.valid) == (0, 2, True)
    assert (
        DEEPLY_NESTED_JSON in row.transcript and TEXT_WITH_TOOL_TAGS in row.transcript
    )


def test_splits_long_conversation_and_links_calls_across_sections(spark):
    turns = [(1, 0, "assistant", make_tool_call("a")), (1, 99, "tool", result("a"))]
    turns += [(1, turn, "user", "more") for turn in range(1, 30)] + [
        (2, 0, "user", str(n)) for n in range(200)
    ]
    rows = format_chats(
        make_df(spark, turns, TURNS_SCHEMA), TOOLS, section_turns=10
    ).collect()
    assert (
        sum(row.n_messages for row in rows) == len(turns)
        and max(row.n_messages for row in rows) < 25
    )
    assert [summarize_transcript(row)[:2] for row in rows if row.n_linked] == [
        [["a"], "a"]
    ]
    assert format_chats(make_df(spark, [], TURNS_SCHEMA), TOOLS).count() == 0


def test_merged_sections_match_unsplit_conversation(spark, configure):
    rng = random.Random(3)

    def make_random_turn():
        first_id, second_id, dependency_id = rng.choices("abcdefgh", k=3)
        calls = make_tool_call(first_id, {"$result": dependency_id}) + make_tool_call(
            second_id, rng.randint(0, 12)
        )
        return rng.choice(
            [
                ("user", first_id),
                ("assistant", calls),
                ("tool", result(first_id, second_id)),
            ]
        )

    def collect_merged_sections(section_turns):
        conversations = defaultdict(lambda: ([], [], []))
        for row in (
            format_chats(turns_df, TOOLS, section_turns).sort("section").collect()
        ):
            messages, problems, linked = conversations[row.conv_id]
            messages += json.loads(row.transcript)["messages"]
            problems += row.problems
            linked += [True] * row.n_linked
        return conversations

    turns_df = make_df(
        spark,
        [
            (conv_id, turn, *make_random_turn())
            for conv_id in range(30)
            for turn in range(conv_id)
        ],
        TURNS_SCHEMA,
    )
    unsplit = collect_merged_sections(1024)
    configure({BROADCAST_ROWS_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1})
    assert collect_merged_sections(3) == unsplit and len(unsplit) == 29


def reference_messages(events):
    """Build a conversation's expected messages from its structured (role, content) events."""
    first_result_indices = {}
    for i, (role, content) in enumerate(events):
        if role == "tool":
            first_result_indices.setdefault(content["id"], i)
    call_ids = {
        call["id"]
        for role, content in events
        if role == "assistant"
        for call in content
    }

    def make_tool_message(i):
        return {
            "role": "tool",
            "tool_call_id": events[i][1]["id"],
            "content": events[i][1]["content"],
        }

    messages = []
    unlinked_results = dict(first_result_indices)
    for i, (role, content) in enumerate(events):
        if role == "user":
            messages.append({"role": role, "content": content})
        elif role == "tool" and not (
            content["id"] in call_ids and first_result_indices[content["id"]] == i
        ):
            messages.append(make_tool_message(i))
        pending_calls = content if role == "assistant" else []
        while pending_calls:
            unresolved_refs = [{"$result": call["id"]} for call in pending_calls]
            batch = [
                call
                for call in pending_calls
                if call["arguments"]["x"] not in unresolved_refs
            ] or pending_calls
            messages.append({"role": role, "content": "", "tool_calls": batch})
            messages += [
                make_tool_message(unlinked_results.pop(call["id"]))
                for call in batch
                if call["id"] in unlinked_results
            ]
            pending_calls = [call for call in pending_calls if call not in batch]
    return messages


def test_random_conversations_match_reference(spark, configure):
    rng, ids = random.Random(4), "abcdefghij"

    def make_random_event():
        values = [
            1,
            TEXT_WITH_TOOL_TAGS,
            *({"$result": dependency_id} for dependency_id in ids),
        ]
        calls = [
            {"id": call_id, "name": "add", "arguments": {"x": rng.choice(values)}}
            for call_id in rng.sample(ids, 4)
        ]
        tool_result = {
            "id": rng.choice(ids),
            "content": rng.choice([TEXT_WITH_TOOL_TAGS, rng.randrange(99)]),
        }
        return rng.choice(
            [
                ("user", rng.choice(ids)),
                ("assistant", calls),
                ("tool", tool_result),
                ("tool", tool_result),
            ]
        )

    def serialize_event(role, content):
        if role == "tool":
            return rng.choice(["{}", " <tool_response>\n{}\n</tool_response>"]).format(
                json.dumps(content)
            )
        return (
            content
            if role == "user"
            else "".join(
                f"<tool_call>{json.dumps(call)}</tool_call>" for call in content
            )
        )

    conversations = {
        conv_id: [make_random_event() for _ in range(conv_id)]
        for conv_id in range(1, 40)
    }
    turns = [
        (conv_id, turn, event[0], serialize_event(*event))
        for conv_id, events in conversations.items()
        for turn, event in zip(
            sorted(rng.sample(range(-(10**9), 10**9), conv_id)), events, strict=True
        )
    ]
    configure({MAX_WINDOW_ROWS_SETTING: 12})
    sections = defaultdict(list)
    for row in sorted(
        format_chats(
            make_df(spark, turns + turns[::3], TURNS_SCHEMA), TOOLS, section_turns=7
        ).collect()
    ):
        sections[row.conv_id].append(json.loads(row.transcript)["messages"])
    for conv_id, events in conversations.items():
        assert [
            message for section in sections[conv_id] for message in section
        ] == reference_messages(events)
        assert len(sections[conv_id]) <= -(-conv_id // 7)


def test_query_preserves_all_turns_in_order(spark, generated_dir):
    expected = defaultdict(list)
    for turn in sorted(
        read_parquet_rows(generated_dir, "conversations"), key=lambda turn: turn["turn"]
    ):
        expected[turn["conv_id"]].append(
            {"role": turn["role"], "content": turn["text"]}
        )
    rows = queries.chat_transcripts(spark, str(generated_dir)).collect()
    assert {
        row.conv_id: json.loads(row.transcript)["messages"] for row in rows
    } == expected


def test_turns_are_shuffled_once(spark, generated_dir):
    transcripts_df = format_chats(
        spark.read.parquet(str(generated_dir / "conversations.parquet")), TOOLS
    )
    assert (
        transcripts_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 1
    )


@pytest.mark.parametrize(
    ("arguments", "errors"),
    [
        ({"x": 1, "tags": ["#a"], "mode": 1}, []),
        ({"x": True}, ["$.x has the wrong type"]),
        ({"y": 1}, ["$.x is missing", "$.y is not expected"]),
        ({"x": 1, "tags": ["#a", "b"]}, ["$.tags[1] doesn't fit its pattern"]),
        ({"x": 1, "mode": True}, ["$.mode is none of the allowed values"]),
    ],
)
def test_schema_errors(arguments, errors):
    assert list(schema_errors(arguments, TOOLS["add"])) == errors


@pytest.mark.parametrize(
    ("schema", "fitting", "breaking"),
    [
        ({"minLength": 1, "maxLength": 2}, ["é😀", 123], ["", "abc"]),
        ({"anyOf": [{"type": "string"}, {"minimum": 3}]}, ["a", 3], [2]),
        ({"oneOf": [{"multipleOf": 2}, {"multipleOf": 0.3}]}, [4, 0.9], [6, 1]),
        (
            {
                "allOf": [{"exclusiveMinimum": 0}, {"exclusiveMaximum": 2}],
                "not": {"const": 1},
            },
            [0.5],
            [0, 1, 2],
        ),
        (
            {"prefixItems": [{"type": "null"}], "items": {"type": "integer"}},
            [[None, 1]],
            [[1], [None, None]],
        ),
        (
            {"minItems": 1, "maxItems": 2, "uniqueItems": True},
            [[1, True]],
            [[], [1, 2, 3], [{"a": 1}, {"a": 1}]],
        ),
        (
            {"patternProperties": {"^x": {"const": 1}}, "additionalProperties": False},
            [{"x1": 1}],
            [{"x": 2}, {"y": 1}],
        ),
        (
            {"minProperties": 1, "maxProperties": 1, "description": "one"},
            [{"a": 1}],
            [{}, {"a": 1, "b": 2}],
        ),
        (
            {
                "$defs": {"n": {"type": "array", "items": {"$ref": "#"}}},
                "$ref": "#/$defs/n",
            },
            [[[], [[]]]],
            [[[[1]]]],
        ),
    ],
)
def test_schema_keywords_accept_valid_and_reject_invalid_values(
    schema, fitting, breaking
):
    check_schema(schema)
    assert not any(schema_errors(value, schema) for value in fitting)
    assert all(schema_errors(value, schema) for value in breaking)


@pytest.mark.parametrize(
    "inner",
    [{"maxLenght": 3}, {"type": "text"}, {"$ref": "#/nowhere"}, {"items": [{}]}],
)
def test_rejects_unsupported_schema(spark, inner):
    with pytest.raises(ValueError):
        format_chats(
            make_df(spark, [], TURNS_SCHEMA),
            {"add": {"properties": {"x": {"anyOf": [inner]}}}},
        )


def test_tool_results_preserve_surrounding_text_and_extra_keys():
    error_result = json.dumps({"id": "a", "error": "boom", "role": "other"})
    text = f"before <tool_response>{error_result}</tool_response>\n<tool_response>{result('b')}</tool_response> after"
    assert [
        json.loads(entry.json)
        for entry in parse_turn("tool", text, TOOLS)
        if entry.json
    ] == [
        {"role": "tool", "content": "before "},
        {
            "role": "tool",
            "tool_call_id": "a",
            "content": None,
            "extra": {"error": "boom", "role": "other"},
        },
        {"role": "tool", "tool_call_id": "b", "content": "ok"},
        {"role": "tool", "content": " after"},
    ]


@pytest.mark.parametrize(
    "inner",
    ['{"b" : [1.0, {}], "a":"]"} ', "[ ]", "[1,]", "{1: 2}", '{"a" 1}', "[1 2]", "[}"],
)
def test_deeply_nested_json_parses_and_serializes_like_shallow_json(inner):
    prefix, suffix = '{"k":[' * 20_000, "]}" * 20_000
    shallow = parse_object(f'{{"k":{inner}}}')
    deep = parse_object(f'{prefix}{{"k":{inner}}}{suffix}')
    assert (deep and canonical_json(deep)) == (
        shallow and prefix + canonical_json(shallow) + suffix
    )


def test_equivalent_tool_calls_normalize_to_same_json():
    equivalent_call = '<tool_call> {"arguments": "{\\"x\\": 1.0}", "id": "\\u0061", "name": "add"} </tool_call>'
    assert list(parse_turn("assistant", equivalent_call, TOOLS)) == list(
        parse_turn("assistant", make_tool_call("a"), TOOLS)
    )


@pytest.mark.parametrize(
    "content", ["NaN", "1e999", '"\\ud800"', "[" * 50_000], ids=range(4)
)
def test_unserializable_result_is_flagged_as_malformed(content):
    entries = parse_turn("tool", f'{{"id": "a", "content": {content}}}', TOOLS)
    assert [entry.problem for entry in entries] == [None, "malformed_result"]
