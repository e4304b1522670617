"""Parse a conversation turn: extract its tool calls, order them by dependency and validate them.

An assistant calls tools with ``<tool_call>{"id": ..., "name": ..., "arguments": {...}}</tool_call>`` blocks. An
argument ``{"$result": "<id>"}`` references the result of another call. A turn with the role ``tool`` responds with
``{"id": ..., "content": ...}``, either as plain JSON or wrapped in one or more ``<tool_response>`` blocks.

A block's JSON is parsed before its closing tag is matched, so tags inside JSON strings are treated as plain text.
"""

from __future__ import annotations

import graphlib
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import Any, NamedTuple

from clientmart.llm.json_text import (
    canonical_json,
    iter_nested_values,
    parse_object_at,
    parse_object,
)
from clientmart.llm.schemas import Schema, is_reference, schema_errors

CALL_TAG = "<tool_call>"
_RESULT_TAG = "<tool_response>"


class TurnEntry(NamedTuple):
    """A parsed turn element: a ``message``, ``call``, ``result``, ``need`` (dependency on a result) or ``problem``.

    A turn's calls are grouped into topological levels (``wave``), each depending only on results from earlier levels.
    Step 0 of a level is its message, and the remaining steps are its calls.
    """

    kind: str
    wave: int = 0
    step: int = 0
    call_id: str | None = None
    json: str | None = None
    problem: str | None = None


def _split_tagged_blocks(text: str, tag: str) -> Iterator[tuple[str, dict[str, Any]]]:
    """Split text into (chunk, parsed JSON) pairs. Text outside tagged blocks is paired with an empty dict."""
    closing_tag = tag.replace("<", "</")
    consumed = 0
    tag_start = text.find(tag)
    while tag_start >= 0:
        value, end = parse_object_at(text, tag_start + len(tag))
        if value is not None and (
            end == len(text) or text.startswith(closing_tag, end)
        ):
            yield text[consumed:tag_start], {}
            consumed = end + len(closing_tag)
            yield text[tag_start:consumed], value
        tag_start = text.find(tag, max(consumed, tag_start + 1))
    yield text[consumed:], {}


def _parse_call(block: dict[str, Any]) -> dict[str, Any] | None:
    arguments = block.get("arguments", {})
    arguments = parse_object(arguments) if isinstance(arguments, str) else arguments
    if (
        isinstance(block.get("id"), str)
        and isinstance(block.get("name"), str)
        and isinstance(arguments, dict)
    ):
        return block | {"arguments": arguments}
    return None


def _topological_levels(
    dependencies: dict[int, set[int]],
) -> tuple[list[list[int]], list[int]]:
    """Group calls into topological levels. Calls in or downstream of a cycle are returned separately."""
    sorter = graphlib.TopologicalSorter(dependencies)
    with suppress(graphlib.CycleError):
        sorter.prepare()
    levels = []
    while ready := sorter.get_ready():
        levels.append(sorted(ready))
        sorter.done(*ready)
    return levels, sorted(
        dependencies.keys() - {index for level in levels for index in level}
    )


def _parse_call_entries(text: str, tools: Mapping[str, Schema]) -> Iterator[TurnEntry]:
    chunks = [
        (chunk, _parse_call(block))
        for chunk, block in _split_tagged_blocks(text, CALL_TAG)
    ]
    calls = [call for _, call in chunks if call]
    content = "".join(chunk for chunk, call in chunks if not call).strip()
    if CALL_TAG in content:
        yield TurnEntry("problem", problem="malformed_call")

    first_index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    internal_deps: dict[int, set[int]] = {index: set() for index in range(len(calls))}
    external_deps: dict[int, set[str]] = defaultdict(set)
    for index, call in enumerate(calls):
        for dep_id in (
            value["$result"]
            for value in iter_nested_values(call["arguments"])
            if is_reference(value)
        ):
            if dep_id in first_index_by_id:
                internal_deps[index].add(first_index_by_id[dep_id])
            else:
                external_deps[index].add(dep_id)

    levels, blocked = _topological_levels(internal_deps)
    yield from (
        TurnEntry("problem", call_id=calls[index]["id"], problem="dependency_cycle")
        for index in blocked
    )
    for level, call_indices in enumerate(
        [*levels, blocked] if blocked or not levels else levels
    ):
        message = {"role": "assistant", "content": "" if level else content}
        tool_calls_field = (
            {"tool_calls": [calls[index] for index in call_indices]}
            if call_indices
            else {}
        )
        yield TurnEntry(
            "message", level, json=canonical_json(message | tool_calls_field)
        )
        for step, index in enumerate(call_indices, start=1):
            call = calls[index]
            yield TurnEntry("call", level, step, call["id"])
            yield from (
                TurnEntry("need", level, step, dep_id)
                for dep_id in external_deps[index]
            )
            if call["name"] not in tools:
                yield TurnEntry("problem", call_id=call["id"], problem="unknown_tool")
            for error in schema_errors(call["arguments"], tools.get(call["name"], {})):
                yield TurnEntry(
                    "problem", call_id=call["id"], problem=f"invalid_arguments: {error}"
                )


def _parse_result_entries(text: str) -> Iterator[TurnEntry]:
    """Parse tool results, keeping any keys other than ``id`` and ``content`` under ``extra``."""
    chunks = (
        [(text, parsed)]
        if (parsed := parse_object(text))
        else list(_split_tagged_blocks(text, _RESULT_TAG))
    )
    for step, (chunk, result) in enumerate(chunks):
        if isinstance(result.get("id"), str):
            message = {
                "role": "tool",
                "tool_call_id": result["id"],
                "content": result.get("content"),
            }
            if extra := {
                key: value
                for key, value in result.items()
                if key not in ("id", "content")
            }:
                message["extra"] = extra
            yield TurnEntry(
                "result", step=step, call_id=result["id"], json=canonical_json(message)
            )
        elif chunk.strip() or len(chunks) == 1:
            yield TurnEntry(
                "message",
                step=step,
                json=canonical_json({"role": "tool", "content": chunk}),
            )
            yield TurnEntry("problem", problem="malformed_result")


def parse_turn(
    role: str, text: str, tools: Mapping[str, Schema]
) -> Iterator[TurnEntry]:
    """Parse a turn into entries. Text that can't be parsed as a call or result is kept as message content."""
    if role == "tool":
        yield from _parse_result_entries(text)
    elif role == "assistant" and CALL_TAG in text:
        yield from _parse_call_entries(text, tools)
    else:
        yield TurnEntry("message", json=canonical_json({"role": role, "content": text}))
