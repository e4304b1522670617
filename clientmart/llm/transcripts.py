"""Build a transcript from a bounded chunk of turns, hash-joining tool results to their calls."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from typing import Any, NamedTuple

from clientmart.llm.schemas import Schema
from clientmart.llm.tool_calls import TurnEntry, parse_turn


class LoggedEntry(NamedTuple):
    """An entry with its turn number. ``tie`` is the tiebreaker for rows with the same turn number."""

    turn: int | None
    tie: int
    entry: TurnEntry

    @property
    def place(self) -> tuple[float, int, int, int]:
        """Sort key for the entry's position in the log. Null turns sort first."""
        return (
            -math.inf if self.turn is None else self.turn,
            self.tie,
            self.entry.wave,
            self.entry.step,
        )


def _validate_entry(
    record: LoggedEntry, call: LoggedEntry | None, result: LoggedEntry | None
) -> str | None:
    """Return the entry's validation error, if any, given the first call and first result with its call ID."""
    match record.entry.kind:
        case "call" if record != call:
            return "repeated_call"
        case "call" if result is None:
            return "missing_result"
        case "result" if call is None:
            return "result_without_call"
        case "result" if record != result:
            return "repeated_result"
        case "need" if call is None:
            return "unknown_dependency"
        case "need" if call.place > record.place:
            return "dependency_on_later_turn"
    return record.entry.problem


def build_transcript(
    turns: Iterable[Mapping[str, Any]],
    external_records: Iterable[LoggedEntry],
    tools: Mapping[str, Schema],
) -> dict[str, Any]:
    """Build the JSON ``transcript`` for ``turns``, along with its counts and validation ``problems``.

    ``external_records`` holds the calls and results that these turns reference in the rest of the conversation. A
    matched result is written after its call, so it may move into or out of this chunk.
    """
    records = [
        LoggedEntry(turn["turn"], turn["tie"], entry)
        for turn in turns
        for entry in parse_turn(turn["role"], turn["text"], tools)
    ]
    records.sort(
        key=lambda r: (
            r.place,
            r.entry.kind,
            r.entry.call_id or "",
            r.entry.problem or "",
        )
    )
    first_by_key: dict[tuple[str, str | None], LoggedEntry] = {}
    for record in sorted([*records, *external_records], key=lambda r: r.place):
        first_by_key.setdefault((record.entry.kind, record.entry.call_id), record)

    messages = []
    problems = []
    n_calls = 0
    n_linked = 0
    for record in dict.fromkeys(records):
        entry = record.entry
        call = first_by_key.get(("call", entry.call_id))
        result = first_by_key.get(("result", entry.call_id))
        n_calls += entry.kind == "call"
        if record == call and result:
            n_linked += 1
            messages.append(result.entry.json)
        elif entry.json and not (record == result and call):
            messages.append(entry.json)
        if problem := _validate_entry(record, call, result):
            problems.append((record.turn, entry.call_id, problem))
    return {
        "transcript": '{"messages":[' + ",".join(messages) + "]}",
        "n_messages": len(messages),
        "n_calls": n_calls,
        "n_linked": n_linked,
        "problems": problems,
    }
