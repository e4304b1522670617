"""Parse and serialize arbitrarily nested JSON. Uses the standard library unless it hits the recursion limit."""

from __future__ import annotations

import json
import re
from collections.abc import Generator, Iterator
from typing import Any

# A recursive function written as a generator: it yields its recursive calls and is sent their results.
RecursiveCall = Generator["Recursion", Any, Any]

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")


def run_trampoline(root_call: RecursiveCall) -> Any:
    """Run a generator-based recursive call on an explicit stack and return its result."""
    stack, result = [root_call], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as exc:
            stack.pop()
            result = exc.value
    return result


def iter_nested_values(value: Any) -> Iterator[Any]:
    """Yield a value and all values nested inside it."""
    stack = [value]
    while stack:
        yield (value := stack.pop())
        if isinstance(value, dict | list):
            stack += value.values() if isinstance(value, dict) else value


def _serialize_value(value: Any, parts: list[str]) -> RecursiveCall:
    if not isinstance(value, dict | list) or not value:
        parts.append(canonical_json(value))
        return
    is_object = isinstance(value, dict)
    opening, closing = "{}" if is_object else "[]"
    for index, key in enumerate(sorted(value) if is_object else range(len(value))):
        parts.append(
            ("," if index else opening)
            + (f"{canonical_json(key)}:" if is_object else "")
        )
        yield _serialize_value(value[key], parts)
    parts.append(closing)


def canonical_json(value: Any) -> str:
    """Serialize a value as compact JSON with sorted keys and minimal escaping."""
    try:
        return json.dumps(
            value,
            sort_keys=True,
            separators=(",", ":"),
            ensure_ascii=False,
            allow_nan=False,
        )
    except RecursionError:
        parts: list[str] = []
        run_trampoline(_serialize_value(value, parts))
        return "".join(parts)


def _parse_number(text: str) -> int | float:
    """Parse a float literal, normalizing whole numbers such as 2.0 and 2e0 to integers."""
    value = float(text)
    return int(value) if value.is_integer() and abs(value) < 2**53 else value


def _skip_symbol(symbol: str, text: str, pos: int) -> int:
    if not text.startswith(symbol, pos):
        raise ValueError(f"{symbol!r} is missing at {pos}")
    return _WHITESPACE_PATTERN.match(text, pos + len(symbol)).end()


def _parse_value(decoder: json.JSONDecoder, text: str, pos: int) -> RecursiveCall:
    if not text.startswith(("{", "["), pos):
        value, pos = decoder.raw_decode(text, pos)
        return value, _skip_symbol("", text, pos)
    is_object, members = text[pos] == "{", {}
    closing = "}" if is_object else "]"
    pos = _skip_symbol(text[pos], text, pos)
    while not text.startswith(closing, pos):
        key = len(members)
        pos = _skip_symbol("," if members else "", text, pos)
        if is_object:
            key, pos = yield _parse_value(decoder, text, pos)
            if not isinstance(key, str):
                raise ValueError(f"a key is no string before {pos}")
            pos = _skip_symbol(":", text, pos)
        members[key], pos = yield _parse_value(decoder, text, pos)
    return members if is_object else list(members.values()), _skip_symbol(
        closing, text, pos
    )


def parse_object_at(text: str, start: int = 0) -> tuple[dict[str, Any] | None, int]:
    """Parse the JSON object at ``start`` and return it with its end offset, including trailing whitespace.

    Returns ``(None, start)`` if there is no object at that offset, or if it can't be serialized as valid UTF-8 JSON.
    """
    decoder = json.JSONDecoder(parse_float=_parse_number)
    pos = _skip_symbol("", text, start)
    if not text.startswith("{", pos):
        return None, start
    try:
        try:
            value, end = decoder.raw_decode(text, pos)
        except RecursionError:
            value, end = run_trampoline(_parse_value(decoder, text, pos))
        canonical_json(value).encode()
    except ValueError:
        return None, start
    return value, _skip_symbol("", text, end)


def parse_object(text: str) -> dict[str, Any] | None:
    """Parse the entire text as a single JSON object, or return None if it isn't one."""
    value, end = parse_object_at(text)
    return value if end == len(text) else None
