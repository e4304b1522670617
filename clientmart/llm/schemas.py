"""JSON Schema validation for tool call arguments."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterator, Mapping
from fractions import Fraction
from functools import reduce
from typing import Any

from clientmart.llm.json_text import RecursiveCall, canonical_json, run_trampoline

Schema = Mapping[str, Any] | bool

# JSON Schema types mapped to the Python types that ``json`` parses them into.
_TYPES = {
    "object": (dict,),
    "array": (list,),
    "string": (str,),
    "integer": (int,),
    "number": (int, float),
    "boolean": (bool,),
    "null": (type(None),),
}

# Supported JSON Schema keywords, grouped by the kind of value they take.
_BOUNDS = {
    "minimum": operator.ge,
    "maximum": operator.le,
    "exclusiveMinimum": operator.gt,
    "exclusiveMaximum": operator.lt,
}
_SIZE_KEYWORDS = {
    str: ("minLength", "maxLength"),
    list: ("minItems", "maxItems"),
    dict: ("minProperties", "maxProperties"),
}
_OTHER_VALIDATION_KEYWORDS = (
    "type",
    "enum",
    "const",
    "multipleOf",
    "pattern",
    "uniqueItems",
    "required",
    "$ref",
)
_SUBSCHEMA_KEYWORDS = ("items", "additionalProperties", "not")
_SUBSCHEMA_LIST_KEYWORDS = ("prefixItems", "allOf", "anyOf", "oneOf")
_SUBSCHEMA_MAP_KEYWORDS = ("properties", "patternProperties", "$defs", "definitions")
_ANNOTATIONS = (
    "$schema",
    "$id",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "deprecated",
    "format",
)
_KEYWORDS = set(_BOUNDS).union(
    *_SIZE_KEYWORDS.values(),
    _OTHER_VALIDATION_KEYWORDS,
    _SUBSCHEMA_KEYWORDS,
    _SUBSCHEMA_LIST_KEYWORDS,
    _SUBSCHEMA_MAP_KEYWORDS,
    _ANNOTATIONS,
)


def is_reference(value: Any) -> bool:
    """Return whether an argument is a reference to another call's result."""
    return (
        isinstance(value, dict)
        and value.keys() == {"$result"}
        and isinstance(value["$result"], str)
    )


def _resolve_ref(pointer: str, root: Schema) -> Schema:
    try:
        return reduce(operator.getitem, pointer.split("/"), {"#": root})
    except (KeyError, TypeError):
        raise ValueError(f"{pointer} points at no part of its schema") from None


def check_schema(schema: Schema, root: Schema | None = None) -> None:
    """Raise ``ValueError`` for an invalid schema or unsupported keywords, as ignoring them would admit bad arguments."""
    if isinstance(schema, bool):
        return
    if not isinstance(schema, Mapping):
        raise ValueError(f"{schema!r} is no schema")
    if unknown := (schema.keys() - _KEYWORDS) | (
        set(_type_names(schema)) - _TYPES.keys()
    ):
        raise ValueError(
            f"a schema has unknown keywords or types: {', '.join(sorted(unknown))}"
        )
    root = root or schema
    _resolve_ref(schema.get("$ref", "#"), root)
    direct_subschemas = (
        schema[keyword] for keyword in _SUBSCHEMA_KEYWORDS if keyword in schema
    )
    list_subschemas = (
        subschema
        for keyword in _SUBSCHEMA_LIST_KEYWORDS
        for subschema in schema.get(keyword, ())
    )
    map_subschemas = (
        subschema
        for keyword in _SUBSCHEMA_MAP_KEYWORDS
        for subschema in schema.get(keyword, {}).values()
    )
    for subschema in (*direct_subschemas, *list_subschemas, *map_subschemas):
        check_schema(subschema, root)


def _type_names(schema: Schema) -> list[str]:
    names = schema.get("type", list(_TYPES))
    return [names] if isinstance(names, str) else names


def _scalar_keyword_errors(value: Any, schema: Schema) -> Iterator[str]:
    """Yield validation errors for keywords that do not contain subschemas."""
    for allowed in (
        schema.get("enum"),
        [schema["const"]] if "const" in schema else None,
    ):
        if allowed is not None and canonical_json(value) not in map(
            canonical_json, allowed
        ):
            yield "is none of the allowed values"
    if type(value) in _TYPES["number"]:
        if not all(
            compare(value, schema[keyword])
            for keyword, compare in _BOUNDS.items()
            if keyword in schema
        ):
            yield "is out of range"
        if "multipleOf" in schema and Fraction(str(value)) % Fraction(
            str(schema["multipleOf"])
        ):
            yield f"is no multiple of {schema['multipleOf']}"
    if type(value) in _SIZE_KEYWORDS:
        min_size, max_size = (
            schema.get(keyword, len(value)) for keyword in _SIZE_KEYWORDS[type(value)]
        )
        if not min_size <= len(value) <= max_size:
            yield "is too short" if len(value) < min_size else "is too long"
    if isinstance(value, str) and not re.search(schema.get("pattern", ""), value):
        yield "doesn't fit its pattern"
    if (
        isinstance(value, list)
        and schema.get("uniqueItems")
        and len(set(map(canonical_json, value))) < len(value)
    ):
        yield "has repeated items"


def _iter_children(
    value: Any, schema: Schema, path: str
) -> Iterator[tuple[Any, Schema, str]]:
    """Yield ``(child, subschema, path)`` for each array item or object property, once per applicable subschema."""
    if isinstance(value, list):
        prefix_schemas = dict(enumerate(schema.get("prefixItems", ())))
        for index, item in enumerate(value):
            yield item, prefix_schemas.get(
                index, schema.get("items", True)
            ), f"{path}[{index}]"
    elif isinstance(value, dict):
        for name, item in value.items():
            subschemas = [
                subschema
                for pattern, subschema in schema.get("patternProperties", {}).items()
                if re.search(pattern, name)
            ]
            subschemas += (
                [schema["properties"][name]]
                if name in schema.get("properties", ())
                else []
            )
            for subschema in subschemas or [schema.get("additionalProperties", True)]:
                yield item, subschema, f"{path}.{name}"


def _collect_errors(
    value: Any,
    schema: Schema,
    path: str,
    root: Schema,
    visited_refs: tuple[str, ...] = (),
) -> RecursiveCall:
    if schema is False:
        return [f"{path} is not expected"]
    if schema is True or is_reference(value):
        return []
    if not any(type(value) in _TYPES[name] for name in _type_names(schema)):
        return [f"{path} has the wrong type"]
    errors = [f"{path} {message}" for message in _scalar_keyword_errors(value, schema)]
    if isinstance(value, dict):
        errors += [
            f"{path}.{name} is missing"
            for name in schema.get("required", ())
            if name not in value
        ]
    for child in _iter_children(value, schema, path):
        errors += yield _collect_errors(*child, root)

    if "$ref" in schema and schema["$ref"] not in visited_refs:
        errors += yield _collect_errors(
            value,
            _resolve_ref(schema["$ref"], root),
            path,
            root,
            (*visited_refs, schema["$ref"]),
        )
    for subschema in schema.get("allOf", ()):
        errors += yield _collect_errors(value, subschema, path, root, visited_refs)
    for keyword in sorted(schema.keys() & {"anyOf", "oneOf"}):
        n_matches = 0
        for alternative in schema[keyword]:
            n_matches += not (
                yield _collect_errors(value, alternative, path, root, visited_refs)
            )
        if not n_matches or (n_matches > 1 and keyword == "oneOf"):
            errors.append(
                f"{path} fits {'several' if n_matches else 'none'} of its alternatives"
            )
    if "not" in schema and not (
        yield _collect_errors(value, schema["not"], path, root, visited_refs)
    ):
        errors.append(f"{path} is ruled out")
    return errors


def schema_errors(value: Any, schema: Schema) -> list[str]:
    """Return validation errors against a schema accepted by ``check_schema``. Call result references match any type."""
    return run_trampoline(_collect_errors(value, schema, "$", schema))
