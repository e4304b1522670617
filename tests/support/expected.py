"""Expected query results, computed without Spark from each query's SQL and Python's standard file parsers."""

from __future__ import annotations

import csv
import hashlib
import io
import json
from collections.abc import Sequence
from datetime import date
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from clientmart.functions.text import WHITE_SPACE
from clientmart.queries.statements import load_sql_statements
from clientmart.sources import registry
from clientmart.sources.registry import FILE_KEY, Source
from tests.support.compare import Record, collect_records

STATEMENTS = load_sql_statements()

# Columns that hold free-form text or values that vary between runs.
IGNORED_COLUMNS = (
    "run_id",
    "reconciliation_run_id",
    "raw_record",
    "error_message",
    "details",
    "message",
)


def _parse_strict_json(text: str) -> Any:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(
            text, parse_float=str, parse_int=str, parse_constant=reject_constant
        )
    except ValueError:
        return None


def parse_file(
    source: Source, content: str
) -> tuple[Sequence[str], list[Record | None]] | None:
    """Return a file's header and records, or None if it is unreadable. Malformed lines become None records."""
    if source.file_format == registry.CSV:
        header, *lines = [
            line for line in csv.reader(io.StringIO(content, newline="")) if line
        ] or [[]]
        padded = (line + [""] * len(header) for line in lines)
        return header, [
            {name: value or None for name, value in zip(header, line, strict=False)}
            for line in padded
        ]
    if source.file_format == registry.JSON_LINES:
        values = [
            _parse_strict_json(line)
            for line in content.split("\n")
            if line.strip(WHITE_SPACE)
        ]
        return source.columns, [
            value if isinstance(value, dict) else None for value in values
        ]
    values = _parse_strict_json(content)
    is_readable = isinstance(values, list) and all(
        isinstance(value, dict) for value in values
    )
    return (source.columns, values) if is_readable else None


def _get_row_key(row: Record, columns: Sequence[str] = FILE_KEY) -> tuple:
    return tuple(row[column] for column in columns)


def _select_columns(rows: Sequence[Record], columns: Sequence[str]) -> list[Record]:
    return [{column: row.get(column) for column in columns} for row in rows]
