"""Helpers for composing Spark SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_NEEDS_ESCAPE = re.compile(r"['\\$]|[^\S ]")


def literal(value: str | date | datetime) -> str:
    """Format a string, date or timezone-aware datetime as a SQL literal."""
    if isinstance(value, datetime):
        return f"TIMESTAMP '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return (
        "'"
        + _NEEDS_ESCAPE.sub(lambda match: f"\\u{ord(match.group()):04x}", value)
        + "'"
    )


def literals(values: Iterable[str]) -> str:
    """Format values as comma-separated literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def case_when(branches: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a ``CASE`` expression from a mapping of conditions to results, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches.items()
    )
    return f"CASE {when_clauses} ELSE {otherwise} END"


def struct(columns: Iterable[str]) -> str:
    """Combine columns into a struct, which is compared field by field."""
    return f"struct({', '.join(columns)})"


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for ``select``, ``groupBy`` and ``agg``."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]
