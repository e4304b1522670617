"""Strict parsing of cleaned strings. Malformed input returns null instead of raising an error.

Spark's casts are lenient (``7.5d``, ``NaN`` and ``2026-3`` are all accepted), so each cast is guarded by a regex
for the only format that sources are allowed to use.
"""

from __future__ import annotations

_DECIMAL_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
_INTEGER_PATTERN = r"[+-]?\d++"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_UTC_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T\d\d:\d\d:[0-5]\dZ"


def _cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    return rf"IF({text} RLIKE r'\A{pattern}\z', try_cast({text} AS {data_type}), NULL)"


def as_number(text: str) -> str:
    """Parse a finite number with an optional sign, decimal point and exponent as a double."""
    return f"nullif(nullif({_cast_if_matches(text, _DECIMAL_PATTERN, 'DOUBLE')}, double('inf')), double('-inf'))"


def as_int(text: str) -> str:
    """Parse a 32-bit integer with an optional sign."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "INT")


def as_bigint(text: str) -> str:
    """Parse a 64-bit integer with an optional sign."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "BIGINT")


def as_date(text: str) -> str:
    """Parse a valid date in the exact format ``YYYY-MM-DD``."""
    return _cast_if_matches(text, _DATE_PATTERN, "DATE")


def as_timestamp(text: str) -> str:
    """Parse a valid timestamp in the exact format ``YYYY-MM-DDThh:mm:ssZ``."""
    return _cast_if_matches(text, _UTC_TIMESTAMP_PATTERN, "TIMESTAMP")
