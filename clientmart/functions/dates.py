"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: str) -> str:
    """Return the UTC date of the timestamp."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY}) AS INT))"


def ceil_to_date(timestamp: str) -> str:
    """Return the first date that starts (00:00 UTC) at or after the timestamp."""
    return f"date_add({utc_date(f'timestamp_micros(unix_micros({timestamp}) - 1)')}, 1)"


def start_of_day(day: str) -> str:
    """Return the timestamp at 00:00 UTC on the date."""
    return f"timestamp_seconds(unix_date({day}) * {_SECONDS_PER_DAY}L)"


def start_of_month(day: str) -> str:
    """Truncate the date to the first day of its month."""
    return f"trunc({day}, 'MONTH')"


def calendar_months_between(start: str, end: str) -> str:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"


def add_days(timestamp: str, days: int) -> str:
    """Add ``days`` to the timestamp, treating each day as exactly 24 hours."""
    return f"timestamp_micros(unix_micros({timestamp}) + {days * _SECONDS_PER_DAY * 1_000_000}L)"


def seconds_between(start: str, end: str) -> str:
    """Return the difference between two timestamps, truncated to whole seconds."""
    return f"((unix_micros({end}) - unix_micros({start})) DIV 1000000)"
