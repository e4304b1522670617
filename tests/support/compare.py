"""Helpers for comparing tables as multisets of rows, ignoring row order."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Iterable
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame

Record = dict[str, Any]


def collect_records(rows: DataFrame | Iterable[Record]) -> list[Record]:
    """Collect rows as dictionaries, converting timezone-aware timestamps to naive UTC."""

    def to_naive_utc(value: Any) -> Any:
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    records = rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else rows
    return [
        {name: to_naive_utc(value) for name, value in row.items()} for row in records
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns or SQL expressions as sorted tuples, with nulls first."""
    values = [tuple(row.values()) for row in collect_records(df.selectExpr(*columns))]
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | Iterable[Record],
    expected: DataFrame | Iterable[Record],
    ignore: Collection[str] = (),
) -> None:
    """Assert that both inputs hold the same multiset of rows. Doubles use a relative tolerance of 1e-12."""

    def to_multiset(rows: DataFrame | Iterable[Record]) -> Counter:
        return Counter(
            tuple((name, row[name]) for name in sorted(row) if name not in ignore)
            for row in collect_records(rows)
        )

    def non_float_key(row: tuple) -> str:
        return str([item for item in row if not isinstance(item[1], float)])

    def is_close(row: tuple, other: tuple) -> bool:
        float_pairs = (
            (a, b)
            for (_, a), (_, b) in zip(row, other, strict=True)
            if isinstance(a, float)
        )
        return non_float_key(row) == non_float_key(other) and all(
            math.isclose(a, b, rel_tol=1e-12) for a, b in float_pairs
        )

    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected, missing = (
        sorted(diff.elements(), key=non_float_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    if len(unexpected) != len(missing) or not all(map(is_close, unexpected, missing)):
        raise AssertionError(
            f"{len(unexpected)} surplus rows: {unexpected[:2]}\n{len(missing)} missing rows: {missing[:2]}"
        )
