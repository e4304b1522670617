"""Ordered row-level checks and table-level assertions. Uniqueness checks keep the first valid row per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from clientmart.functions.sql import case_when, literals, aliased_columns, struct
from clientmart.operators.joins import lookup_join

CRITICAL = "critical"
WARNING = "warning"

# Failure condition for uniqueness checks: an earlier row with the same key passes all checks.
IS_DUPLICATE_KEY = "_position > _claimed_at"


class DataQualityError(Exception):
    """Raised when data violates a rule that must hold before a table is published."""


@dataclass(frozen=True)
class Check:
    """A row-level data quality check. ``fails`` is the SQL condition that rejects a row; null counts as passing."""

    name: str
    severity: str
    fails: str
    message: str


def _passes_row_checks(checks: Sequence[Check]) -> str:
    conditions = [
        f"(({check.fails}) IS NOT TRUE)"
        for check in checks
        if check.fails != IS_DUPLICATE_KEY
    ]
    return " AND ".join(conditions) or "true"


def valid_rows(rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return the rows that pass all checks, ignoring uniqueness. The result may contain duplicate keys."""
    return rows.where(_passes_row_checks(checks))


def failing_rows(
    rows: DataFrame, checks: Sequence[Check], key: str, order: Sequence[str]
) -> DataFrame:
    """Return rejected rows with the ``dq_check``, ``severity`` and ``error_message`` of their first failing check.

    Duplicates are determined relative to each key's first valid row. Invalid rows before it report their own
    failure, and rows after it are duplicates unless they fail an earlier check. The first valid row is found with
    an aggregation rather than a window, and only duplicated keys are joined back, so no task has to hold all
    rows of a key.
    """
    rows_to_check = rows
    if any(check.fails == IS_DUPLICATE_KEY for check in checks):
        with_position = rows.selectExpr("*", f"{struct(order)} AS _position")
        first_valid_positions = (
            with_position.where(f"{key} IS NOT NULL")
            .groupBy(key)
            .agg(
                *aliased_columns(
                    _claimed_at=f"min(IF({_passes_row_checks(checks)}, _position, NULL))",
                    _copies="count(*)",
                )
            )
            .where("_copies > 1")
        )
        rows_to_check = lookup_join(with_position, first_valid_positions, [key])
    first_failure = case_when(
        {check.fails: str(index) for index, check in enumerate(checks)}
    )
    return (
        rows_to_check.selectExpr("*", f"{first_failure} AS _failure")
        .where("_failure IS NOT NULL")
        .selectExpr(
            *rows.columns,
            f"array({literals(check.name for check in checks)})[_failure] AS dq_check",
            f"array({literals(check.severity for check in checks)})[_failure] AS severity",
            f"array({literals(check.message for check in checks)})[_failure] AS error_message",
        )
    )


def raise_if_any(violations: DataFrame, message: str) -> None:
    """Raise ``DataQualityError`` with an example row if ``violations`` is not empty."""
    # Sorting scans all partitions in one job; first() alone would scan them incrementally in many small jobs.
    if example := violations.orderBy(violations.columns[0]).first():
        raise DataQualityError(f"{message}, for example {example.asDict()}.")


def verify_table(
    name: str, rows: DataFrame, key: Sequence[str], required: Sequence[str] = ()
) -> None:
    """Raise ``DataQualityError`` on duplicate keys, or on nulls in the key or ``required`` columns."""
    has_null = " OR ".join(f"{column} IS NULL" for column in (*key, *required))
    key_counts = rows.groupBy(*key).agg(
        *aliased_columns(copies="count(*)", incomplete=f"count_if({has_null})")
    )
    raise_if_any(
        key_counts.where("copies > 1 OR incomplete > 0"),
        f"{name} has a repeated key or an incomplete row",
    )
