"""Build slowly changing dimension (SCD) Type 2 history and latest state from a change log.

In both cases, events are applied in sequence order, never in timestamp order, and a null attribute means
"unchanged".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clientmart.functions.sql import aliased_columns
from clientmart.operators.sequences import (
    Sequences,
    following,
    max_before,
    previous,
    sum_before,
)


def build_history(
    events: DataFrame,
    key: str,
    sequence_col: str,
    timestamp_col: str,
    attributes: Sequence[str],
    initial_state: DataFrame | None = None,
    name_changes: bool = False,
) -> DataFrame:
    """Build SCD Type 2 history, with a new version for every event that changes an attribute.

    ``initial_state`` holds each key's state before its first event. The result has the key, ``version_no``, the
    opening event's sequence number, the effective attribute values, ``effective_from``, ``effective_to`` (the next
    version's start) and ``is_current``. If ``name_changes`` is set, ``changed_attributes`` lists the attributes
    that changed in each version.
    """
    is_changed = {
        name: f"({name} IS NOT NULL AND NOT {name} <=> _before_{name})"
        for name in attributes
    }
    change_log = events.selectExpr(key, sequence_col, timestamp_col, *attributes)
    if initial_state is not None:
        change_log = change_log.union(
            initial_state.selectExpr(key, "NULL", timestamp_col, *attributes)
        )
    versions = (
        Sequences.of(change_log, [key], [sequence_col], bulk=events)
        .with_running(**{f"_before_{name}": previous(name) for name in attributes})
        .where(" OR ".join(is_changed.values()))
        .with_running(
            _earlier_versions=sum_before("1"), effective_to=following(timestamp_col)
        )
    )
    changed_names = ", ".join(
        f"IF({is_changed[name]}, '{name}', NULL)" for name in sorted(attributes)
    )
    return versions.rows.selectExpr(
        key,
        "_earlier_versions + 1 AS version_no",
        sequence_col,
        *(
            [f"concat_ws(',', {changed_names}) AS changed_attributes"]
            if name_changes
            else []
        ),
        *(f"coalesce({name}, _before_{name}) AS {name}" for name in attributes),
        f"{timestamp_col} AS effective_from",
        "effective_to",
        "int(effective_to IS NULL) AS is_current",
    )


def latest_state(
    events: DataFrame, key: str, sequence_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per key with the highest sequence number and the latest non-null value of each attribute.

    Partial aggregation reduces hot keys before the shuffle.
    """
    latest_exprs = {
        name: f"max_by({name}, IF({name} IS NULL, NULL, {sequence_col}))"
        for name in attributes
    }
    return events.groupBy(key).agg(
        *aliased_columns(**{sequence_col: f"max({sequence_col})"}, **latest_exprs)
    )


def find_broken_links(history: DataFrame, key: str) -> DataFrame:
    """Return each (key, ``version_no``) where history isn't contiguous or doesn't end in exactly one current row.

    Each row provides the start of its own version and, unless it is current, the start of the next. In a valid
    history, the two start times match for every version after the first.
    """
    boundaries = history.selectExpr(
        key,
        "is_current = int(effective_to IS NULL) AS is_flagged_right",
        "stack(2, version_no, effective_from, true, version_no + 1, effective_to, false)"
        " AS (version_no, start, is_own)",
    )
    is_valid = (
        "count_if(is_own) = 1 AND count_if(NOT is_own) = int(version_no > 1)"
        " AND min(start) = max(start) AND bool_and(is_flagged_right)"
    )
    return (
        boundaries.where("is_own OR start IS NOT NULL")
        .groupBy(key, "version_no")
        .agg(*aliased_columns(is_sound=is_valid))
        .where("is_sound IS NOT TRUE")
        .drop("is_sound")
    )


def count_period_defects(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the versions and the inverted, empty and overlapping periods for each key.

    Only positive-length periods count towards overlaps. Sorted by start, a period overlaps another if and only if
    an earlier one is still open, the next one starts before it ends, or another has the same start. This avoids
    a pairwise comparison.
    """
    max_micros = 2**63 - 1
    periods = history.selectExpr(
        *keys,
        "unix_micros(effective_from) AS start",
        f"coalesce(unix_micros(effective_to), {max_micros}L) AS end",
    )
    distinct_periods = periods.groupBy(*keys, "start", "end").agg(
        *aliased_columns(copies="count(*)")
    )
    windowed = Sequences.of(distinct_periods, keys, ["start", "end"]).with_running(
        open_until=max_before("IF(end > start, end, NULL)"),
        next_start=following("IF(end > start, start, NULL)"),
    )
    overlaps = "end > start AND (copies > 1 OR open_until > start OR next_start < end)"
    return windowed.rows.groupBy(*keys).agg(
        *aliased_columns(
            version_count="sum(copies)",
            inverted_count="sum(IF(end < start, copies, 0))",
            empty_count="sum(IF(end = start, copies, 0))",
            overlap_count=f"sum(IF({overlaps}, copies, 0))",
        )
    )
