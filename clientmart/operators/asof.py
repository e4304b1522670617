"""Point-in-time (as-of) joins against a versioned history, at daily granularity.

The version in effect at a given time is the highest ``version_no`` that starts at or before it. This rule needs no
end times, so it is unambiguous even when backdated events leave overlapping or inverted validity periods.

Both sides are aggregated by day before any window function runs. Each window partition therefore holds only a few
rows per day, however many facts and versions its key has, and facts are never joined to every version of their key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from clientmart.functions.dates import ceil_to_date
from clientmart.functions.sql import aliased_columns, struct
from clientmart.operators.frames import union_all
from clientmart.operators.joins import lookup_join


def asof_join_daily(
    daily: DataFrame,
    history: DataFrame,
    key: str,
    date_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``version_no`` and ``columns`` as of 00:00 UTC to rows that are already aggregated by key and day."""
    version_starts = history.groupBy(
        key, *aliased_columns(**{date_col: ceil_to_date("effective_from")})
    ).agg(*aliased_columns(_version=f"max({struct(['version_no', *columns])})"))
    return (
        union_all([daily, version_starts])
        .selectExpr(
            "*",
            f"max(_version) OVER (PARTITION BY {key} ORDER BY {date_col}) AS _in_force",
        )
        .where("_version IS NULL")
        .selectExpr(*daily.columns, "_in_force.*")
    )


def asof_join_facts(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    date_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``version_no`` and ``columns`` to each fact as of 00:00 UTC on ``date_col``; null before the first version."""
    key_dates = facts.select(key, date_col).distinct()
    return lookup_join(
        facts,
        asof_join_daily(key_dates, history, key, date_col, columns),
        [key, date_col],
    )


def merge_history_spans(
    histories: Mapping[str, DataFrame], key: str, period_expr: str
) -> DataFrame:
    """Merge several histories into spans of reporting periods during which none of them changes.

    ``period_expr`` maps ``effective_from`` to the first reporting date on which the version applies. The result has
    the key, ``span_start``, ``span_end`` (exclusive; null for the last span) and a struct column named after each
    history that holds the version in effect.
    """
    version_starts = []
    for name, history in histories.items():
        value_cols = [
            column
            for column in history.columns
            if column not in (key, "version_no", "effective_from")
        ]
        version_starts.append(
            history.selectExpr(
                key,
                f"{period_expr} AS span_start",
                f"{struct(['version_no', *value_cols])} AS {name}",
            )
        )
    over_clause = f"OVER (PARTITION BY {key} ORDER BY span_start)"
    return (
        union_all(version_starts)
        .groupBy(key, "span_start")
        .agg(*aliased_columns(**{name: f"max({name})" for name in histories}))
        .selectExpr(
            key,
            "span_start",
            f"lead(span_start) {over_clause} AS span_end",
            *(f"max({name}) {over_clause} AS {name}" for name in histories),
        )
    )
