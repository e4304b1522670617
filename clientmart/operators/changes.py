"""Row-level diff between two snapshots of a table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from clientmart.functions.sql import case_when, aliased_columns, struct
from clientmart.operators.sieves import (
    key_hash_expr,
    flag_bloom_matches,
    build_bloom_filter,
)
from clientmart.runtime import is_large, materialize


@dataclass(frozen=True)
class ChangeSet:
    """Row-level changes to a table with no duplicate rows. ``_step`` is 1 for an insert and -1 for a delete."""

    steps: DataFrame

    @property
    def added(self) -> DataFrame:
        """The inserted rows."""
        return self.steps.where("_step > 0").drop("_step")

    @property
    def removed(self) -> DataFrame:
        """The deleted rows."""
        return self.steps.where("_step < 0").drop("_step")


def net_changes(changes: DataFrame) -> DataFrame:
    """Collapse consecutive change sets into one. An insert and a delete of the same row cancel out."""
    return (
        changes.groupBy(*changes.drop("_step").columns)
        .agg(*aliased_columns(_step="sum(_step)"))
        .where("_step != 0")
    )


def compare(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key in either snapshot, with the non-key columns in ``before`` and ``after`` structs.

    ``change_type`` is ``inserted``, ``removed``, ``updated`` or ``unchanged``. Value comparison is null-safe.
    """
    values = struct(column for column in after.columns if column not in keys)
    change_type = case_when(
        {
            "before IS NULL": "'inserted'",
            "after IS NULL": "'removed'",
            "before <=> after": "'unchanged'",
        },
        "'updated'",
    )
    return (
        before.selectExpr(*keys, f"{values} AS before")
        .join(after.selectExpr(*keys, f"{values} AS after"), list(keys), "full")
        .selectExpr("*", f"{change_type} AS change_type")
    )


def _drop_unchanged_rows(
    before: DataFrame, after: DataFrame, key: str
) -> tuple[DataFrame, ...]:
    """Prune keys whose single row has the same 64-bit hash in both snapshots, shuffling only the hashes."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = key_hash_expr(*(f"{name}, {name} IS NULL" for name in after.columns))
    hash_exprs = [
        f"{key_hash_expr(key)} AS number",
        f"IF({key} IS NULL, NULL, {row_hash}) AS content",
    ]
    hashes = before.selectExpr(*hash_exprs, "-1 AS step").union(
        after.selectExpr(*hash_exprs, "1")
    )
    compared = hashes.groupBy("number").agg(
        *aliased_columns(
            is_equal="count(*) = 2 AND sum(step) = 0 AND min(content) = max(content)"
        )
    )
    bloom_filter = materialize(
        build_bloom_filter(compared.where("is_equal IS NOT TRUE").select("number"))
    )
    flagged_dfs = (
        flag_bloom_matches(df, bloom_filter, key_hash_expr(key), "_may_differ")
        for df in (before, after)
    )
    return tuple(df.where("_may_differ").drop("_may_differ") for df in flagged_dfs)


def changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return each changed key as ``business_key``, with its ``change_type`` and, for updates, ``changed_columns``."""
    if is_large(before) and before.dtypes == after.dtypes:
        before, after = _drop_unchanged_rows(before, after, key)
    changed_names = ", ".join(
        f"IF(before.{name} <=> after.{name}, NULL, '{name}')"
        for name in sorted(after.drop(key).columns)
    )
    return (
        compare(before, after, [key])
        .where("change_type != 'unchanged'")
        .selectExpr(
            f"string({key}) AS business_key",
            "change_type",
            f"IF(change_type = 'updated', concat_ws(',', {changed_names}), NULL) AS changed_columns",
        )
    )
