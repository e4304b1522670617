"""Running window aggregates that handle skewed keys.

A window partitioned by key sends all rows of a key to one task. ``Sequences`` first counts the rows per key, then
splits any number of hot keys into ordered blocks and evaluates the window per block. Each block is also aggregated
to a one-row summary. A second, small window over the summaries computes the contribution of the other blocks, which
is merged into each block's local result. The output is identical to that of a regular window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from clientmart.functions.sql import aliased_columns, struct
from clientmart.operators.frames import evaluate_once
from clientmart.operators.joins import lookup_join
from clientmart.runtime import materialize

MAX_WINDOW_ROWS_SETTING = "spark.clientmart.maxWindowRows"
_DEFAULT_MAX_WINDOW_ROWS = 250_000

_PRECEDING_WINDOW = "({partition} ORDER BY {ascending} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_FOLLOWING_WINDOW = "({partition} ORDER BY {descending} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a key's preceding or following rows, defined by three SQL templates."""

    value: str
    window: str
    block_summary: str
    merge: str


def previous(value: str) -> RunningAggregate:
    """Build an aggregate for the last non-null value in the preceding rows."""
    summary = "max_by({value}, IF({value} IS NULL, NULL, {position}))"
    return RunningAggregate(
        value,
        "last({value}, true) OVER " + _PRECEDING_WINDOW,
        summary,
        "coalesce({own}, {others})",
    )


def following(value: str) -> RunningAggregate:
    """Build an aggregate for the first non-null value in the following rows."""
    window = "lead({value}) IGNORE NULLS OVER ({partition} ORDER BY {ascending})"
    summary = "min_by({value}, IF({value} IS NULL, NULL, {position}))"
    return RunningAggregate(value, window, summary, "coalesce({own}, {others})")


def sum_before(value: str) -> RunningAggregate:
    """Build an aggregate for the sum over the preceding rows, defaulting to 0."""
    window = "coalesce(sum({value}) OVER " + _PRECEDING_WINDOW + ", 0)"
    return RunningAggregate(
        value, window, "sum({value})", "{own} + coalesce({others}, 0)"
    )


def max_before(value: str) -> RunningAggregate:
    """Build an aggregate for the maximum over the preceding rows."""
    return RunningAggregate(
        value,
        "max({value}) OVER " + _PRECEDING_WINDOW,
        "max({value})",
        "greatest({own}, {others})",
    )


def min_after(value: str) -> RunningAggregate:
    """Build an aggregate for the minimum over the following rows."""
    return RunningAggregate(
        value,
        "min({value}) OVER " + _FOLLOWING_WINDOW,
        "min({value})",
        "least({own}, {others})",
    )


def _window_expr(
    agg: RunningAggregate, value: str, keys: Sequence[str], order: Sequence[str]
) -> str:
    return agg.window.format(
        value=value,
        partition=f"PARTITION BY {', '.join(keys)}",
        ascending=", ".join(order),
        descending=", ".join(f"{column} DESC" for column in order),
    )


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned and ordered per key. Create with ``Sequences.of``; chained operations share a shuffle."""

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_cut: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        bulk: DataFrame | None = None,
    ) -> Sequences:
        """Count the rows per key (triggers a Spark job) and split keys that are too large for one task into blocks.

        ``order`` must be unique within a key; nulls sort first. If most rows come from a table that is cheaper to
        scan, pass it as ``bulk`` to count it instead of ``df``.
        """
        bulk = df if bulk is None else bulk
        max_rows = int(
            df.sparkSession.conf.get(
                MAX_WINDOW_ROWS_SETTING, str(_DEFAULT_MAX_WINDOW_ROWS)
            )
        )
        key_hash = f"xxhash64({', '.join(keys)})"
        hot_keys = (
            bulk.groupBy(*aliased_columns(_key_hash=key_hash))
            .count()
            .where(f"count > {max_rows}")
            .select("_key_hash")
        )
        if not hot_keys.orderBy("_key_hash").first():
            return cls(df, keys, order, is_cut=False)

        hashed, hot_keys = df.selectExpr("*", f"{key_hash} AS _key_hash"), materialize(
            hot_keys
        )
        skewed, non_skewed = (
            lookup_join(hashed, hot_keys, ["_key_hash"], how)
            for how in ("left_semi", "left_anti")
        )
        # Assign increasing IDs in sort order, then materialize so that retried tasks see the same blocks.
        blocks = skewed.orderBy(*keys, *order).selectExpr(
            "*", f"monotonically_increasing_id() DIV {max_rows} AS _block"
        )
        combined = (
            materialize(blocks)
            .unionByName(non_skewed.selectExpr("*", "-1L AS _block"))
            .select(*df.columns, "_block")
        )
        return cls(combined, keys, order, is_cut=True)

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame, including all columns added so far."""
        return self._rows.drop("_block") if self.is_cut else self._rows

    def where(self, condition: str) -> Sequences:
        """Filter rows by ``condition``. Subsequent aggregates use only the matching rows."""
        if not self.is_cut:
            return replace(self, _rows=self._rows.where(condition))
        # Catalyst's constraint propagation would expand a filter on n merged columns into 2**n variants.
        flagged = evaluate_once(
            self._rows.selectExpr("*", f"({condition}) AS _is_kept"), ["_is_kept"]
        )
        return replace(self, _rows=flagged.where("_is_kept").drop("_is_kept"))

    def with_running(self, **columns: RunningAggregate) -> Sequences:
        """Add a running aggregate column for each keyword argument."""
        partition_cols = [*self.keys, "_block"] if self.is_cut else self.keys
        window_exprs = [
            f"{_window_expr(agg, agg.value, partition_cols, self.order)} AS {name}"
            for name, agg in columns.items()
        ]
        result = self._rows.selectExpr("*", *window_exprs)
        if self.is_cut:
            merge_exprs = [
                f"{agg.merge.format(own=name, others=f'_rest_{name}')} AS {name}"
                for name, agg in columns.items()
            ]
            result = result.join(
                self._other_blocks(columns), partition_cols, "left"
            ).selectExpr(*self._rows.columns, *merge_exprs)
        return replace(self, _rows=result)

    def _other_blocks(self, columns: dict[str, RunningAggregate]) -> DataFrame:
        """For each block of a hot key, compute the other blocks' contribution to each aggregate."""
        sort_key = struct(self.order)
        summary_exprs = {
            name: agg.block_summary.format(value=f"({agg.value})", position=sort_key)
            for name, agg in columns.items()
        }
        window_exprs = [
            f"{_window_expr(agg, name, self.keys, ['_block'])} AS _rest_{name}"
            for name, agg in columns.items()
        ]
        summaries = (
            self._rows.where("_block >= 0")
            .groupBy(*self.keys, "_block")
            .agg(*aliased_columns(**summary_exprs))
        )
        return summaries.selectExpr(*self.keys, "_block", *window_exprs)
