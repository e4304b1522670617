"""Top-N selection and deduplication by key.

Filtering on ``row_number`` with a small constant makes Spark apply the limit in every map task before the
shuffle (``WindowGroupLimit ... Partial`` in the plan). Deduplicating a key with a billion rows therefore shuffles
only one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by ``order``, with a 1-based rank in ``rank_col``."""
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}) AS {rank_col}"
    return rows.selectExpr("*", rank_expr).where(f"{rank_col} <= {n}")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by the ``order`` columns."""
    return top_n_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key, sorted by the ``order`` columns."""
    return first_per_key(rows, keys, [f"{column} DESC" for column in order])
