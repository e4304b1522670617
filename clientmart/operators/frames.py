"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from clientmart.functions.sql import struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_by_hash(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Hash-partition by ``columns`` at the default parallelism. Partitioning is deterministic across task retries."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *columns)


def evaluate_once(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Prevent downstream filters from recomputing expensive ``columns``.

    Catalyst pushes a filter below a projection by inlining the projected expression at every reference, which
    doubles the cost of a scan that parses text. A single-row generator blocks predicate pushdown on its output
    columns without breaking whole-stage code generation.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.selectExpr(*other_columns, f"inline(array({struct(columns)}))")
