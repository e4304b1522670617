"""Helpers for building and checking small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientmart.llm.batches import arrow_schema

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "words",
    "spans",
    "kept",
    "count",
    "row",
    "rank",
    "n_words",
    "node",
    "carried",
    "first",
    "a.b",
)


def make_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    pa_schema = arrow_schema(schema)
    records = [dict(zip(pa_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa_schema)).repartition(
        3
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(tuple(row) for row in df.collect())


def read_parquet_rows(folder: Path, table: str) -> list[dict[str, Any]]:
    return pq.read_table(folder / f"{table}.parquet").to_pylist()


def duckdb_row_counts(query: str, folder: Path, table: str) -> Counter:
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(folder / f"{table}.parquet"))
        return Counter(connection.sql(query).fetchall())


def random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(count)
    ]


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "InArrow"))
