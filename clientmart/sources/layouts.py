"""Partition layouts for stored tables: by hash bucket of the lookup key, or by business date.

A table's partition count is derived from its input size on every full write and stays fixed across merges. Two
session settings control it: the input bytes per partition, and a minimum partition count for warehouses that start
small.

Buckets use the same hash as Spark's shuffle, and the bucket count is rounded up to a divisor or multiple of the shuffle
partition count. Rows just grouped by the key are then already clustered by bucket, which avoids a second shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clientmart.runtime import input_bytes, has_task_size_limit, get_shuffle_partitions
from clientmart.sources.registry import BUCKETED_TABLES, DATE_PARTITIONED_TABLES

PARTITION_BYTES_SETTING = "spark.clientmart.partitionBytes"
MIN_PARTITIONS_SETTING = "spark.clientmart.minPartitions"

_DEFAULT_PARTITION_BYTES = 2**30
_DEFAULT_MIN_PARTITIONS = 4
_MAX_BUCKETS_BY_SIZE = 8192
_SMALL_PARTITION_COUNT = 16
_PERIODS_PER_YEAR = {"day": 365, "week": 52, "month": 0}

_BUCKET_COLUMNS = {
    table: column for column, tables in BUCKETED_TABLES.items() for table in tables
}
_DATE_COLUMNS = {
    table: column
    for column, tables in DATE_PARTITIONED_TABLES.items()
    for table in tables
}


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning on ``column``: either a fixed number of hash ``buckets``, or one partition per calendar ``period``.

    Partition values are always non-negative integers. A period is identified by its first day, such as 20260601.
    """

    column: str
    buckets: int | None = None
    period: str | None = None

    @property
    def name(self) -> str:
        """The name of the partition column."""
        return f"{self.column}_{self.period or 'bucket'}"

    def partition_of(self, value_expr: str | None = None) -> str:
        """Return the SQL expression for the partition of ``value_expr``, which defaults to the layout's column."""
        value_expr = value_expr or self.column
        if self.buckets:
            return f"pmod(hash({value_expr}), {self.buckets})"
        period_start = (
            value_expr
            if self.period == "day"
            else f"trunc({value_expr}, '{self.period}')"
        )
        return f"greatest(0, year({period_start}) * 10000 + month({period_start}) * 100 + day({period_start}))"

    def follows_shuffle(self, spark: SparkSession, column: str | None) -> bool:
        """Return whether a shuffle on ``column`` gives each task either part of a single bucket or whole buckets."""
        if not self.buckets or column != self.column:
            return False
        smaller, larger = sorted([self.buckets, get_shuffle_partitions(spark)])
        return larger % smaller == 0

    def needs_shuffle(self, df: DataFrame, grouped_by: str | None) -> bool:
        """Return whether the rows must be shuffled by partition to avoid writing too many small files.

        With large input and few partitions, each task has enough rows to write its own file in every partition. A
        shuffle would only write all rows to disk again, at several times their Parquet size. For large input with a
        date layout, this triggers a Spark job to count the periods.
        """
        if self.follows_shuffle(df.sparkSession, grouped_by):
            return False
        return (
            not has_task_size_limit(df)
            or self._partition_count(df) > _SMALL_PARTITION_COUNT
        )

    def _partition_count(self, df: DataFrame) -> int:
        return (
            self.buckets
            or df.selectExpr(f"count(DISTINCT {self.partition_of()})").first()[0]
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the partition column."""
        return df.selectExpr("*", f"{self.partition_of()} AS {self.name}")


def _align_partition_count(shuffle_partitions: int, min_count: int) -> int:
    divisors = (
        count
        for count in range(max(1, min_count), shuffle_partitions)
        if shuffle_partitions % count == 0
    )
    return next(
        divisors, math.ceil(min_count / shuffle_partitions) * shuffle_partitions
    )


def get_target_partition_bytes(spark: SparkSession) -> int:
    """Return the target partition size in bytes."""
    return int(spark.conf.get(PARTITION_BYTES_SETTING, str(_DEFAULT_PARTITION_BYTES)))


def choose_layout(table: str, *inputs: DataFrame) -> PartitionLayout | None:
    """Choose a table's layout from its input size. Return None for unpartitioned tables (logs and small reports)."""
    if table not in _BUCKET_COLUMNS and table not in _DATE_COLUMNS:
        return None
    spark = inputs[0].sparkSession
    count_by_size = min(
        math.ceil(sum(map(input_bytes, inputs)) / get_target_partition_bytes(spark)),
        _MAX_BUCKETS_BY_SIZE,
    )
    min_count = int(
        spark.conf.get(MIN_PARTITIONS_SETTING, str(_DEFAULT_MIN_PARTITIONS))
    )
    if table in _BUCKET_COLUMNS:
        return PartitionLayout(
            _BUCKET_COLUMNS[table],
            buckets=max(
                _align_partition_count(get_shuffle_partitions(spark), count_by_size),
                min_count,
            ),
        )
    period = next(
        period
        for period, per_year in _PERIODS_PER_YEAR.items()
        if max(count_by_size, min_count) >= per_year
    )
    return PartitionLayout(_DATE_COLUMNS[table], period=period)


def is_layout_suitable(
    layout: PartitionLayout | None, table: str, df: DataFrame
) -> bool:
    """Return whether the layout has the data's recommended period, or its bucket count within a factor of two."""
    if layout is None:
        return True
    recommended = choose_layout(table, df) or layout
    return (
        1 / 2 < recommended.buckets / layout.buckets < 2
        if layout.buckets
        else recommended == layout
    )
