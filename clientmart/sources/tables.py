"""Plain partitioned Parquet tables: ``<table>/load_id=<id>/<partition column>=<number>/``.

Each write creates a new load with ``partitionBy``, and a table is a set of partition folders. Spark reads them in one
scan and handles partition pruning: static for date ranges, and dynamic for joins with a set of keys.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from clientmart.functions.sql import literal
from clientmart.operators.joins import semi_join_keys
from clientmart.operators.sieves import prefilter_by_keys
from clientmart.runtime import MaterializedResult, MetricsObserver
from clientmart.sources.files import TemporaryFolder, without_globbing
from clientmart.sources.layouts import PartitionLayout

LOAD_COLUMN = "load_id"

# The only partition of a table without a layout.
DEFAULT_PARTITION = 0


@dataclass(frozen=True)
class Table:
    """Metadata for a Parquet table. ``loads`` maps each load folder to those of its partitions that are in the table.

    ``adopted`` folders were written externally. They are unpartitioned and never modified.
    """

    schema: StructType
    layout: PartitionLayout | None = None
    loads: Mapping[str, tuple[int, ...]] = field(default_factory=dict)
    adopted: tuple[str, ...] = ()

    @property
    def is_empty(self) -> bool:
        """Whether the table has no loads or adopted folders."""
        return not (self.loads or self.adopted)

    @property
    def partition_columns(self) -> list[str]:
        """The partition columns that ``scan`` derives from folder names."""
        return [LOAD_COLUMN, self.layout.name] if self.layout else [LOAD_COLUMN]

    @property
    def partition_of_row(self) -> str:
        """The SQL expression for a row's partition value."""
        return self.layout.partition_of() if self.layout else str(DEFAULT_PARTITION)

    @property
    def base_folder(self) -> str:
        """The parent folder of all loads."""
        return next(iter(self.loads)).rpartition("/")[0]

    @property
    def folders(self) -> list[str]:
        """The paths of the partition folders."""
        return [
            self._folder(load_path, partition)
            for load_path, partitions in self.loads.items()
            for partition in partitions
        ]

    def _folder(self, load_path: str, partition: int) -> str:
        return (
            f"{load_path}/{self.layout.name}={partition}" if self.layout else load_path
        )

    def _with_loads(self, loads: Mapping[str, list[int]]) -> Table:
        return replace(
            self,
            loads={
                load_path: tuple(partitions)
                for load_path, partitions in loads.items()
                if partitions
            },
        )

    def only(self, partitions: Collection[int]) -> Table:
        """Return a copy of the table restricted to the given partitions."""
        return self._with_loads(
            {
                load_path: [p for p in existing if p in partitions]
                for load_path, existing in self.loads.items()
            }
        )

    def without(self, partitions: Collection[int]) -> Table:
        """Return a copy of the table excluding the given partitions."""
        return self._with_loads(
            {
                load_path: [p for p in existing if p not in partitions]
                for load_path, existing in self.loads.items()
            }
        )

    def plus(self, other: Table) -> Table:
        """Return a copy of the table that adds the loads of ``other`` and uses its layout."""
        return replace(self, layout=other.layout, loads={**self.loads, **other.loads})

    @property
    def load_names(self) -> list[str]:
        """An identifier for each load and adopted folder that remains stable if the warehouse is moved."""
        return [
            *(load_path.rpartition("/")[2] for load_path in self.loads),
            *self.adopted,
        ]

    def added_since(self, load_names: Collection[str]) -> Table:
        """Return a table of only the loads and adopted folders added since the ``load_names`` snapshot."""
        new_loads = {
            load_path: partitions
            for load_path, partitions in self.loads.items()
            if load_path.rpartition("/")[2] not in load_names
        }
        return replace(
            self,
            loads=new_loads,
            adopted=tuple(path for path in self.adopted if path not in load_names),
        )

    def scan(self, spark: SparkSession) -> TableScan:
        """List the table's files and return a scan over them."""
        partitioned_df = unpartitioned_df = None
        if self.loads:
            partition_types = (StringType(), IntegerType())
            schema = StructType(
                [
                    *self.schema,
                    *map(StructField, self.partition_columns, partition_types),
                ]
            )
            reader = spark.read.schema(schema).option("basePath", self.base_folder)
            partitioned_df = reader.parquet(*map(without_globbing, self.folders))
        if self.adopted:
            unpartitioned_df = spark.read.schema(self.schema).parquet(
                *map(without_globbing, self.adopted)
            )
        if self.is_empty:
            unpartitioned_df = spark.createDataFrame([], self.schema).limit(0)
        return TableScan(self, partitioned_df, unpartitioned_df)


@dataclass(frozen=True)
class TableScan:
    """A table scan. ``partitioned`` holds the loads with their partition columns; ``flat`` holds unpartitioned data."""

    table: Table
    partitioned: DataFrame | None
    flat: DataFrame | None

    def _stacked(
        self, partitioned_df: DataFrame | None, unpartitioned_df: DataFrame | None
    ) -> DataFrame:
        if partitioned_df is None:
            return unpartitioned_df
        df = partitioned_df.drop(*self.table.partition_columns)
        return df if unpartitioned_df is None else df.union(unpartitioned_df)

    def rows(self) -> DataFrame:
        """Return all rows."""
        return self._stacked(self.partitioned, self.flat)

    def between(self, column: str, start_date: date, end_date: date) -> DataFrame:
        """Return the rows in an inclusive date range, pruning partitions if the table is partitioned by ``column``."""
        layout = self.table.layout
        partitioned_df = self.partitioned
        bounds = [literal(start_date), literal(end_date)]
        if (
            partitioned_df is not None
            and layout
            and layout.period
            and layout.column == column
        ):
            partitioned_df = partitioned_df.where(
                f"{layout.name} BETWEEN {' AND '.join(map(layout.partition_of, bounds))}"
            )
        return self._stacked(partitioned_df, self.flat).where(
            f"{column} BETWEEN {' AND '.join(bounds)}"
        )

    def having(self, keys: DataFrame) -> DataFrame:
        """Semi-join the table with ``keys`` on all columns of ``keys``.

        If the keys determine the partition, it is added to the join key so that Spark prunes the scan using the
        broadcast keys. A key set too large to broadcast covers every bucket anyway, but may still cover few periods, so
        periods are joined separately; their count is bounded by the calendar. Large tables are prefiltered before any
        shuffle.
        """
        layout = self.table.layout
        partitioned_df = self.partitioned
        if partitioned_df is None or not layout or layout.column not in keys.columns:
            return semi_join_keys(prefilter_by_keys(self.rows(), keys), keys)
        key_expr = f"CAST({layout.column} AS {self.table.schema[layout.column].dataType.simpleString()})"
        # Dynamic partition pruning only applies if the keys side of the join has a filter.
        keys_with_partition = keys.selectExpr(
            "*", f"{layout.partition_of(key_expr)} AS {layout.name}"
        ).where(f"{layout.name} >= 0")
        partitioned_df = prefilter_by_keys(partitioned_df, keys)
        if layout.period:
            periods = F.broadcast(keys_with_partition.select(layout.name).distinct())
            matched_df = semi_join_keys(
                partitioned_df.join(periods, layout.name, "left_semi"), keys
            )
        else:
            matched_df = semi_join_keys(partitioned_df, keys_with_partition)
        return self._stacked(
            matched_df,
            (
                None
                if self.flat is None
                else semi_join_keys(prefilter_by_keys(self.flat, keys), keys)
            ),
        )


@dataclass(frozen=True)
class Written(MaterializedResult):
    """A written load that can be added to any table with the same layout without rewriting it."""

    table: Table
    folder: TemporaryFolder

    def only(self, *columns: str) -> Written:
        """Return the same load projected to the given columns."""
        schema = StructType([self.table.schema[name] for name in columns])
        return replace(
            self,
            rows=self.rows.select(*columns),
            table=replace(self.table, schema=schema),
        )


def write_load(
    rows: DataFrame,
    table_folder: str,
    layout: PartitionLayout | None,
    grouped_by: str | None = None,
    **aggregates: str,
) -> Written:
    """Write rows as a new load, collecting the row count and any ``aggregates`` as observed metrics.

    Adaptive query execution sizes the tasks, coalescing small partitions and splitting skewed ones. The shuffle is
    skipped for rows that were just ``grouped_by`` the bucket column, and for large input with few partitions. If the
    load is empty, its folder is removed.
    """
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, f"{table_folder}/{LOAD_COLUMN}={uuid.uuid4().hex}")
    load_path = folder.path
    if layout:
        with_partition_df = layout.assign(rows)
        output_df = (
            with_partition_df.hint("rebalance", layout.name)
            if layout.needs_shuffle(rows, grouped_by)
            else with_partition_df
        )
        observer = MetricsObserver(
            output_df, **aggregates, partitions=f"collect_set({layout.name})"
        )
        observer.rows.sortWithinPartitions(
            layout.name, layout.column
        ).write.partitionBy(layout.name).parquet(load_path)
    else:
        observer = MetricsObserver(rows, **aggregates)
        observer.rows.write.parquet(load_path)
    metrics = observer.figures(
        lambda: spark.read.schema(observer.rows.schema).parquet(
            without_globbing(load_path)
        )
    )
    partitions = tuple(sorted(metrics.pop("partitions", [DEFAULT_PARTITION])))
    if not metrics["row_count"]:
        folder.remove()
    table = Table(
        rows.schema.toNullable(),
        layout,
        {load_path: partitions} if metrics["row_count"] else {},
    )
    return Written(table.scan(spark).rows(), metrics, table, folder)
