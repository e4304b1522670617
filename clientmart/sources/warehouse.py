"""Atomic commits of partitioned tables, so that readers never see a partially built layer.

Jobs only ever write new folders. A JSON catalog lists the partition folders of each table, and a set of changes
becomes visible atomically when the next catalog file is written. A job that fails or is killed before the commit
changes nothing and is safe to rerun. A warehouse supports a single writer job at a time.

Merges are copy-on-write: new rows are appended, and only partitions with updated or deleted rows are rewritten.

Superseded folders are retained for readers of older snapshots. Only a temporary warehouse can disable that history.
"""

from __future__ import annotations

import threading
from collections.abc import Collection, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import cache, cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clientmart.functions.sql import aliased_columns
from clientmart.operators.frames import union_all
from clientmart.operators.sieves import anti_join_keys
from clientmart.runtime import (
    MaterializedResult,
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
    get_session_for_input_size,
)
from clientmart.sources.files import (
    Folder,
    Journal,
    TemporaryFolderTracker,
    TemporaryFolder,
)
from clientmart.sources.layouts import PartitionLayout, choose_layout
from clientmart.sources.registry import INPUT_SCHEMAS, SOURCES
from clientmart.sources.tables import TableScan, Table, Written, write_load

# Jobs reopen a warehouse by its root path, so folders written to an unversioned warehouse are tracked per root.
_UNVERSIONED_FOLDER_TRACKERS: dict[str, TemporaryFolderTracker] = {}


@cache
def _get_input_schema(name: str) -> StructType:
    return StructType.fromDDL(INPUT_SCHEMAS[name])


class Snapshot:
    """A consistent, read-only set of tables. ``marks`` holds small metadata values committed along with them."""

    def __init__(
        self,
        spark: SparkSession,
        tables: dict[str, Table],
        marks: dict[str, Any] | None = None,
    ):
        self.opened_by = spark
        self.tables = dict(tables)
        self._bronze = [
            tables[source.table] for source in SOURCES if source.table in tables
        ]
        self.marks = dict(marks or {})
        self._lock = threading.Lock()
        self._scans: dict[str, TableScan] = {}
        self._scratch: TemporaryFolder | None = None

    @classmethod
    def of_parquet_folder(cls, spark: SparkSession, path: str) -> Snapshot:
        """Create a snapshot of the input tables stored in a folder as ``<table>.parquet``."""
        folder = Folder(spark, path)
        paths = {
            name: f"{folder.path}/{name}.parquet"
            for name in INPUT_SCHEMAS
            if folder.contains(f"{name}.parquet")
        }
        if not paths:
            raise FileNotFoundError(f"{folder.path} holds no input table.")
        return cls(
            spark,
            {
                name: Table(_get_input_schema(name), adopted=(path,))
                for name, path in paths.items()
            },
        )

    @cached_property
    def spark(self) -> SparkSession:
        """The session used to read the tables: the ``opened_by`` session, tuned for the size of the bronze layer."""
        paths = (
            path for table in self._bronze for path in (*table.loads, *table.adopted)
        )
        return get_session_for_input_size(
            self.opened_by, sum(Folder(self.opened_by, path).size() for path in paths)
        )

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def _scan(self, name: str) -> TableScan:
        if name not in self.tables and name not in INPUT_SCHEMAS:
            raise LookupError(f"The table {name} has not been built yet.")
        table = self.tables.get(name) or Table(_get_input_schema(name))
        scan = self._scans.get(name)
        if scan is None or scan.table != table:
            scan = self._scans[name] = table.scan(self.spark)
        return scan

    def read(self, name: str) -> DataFrame:
        """Read a table. An input table that has never been written to is read as empty."""
        return self._scan(name).rows()

    def read_since(
        self, name: str, column: str, start_date: date, end_date: date = date.max
    ) -> DataFrame:
        """Read rows from ``start_date`` to an optional ``end_date``, pruning partitions outside that range."""
        return self._scan(name).between(column, start_date, end_date)

    def find(self, name: str, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``. Partitions are pruned if the keys include the partition column."""
        return self._scan(name).having(keys)

    def find_few(self, name: str, keys: DataFrame) -> DataFrame:
        """Like ``find``, optimized for mostly new keys. Non-key columns are read only from partitions with a match."""
        matched = self.measure(self.find(name, keys).select(*keys.columns).distinct())
        return (
            self.hold(self.find(name, matched.rows))
            if matched.row_count
            else self.read(name).limit(0)
        )

    def _scratch_folder(self) -> TemporaryFolder:
        with self._lock:
            self._scratch = self._scratch or create_scratch_folder(self.spark)
        return self._scratch

    def hold(self, rows: DataFrame) -> DataFrame:
        """Materialize an intermediate result. In a transaction, it is cleaned up when the transaction ends."""
        return materialize(rows, self._scratch_folder())

    def measure(self, rows: DataFrame, **aggregates: str) -> MaterializedResult:
        """Like ``hold``, but also collect the row count and any ``aggregates`` as observed metrics."""
        return materialize_with_metrics(rows, self._scratch_folder(), **aggregates)

    def for_one_step(self) -> closing[Snapshot]:
        """Snapshot the current tables for a ``with`` block. Results it materializes are cleaned up on exit."""
        snapshot = Snapshot(self.opened_by, self.tables, self.marks)
        snapshot.spark = self.spark
        return closing(snapshot)

    def close(self) -> None:
        """Delete the materialized intermediate results."""
        if self._scratch:
            self._scratch.remove()


@dataclass(frozen=True)
class MergeResult:
    """A merge result. ``tally`` counts each distinct row in the target (``_stored``) and the source (``_given``)."""

    tally: DataFrame
    row_count: int
    changed_count: int

    def repeated(self, count_expr: str) -> DataFrame:
        """Repeat each distinct row ``count_expr`` times, evaluated as a SQL expression over ``tally``."""
        exploded_df = self.tally.selectExpr(
            "*", f"explode(array_repeat(true, int({count_expr}))) AS _copy"
        )
        return exploded_df.drop("_stored", "_given", "_copy")

    @property
    def rows(self) -> DataFrame:
        """The current rows for the merged keys."""
        return self.repeated("_given")

    @property
    def added(self) -> DataFrame:
        """The rows inserted by the merge."""
        return self.repeated("_given - _stored")

    @property
    def removed(self) -> DataFrame:
        """The rows deleted by the merge."""
        return self.repeated("_stored - _given")

    @property
    def steps(self) -> DataFrame:
        """The inserted and deleted rows, each with its signed count delta in ``_step``."""
        changed_df = self.tally.where("_given != _stored").selectExpr(
            "*", "bigint(_given - _stored) AS _step"
        )
        return changed_df.drop("_stored", "_given")


class Draft(Snapshot):
    """A snapshot with uncommitted changes, which are visible only to its own reads.

    Threads may concurrently modify different tables, or append to the same table.
    """

    def __init__(self, base: Snapshot, root: str):
        super().__init__(base.opened_by, base.tables, base.marks)
        self.root = root
        self.made: list[TemporaryFolder] = []
        self._chosen_layouts: dict[str, PartitionLayout | None] = {}

    def _layout(self, name: str, rows: DataFrame) -> PartitionLayout | None:
        table = self.tables.get(name)
        if table and table.loads:
            return table.layout
        external_dfs = [self.read(name)] if table and table.adopted else []
        return self._chosen_layouts.setdefault(
            name, choose_layout(name, rows, *external_dfs)
        )

    def _write_load(
        self,
        name: str,
        rows: DataFrame,
        layout: PartitionLayout | None,
        grouped_by: str | None,
        **aggregates: str,
    ) -> Written:
        load = write_load(
            rows, f"{self.root}/tables/{name}", layout, grouped_by, **aggregates
        )
        self.made.append(load.folder)
        return load

    def write(
        self,
        name: str,
        rows: DataFrame | Written,
        grouped_by: str | None = None,
        **aggregates: str,
    ) -> Written:
        """Stage rows as a load in the table's partition layout, without adding it to the table yet."""
        if isinstance(rows, Written):
            return rows
        return self._write_load(
            name, rows, self._layout(name, rows), grouped_by, **aggregates
        )

    def replace(
        self, name: str, rows: DataFrame | Written, grouped_by: str | None = None
    ) -> Written:
        """Overwrite the table with ``rows``, using a partition layout sized for them."""
        if not isinstance(rows, Written):
            rows = self._write_load(name, rows, choose_layout(name, rows), grouped_by)
        self.drop(name)
        return self.append(name, rows)

    def append(self, name: str, rows: DataFrame | Written) -> Written:
        """Append rows to a table, creating it if it doesn't exist."""
        load = self.write(name, rows)
        schema = _get_input_schema(name) if name in INPUT_SCHEMAS else load.table.schema
        with self._lock:
            self.tables[name] = self.tables.get(name, Table(schema)).plus(load.table)
        return load

    def upsert(
        self, name: str, rows: DataFrame, key_columns: Sequence[str]
    ) -> MergeResult:
        """Insert rows, replacing any existing rows with the same key."""
        rows = self.hold(rows) if name in self else rows
        return self.merge(name, rows, rows.select(*key_columns))

    def merge(self, name: str, rows: DataFrame, keys: DataFrame) -> MergeResult:
        """Replace the existing rows matching ``keys`` with ``rows``.

        Unchanged rows are left in place, so the merge is idempotent and repeating it writes nothing.
        """
        if name not in self:
            load = self.replace(name, rows)
            counts_df = load.rows.selectExpr("*", "0 AS _stored", "1 AS _given")
            return MergeResult(counts_df, load.row_count, load.row_count)
        return self.exchange(name, self.find(name, keys), rows, keys.columns)

    def exchange(
        self,
        name: str,
        existing_df: DataFrame,
        rows: DataFrame,
        key_columns: Sequence[str],
    ) -> MergeResult:
        """Like ``merge``, but skip the table lookup. ``existing_df`` must contain all existing rows for the keys."""
        table = self.tables[name]
        existing_df = existing_df.to(table.schema).selectExpr(
            "*", "1 AS _stored", "0 AS _given"
        )
        combined_df = existing_df.union(rows.to(table.schema).selectExpr("*", "0", "1"))
        counts = self.measure(
            combined_df.groupBy(*table.schema.names).agg(
                *aliased_columns(_stored="sum(_stored)", _given="sum(_given)")
            ),
            given="coalesce(sum(_given), 0)",
            changed="coalesce(sum(abs(_given - _stored)), 0)",
            displaced_in=f"collect_set(IF(_stored > _given, {table.partition_of_row}, NULL))",
        )
        result = MergeResult(
            counts.rows, counts.observed["given"], counts.observed["changed"]
        )
        if partitions := counts.observed["displaced_in"]:
            needs_rewrite = (
                "true"
                if table.adopted
                else f"{table.partition_of_row} IN ({', '.join(map(str, partitions))})"
            )
            keys = counts.rows.where(f"_stored > 0 AND {needs_rewrite}").select(
                *key_columns
            )
            self._rewrite(
                name,
                partitions,
                keys,
                result.repeated(f"IF({needs_rewrite}, _given, _given - _stored)"),
            )
        elif result.changed_count:
            self.append(name, result.added)
        return result

    def remove(self, name: str, keys: DataFrame) -> None:
        """Delete the rows matching ``keys``."""
        partitions = (
            self.find(name, keys)
            .selectExpr(f"collect_set({self.tables[name].partition_of_row})")
            .first()[0]
        )
        if partitions:
            self._rewrite(name, partitions, keys)

    def _rewrite(
        self,
        name: str,
        partitions: Collection[int],
        keys: DataFrame,
        *insert_dfs: DataFrame,
    ) -> None:
        """Rewrite partitions without the rows matching ``keys``. External folders are partitioned in the same write."""
        table = self.tables[name]
        partitions = set(partitions)
        affected = table if table.adopted else table.only(partitions)
        unaffected = Table(table.schema) if table.adopted else table.without(partitions)
        retained_df = anti_join_keys(affected.scan(self.spark).rows(), keys)
        self.tables[name] = unaffected.plus(
            self.write(name, union_all([retained_df, *insert_dfs])).table
        )

    def drop(self, name: str) -> None:
        """Drop a table from the catalog if it exists."""
        self.tables.pop(name, None)


class Warehouse:
    """The committed tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root).path
        self._catalog = Journal(spark, f"{self.root}/catalog")
        self._own_folders = _UNVERSIONED_FOLDER_TRACKERS.get(self.root)

    @classmethod
    def temporary(cls, spark: SparkSession, keeps_history: bool = True) -> Warehouse:
        """Create a warehouse in shared scratch space that lasts until the application ends.

        With history disabled, data written by this application is deleted as soon as it is superseded. A snapshot is
        then valid only until the next transaction ends.
        """
        root = create_scratch_folder(spark).path
        if not keeps_history:
            _UNVERSIONED_FOLDER_TRACKERS[root] = TemporaryFolderTracker()
        return cls(spark, root)

    def keep_for(self, reader: str, folders: Collection[str]) -> None:
        """Pin the folders that a reader now references, so they are retained even with history disabled."""
        if self._own_folders:
            self._own_folders.keep_for(reader, folders)

    def free_unused(self, new_folders: Collection[TemporaryFolder] = ()) -> None:
        """If history is disabled, delete the folders written by this application that no reader references."""
        if self._own_folders:
            self._own_folders.free_unused(new_folders)

    def exists(self) -> bool:
        """Return whether the warehouse has any commits."""
        return self._catalog.last_number() > 0

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed version."""
        return self._load(self._catalog.last_number())

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table. Use ``snapshot`` for consistent reads across tables."""
        return self.snapshot().read(name)

    def adopt(self, tables: dict[str, Table]) -> None:
        """Register external tables in this warehouse. Their files are never copied or modified."""
        with self.transaction() as txn:
            for name, table in tables.items():
                txn.tables[name] = replace(
                    table,
                    layout=None,
                    loads={},
                    adopted=(*table.adopted, *table.folders),
                )

    @contextmanager
    def transaction(self) -> Iterator[Draft]:
        """Open a transaction and commit its changes atomically, unless the block raises."""
        version = self._catalog.last_number()
        with closing(Draft(self._load(version), self.root)) as txn:
            try:
                yield txn
                self.publish(txn, version + 1)
            finally:
                self.free_unused(txn.made)

    def publish(self, txn: Draft, version: int) -> None:
        """Commit by writing the catalog. Load paths are relative to the root, so the warehouse can be relocated."""
        tables = {
            name: {
                "schema": table.schema.jsonValue(),
                "layout": table.layout and asdict(table.layout),
                "loads": {
                    load.removeprefix(f"{self.root}/"): partitions
                    for load, partitions in table.loads.items()
                },
                "adopted": table.adopted,
            }
            for name, table in sorted(txn.tables.items())
        }
        self._catalog.write(version, {"marks": txn.marks, "tables": tables})
        self.keep_for(
            "catalog",
            [
                path
                for table in txn.tables.values()
                for path in (*table.loads, *table.adopted)
            ],
        )

    def _load(self, version: int) -> Snapshot:
        entry = self._catalog.read(version) if version else {"marks": {}, "tables": {}}
        tables = {
            name: Table(
                StructType.fromJson(table["schema"]),
                table["layout"] and PartitionLayout(**table["layout"]),
                {
                    f"{self.root}/{load}": tuple(partitions)
                    for load, partitions in table["loads"].items()
                },
                tuple(table["adopted"]),
            )
            for name, table in entry["tables"].items()
        }
        return Snapshot(self.spark, tables, entry["marks"])


def open_tables(spark: SparkSession, path: str) -> Snapshot:
    """Return a snapshot of ``path``, which is a warehouse or a folder of ``<table>.parquet`` input tables."""
    warehouse = Warehouse(spark, path)
    return (
        warehouse.snapshot()
        if warehouse.exists()
        else Snapshot.of_parquet_folder(spark, path)
    )
