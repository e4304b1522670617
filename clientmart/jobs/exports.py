"""Export stage: write the layers as CSV for consumers without Spark.

An export mirrors its table's partition folders under ``exports/<layer>/<table>``. These folders are immutable, so each
is written once, and a refresh exports only the data appended or rewritten since the previous export. The pointer file
``exports/current/<table>`` lists the folders of the current export, one per line and relative to the warehouse. It is
replaced atomically once they are complete, so consumers that use it never see a partial export or a stale row.

CSV is many times larger than Parquet, so the part files of large tables are gzipped (``part-*.csv.gz``). Set the
session config ``spark.clientmart.exportCompression`` to ``none`` or ``gzip`` to override this for all tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clientmart.jobs import replicas
from clientmart.jobs.bronze import DELIVERY_LOG
from clientmart.jobs.curated import ACTIVITY
from clientmart.jobs.gold import GOLD_TABLES
from clientmart.jobs.monitoring import ALERTS, INCIDENT_ALERTS, SLA_BREACHES
from clientmart.jobs.runs import DQ_FAILURES, RowCounts, Run, read_run_tables
from clientmart.jobs.silver import QUARANTINE
from clientmart.plans.entities import ENTITIES
from clientmart.runtime import MetricsObserver, for_each, is_large
from clientmart.sources.csv_exports import read_csv, write_csv
from clientmart.sources.files import Folder, TemporaryFolder
from clientmart.sources.registry import MANIFEST
from clientmart.sources.tables import LOAD_COLUMN, Table
from clientmart.sources.warehouse import Draft, Warehouse

# Bronze is exported as one replica per source file, so its entry here is the table that lists the replicas.
LAYER_TABLES = {
    "bronze": (replicas.REPLICAS,),
    "silver": (*(entity.table for entity in ENTITIES), QUARANTINE),
    "gold": GOLD_TABLES,
    "curated": (ACTIVITY,),
    "ops": (MANIFEST, DQ_FAILURES, DELIVERY_LOG, SLA_BREACHES, ALERTS, INCIDENT_ALERTS),
}

CURRENT_EXPORTS = "exports/current"
COMPRESSION_SETTING = "spark.clientmart.exportCompression"

_HEADER_ONLY_PREFIX = "empty-"


@dataclass(frozen=True)
class _ExportResult:
    """The folders of a table's CSV export and the number of newly written rows."""

    folders: list[str]
    rows_written: int = 0


def _read_current_folders(spark: SparkSession, root: str, name: str) -> list[str]:
    pointer_dir = Folder(spark, f"{root}/{CURRENT_EXPORTS}")
    return (
        pointer_dir.read_text(name).splitlines() if pointer_dir.contains(name) else []
    )


def _write_csv(
    draft: Draft, rows: DataFrame, folder: str, partition_columns: Sequence[str] = ()
) -> _ExportResult:
    observer = MetricsObserver(rows)
    target = TemporaryFolder(draft.spark, f"{draft.root}/{folder}")
    compression = draft.spark.conf.get(
        COMPRESSION_SETTING, "gzip" if is_large(rows) else "none"
    )
    write_csv(observer.rows, target.path, partition_columns, compression)
    draft.made.append(target)
    return _ExportResult([folder], observer.figures(lambda: rows)["row_count"])


def _new_export_folder(layer: str, name: str, prefix: str = "") -> str:
    return f"exports/{layer}/{name}/{prefix}{uuid.uuid4().hex}"


def _partition_path(folder: str) -> str:
    """Return the partition path suffix shared by a table folder and its CSV export."""
    return "".join(folder.rpartition(f"{LOAD_COLUMN}=")[1:])


def _export_table(draft: Draft, layer: str, name: str) -> _ExportResult:
    table: Table = draft.tables[name]
    current_folders = _read_current_folders(draft.spark, draft.root, name)
    if table.is_empty and any(
        f"/{_HEADER_ONLY_PREFIX}" in folder for folder in current_folders
    ):
        return _ExportResult(current_folders)
    if table.is_empty or table.adopted:
        return _write_csv(
            draft,
            draft.read(name),
            _new_export_folder(
                layer, name, _HEADER_ONLY_PREFIX if table.is_empty else ""
            ),
        )

    exported = {_partition_path(folder): folder for folder in current_folders}
    target = _new_export_folder(layer, name)
    new_loads = table.added_since({path.partition("/")[0] for path in exported})
    folders = [
        exported.get(path, f"{target}/{path}")
        for path in map(_partition_path, table.folders)
    ]
    if new_loads.is_empty:
        return _ExportResult(folders)
    result = _write_csv(
        draft, new_loads.scan(draft.spark).partitioned, target, table.partition_columns
    )
    return _ExportResult(folders, result.rows_written)


def export(
    draft: Draft, run: Run, layers: Sequence[str] = tuple(LAYER_TABLES)
) -> RowCounts:
    """Incrementally export the layers to CSV, then update each table's pointer file."""
    replica_row_count = replicas.update(draft) if "bronze" in layers else 0
    tasks = {
        name: partial(_export_table, draft, layer, name)
        for layer in layers
        for name in LAYER_TABLES[layer]
        if name in draft
    }
    if "ops" in layers:
        logs = read_run_tables(run.warehouse)
        tasks |= {
            name: partial(_write_csv, draft, df, _new_export_folder("ops", name))
            for name, df in logs.items()
        }
    results = for_each(draft.spark, tasks, lambda name: tasks[name]())

    def update_pointer(name: str) -> None:
        if (folders := results[name].folders) != _read_current_folders(
            draft.spark, draft.root, name
        ):
            pointer_dir = Folder(draft.spark, f"{draft.root}/{CURRENT_EXPORTS}")
            pointer_dir.set_text(name, "".join(f"{folder}\n" for folder in folders))
            run.warehouse.keep_for(
                f"export of {name}", [f"{draft.root}/{folder}" for folder in folders]
            )

    for_each(draft.spark, results, update_pointer)
    rows_written = replica_row_count + sum(
        result.rows_written for result in results.values()
    )
    return RowCounts(rows_read=rows_written, rows_loaded=rows_written)


def list_export_folders(warehouse: Warehouse) -> dict[str, list[str]]:
    """Return the folders of each table's current export."""
    spark, root = warehouse.spark, warehouse.root
    names = (
        path.rpartition("/")[2]
        for path in Folder(spark, root).find(f"{CURRENT_EXPORTS}/[a-z]*")
    )
    return {
        name: [
            f"{root}/{folder}" for folder in _read_current_folders(spark, root, name)
        ]
        for name in names
    }


def read_export(
    spark: SparkSession, warehouse_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read a table's current export using only its pointer file, as an external consumer would."""
    if not (folders := _read_current_folders(spark, warehouse_dir, name)):
        raise LookupError(f"The table {name} has not been exported yet.")
    return read_csv(spark, [f"{warehouse_dir}/{folder}" for folder in folders], schema)
