"""Serve the gold and curated tables to external consumers through stable view names and export paths.

The views are registered in a Spark catalog database, so every session that shares the catalog sees a run's output on
its next query.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from clientmart.jobs import exports
from clientmart.jobs.curated import ACTIVITY
from clientmart.jobs.gold import GOLD_TABLES
from clientmart.jobs.runs import RowCounts, Run
from clientmart.plans.curated import ACTIVITY_INPUTS, unfiltered_activity_sql
from clientmart.runtime import for_each
from clientmart.settings import Settings
from clientmart.sources.files import without_globbing
from clientmart.sources.tables import Table
from clientmart.sources.warehouse import Draft, Warehouse

SERVED_LAYERS = ("gold", "curated")
SERVED_TABLES = (*GOLD_TABLES, ACTIVITY)
SERVED_VIEW = "client_activity_view"

_SERVING_DATABASE = "serving_database"


def serve(
    spark: SparkSession,
    warehouse_dir: str,
    database: str,
    settings: Settings | None = None,
) -> Run:
    """Publish the gold and curated tables as views in ``database`` and as CSV exports. Later runs refresh both."""
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(f"{database!r} is no name for a database.")

    def register_database(draft: Draft, _: Run) -> RowCounts:
        draft.marks[_SERVING_DATABASE] = database
        return RowCounts()

    with Run(Warehouse(spark, warehouse_dir), "serve", settings) as run:
        run.stage("register", register_database)
        refresh_serving_layer(run)
    return run


def refresh_serving_layer(run: Run) -> None:
    """If serving is enabled, export the changed data and refresh the views to match."""
    if _SERVING_DATABASE in run.warehouse.snapshot().marks:
        run.stage("export", exports.export, SERVED_LAYERS)
        refresh_views(run.warehouse)


def _build_view_query(table: Table) -> str:
    """Build a query over the table's Parquet files. Its glob lists each load once, with its active partitions."""
    if table.is_empty:
        columns = (
            f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
            for column in table.schema
        )
        return f"SELECT {', '.join(columns)} LIMIT 0"
    load_globs = (
        f"{name}/{table.layout.name}={{{','.join(map(str, partitions))}}}"
        for name, partitions in zip(table.load_names, table.loads.values(), strict=True)
    )
    path_glob = (
        f"{without_globbing(table.base_folder)}/{{{','.join(load_globs)}}}".replace(
            "`", "``"
        )
    )
    return f"SELECT {', '.join(table.schema.names)} FROM parquet.`{path_glob}`"


def refresh_views(warehouse: Warehouse) -> None:
    """If serving is enabled, point the views at the latest published snapshot. No data is copied."""
    spark = warehouse.spark
    snapshot = warehouse.snapshot()
    if not (database := snapshot.marks.get(_SERVING_DATABASE)):
        return

    def create_view(name: str) -> None:
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{name} AS {_build_view_query(snapshot.tables[name])}"
        )

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    served_tables = for_each(
        spark, [name for name in SERVED_TABLES if name in snapshot], create_view
    )
    warehouse.keep_for(
        "views",
        [load for name in served_tables for load in snapshot.tables[name].loads],
    )
    warehouse.free_unused()
    if all(name in snapshot for name in ACTIVITY_INPUTS):
        query = unfiltered_activity_sql(
            *(f"{database}.{name}" for name in ACTIVITY_INPUTS)
        )
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{SERVED_VIEW} AS {query}")
