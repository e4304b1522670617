"""Shared query helpers: default run time, table access and scratch warehouses for dry runs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clientmart.jobs import curated, gold, serving, silver
from clientmart.jobs.runs import RowCounts, Run
from clientmart.plans.curated import ACTIVITY_INPUTS
from clientmart.plans.entities import ENTITIES, Entity
from clientmart.plans.layers import Layers
from clientmart.plans.silver import get_hash_columns
from clientmart.settings import Settings
from clientmart.sources.registry import INBOX, INPUT_SCHEMAS
from clientmart.sources.warehouse import Snapshot, Warehouse, open_tables

# Default to a fixed run time so query results don't depend on the current date.
DEFAULT_SETTINGS = Settings(run_time=datetime(2026, 7, 3, tzinfo=UTC))


def open_layers(spark: SparkSession, data_dir: str, settings: Settings) -> Layers:
    """Return an accessor for all warehouse tables, stored or derived."""
    return Layers(open_tables(spark, data_dir), settings)


def get_inbox_path(data_dir: str) -> str:
    """Return the path of the inbox table, which holds pending deliveries."""
    return f"{data_dir}/{INBOX}.parquet"


def create_empty_warehouse(
    spark: SparkSession, keeps_history: bool = True
) -> Warehouse:
    """Create an empty warehouse in shared scratch space that lasts until the application ends."""
    return Warehouse.temporary(spark, keeps_history)


def create_scratch_warehouse(
    spark: SparkSession,
    data_dir: str,
    excluded_tables: Collection[str] = (),
    keeps_history: bool = True,
) -> Warehouse:
    """Create a scratch warehouse seeded with the input tables in ``data_dir``. No data is copied."""
    input_names = INPUT_SCHEMAS.keys() - {INBOX, *excluded_tables}
    warehouse = create_empty_warehouse(spark, keeps_history)
    warehouse.adopt(
        {
            name: table
            for name, table in open_tables(spark, data_dir).tables.items()
            if name in input_names
        }
    )
    return warehouse


def dry_run_stage(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    stage_func: Callable[..., RowCounts],
    *args: Any,
) -> Snapshot:
    """Run one stage in a scratch warehouse and return the published snapshot."""
    with Run(create_scratch_warehouse(spark, data_dir), "trial", settings) as run:
        run.stage(stage_func.__name__, stage_func, *args)
    return run.warehouse.snapshot()


def build_scratch_warehouse(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    entities: Sequence[Entity] = ENTITIES,
    gold_tables: Sequence[str] = gold.GOLD_TABLES,
    keeps_history: bool = True,
) -> Warehouse:
    """Build the given silver and gold tables in a scratch warehouse, plus the curated table if its inputs are included."""
    with Run(
        create_scratch_warehouse(spark, data_dir, keeps_history=keeps_history),
        "trial",
        settings,
    ) as run:
        run.stage("silver", silver.rebuild, entities)
        if gold_tables:
            run.stage("gold", gold.rebuild, gold_tables)
        if set(ACTIVITY_INPUTS) <= set(gold_tables):
            run.stage("curated", curated.rebuild)
    return run.warehouse


@contextmanager
def served_for_a_trial(
    spark: SparkSession, warehouse_dir: str, settings: Settings
) -> Iterator[str]:
    """Serve a warehouse from a temporary database, yield the database name, and drop the database on exit."""
    database = f"trial_{uuid.uuid4().hex}"
    try:
        serving.serve(spark, warehouse_dir, database, settings)
        yield database
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


def read_silver_content(
    snapshot: Snapshot, entity: Entity, settings: Settings
) -> DataFrame:
    """Read a stored silver table without its hash and load timestamp columns."""
    return snapshot.read(entity.table).selectExpr(*get_hash_columns(entity, settings))
