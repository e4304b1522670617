"""Queries that build the silver tables. Per-table rules are defined in ``clientmart.plans.entities``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientmart.functions.sql import aliased_columns
from clientmart.jobs import gates, silver
from clientmart.operators.frames import union_all
from clientmart.plans.entities import (
    CHANGE,
    DEPOSIT,
    ENTITIES,
    PROFILE,
    SIGNUP,
    TRADE,
    VENDOR_DEPOSIT,
    Entity,
)
from clientmart.plans.layers import Layers
from clientmart.plans.quality import blocked_file_metrics
from clientmart.plans.silver import with_row_hash
from clientmart.queries.context import (
    DEFAULT_SETTINGS,
    open_layers,
    read_silver_content,
    dry_run_stage,
)
from clientmart.settings import Settings


def _rebuild_silver_entity(
    spark: SparkSession, data_dir: str, settings: Settings, entity: Entity
) -> DataFrame:
    return read_silver_content(
        dry_run_stage(spark, data_dir, settings, silver.rebuild, [entity]),
        entity,
        settings,
    )


def silver_client_signup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest valid signup per client, with the email masked and tokenized."""
    return _rebuild_silver_entity(spark, data_dir, settings, SIGNUP)


def silver_client_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest valid profile per known client, with name and phone masked and birth date as an age band."""
    return _rebuild_silver_entity(spark, data_dir, settings, PROFILE)


def silver_client_deposit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the first valid row per deposit from the internal export."""
    return _rebuild_silver_entity(spark, data_dir, settings, DEPOSIT)


def silver_vendor_deposit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the first valid row per deposit from vendor files that pass header validation."""
    return _rebuild_silver_entity(spark, data_dir, settings, VENDOR_DEPOSIT)


def silver_client_trade(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the first valid row per trade for known clients."""
    return _rebuild_silver_entity(spark, data_dir, settings, TRADE)


def silver_client_cdc(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the first valid CDC event per log sequence number (LSN)."""
    return _rebuild_silver_entity(spark, data_dir, settings, CHANGE)


def silver_quarantine(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return rejected rows from all six sources, each with its first failed check and source lineage."""
    tables = dry_run_stage(spark, data_dir, settings, silver.rebuild_quarantine)
    return tables.read(silver.QUARANTINE).drop("quarantined_at")


def silver_row_hashes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each silver row's content hash by entity and business key, for comparing builds and copies."""
    layers = open_layers(spark, data_dir, settings).keep("known_clients")
    return union_all(
        with_row_hash(entity, layers[entity.table], settings).selectExpr(
            f"'{entity.name}' AS entity_name",
            f"string({entity.key}) AS business_key",
            "row_hash",
        )
        for entity in ENTITIES
    )


def silver_rebuild(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rebuild all silver tables and return read, loaded, quarantined and stored row counts per entity."""
    tables = dry_run_stage(spark, data_dir, settings, silver.rebuild)
    table_stats_dfs = [
        tables.read(entity.table).selectExpr(
            f"'{entity.name}' AS entity_name",
            "count(*) AS table_rows",
            *(["max(lsn) AS lsn"] if entity is CHANGE else []),
        )
        for entity in ENTITIES
    ]
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("rows_read", "rows_loaded", "rows_quarantined", "table_rows")
    }
    blocked_metrics_df = blocked_file_metrics(
        Layers(tables, settings)["vendor_headers"]
    )
    metrics_df = union_all(
        [tables.read(gates.FILE_METRICS), blocked_metrics_df, *table_stats_dfs]
    )
    return metrics_df.groupBy("entity_name").agg(
        *aliased_columns(**sum_exprs, max_lsn_applied="max(lsn)")
    )
