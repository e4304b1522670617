"""Data quality queries: column profiling, findings, quality gates and alerts."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from clientmart.jobs import daily, gates, monitoring
from clientmart.jobs.runs import DQ_FAILURES, Run
from clientmart.operators.frames import union_all
from clientmart.operators.validation import DataQualityError
from clientmart.plans import lineage, quality
from clientmart.plans.layers import Layers
from clientmart.queries.context import (
    DEFAULT_SETTINGS,
    get_inbox_path,
    open_layers,
    create_scratch_warehouse,
    dry_run_stage,
)
from clientmart.settings import Settings
from clientmart.sources.registry import CHANGE_LOG, SOURCES


def raw_value_checks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile every raw bronze column for missing, padded and malformed values."""
    layers = open_layers(spark, data_dir, settings)
    return union_all(
        quality.profile_raw_values(source, layers[source.table]) for source in SOURCES
    )


def vendor_header_conformance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each vendor file's header as accepted, mapped through the known alias, or blocked."""
    return Layers(
        dry_run_stage(spark, data_dir, settings, gates.check_vendor_headers), settings
    )["vendor_headers"]


def dq_findings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Log and return all findings: rejected rows, schema drift, implausible values and unexpected events."""
    tables = dry_run_stage(spark, data_dir, settings, gates.log_current_findings)
    return tables.read(DQ_FAILURES).drop("run_id", "detected_at")


def dq_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count findings by stage, check and severity, and report the most affected file in each group."""
    return quality.summarize_findings(
        open_layers(spark, data_dir, settings).keep_rejections()["current_findings"]
    )


def dq_threshold_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return read and rejected row counts per source file, and whether its null key rate is within the threshold."""
    tables = dry_run_stage(spark, data_dir, settings, gates.check_files)
    return tables.read(gates.FILE_METRICS).drop("run_id", "measured_at")


def cdc_sequence_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each duplicate LSN as a harmless replay or a conflict. Raise on either if the gate is enforced."""
    change_log_df = open_layers(spark, data_dir, settings)[CHANGE_LOG.table]
    gates.enforce_sequence_gate(change_log_df, settings)
    return quality.find_duplicate_lsns(change_log_df)


def ops_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish and return alerts for files with critical findings and for late or missing vendor files."""
    tables = dry_run_stage(spark, data_dir, settings, monitoring.publish_alerts)
    return tables.read(monitoring.ALERTS).drop("run_id", "raised_at")


def run_incident_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run with the sequence gate enforced, then alert on failed stages, unreadable files and expired members."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    gated_settings = replace(settings, enforce_sequence_gate=True)
    with suppress(DataQualityError):
        daily.run_warehouse(
            spark,
            get_inbox_path(data_dir),
            warehouse.root,
            gated_settings,
            export=False,
        )
    with Run(warehouse, "monitor", settings) as run:
        run.stage("late_members", monitoring.track_late_members)
        run.stage("incident_alerts", monitoring.publish_incident_alerts)
    return warehouse.read(monitoring.INCIDENT_ALERTS)


def fact_row_lineage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Trace each ingested deposit and trade row to its gold row, with its inclusion status and any exclusion reason."""
    return lineage.fact_row_lineage(
        open_layers(spark, data_dir, settings).keep("silver_client_signup")
    )
