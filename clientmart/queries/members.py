"""Queries for late-arriving dimension members: clients whose facts arrive before their signup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientmart.jobs import monitoring
from clientmart.jobs.runs import Run
from clientmart.queries.context import (
    DEFAULT_SETTINGS,
    create_scratch_warehouse,
    dry_run_stage,
)
from clientmart.settings import Settings


def inferred_member_lifecycle(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each client referenced before its signup as waiting, backfilled (on time or late) or expired."""
    return dry_run_stage(spark, data_dir, settings, monitoring.track_late_members).read(
        monitoring.LATE_MEMBERS
    )


def provisional_facts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load and return provisional deposits and trades for clients whose signup is still pending."""
    with Run(create_scratch_warehouse(spark, data_dir), "trial", settings) as run:
        run.stage("late_members", monitoring.track_late_members)
        run.stage("provisional_facts", monitoring.admit_provisional_facts)
    return run.warehouse.read(monitoring.PROVISIONAL_FACTS)
