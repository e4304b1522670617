"""Deposit reconciliation and payment vendor monitoring queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientmart.jobs import marts, monitoring
from clientmart.plans import anomalies, vendor
from clientmart.queries.context import DEFAULT_SETTINGS, open_layers, dry_run_stage
from clientmart.settings import Settings


def vendor_sla_breaches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Record and return the expected vendor files that are missing or arrived after their deadline."""
    snapshot = dry_run_stage(spark, data_dir, settings, monitoring.record_sla_breaches)
    return snapshot.read(monitoring.SLA_BREACHES).drop("run_id", "detected_at")


def vendor_file_version_diff(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return deposits added, removed or changed when a vendor file was redelivered under the same name."""
    return vendor.diff_file_versions(
        open_layers(spark, data_dir, settings)["bronze_vendor_deposit"]
    )


def vendor_delivery_mismatches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return deposits whose latest vendor record differs from the fact table or is missing from it."""
    layers = open_layers(spark, data_dir, settings)
    return vendor.find_delivery_mismatches(
        layers["bronze_vendor_deposit"], layers["fact_deposit"]
    )


def cross_source_duplicate_deposits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return deposits that are likely double-counted because both sources report them under different IDs."""
    return vendor.find_cross_source_duplicates(
        open_layers(spark, data_dir, settings)["fact_deposit"]
    )


def reversal_reclassification(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Net completed deposits against quarantined negative deposits confirmed as reversals, and classify each row."""
    return dry_run_stage(spark, data_dir, settings, marts.net_reversals).read(
        marts.NET_DEPOSITS
    )


def deposit_anomaly_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score each deposit's amount, fee and processing time for anomalies relative to its payment method and client."""
    return anomalies.score_deposits(
        open_layers(spark, data_dir, settings).keep("fact_deposit")["fact_deposit"]
    )
