"""Spark session configuration tuned for these jobs. Results do not depend on these settings."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Joins rely on AQE to choose broadcasts from runtime statistics and to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A run compiles several hundred distinct stages, and streaming repeats them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Reduce planning overhead by skipping per-column stack capture and verbose per-stage plan descriptions.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def create_session_builder(app_name: str = "clientmart") -> SparkSession.Builder:
    """Return a builder with the recommended settings. Master, memory and partitions are left to the deployment."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
