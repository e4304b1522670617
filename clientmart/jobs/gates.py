"""Data quality gates. The silver stage applies them before publishing, and each can run standalone as a dry run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from clientmart.functions.sql import literals
from clientmart.jobs.runs import RowCounts, Run
from clientmart.operators.validation import raise_if_any
from clientmart.plans import quality
from clientmart.plans.entities import (
    ENTITIES,
    SEQUENCE_UNIQUENESS,
    VALUE_VALIDITY,
    VENDOR_DEPOSIT,
    Entity,
)
from clientmart.plans.layers import Layers
from clientmart.settings import Settings
from clientmart.sources.registry import FILE_KEY
from clientmart.sources.warehouse import Draft

FILE_METRICS = "dq_file_metrics"


def enforce_strict_mode(rejected: DataFrame, settings: Settings) -> None:
    """In strict mode, fail on an invalid value or a duplicate sequence number instead of quarantining the row."""
    if settings.strict:
        fatal_df = rejected.where(
            f"dq_check IN ({literals([VALUE_VALIDITY, SEQUENCE_UNIQUENESS])})"
        )
        raise_if_any(
            fatal_df.select("dq_check", "source_file_name", "source_row_number"),
            "A row fails a strict check",
        )


def enforce_sequence_gate(change_log: DataFrame, settings: Settings) -> None:
    """Fail if the sequence gate is enabled and bronze contains a duplicate log sequence number (LSN)."""
    if settings.enforce_sequence_gate:
        raise_if_any(
            quality.find_duplicate_lsns(change_log), "The change log repeats an lsn"
        )


def measure_files(
    draft: Draft,
    run: Run,
    rows_read: Mapping[Entity, DataFrame],
    vendor_headers: DataFrame,
    rejected: DataFrame,
) -> RowCounts:
    """Write per-file metrics and return their totals. If the gate is enabled, fail on files with too many null keys."""
    file_row_counts = {
        entity: df.groupBy(*FILE_KEY).count() for entity, df in rows_read.items()
    }
    metrics_df = quality.file_metrics(
        file_row_counts, rejected, run.settings.null_key_percent
    )
    agg_exprs = {
        name: f"coalesce(sum({name}), 0)" for name in ("rows_read", "rows_quarantined")
    }
    written = draft.append(
        FILE_METRICS,
        draft.write(FILE_METRICS, run.stamped(metrics_df, "measured_at"), **agg_exprs),
    )
    if run.settings.enforce_null_key_gate:
        failed_df = written.rows.where("NOT passed").select(
            "source_file_name", "null_key_rows", "rows_read"
        )
        raise_if_any(failed_df, "A file has too many rows without a key")
    read_count, quarantined_count = (written.observed[name] for name in agg_exprs)
    blocked_count = (
        quality.blocked_file_metrics(vendor_headers).count()
        if VENDOR_DEPOSIT in rows_read
        else 0
    )
    return RowCounts(
        read_count, read_count - quarantined_count, quarantined_count + blocked_count
    )


def check_files(draft: Draft, run: Run) -> RowCounts:
    """Check every bronze file against the null-key gate without building silver."""
    layers = Layers(draft, run.settings).keep_rejections()
    rows_read = {entity: layers.rows_read(entity) for entity in ENTITIES}
    return measure_files(
        draft, run, rows_read, layers["vendor_headers"], layers["silver_quarantine"]
    )


def check_vendor_headers(draft: Draft, run: Run) -> RowCounts:
    """Log a finding for every vendor file that is blocked or needs the column alias."""
    findings = quality.header_findings(Layers(draft, run.settings)["vendor_headers"])
    return RowCounts(rows_loaded=run.log_findings(draft, findings).row_count)


def log_current_findings(draft: Draft, run: Run) -> RowCounts:
    """Log the findings of the silver and change log checks without building any table."""
    findings = Layers(draft, run.settings).keep_rejections()["current_findings"]
    return RowCounts(rows_loaded=run.log_findings(draft, findings).row_count)
