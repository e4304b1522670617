"""Streaming data quality monitors. ``input_dir`` holds each source table as ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clientmart.functions.sql import literal, aliased_columns
from clientmart.functions.text import is_blank
from clientmart.jobs.runs import RowCounts, Run
from clientmart.operators.frames import union_all
from clientmart.plans import members, silver
from clientmart.plans.entities import SIGNUP, TRADE, VENDOR_DEPOSIT
from clientmart.plans.quality import exceeds_percent
from clientmart.settings import Settings
from clientmart.sources.warehouse import Draft, Warehouse
from clientmart.streaming.batches import Pace, apply_batches
from clientmart.streaming.layers import stream_bronze

HOURLY_NULL_KEYS = "hourly_null_keys"
SIGNUP_SIGHTINGS = "signup_sightings"
ORPHAN_DEPOSITS = "orphan_deposits"


def count_hourly_null_keys(
    trades_df: DataFrame, vendor_deposits_df: DataFrame, threshold_percent: float
) -> DataFrame:
    """Count total rows and rows missing an id or client, per entity and load hour. Accepts batch or streaming input."""
    flagged_df = union_all(
        bronze_df.selectExpr(
            f"'{entity.name}' AS entity_name",
            "load_timestamp",
            f"{is_blank(entity.key)} OR {is_blank('client_id')} AS lacks_key",
        )
        for entity, bronze_df in {
            TRADE: trades_df,
            VENDOR_DEPOSIT: vendor_deposits_df,
        }.items()
    )
    return (
        flagged_df.groupBy("entity_name", F.window("load_timestamp", "1 hour"))
        .agg(
            *aliased_columns(row_count="count(*)", null_key_rows="count_if(lacks_key)")
        )
        .selectExpr(
            "entity_name",
            "window.start AS hour_start",
            "row_count",
            "null_key_rows",
            f"{exceeds_percent('null_key_rows', 'row_count', threshold_percent)} AS alert",
        )
    )


def watch_null_keys(
    warehouse: Warehouse, input_dir: str, settings: Settings, pace: Pace
) -> StreamingQuery:
    """Maintain hourly counts of missing keys. The streaming state is two counters per entity and hour."""
    streams = (
        stream_bronze(warehouse, input_dir, entity, pace)
        for entity in (TRADE, VENDOR_DEPOSIT)
    )

    def process_batch(draft: Draft, _: Run, updated_counts_df: DataFrame) -> RowCounts:
        result = draft.upsert(
            HOURLY_NULL_KEYS, updated_counts_df, ["entity_name", "hour_start"]
        )
        return RowCounts(rows_loaded=result.row_count)

    counts_df = count_hourly_null_keys(*streams, settings.null_key_percent)
    return apply_batches(
        counts_df,
        warehouse,
        "stream_null_keys",
        process_batch,
        settings,
        pace,
        is_stateful=True,
    )


def watch_orphan_deposits(
    warehouse: Warehouse, input_dir: str, settings: Settings, pace: Pace
) -> StreamingQuery:
    """Buffer vendor deposits until they match a signup loaded by the deadline, regardless of arrival order.

    A stream-stream outer join would need a watermark, and would then drop late signups.
    """
    bronze_df = stream_bronze(warehouse, input_dir, VENDOR_DEPOSIT, pace)
    deposits_df = members.deposits_awaiting_signup(bronze_df, settings.signup_wait_days)
    signups_df = silver.candidates(
        SIGNUP, stream_bronze(warehouse, input_dir, SIGNUP, pace)
    )
    combined_df = union_all(
        [
            deposits_df,
            signups_df.selectExpr("client_id", "load_timestamp AS signup_seen_at"),
        ]
    )
    return apply_batches(
        combined_df,
        warehouse,
        "stream_orphan_deposits",
        _update_orphan_deposits,
        settings,
        pace,
    )


def _update_orphan_deposits(draft: Draft, run: Run, batch: DataFrame) -> RowCounts:
    """Re-evaluate orphan deposits for the batch's clients, and for those whose deadline passed since the last batch."""
    batch = draft.hold(batch)
    signups_df = batch.where("signup_seen_at IS NOT NULL").select(
        "client_id", "signup_seen_at"
    )
    pending_df = batch.where("signup_seen_at IS NULL").drop("signup_seen_at")
    clients_df = batch.select("client_id").distinct()
    if ORPHAN_DEPOSITS in draft:
        existing_df = draft.read(ORPHAN_DEPOSITS)
        overdue_df = existing_df.where(
            f"outcome = 'waiting' AND deadline_at < {literal(run.settings.run_time)}"
        )
        clients_df = draft.hold(
            batch.select("client_id").union(overdue_df.select("client_id")).distinct()
        )
        signups_df = signups_df.unionByName(draft.find(SIGNUP_SIGHTINGS, clients_df))
        pending_df = pending_df.unionByName(
            draft.find(ORPHAN_DEPOSITS, clients_df).select(*pending_df.columns)
        ).distinct()
    first_seen_df = signups_df.groupBy("client_id").agg(
        *aliased_columns(signup_seen_at="min(signup_seen_at)")
    )
    orphans_df = members.find_orphan_deposits(
        pending_df, draft.upsert(SIGNUP_SIGHTINGS, first_seen_df, ["client_id"]).rows
    )
    result = draft.merge(
        ORPHAN_DEPOSITS,
        members.with_orphan_outcome(orphans_df, run.settings),
        clients_df,
    )
    return RowCounts(rows_loaded=result.row_count)
