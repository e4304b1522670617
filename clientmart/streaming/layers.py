"""Streams that incrementally update warehouse tables. ``input_dir`` holds the source table as ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clientmart.functions.text import clean
from clientmart.jobs import backlog, client_index, gold, running_totals, serving, silver
from clientmart.jobs import curated as curated_stage
from clientmart.jobs.runs import RowCounts, Run
from clientmart.operators.ranking import first_per_key
from clientmart.plans import curated
from clientmart.plans.entities import CHANGE, TRADE, VENDOR_DEPOSIT, Entity
from clientmart.plans.layers import Layers
from clientmart.plans.subtotals import TRADE_SUBTOTALS
from clientmart.runtime import run_concurrently
from clientmart.settings import Settings
from clientmart.sources.registry import LANDING_ORDER, ROW_KEY
from clientmart.sources.warehouse import Draft, Warehouse
from clientmart.streaming.batches import Pace, apply_batches, stream_table

COUNTED_TRADES = "stream_counted_trades"
CLOSED_TRADES = "stream_closed_trades"
TRADE_TOTALS = "client_trade_totals"

_STREAM_TRADE_SUBTOTALS = replace(
    TRADE_SUBTOTALS,
    table="stream_trade_subtotals",
    fact_table=CLOSED_TRADES,
    counted="true",
)


def stream_bronze(
    warehouse: Warehouse, input_dir: str, entity: Entity, pace: Pace
) -> DataFrame:
    """Read the entity's bronze table from ``input_dir`` as a stream."""
    table = entity.source.table
    return stream_table(warehouse.spark, f"{input_dir}/{table}.parquet", table, pace)


def _merge_into_silver(
    draft: Draft, run: Run, entity: Entity, batch: DataFrame
) -> RowCounts:
    """Append the batch to bronze, skipping rows that are already ingested, and merge the new rows into silver."""
    tasks = [partial(silver.update, draft, run, [entity])]
    if entity is CHANGE and client_index.is_indexed_on_ingest(draft):
        tasks.append(partial(client_index.catch_up, draft, entity))
    if entity.source.table in draft:
        batch = draft.hold(batch)
        existing_df = draft.find(
            entity.source.table, batch.select("source_file_name").distinct()
        )
        batch = batch.join(existing_df, list(ROW_KEY), "left_anti")
    backlog.enqueue_bronze_changes(
        draft, entity.source, draft.append(entity.source.table, batch)
    )
    return run_concurrently(draft.spark, tasks)[0]


def upsert_vendor_deposits(
    warehouse: Warehouse, input_dir: str, settings: Settings, pace: Pace
) -> StreamingQuery:
    """Validate and upsert vendor rows. A valid row that sorts earlier replaces the stored one, which is quarantined."""

    def process_batch(draft: Draft, run: Run, batch: DataFrame) -> RowCounts:
        return _merge_into_silver(draft, run, VENDOR_DEPOSIT, batch)

    deposits_df = stream_bronze(warehouse, input_dir, VENDOR_DEPOSIT, pace)
    return apply_batches(
        deposits_df, warehouse, "stream_vendor_deposits", process_batch, settings, pace
    )


def apply_change_events(
    warehouse: Warehouse,
    input_dir: str,
    settings: Settings,
    pace: Pace,
    tables: Sequence[str] = gold.CLIENT_TABLES,
) -> StreamingQuery:
    """Append events to the change log, and rebuild the current row and history of each affected client.

    The log and the client tables are co-partitioned by client, so a batch reads and writes only its clients' buckets.
    The curated table is also refreshed if it exists, so that deleted clients are hidden from consumers.
    """

    def process_batch(draft: Draft, run: Run, batch: DataFrame) -> RowCounts:
        counts = _merge_into_silver(draft, run, CHANGE, batch)
        gold.update(draft, run, tables)
        return counts

    def refresh_downstream(run: Run) -> None:
        if curated_stage.ACTIVITY in warehouse.snapshot():
            run.stage("curated", curated_stage.update)
        serving.refresh_serving_layer(run)

    events_df = stream_bronze(warehouse, input_dir, CHANGE, pace)
    return apply_batches(
        events_df,
        warehouse,
        "stream_client_changes",
        process_batch,
        settings,
        pace,
        carry_on=refresh_downstream,
    )


def total_trades(
    warehouse: Warehouse, input_dir: str, settings: Settings, pace: Pace
) -> StreamingQuery:
    """Maintain per-client totals of closed trades, deduplicated by trade id."""
    trades_df = stream_bronze(warehouse, input_dir, TRADE, pace)
    return apply_batches(
        trades_df,
        warehouse,
        "stream_trade_totals",
        _update_trade_totals,
        settings,
        pace,
    )


def _update_trade_totals(draft: Draft, run: Run, batch: DataFrame) -> RowCounts:
    """Add the batch's new trades to their clients' totals. Recompute the totals of clients with a superseded trade.

    Trades are stored in two tables: all deduplicated trades by id, for duplicate lookups, and closed ones by client.
    """
    layers = Layers(draft, run.settings)
    known_clients_df = layers["known_clients"]
    if COUNTED_TRADES in draft:
        batch = draft.hold(batch)
        known_clients_df = layers.known_among(
            batch.selectExpr(f"{clean('client_id')} AS client_id").distinct()
        )
    valid_df = Layers(
        draft,
        run.settings,
        {TRADE.source.table: batch, "known_clients": known_clients_df},
    ).derive(TRADE.table)
    columns = ["client_id", "trade_id", "trade_date", "realized_pnl_usd"]
    incoming_df = valid_df.selectExpr(
        *columns, "lower(status) = 'closed' AS is_closed", *LANDING_ORDER
    )
    if COUNTED_TRADES not in draft:
        closed_df = (
            draft.replace(COUNTED_TRADES, incoming_df, grouped_by="trade_id")
            .rows.where("is_closed")
            .select(*columns)
        )
        write_totals = partial(
            draft.replace,
            TRADE_TOTALS,
            curated.trade_totals(closed_df),
            grouped_by="client_id",
        )
        totals, _ = run_concurrently(
            draft.spark,
            [write_totals, partial(draft.replace, CLOSED_TRADES, closed_df)],
        )
        return RowCounts(rows_loaded=totals.row_count)

    incoming_df = draft.hold(incoming_df)
    existing_df = draft.find_few(COUNTED_TRADES, incoming_df.select("trade_id"))
    candidates_df = incoming_df.selectExpr("*", "true AS is_new").unionByName(
        existing_df.selectExpr("*", "false AS is_new")
    )
    # Break ties in favor of the existing row, so that a redelivered trade is a no-op.
    deduplicated_df = first_per_key(
        candidates_df, ["trade_id"], [*LANDING_ORDER, "is_new"]
    )
    if not (
        upserts := draft.measure(deduplicated_df.where("is_new").drop("is_new"))
    ).row_count:
        return RowCounts()
    upserts_df = upserts.rows
    superseded = draft.measure(
        existing_df.join(upserts_df, "trade_id", "left_semi").select(
            "client_id", "trade_id"
        )
    )

    def upsert_trades(table: str, df: DataFrame) -> None:
        if superseded.row_count:
            draft.remove(table, superseded.rows)
        draft.append(table, df)

    tables = {
        COUNTED_TRADES: upserts_df,
        CLOSED_TRADES: upserts_df.where("is_closed").select(*columns),
    }
    record_changes = partial(
        running_totals.note,
        draft,
        _STREAM_TRADE_SUBTOTALS,
        tables[CLOSED_TRADES],
        superseded.rows,
    )
    get_affected_clients = partial(
        draft.hold,
        upserts_df.select("client_id")
        .union(superseded.rows.select("client_id"))
        .distinct(),
    )
    clients_df, *_ = run_concurrently(
        draft.spark,
        [
            get_affected_clients,
            record_changes,
            *(partial(upsert_trades, *table) for table in tables.items()),
        ],
    )
    totals = running_totals.refresh_totals(draft, _STREAM_TRADE_SUBTOTALS, clients_df)
    return RowCounts(
        rows_loaded=draft.merge(TRADE_TOTALS, totals, clients_df).row_count
    )
