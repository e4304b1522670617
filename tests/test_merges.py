"""Tests that incremental runs match a full rebuild and read only the affected data. All clients are synthetic."""

from __future__ import annotations

import random
from datetime import date

import pytest

from clientmart.jobs import awaited, bronze, client_index, monitoring, silver
from clientmart.jobs.runs import Run
from clientmart.plans.curated import trade_totals
from clientmart.plans.entities import CHANGE, TRADE
from clientmart.plans.subtotals import TRADE_SUBTOTALS, merge_subtotals
from clientmart.queries.context import DEFAULT_SETTINGS, create_empty_warehouse
from clientmart.sources.inbox import read_deliveries
from clientmart.sources.layouts import MIN_PARTITIONS_SETTING
from clientmart.sources.registry import CHANGE_LOG, SIGNUPS, TRADES, VENDOR_DEPOSITS
from tests.support.compare import collect_sorted_tuples
from tests.support.inputs import render_source_file, make_df, make_bronze_rows, utc
from tests.support.scans import count_partitions_read, unreadable
from tests.support.small_warehouse import write_delivery_files


@pytest.fixture
def land(spark, warehouse, tmp_path):
    """Return a function that ingests one JSON file into bronze and returns the run for subsequent stages."""

    def ingest_file(source, name, rows):
        inbox = write_delivery_files(
            tmp_path / name,
            {f"{source.file_prefix}{name}.json": render_source_file(source, rows)},
        )
        run = Run(warehouse, "landing", DEFAULT_SETTINGS)
        run.stage("bronze", bronze.land, read_deliveries(spark, inbox))
        return run

    return ingest_file


def test_rows_pending_signup_are_looked_up_by_client(warehouse, land):
    def get_pending_keys():
        return collect_sorted_tuples(
            warehouse.read(awaited.PENDING_SIGNUP_KEYS), "client_id", "business_key"
        )

    land(SIGNUPS, "_2", [{"client_id": "C5"}]).stage("silver", silver.update)
    land(TRADES, "_2", [{"trade_id": "T7", "client_id": " later "}]).stage(
        "silver", silver.update
    )
    assert get_pending_keys() == [
        ("late", "T3"),
        ("late", "V3"),
        ("late", "late"),
        ("later", "T7"),
    ]

    quarantine = warehouse.snapshot().tables[silver.QUARANTINE]
    *_, last_load_partitions = quarantine.loads.values()
    with unreadable(quarantine.without(last_load_partitions).folders):
        land(SIGNUPS, "_3", [{"client_id": "later"}]).stage("silver", silver.update)
    assert len(get_pending_keys()) == 3
    assert collect_sorted_tuples(
        warehouse.read(TRADE.table).where("client_id = 'later'"), "trade_id"
    ) == [("T7",)]


def test_merged_subtotals_match_full_aggregation(spark):
    rng = random.Random(1)
    rows = [
        (
            f"C{n % 7}",
            date(2026, 1, rng.randint(1, 31)),
            rng.randint(-9999, 9999) / 1000 + 1e9 * (n % 3),
            n % 5,
        )
        for n in range(700)
    ]
    trades_df = make_df(
        spark,
        "client_id STRING, trade_date DATE, realized_pnl_usd DOUBLE, part INT",
        rows,
    )
    closed_df = trades_df.selectExpr("*", "'Closed' AS trade_status")
    subtotals_df = TRADE_SUBTOTALS.of(closed_df.where("part < 2")).union(
        TRADE_SUBTOTALS.of(closed_df.where("part >= 2"))
    )
    assert collect_sorted_tuples(
        TRADE_SUBTOTALS.published(merge_subtotals(subtotals_df)), "*"
    ) == collect_sorted_tuples(trade_totals(trades_df), "*")


def test_reload_prunes_index_partitions_by_month_and_key(spark, configure):
    configure({MIN_PARTITIONS_SETTING: 8})
    events = [
        {
            "lsn": str(n),
            "client_id": f"C{n}",
            "effective_at": f"2026-{n:02d}-09T00:00:00Z",
        }
        for n in range(1, 13)
    ]
    with create_empty_warehouse(spark).transaction() as txn:
        txn.append(
            CHANGE_LOG.table,
            make_df(
                spark,
                CHANGE_LOG.bronze_schema,
                make_bronze_rows(CHANGE_LOG, "log", events),
            ),
        )
        client_index.catch_up(txn, CHANGE)
        clients_df = client_index.find_clients_with_events(
            txn, date(2026, 3, 1), date(2026, 3, 31)
        )
        entries_df = client_index.find_competing_entries(
            txn, CHANGE, txn.hold(clients_df)
        )
        assert [
            row.client_id for row in (*clients_df.collect(), *entries_df.collect())
        ] == ["C3", "C3"]
        assert (
            count_partitions_read(clients_df, client_index.CLIENTS_BY_EVENT_DATE) == 1
        )
        assert count_partitions_read(entries_df, CHANGE_LOG.key_index_table) == 1


def test_last_vendor_load_date_reads_only_new_loads(spark):
    def append_load(txn, day):
        rows = make_bronze_rows(
            VENDOR_DEPOSITS, f"vendor {day}", [{}], utc(2026, 6, day)
        )
        return txn.append(
            VENDOR_DEPOSITS.table, make_df(spark, VENDOR_DEPOSITS.bronze_schema, rows)
        ).table.folders

    with create_empty_warehouse(spark).transaction() as txn:
        assert monitoring.get_last_vendor_load_date(txn) is None
        first_load_folders = append_load(txn, 10)
        assert monitoring.get_last_vendor_load_date(txn) == date(2026, 6, 10)
        with unreadable(first_load_folders):
            for day, expected_day in [(9, 10), (12, 12)]:
                append_load(txn, day)
                assert monitoring.get_last_vendor_load_date(txn) == date(
                    2026, 6, expected_day
                )
