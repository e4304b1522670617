"""Lifecycle tests for a small warehouse, with hand-computed expected results. All personal data is synthetic."""

from __future__ import annotations

import csv
import hashlib
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from clientmart.cli import main
from clientmart.jobs import (
    bronze,
    client_index,
    exports,
    gold,
    monitoring,
    silver,
)
from clientmart.jobs.runs import DQ_FAILURES, Run, read_run_log, read_stage_log
from clientmart.operators.validation import DataQualityError
from clientmart.plans import vendor
from clientmart.plans.entities import CHANGE, DEPOSIT
from clientmart.queries.context import (
    DEFAULT_SETTINGS,
    open_layers,
    create_scratch_warehouse,
)
from clientmart.sources.csv_exports import (
    read_csv,
    write_csv,
    write_csv_per_source_file,
)
from clientmart.sources.inbox import read_deliveries
from clientmart.sources.registry import (
    BASELINE_DEPOSITS,
    CHANGE_LOG,
    DELIVERY_CALENDAR,
    MANIFEST,
    SIGNUPS,
    TRADES,
    VENDOR_DEPOSITS,
)
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.inputs import (
    render_source_file,
    make_df,
    make_bronze_rows,
    utc,
    write_inputs,
    write_table,
)
from tests.support.small_warehouse import (
    RUN_TIME_ARGS,
    PII_FIELDS,
    write_delivery_files,
)


def get_export_path(warehouse, layer):
    return Path(warehouse.root.removeprefix("file:"), "exports", layer)


def test_cdc_events_apply_in_numeric_lsn_order(warehouse):
    history_df = warehouse.read("dim_client_status_risk_scd").where(
        "client_id IN ('C1', 'C2')"
    )
    assert collect_sorted_tuples(
        history_df,
        "client_id",
        "version_no",
        "risk_category",
        "account_status",
        "is_deleted",
        "effective_to",
    ) == [
        ("C1", 1, "low", "active", 0, datetime(2026, 3, 1)),
        ("C1", 2, "high", "active", 0, datetime(2026, 3, 3)),
        ("C1", 3, "high", "restricted", 0, None),
        ("C2", 1, "unknown", "pending_review", 0, datetime(2026, 2, 1, 12)),
        ("C2", 2, "unknown", "pending_review", 1, None),
    ]


def test_first_run_logs_row_counts_and_dq_failures(warehouse):
    assert collect_sorted_tuples(read_run_log(warehouse), "job_name", "status") == [
        ("bootstrap", "success")
    ]
    exported_count = sum(
        len(part.read_text().splitlines()[1:])
        for part in get_export_path(warehouse, "").rglob("part-*.csv")
    )
    assert collect_sorted_tuples(
        read_stage_log(warehouse),
        "stage_name",
        "rows_read",
        "rows_loaded",
        "rows_quarantined",
        "max_lsn_applied",
    ) == [
        ("bronze", 20, 20, 0, None),
        ("curated", 0, 3, 0, None),
        ("export", exported_count, exported_count, 0, None),
        ("gold", 11, 27, 0, None),
        ("silver", 19, 14, 6, 30),
    ]
    assert collect_sorted_tuples(
        warehouse.read(DQ_FAILURES),
        "dq_check",
        "severity",
        "coalesce(business_key, source_file_name)",
    ) == [
        ("Baseline schema anomaly", "warning", "B1"),
        ("Deposit uniqueness", "critical", "V1"),
        ("File readability", "critical", "client_trade_cut_off.json"),
        ("Financial validity", "critical", "V2"),
        ("Late-arriving dimensions", "warning", "C4"),
        ("PII plausibility", "warning", "C1"),
        ("Referential integrity to client", "warning", "T3"),
        ("Referential integrity to client", "warning", "V3"),
        ("Referential integrity to client", "warning", "late"),
        ("Vendor schema conformance", "critical", "deposits_vendor_3.csv"),
        ("Vendor schema conformance", "warning", "V4"),
        ("Vendor schema conformance", "warning", "deposits_vendor_2.csv"),
    ]


def test_raw_pii_is_exported_from_bronze_only(warehouse):
    for layer in exports.LAYER_TABLES:
        text = "".join(
            part.read_text()
            for part in get_export_path(warehouse, layer).rglob("part-*.csv")
        )
        assert text
        assert [value in text for value in PII_FIELDS.values()] == [
            layer == "bronze"
        ] * len(PII_FIELDS)


@pytest.mark.parametrize(
    ("option", "entity", "rows", "stops"),
    [
        ("strict", CHANGE, [{"lsn": "1"}, {"lsn": "01"}], True),
        (
            "enforce_sequence_gate",
            CHANGE,
            [{"lsn": "1", "op": None}, {"lsn": "1"}],
            True,
        ),
        (
            "enforce_null_key_gate",
            CHANGE,
            [{"lsn": str(number or "")} for number in range(49)],
            True,
        ),
        (
            "enforce_null_key_gate",
            CHANGE,
            [{"lsn": str(number or "")} for number in range(50)],
            False,
        ),
    ],
)
def test_quality_gates_abort_silver_before_commit(
    spark, tmp_path, option, entity, rows, stops
):
    warehouse = create_scratch_warehouse(
        spark, write_inputs(tmp_path, make_bronze_rows(entity.source, "file", rows))
    )
    run = Run(warehouse, "gated", replace(DEFAULT_SETTINGS, **{option: True}))
    if stops:
        with pytest.raises(DataQualityError):
            run.stage("silver", silver.rebuild, [entity])
    else:
        run.stage("silver", silver.rebuild, [entity])
    assert (entity.table in warehouse.snapshot()) != stops


def test_reload_restores_full_history_of_affected_clients_only(spark, warehouse):
    table = "dim_client_status_risk_scd"
    original_df = warehouse.read(table)
    events_df = warehouse.read(CHANGE.table)
    corrupted_df = original_df.replace(
        ["high", "unknown"], "damaged", "risk_category"
    ).where("version_no != 3")
    with warehouse.transaction() as txn:
        txn.replace(table, corrupted_df)
        txn.replace(CHANGE.table, events_df.where("lsn != 30"))
    date_args = ["--first-day", "2026-03-03", "--last-day", "2026-03-31"]
    assert (
        main(
            [
                "reload-history",
                "--warehouse",
                warehouse.root,
                *date_args,
                *RUN_TIME_ARGS,
            ],
            spark,
        )
        == 0
    )
    assert_same_rows(
        warehouse.read(table),
        original_df.where("client_id = 'C1'").union(
            corrupted_df.where("client_id != 'C1'")
        ),
    )
    assert_same_rows(warehouse.read(CHANGE.table), events_df)


def test_monitoring_reports_overdue_files_and_late_arriving_clients(
    spark, warehouse, tmp_path
):
    calendar = [
        {
            "source_file_name": f"deposits_vendor_{number}.csv",
            "expected_delivery_date": date(2026, 7, 1),
            "due_at": utc(2026, 7, 2),
        }
        for number in (1, 9)
    ]
    write_table(
        tmp_path / "calendar" / f"{DELIVERY_CALENDAR}.parquet",
        DELIVERY_CALENDAR,
        calendar,
    )
    assert (
        main(
            [
                "adopt",
                "--input",
                str(tmp_path / "calendar"),
                "--warehouse",
                warehouse.root,
            ],
            spark,
        )
        == 0
    )
    assert main(["monitor", "--warehouse", warehouse.root, *RUN_TIME_ARGS], spark) == 0
    assert collect_sorted_tuples(
        warehouse.read(monitoring.ALERTS), "alert_type", "right(source_file_name, 5)"
    ) == [
        ("critical_dq", "1.csv"),
        ("critical_dq", "2.csv"),
        ("critical_dq", "3.csv"),
        ("late_file", "1.csv"),
        ("missing_file", "9.csv"),
    ]
    incidents = [("unreadable_file", "client_trade_cut_off.json")]
    assert (
        collect_sorted_tuples(
            warehouse.read(monitoring.INCIDENT_ALERTS), "alert_type", "subject"
        )
        == incidents
    )
    assert collect_sorted_tuples(
        warehouse.read(monitoring.TEMPORARY_MEMBERS), "client_id"
    ) == [("C4",), ("late",)]
    assert collect_sorted_tuples(
        warehouse.read(monitoring.PROVISIONAL_FACTS), "business_key"
    ) == [("T3",), ("V3",)]

    with Run(
        warehouse,
        "monitor",
        replace(DEFAULT_SETTINGS, run_time=utc(2026, 7, 10, 0, 0, 1)),
    ) as run:
        run.stage("late_members", monitoring.track_late_members)
        run.stage("provisional_facts", monitoring.admit_provisional_facts)
    assert warehouse.read(monitoring.PROVISIONAL_FACTS).isEmpty()
    assert collect_sorted_tuples(
        warehouse.read(monitoring.EXPIRED_FACTS), "business_key", "severity"
    ) == [("T3", "critical"), ("V3", "critical")]
    findings_df = warehouse.read(DQ_FAILURES).where(f"run_id = '{run.run_id}'")
    assert collect_sorted_tuples(findings_df, "business_key", "severity") == [
        ("C4", "critical"),
        ("late", "critical"),
    ]


def test_backfill_recomputes_only_the_lookback_window(spark, tmp_path):
    deposits = [
        {"deposit_id": day, "deposit_date": f"2026-06-{day}"}
        for day in ("02", "03", "10")
    ]
    rows = [
        *make_bronze_rows(SIGNUPS, "signups", [{}]),
        *make_bronze_rows(VENDOR_DEPOSITS, "vendor", deposits, utc(2026, 6, 10)),
    ]
    warehouse = create_scratch_warehouse(spark, write_inputs(tmp_path, rows))
    stale_totals = [(date(2026, 6, day), 9, 9.0) for day in (2, 3, 4)]
    with warehouse.transaction() as txn:
        txn.replace(
            monitoring.VENDOR_TOTALS,
            make_df(
                spark,
                "deposit_date DATE, deposit_count BIGINT, amount_usd DOUBLE",
                stale_totals,
            ),
        )
    for _ in range(2):
        Run(warehouse, "backfill", DEFAULT_SETTINGS).stage(
            "vendor_totals", monitoring.backfill_vendor_totals
        )
        assert collect_sorted_tuples(
            warehouse.read(monitoring.VENDOR_TOTALS), "day(deposit_date)", "amount_usd"
        ) == [(2, 9), (3, 100), (10, 100)]
    accepted_df = open_layers(spark, warehouse.root, DEFAULT_SETTINGS)[
        "silver_vendor_deposit"
    ]
    totals_df = warehouse.read(monitoring.VENDOR_TOTALS)
    report_df = vendor.build_backfill_report(
        totals_df, accepted_df, date(2026, 6, 10), date(2026, 6, 3)
    )
    assert collect_sorted_tuples(report_df, "day(deposit_date)") == [(2,), (3,), (10,)]


def test_reports_and_sql_run_from_the_command_line(spark, warehouse, tmp_path):
    def run_cli(*command):
        output = str(tmp_path / command[0])
        assert (
            main([*command, "--data", warehouse.root, "--output", output], spark) == 0
        )
        return spark.read.parquet(output)

    countries_df = run_cli("query", "deposit_count_by_country")
    assert collect_sorted_tuples(
        countries_df, "sort_position", "country", "deposit_count"
    ) == [(1, "Borvia", 0), (2, "unknown", 0), (3, "Arland", 2)]
    trades_df = run_cli(
        "sql",
        "SELECT client_id, total_trade_count FROM client_activity_all WHERE country = 'Arland'",
    )
    assert collect_sorted_tuples(trades_df, "*") == [("C1", 2), ("C2", 0)]
    assert spark.table("curated_client_identity").columns == ["client_id", "age_band"]


def test_index_processes_each_load_once_and_finds_conflicting_keys(
    spark, warehouse, tmp_path
):
    conflicting_content = render_source_file(
        CHANGE_LOG,
        [{"lsn": " 030", "client_id": "C9"}, {"lsn": "31", "client_id": "C9"}],
    )
    inbox = write_delivery_files(
        tmp_path / "inbox", {"client_profile_cdc_0.jsonl": conflicting_content}
    )
    Run(warehouse, "landing", DEFAULT_SETTINGS).stage(
        "bronze", bronze.land, read_deliveries(spark, inbox)
    )
    with warehouse.transaction() as txn:
        client_index.catch_up(txn, CHANGE)
        assert (
            txn.read(CHANGE_LOG.index_table).count()
            == txn.read(CHANGE_LOG.table).count()
        )
        entries_df = client_index.find_competing_entries(
            txn, CHANGE, make_df(spark, "client_id STRING", [("C1",)])
        )
        matched_rows = collect_sorted_tuples(
            client_index.lookup_bronze_rows(txn, CHANGE, entries_df), "client_id", "lsn"
        )
    assert matched_rows == [("C1", "30"), ("C1", "9"), ("C9", " 030")]


def test_partially_loaded_file_is_replaced_unless_unreadable(spark, tmp_path):
    files = {
        "client_trade_1.json": render_source_file(TRADES, [{"trade_id": "new"}]),
        "client_trade_2.json": "[{",
    }
    rows = [
        {**row, "source_file_sha256": hashlib.sha256(content.encode()).hexdigest()}
        for name, content in files.items()
        for row in make_bronze_rows(TRADES, name, [{"trade_id": "half"}])
    ]
    warehouse = create_scratch_warehouse(
        spark, write_inputs(tmp_path, rows, tables={MANIFEST: []})
    )
    deliveries = read_deliveries(spark, write_delivery_files(tmp_path / "inbox", files))
    Run(warehouse, "landing", DEFAULT_SETTINGS).stage("bronze", bronze.land, deliveries)
    assert collect_sorted_tuples(
        warehouse.read(TRADES.table), "source_file_name", "trade_id"
    ) == list(zip(files, ["new", "half"]))


def test_replica_is_a_single_ordered_standard_csv_file(spark, tmp_path, configure):
    configure({"spark.sql.files.maxRecordsPerFile": 5})
    values = [
        " padded ",
        "a,b",
        'say "hi"',
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
        "#",
        "\\",
        "é😀",
        "",
        None,
    ] * 3
    rows = make_bronze_rows(
        TRADES, "client_trade.1.json", [{"trade_id": value} for value in values]
    )
    rows = [
        {**row, "source_row_number": row["source_row_number"] * 10**6} for row in rows
    ]
    write_csv_per_source_file(
        make_df(spark, TRADES.bronze_schema, reversed(rows)), str(tmp_path / "out")
    )
    (replica,) = (tmp_path / "out" / "export_name=client_trade.1.csv").glob(
        "part-*.csv"
    )
    with replica.open(newline="") as csv_file:
        trade_ids = [row["trade_id"] for row in csv.DictReader(csv_file)]
    assert trade_ids == [value or "" for value in values]
    assert_same_rows(
        read_csv(spark, str(tmp_path / "out"), TRADES.bronze_schema),
        rows,
        ignore=["export_name"],
    )


def test_empty_table_exports_header_only(spark, tmp_path):
    write_csv(make_df(spark, "a STRING, b INT", []), str(tmp_path / "out"))
    assert [part.read_text() for part in (tmp_path / "out").glob("part-*.csv")] == [
        "a,b\n"
    ]
