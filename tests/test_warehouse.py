"""Tests for warehouse transactions, merges and run logs."""

from __future__ import annotations

import random
import shutil
from datetime import date, timedelta

import pytest
from clientmart.jobs.runs import RowCounts, Run, read_run_log, read_stage_log
from clientmart.runtime import materialize
from clientmart.sources.files import ConcurrentWriteError
from clientmart.sources.layouts import MIN_PARTITIONS_SETTING
from clientmart.sources.tables import Table
from clientmart.sources.warehouse import Warehouse
from tests.support.compare import collect_sorted_tuples
from tests.support.inputs import make_df
from tests.support.scans import count_partitions_read


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, "key STRING, value INT", pairs)


def test_transaction_commits_atomically(warehouse, rows):
    with warehouse.transaction() as txn:
        txn.replace("first", rows(("a", 1)))
        txn.append("second", txn.read("first"))
        assert not warehouse.exists()
    with pytest.raises(RuntimeError), warehouse.transaction() as txn:
        txn.replace("first", rows(("b", 2)))
        txn.drop("second")
        raise RuntimeError
    assert (
        collect_sorted_tuples(warehouse.read("first"), "*")
        == collect_sorted_tuples(warehouse.read("second"), "*")
        == [("a", 1)]
    )


def test_reader_keeps_snapshot_when_table_is_replaced(warehouse, rows):
    with warehouse.transaction() as txn:
        txn.replace("table", rows(("a", 1)))
    snapshot_df = warehouse.read("table")
    with warehouse.transaction() as txn:
        txn.replace("table", rows())
    assert (
        collect_sorted_tuples(snapshot_df, "*"),
        collect_sorted_tuples(warehouse.read("table"), "*"),
    ) == ([("a", 1)], [])


def test_second_concurrent_commit_is_rejected(warehouse, rows):
    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as slow_txn:
        slow_txn.replace("table", rows(("slow", 1)))
        with warehouse.transaction() as quick_txn:
            quick_txn.replace("table", rows(("quick", 1)))
    assert collect_sorted_tuples(warehouse.read("table"), "key") == [("quick",)]


def test_merge_replaces_all_rows_for_given_keys_and_reports_changes(warehouse, rows):
    with warehouse.transaction() as txn:
        txn.replace(
            "table",
            rows(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 8)).select(
                "value", "key"
            ),
        )
        txn.append("table", rows(("d", 7)))
        result = txn.merge(
            "table",
            rows(("a", 5), ("a", 5), ("a", 2)),
            rows(("a", 0), ("b", 0)).select("key"),
        )
        assert (result.row_count, result.changed_count) == (3, 4)
        assert (
            collect_sorted_tuples(result.added, "value"),
            collect_sorted_tuples(result.removed, "value"),
        ) == ([(5,), (5,)], [(1,), (3,)])
        txn.append("table", rows(("b", 6)))
    assert collect_sorted_tuples(warehouse.read("table"), "*") == [
        (2, "a"),
        (4, "c"),
        (5, "a"),
        (5, "a"),
        (6, "b"),
        (7, "d"),
        (8, None),
    ]


def make_trades_df(spark, values):
    return make_df(
        spark,
        "trade_id STRING, value INT",
        [(f"T{number:05}", value) for number, value in values.items()],
    )


def test_upsert_appends_new_ids_and_skips_unchanged_rows(spark, warehouse):
    table = "silver_client_trade"
    incoming_df = make_trades_df(spark, dict.fromkeys(range(100, 300), 1))
    with warehouse.transaction() as txn:
        initial_table = txn.replace(
            table, make_trades_df(spark, dict.fromkeys(range(200), 1))
        ).table
        assert txn.upsert(table, incoming_df, ["trade_id"]).changed_count == 100
        upserted_table = txn.tables[table]
        assert set(initial_table.folders) < set(upserted_table.folders)
        txn.upsert(table, incoming_df, ["trade_id"])
        assert txn.tables[table] == upserted_table
    assert warehouse.read(table).count() == 300


@pytest.mark.parametrize(
    "table", ["silver_vendor_deposit", "silver_client_deposit", "unpartitioned"]
)
def test_random_merges_into_adopted_table_match_in_memory_model(
    spark, warehouse, tmp_path, table
):
    rng = random.Random(2)
    schema = "deposit_id STRING, deposit_date DATE, value INT"
    keys = [
        (f"D{number}", date(2026, 1, 1) + timedelta(number * 9)) for number in range(12)
    ]

    def generate_rows(row_keys):
        return [
            (*key, rng.randrange(2))
            for key in row_keys
            for _ in range(rng.randrange(3))
        ]

    expected = [*generate_rows(keys), (None, None, 1)]
    make_df(spark, schema, expected).write.parquet(str(tmp_path / "adopted"))
    warehouse.adopt(
        {
            table: Table(
                make_df(spark, schema, []).schema, adopted=(str(tmp_path / "adopted"),)
            )
        }
    )
    for _ in range(5):
        merge_keys = rng.sample(keys, 3)
        new_rows = generate_rows(merge_keys)
        merge_keys_df = make_df(
            spark, "deposit_id STRING, deposit_date DATE", merge_keys
        )
        expected = [row for row in expected if row[:2] not in merge_keys] + new_rows
        with warehouse.transaction() as txn:
            txn.merge(table, make_df(spark, schema, new_rows), merge_keys_df)
        assert sorted(
            collect_sorted_tuples(warehouse.read(table), "*"), key=str
        ) == sorted(expected, key=str)


def test_key_lookup_prunes_to_single_bucket(spark, warehouse, configure):
    configure({MIN_PARTITIONS_SETTING: 16})
    with warehouse.transaction() as txn:
        txn.replace("staged_client_cdc", spark.range(1000).toDF("lsn"))
        matched_df = txn.find(
            "staged_client_cdc", txn.hold(make_df(spark, "lsn INT", [(77,)]))
        )
        assert [tuple(row) for row in matched_df.collect()] == [(77,)]
        assert count_partitions_read(matched_df, "staged_client_cdc") == 1


def test_lookup_prunes_date_partitions_with_auto_broadcast_disabled(
    spark, warehouse, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    deposits_df = spark.range(365).selectExpr(
        "id AS deposit_id", "date_add(DATE '2026-01-01', int(id)) AS deposit_date"
    )
    with warehouse.transaction() as txn:
        txn.replace("silver_vendor_deposit", deposits_df)
        matched_df = txn.find(
            "silver_vendor_deposit",
            txn.hold(deposits_df.where("deposit_id BETWEEN 20 AND 39")),
        )
        assert len(matched_df.collect()) == 20
        assert count_partitions_read(matched_df, "silver_vendor_deposit") == 2


def test_copied_warehouse_reads_its_own_files(spark, warehouse, rows, tmp_path):
    with warehouse.transaction() as txn:
        txn.replace("table", rows(("a", 1)))
    copied_df = Warehouse(
        spark, shutil.copytree(tmp_path / "ware house", tmp_path / "duplicate")
    ).read("table")
    assert collect_sorted_tuples(copied_df, "*") == [("a", 1)]
    assert all("/duplicate/" in path for path in copied_df.inputFiles())


def test_transaction_uses_checkpoint_dir_and_cleans_up_only_its_own_files(
    spark, warehouse, rows
):
    materialized_df = materialize(rows(("a", 1)))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with warehouse.transaction() as txn:
        intermediate_df = txn.hold(rows(("b", 2)))
        assert all(
            checkpoint_dir.removeprefix("file:") in path
            for path in (*intermediate_df.inputFiles(), *materialized_df.inputFiles())
        )
    assert collect_sorted_tuples(materialized_df, "*") == [("a", 1)]
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        intermediate_df.collect()


def test_logs_record_successful_failed_and_killed_runs(warehouse):
    def fail(*_):
        raise ValueError("no space left")

    killed_run = Run(warehouse, "another job").__enter__()
    killed_run.stage("first", lambda *_: RowCounts(3, 2, 1, 9))
    with pytest.raises(ValueError), Run(warehouse, "nightly") as failed_run:
        failed_run.stage("second", fail)
    with Run(warehouse, "nightly") as successful_run:
        pass

    outcomes = {
        run_id: rest
        for run_id, *rest in collect_sorted_tuples(
            read_run_log(warehouse), "run_id", "status", "error_message"
        )
    }
    assert outcomes[killed_run.run_id][0] == "failed"
    assert outcomes[failed_run.run_id] == ["failed", "ValueError: no space left"]
    assert outcomes[successful_run.run_id] == ["success", None]
    stages = collect_sorted_tuples(
        read_stage_log(warehouse),
        "stage_name",
        "status",
        "rows_read",
        "max_lsn_applied",
        "ended_at >= started_at",
    )
    assert stages == [
        ("first", "success", 3, 9, True),
        ("second", "failed", None, None, True),
    ]
