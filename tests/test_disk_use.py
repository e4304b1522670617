"""Tests that a run's disk usage stays close to its table sizes. A tiny per-task size makes tables count as large."""

from __future__ import annotations

import csv
import gzip
from pathlib import Path

import pytest

from clientmart.jobs import bronze, exports, serving
from clientmart.jobs.curated import ACTIVITY
from clientmart.jobs.runs import Run
from clientmart.plans.entities import DEPOSIT
from clientmart.queries.context import (
    DEFAULT_SETTINGS,
    create_empty_warehouse,
    served_for_a_trial,
)
from clientmart.runtime import TASK_BYTES_SETTING, materialize
from clientmart.sources.inbox import read_deliveries
from clientmart.sources.layouts import PartitionLayout
from clientmart.sources.registry import CHANGE_LOG
from clientmart.sources.tables import write_load
from clientmart.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows


@pytest.fixture
def counted_as_large(configure):
    configure({TASK_BYTES_SETTING: "4k", "spark.sql.files.maxPartitionBytes": "4k"})


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def make_activity_df(spark, note, count=3):
    return spark.range(count, numPartitions=1).selectExpr(
        "concat('C', id) AS client_id", f"'{note}' AS note"
    )


def publish(warehouse, df):
    with warehouse.transaction() as txn:
        txn.replace(ACTIVITY, df)


def stored(warehouse, pattern):
    return list(Path(warehouse.root.removeprefix("file:")).glob(pattern))


def test_large_input_is_written_into_few_buckets_without_a_shuffle(
    spark, tmp_path, counted_as_large
):
    df = materialize(spark.range(5000, numPartitions=2))
    files_before = list_shuffle_files(spark)
    scan = write_load(df, str(tmp_path), PartitionLayout("id", buckets=4)).table.scan(
        spark
    )
    assert list_shuffle_files(spark) <= files_before
    assert sorted(row.id for row in scan.rows().collect()) == list(range(5000))
    assert scan.partitioned.where("id_bucket != pmod(hash(id), 4)").isEmpty()
    assert PartitionLayout("id", buckets=64).needs_shuffle(df, None)


def test_large_input_is_written_into_few_date_partitions_without_a_shuffle(
    spark, tmp_path, counted_as_large
):
    dates_df = spark.range(5000, numPartitions=2).selectExpr(
        "id", "date_add(DATE '2026-01-01', int(id % 90)) AS day"
    )
    df = materialize(dates_df)
    monthly_layout = PartitionLayout("day", period="month")
    assert not monthly_layout.needs_shuffle(df, None)
    assert PartitionLayout("day", period="day").needs_shuffle(df, None)
    scan = write_load(df, str(tmp_path), monthly_layout).table.scan(spark)
    assert_same_rows(scan.rows(), df)
    months = scan.partitioned.groupBy("day_month").agg({"day": "max"}).collect()
    assert sorted((month, max_date.day) for month, max_date in months) == [
        (20260101, 31),
        (20260201, 28),
        (20260301, 31),
    ]


def test_superseded_loads_are_deleted_only_when_history_is_disabled(spark):
    with_history = create_empty_warehouse(spark)
    without_history = create_empty_warehouse(spark, keeps_history=False)
    publish(with_history, make_activity_df(spark, "first"))
    first_snapshot = with_history.snapshot()
    without_history.adopt(first_snapshot.tables)
    for warehouse, note in (
        (with_history, "second"),
        (without_history, "second"),
        (without_history, "third"),
    ):
        publish(Warehouse(spark, warehouse.root), make_activity_df(spark, note))
    assert [
        len(stored(warehouse, "tables/*/*"))
        for warehouse in (with_history, without_history)
    ] == [2, 1]
    assert_same_rows(first_snapshot.read(ACTIVITY), make_activity_df(spark, "first"))
    assert_same_rows(without_history.read(ACTIVITY), make_activity_df(spark, "third"))


def test_load_is_retained_while_any_partition_is_referenced(spark):
    warehouse = create_empty_warehouse(spark, keeps_history=False)
    updates_df = make_activity_df(spark, "new", 1)
    publish(warehouse, make_activity_df(spark, "old", 40))
    with warehouse.transaction() as txn:
        txn.upsert(ACTIVITY, updates_df, ["client_id"])
    assert_same_rows(
        warehouse.read(ACTIVITY),
        make_activity_df(spark, "old", 40).where("client_id != 'C0'").union(updates_df),
    )


def test_failed_transaction_leaves_no_orphan_loads_when_history_is_disabled(spark):
    warehouse = create_empty_warehouse(spark, keeps_history=False)
    publish(warehouse, make_activity_df(spark, "published"))
    loads_before = stored(warehouse, "tables/*/*")
    with pytest.raises(InterruptedError), warehouse.transaction() as txn:
        txn.replace(ACTIVITY, make_activity_df(spark, "unpublished"))
        raise InterruptedError
    assert stored(warehouse, "tables/*/*") == loads_before
    assert_same_rows(warehouse.read(ACTIVITY), make_activity_df(spark, "published"))


def test_served_version_is_deleted_only_after_next_version_is_served(spark):
    warehouse = create_empty_warehouse(spark, keeps_history=False)
    old_df = make_activity_df(spark, "old")
    new_df = make_activity_df(spark, "new")
    publish(warehouse, old_df)
    with served_for_a_trial(spark, warehouse.root, DEFAULT_SETTINGS) as database:

        def assert_served(expected_df):
            assert_same_rows(spark.table(f"{database}.{ACTIVITY}"), expected_df)
            assert_same_rows(
                exports.read_export(
                    spark, warehouse.root, ACTIVITY, expected_df.schema
                ),
                expected_df,
            )

        publish(warehouse, new_df)
        assert_served(old_df)
        serving.serve(spark, warehouse.root, database, DEFAULT_SETTINGS)
        assert_served(new_df)
    assert (
        len(stored(warehouse, "tables/*/*"))
        == len(stored(warehouse, "exports/curated/*/*"))
        == 1
    )


def test_large_inbox_is_ingested_into_empty_warehouse_as_large_input(
    spark, tmp_path, configure
):
    configure({TASK_BYTES_SETTING: "4k"})
    inbox = str(tmp_path / "inbox.parquet")
    warehouse = create_empty_warehouse(spark)
    # Synthetic events; hashed IDs keep the inbox large even after compression.
    events_df = spark.range(600).selectExpr(
        "to_json(struct(id AS lsn, sha2(string(id), 256) AS client_id)) AS line"
    )
    events_df.selectExpr(
        "1L AS delivery_id",
        "'client_profile_cdc_1.jsonl' AS file_name",
        "TIMESTAMP '2026-01-06T00:00:00Z' AS arrived_at",
        "concat_ws(char(10), collect_list(line)) AS content",
    ).write.parquet(inbox)
    with Run(warehouse, "land", DEFAULT_SETTINGS) as run:
        run.stage("bronze", bronze.land, read_deliveries(spark, inbox))
    assert sorted(
        int(row.lsn) for row in warehouse.read(CHANGE_LOG.table).collect()
    ) == list(range(600))
    assert {
        part.suffixes[-2]
        for part in stored(warehouse, f"tables/{CHANGE_LOG.table}/**/part-*")
    } == {".zstd"}
