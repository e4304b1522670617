"""Tests that jobs bound disk and memory use on large input. A tiny per-task size makes small tables count as large."""

from __future__ import annotations

import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clientmart.jobs import gold, replicas, views
from clientmart.jobs.runs import DQ_FAILURES, Run
from clientmart.jobs.silver import rebuild
from clientmart.operators.changes import changed_keys
from clientmart.operators.sieves import (
    key_hash_expr,
    flag_bloom_matches,
    build_bloom_filter,
    anti_join_keys,
)
from clientmart.operators.validation import DataQualityError
from clientmart.plans import quality, silver
from clientmart.plans.entities import (
    CLIENT_INTEGRITY,
    DEPOSIT,
    PROFILE,
    TRADE,
    VENDOR_DEPOSIT,
)
from clientmart.plans.layers import Layers
from clientmart.plans.lineage import fact_row_lineage
from clientmart.queries.context import (
    DEFAULT_SETTINGS,
    create_empty_warehouse,
    open_layers,
    create_scratch_warehouse,
    dry_run_stage,
)
from clientmart.runtime import (
    TASK_BYTES_SETTING,
    materialize,
    get_session_for_input_size,
    get_shuffle_partitions,
)
from clientmart.sources.files import Folder
from clientmart.sources.layouts import PartitionLayout
from clientmart.sources.tables import write_load
from clientmart.sources.warehouse import Snapshot
from tests.support.compare import assert_same_rows


@pytest.fixture
def counted_as_large(configure):
    configure({TASK_BYTES_SETTING: "4k"})


@pytest.fixture
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture
def mostly_valid_trades(spark, counted_as_large, no_broadcasts):
    """Layers over 5,000 synthetic trades: rows 0 to 2 share an ID, row 10 has an unknown client, row 20 a null date."""
    trades_df = spark.range(5000, numPartitions=1).selectExpr(
        "IF(id < 3, concat('T0', repeat(' ', int(id))), concat('T', id)) AS trade_id",
        "IF(id = 10, 'stranger', concat('C', id % 20)) AS client_id",
        "IF(id = 20, NULL, '2026-01-05') AS trade_date",
        *(
            f"'1' AS {name}"
            for name in ("instrument", "volume_lots", "realized_pnl_usd")
        ),
        "'closed' AS status",
        *(
            f"'a' AS {name}"
            for name in ("source_system", "source_file_name", "source_file_sha256")
        ),
        "TIMESTAMP '2026-01-06T00:00:00Z' AS load_timestamp",
        "id AS source_row_number",
    )
    known_clients_df = spark.range(20).selectExpr("concat('C', id) AS client_id")
    return Layers(
        Snapshot(spark, {}),
        DEFAULT_SETTINGS,
        {TRADE.source.table: materialize(trades_df), "known_clients": known_clients_df},
    )


def get_max_shuffle_rows(df):
    """Return the row count of the largest shuffle in ``df``, which must already have been collected."""

    def iter_shuffle_counts(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        children = node.children()
        child_plans = (
            [node.plan()]
            if node.nodeName().endswith("QueryStage")
            else map(children.apply, range(children.size()))
        )
        for child in child_plans:
            yield from iter_shuffle_counts(child)

    return max(
        iter_shuffle_counts(df._jdf.queryExecution().executedPlan().executedPlan()),
        default=0,
    )


def test_shuffle_partitions_scale_with_input_size(spark):
    original_conf = spark.conf.getAll
    assert get_session_for_input_size(spark, 2**20) is spark
    assert [
        get_shuffle_partitions(get_session_for_input_size(spark, size))
        for size in (2**30, 2**33)
    ] == [128, 1024]
    assert get_session_for_input_size(spark, 2**30) is get_session_for_input_size(
        get_session_for_input_size(spark, 2**30), 2**30
    )
    assert spark.conf.getAll == original_conf


def test_session_can_be_created_after_builder_changes_application_setting(
    spark, tmp_path
):
    setting = "spark.checkpoint.dir"
    original_value = spark.conf.get(setting)
    try:
        reconfigured_session = SparkSession.builder.config(
            setting, str(tmp_path)
        ).getOrCreate()
        assert (
            get_shuffle_partitions(
                get_session_for_input_size(reconfigured_session, 2**30)
            )
            == 128
        )
    finally:
        SparkSession.builder.config(setting, original_value).getOrCreate()


def test_large_write_leaves_no_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    df = get_session_for_input_size(spark, 2**30).range(1000).repartition(3, "id")
    materialize(df)
    # Poll because Spark removes shuffle files asynchronously.
    assert any(
        list_shuffle_files() <= files_before or time.sleep(0.1) for _ in range(100)
    )


def test_views_over_large_tables_are_registered_in_the_callers_session(
    spark, messy_dir, counted_as_large
):
    layers = open_layers(spark, str(messy_dir), DEFAULT_SETTINGS)
    assert layers.stored.spark is not spark
    spark.catalog.dropTempView("gold_client_identity")
    assert all(
        map(spark.catalog.tableExists, views.publish_identity_views(layers).values())
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).selectExpr(
        "nullif(id, 0) AS key", "id % 10 = 0 AS is_sought"
    )
    bloom_filter = build_bloom_filter(
        df.where("is_sought").selectExpr(key_hash_expr("key"))
    )
    matched_df = flag_bloom_matches(
        df, bloom_filter, key_hash_expr("key"), "caught"
    ).where("caught")
    true_positives, false_positives = matched_df.selectExpr(
        "count_if(is_sought)", "count_if(NOT is_sought)"
    ).first()
    assert true_positives == 5000
    assert false_positives < 50


@pytest.mark.parametrize("entity", [PROFILE, TRADE], ids=lambda entity: entity.name)
def test_suspect_filter_does_not_change_validation_results(spark, messy_dir, entity):
    layers = open_layers(spark, str(messy_dir), DEFAULT_SETTINGS).keep("known_clients")
    staged_df = materialize(
        silver.stage_rows(entity, layers.rows_read(entity), DEFAULT_SETTINGS)
    )
    known_clients_df = layers["known_clients"]
    suspect_filter = materialize(
        silver.build_suspect_filter(entity, staged_df, known_clients_df)
    )
    for select_rows in (silver.accepted_staged, silver.rejected_staged):
        assert_same_rows(
            select_rows(entity, staged_df, known_clients_df, suspect_filter),
            select_rows(entity, staged_df, known_clients_df),
        )


@pytest.mark.parametrize("layout", [None, PartitionLayout("id", buckets=4)])
def test_key_lookup_shuffles_only_candidate_rows(
    spark, tmp_path, counted_as_large, no_broadcasts, layout
):
    scan = write_load(spark.range(5000), str(tmp_path), layout).table.scan(spark)
    keys_df = spark.range(0, 6000, 100)
    matched_df = scan.having(keys_df)
    unmatched_df = anti_join_keys(scan.rows(), keys_df)
    assert sorted(row.id for row in matched_df.collect()) == list(range(0, 5000, 100))
    assert sorted(row.id for row in unmatched_df.collect()) == [
        number for number in range(5000) if number % 100
    ]
    assert 50 <= get_max_shuffle_rows(matched_df) < 100
    assert 50 <= get_max_shuffle_rows(unmatched_df) < 100
    assert scan.having(keys_df.selectExpr("int(id) AS id")).count() == 50


def test_sequence_gate_aborts_rebuild_before_writing(spark, messy_dir):
    warehouse = create_scratch_warehouse(spark, str(messy_dir))
    settings = replace(DEFAULT_SETTINGS, enforce_sequence_gate=True)
    with pytest.raises(DataQualityError, match="repeats an lsn"), Run(
        warehouse, "gated", settings
    ) as run:
        run.stage("silver", rebuild)
    assert not Folder(spark, warehouse.root).find("tables/*")


def test_change_detection_shuffles_only_changed_rows(
    spark, counted_as_large, no_broadcasts
):
    before_df = materialize(
        spark.range(5000).selectExpr("id", "'x' AS a", "string(NULL) AS b")
    )
    swap_exprs = ["IF(id = 7, NULL, 'x') AS a", "IF(id = 7, 'x', NULL) AS b"]
    after_df = materialize(spark.range(1, 5001).selectExpr("id", *swap_exprs))
    changes_df = changed_keys(before_df, after_df, "id")
    assert sorted(changes_df.collect()) == [
        ("0", "removed", None),
        ("5000", "inserted", None),
        ("7", "updated", "a,b"),
    ]
    assert get_max_shuffle_rows(changes_df) < 10


def test_small_replicas_are_read_into_few_partitions(spark, messy_dir, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4m",
            "spark.sql.files.minPartitionNum": 2,
        }
    )
    trade_df = spark.read.parquet(f"{messy_dir}/{TRADE.source.table}.parquet").limit(1)
    file_names_df = spark.range(40).selectExpr(
        "concat('client_trade_', id, '.json') AS source_file_name"
    )
    warehouse = create_empty_warehouse(spark)
    with warehouse.transaction() as txn:
        txn.append(
            TRADE.source.table,
            trade_df.drop("source_file_name").crossJoin(file_names_df),
        )
        replicas.update(txn)
    records = (
        replicas.read_replicas(warehouse, TRADE.source)
        .selectExpr("export_name", "spark_partition_id()")
        .collect()
    )
    assert sorted(name for name, _ in records) == sorted(
        f"client_trade_{number}.csv" for number in range(40)
    )
    assert len({partition_id for _, partition_id in records}) <= 3


def test_silver_derived_from_bronze_shuffles_only_suspect_rows(mostly_valid_trades):
    accepted_df = mostly_valid_trades[TRADE.table]
    assert sorted(row.source_row_number for row in accepted_df.collect()) == sorted(
        {*range(5000)} - {1, 2, 10, 20}
    )
    assert get_max_shuffle_rows(accepted_df) < 50


def test_rejections_are_found_without_shuffling_valid_rows(mostly_valid_trades):
    rejected_df = mostly_valid_trades.rejected(TRADE)
    assert sorted(row.source_row_number for row in rejected_df.collect()) == [
        1,
        2,
        10,
        20,
    ]
    assert get_max_shuffle_rows(rejected_df) < 50


def test_bronze_client_lookup_does_not_shuffle_unmatched_rows(
    spark, mostly_valid_trades
):
    clients_df = spark.createDataFrame([("stranger",), ("nobody",)], "client_id STRING")
    matched_df = silver.filter_bronze_by_values(
        mostly_valid_trades.rows_read(TRADE), clients_df
    )
    assert [row.source_row_number for row in matched_df.collect()] == [10]
    assert get_max_shuffle_rows(matched_df) < 50


def test_suspect_rows_are_validated_without_shuffling_known_clients(
    spark, mostly_valid_trades
):
    known_clients_df = spark.range(3000).selectExpr("concat('C', id) AS client_id")
    overrides = {
        TRADE.source.table: mostly_valid_trades[TRADE.source.table],
        "known_clients": known_clients_df,
    }
    accepted_df = Layers(Snapshot(spark, {}), DEFAULT_SETTINGS, overrides)[TRADE.table]
    assert sorted(row.source_row_number for row in accepted_df.collect()) == sorted(
        {*range(5000)} - {1, 2, 10, 20}
    )
    assert get_max_shuffle_rows(accepted_df) < 50


def test_rows_of_readable_vendor_files_are_not_shuffled(
    spark, counted_as_large, no_broadcasts
):
    # Synthetic ten-row files: file 0 is blocked, file 1 has a mismatched hash, and row 20 has a null file name.
    bronze_df = spark.range(5000).selectExpr(
        "IF(id = 20, NULL, concat('f', id DIV 10)) AS source_file_name",
        "'a' AS source_file_sha256",
        "id AS source_row_number",
    )
    header_checks_df = spark.range(500).selectExpr(
        "concat('f', id) AS source_file_name",
        "IF(id = 1, 'b', 'a') AS source_file_sha256",
        "CASE id WHEN 0 THEN 'blocked' WHEN 3 THEN 'mapped' ELSE 'ok' END AS verdict",
    )
    overrides = {
        VENDOR_DEPOSIT.source.table: materialize(bronze_df),
        "vendor_headers": header_checks_df,
    }
    readable_df = Layers(Snapshot(spark, {}), DEFAULT_SETTINGS, overrides).rows_read(
        VENDOR_DEPOSIT
    )
    assert sorted(row.source_row_number for row in readable_df.collect()) == list(
        range(21, 5000)
    )
    assert get_max_shuffle_rows(readable_df) < 50


@pytest.fixture
def mostly_distinct_deposits(spark, counted_as_large, no_broadcasts):
    """Layers over 5,000 synthetic deposits: the first 2,000 are baseline deposits and the rest are vendor deposits.

    Rows 1 and 2001 duplicate the ID of row 0, row 2003 duplicates that of row 2002, and rows 5 and 2005 have null IDs.
    """
    deposits_df = spark.range(5000).selectExpr(
        "CASE WHEN id IN (1, 2001) THEN 'D0' WHEN id = 2003 THEN 'D2002' WHEN id NOT IN (5, 2005) THEN concat('D', id)"
        " END AS deposit_id",
        "'C1' AS client_id",
        "DATE '2026-01-05' AS deposit_date",
        *(f"double(id) AS {name}" for name in ("amount_usd", "fee_usd")),
        "1 AS processing_days",
        *(
            f"'a' AS {name}"
            for name in (
                "payment_method",
                "status",
                "source_file_name",
                "source_file_sha256",
            )
        ),
        "TIMESTAMP '2026-01-06T00:00:00Z' AS load_timestamp",
        "id % 2000 AS source_row_number",
    )
    predicates = {
        DEPOSIT.table: "amount_usd < 2000",
        VENDOR_DEPOSIT.table: "amount_usd >= 2000",
    }
    overrides = {
        table: materialize(deposits_df.where(predicate))
        for table, predicate in predicates.items()
    }
    return Layers(Snapshot(spark, {}), DEFAULT_SETTINGS, overrides)


def test_shared_deposit_ids_are_found_without_shuffling_unique_ids(
    mostly_distinct_deposits,
):
    layers = mostly_distinct_deposits
    duplicates = layers.deposit_repeats()
    findings_df = quality.shared_deposit_id_findings(
        layers[DEPOSIT.table], layers[VENDOR_DEPOSIT.table], duplicates
    )
    assert [row.business_key for row in findings_df.collect()] == ["D0"]
    assert get_max_shuffle_rows(findings_df) < 50


def test_change_log_checks_do_not_shuffle_updates_of_known_clients(
    spark, counted_as_large, no_broadcasts
):
    events_df = spark.range(5000, numPartitions=1).selectExpr(
        "CASE WHEN id IN (1, 2) THEN 'stranger' WHEN id != 3 THEN concat('C', id % 20) END AS client_id",
        "IF(id < 2, 'insert', 'update') AS op",
        "string(id) AS source_file_name",
    )
    known_clients_df = spark.range(20).selectExpr("concat('C', id) AS client_id")
    findings_df = quality.change_log_findings(materialize(events_df), known_clients_df)
    assert sorted(
        (row.source_file_name, row.dq_check) for row in findings_df.collect()
    ) == [
        ("0", quality.BASELINE_OVERLAP),
        ("1", quality.LATE_DIMENSION),
        ("2", CLIENT_INTEGRITY),
        ("3", CLIENT_INTEGRITY),
    ]
    assert get_max_shuffle_rows(findings_df) < 50


def test_gold_rebuild_gives_same_results_in_large_input_mode(
    spark, messy_dir, configure
):
    small_result = dry_run_stage(spark, str(messy_dir), DEFAULT_SETTINGS, gold.rebuild)
    configure({TASK_BYTES_SETTING: "4k"})
    large_result = dry_run_stage(spark, str(messy_dir), DEFAULT_SETTINGS, gold.rebuild)
    for table in (*gold.GOLD_TABLES, DQ_FAILURES):
        assert_same_rows(
            large_result.read(table),
            small_result.read(table),
            ignore=["run_id", "reconciliation_run_id"],
        )
