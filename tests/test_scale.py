"""Test the physical plan properties that determine whether the jobs scale to large, skewed data."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from clientmart.jobs import monitoring, silver
from clientmart.operators.joins import lookup_join, salted_lookup_join
from clientmart.operators.ranking import first_per_key
from clientmart.operators.sequences import (
    MAX_WINDOW_ROWS_SETTING,
    Sequences,
    sum_before,
)
from clientmart.queries.context import DEFAULT_SETTINGS, open_layers, dry_run_stage
from clientmart.queries.index import QUERIES
from clientmart.sources.registry import SOURCES
from tests.support.scans import get_partition_names, count_partitions_read

NUM_ROWS = 120_000


@pytest.fixture
def plan_of(capsys, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": 2000,
            "spark.sql.debug.maxToStringFields": 200,
        }
    )

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key accounts for half of the rows."""
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, -1, id % 5000) AS key", "id AS position"
    )


def test_lookup_join_allows_aqe_skew_handling_between_aggregations(
    skewed, configure, plan_of
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        }
    )
    joined_df = (
        lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
        .groupBy("key")
        .max("position", "count")
    )
    assert (-1, NUM_ROWS - 2, NUM_ROWS // 2) in map(tuple, joined_df.collect())
    assert "skew=true" in plan_of(joined_df)


def test_salted_lookup_join_distributes_hot_key_without_aqe(skewed, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    joined_df = salted_lookup_join(
        skewed,
        skewed.where("key < 100").groupBy("key").count(),
        "key",
        salt_from="position",
    )
    partition_counts = (
        joined_df.selectExpr("spark_partition_id() AS task", "count AS found")
        .groupBy("task", "found")
        .count()
        .collect()
    )
    counts_by_value = Counter()
    for _, lookup_value, row_count in partition_counts:
        counts_by_value[lookup_value] += row_count
    assert counts_by_value == {
        NUM_ROWS // 2: NUM_ROWS // 2,
        24: 50 * 24,
        None: NUM_ROWS // 2 - 50 * 24,
    }
    assert max(row_count for *_, row_count in partition_counts) < NUM_ROWS / 10


def test_first_per_key_partially_deduplicates_before_shuffle(skewed, plan_of):
    plan = plan_of(first_per_key(skewed, ["key"], ["position"]))
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_hot_key_sequence_is_distributed_across_partitions(skewed, configure):
    configure(
        {
            MAX_WINDOW_ROWS_SETTING: 2000,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    numbered_df = (
        Sequences.of(skewed, ["key"], ["position"])
        .with_running(number=sum_before("1"))
        .rows
    )
    partition_stats_df = (
        numbered_df.selectExpr("spark_partition_id() AS task", "number")
        .groupBy("task")
        .agg({"*": "count", "number": "max"})
    )
    max_partition_rows, max_row_number = partition_stats_df.selectExpr(
        "max(`count(1)`)", "max(`max(number)`)"
    ).first()
    assert max_row_number == NUM_ROWS // 2 - 1
    assert max_partition_rows < NUM_ROWS / 8


def test_thousands_of_hot_keys_are_all_split_into_blocks(spark, configure):
    configure({MAX_WINDOW_ROWS_SETTING: 10})
    df = spark.range(2000 * 25).selectExpr(
        "id % 2000 AS key", "id DIV 2000 AS position"
    )
    ordered = Sequences.of(df, ["key"], ["position"])
    assert (
        ordered._rows.groupBy("key", "_block")
        .count()
        .selectExpr("max(count)")
        .first()[0]
        <= 10
    )
    assert (
        ordered.with_running(number=sum_before("1"))
        .rows.where("number = position")
        .count()
        == 2000 * 25
    )


def test_silver_scans_each_bronze_table_once(spark, messy_dir, monkeypatch):
    input_files_per_write = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        input_files_per_write.append(writer._df.inputFiles())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    dry_run_stage(spark, str(messy_dir), DEFAULT_SETTINGS, silver.rebuild)
    scan_counts = Counter(
        file.rpartition("/")[2]
        for files in input_files_per_write
        for file in files
        if "/bronze_" in file
    )
    assert scan_counts == {f"{source.table}.parquet": 1 for source in SOURCES}


def test_lookback_filter_prunes_partitions(spark, published, plan_of):
    totals_df = monitoring.get_recent_vendor_totals(
        open_layers(spark, published.root, DEFAULT_SETTINGS), date(2026, 6, 23)
    )
    assert min(row.deposit_date for row in totals_df.collect()) == date(2026, 6, 23)
    assert re.search(
        r"PartitionFilters: \[[^]]*deposit_date_month#\d+ >= 20260601",
        plan_of(totals_df),
    )
    partitions = get_partition_names(
        published.snapshot().tables["silver_vendor_deposit"].folders
    )
    recent_partitions = {
        partition
        for partition in partitions
        if partition >= "deposit_date_month=20260601"
    }
    assert (
        count_partitions_read(totals_df, "silver_vendor_deposit")
        == len(recent_partitions)
        < len(partitions) / 4
    )


def test_warehouse_reports_scan_only_required_gold_columns(spark, published, plan_of):
    plan = plan_of(QUERIES["approx_active_traders"](spark, published.root))
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<client_id:string,trade_date:date,trade_status:string>"
    ]


@pytest.mark.parametrize(
    "name",
    [
        "trades_with_client_state",
        "daily_balance_by_risk",
        "deposit_anomaly_scores",
        "dq_summary",
    ],
)
def test_plan_has_no_forced_broadcast_cross_join_python_udf_or_single_partition(
    spark, published, configure, plan_of, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert not re.search(
        "Broadcast|Cartesian|Python|SinglePartition",
        plan_of(QUERIES[name](spark, published.root)),
    )
