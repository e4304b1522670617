"""Test the file readers against Python's parsers using synthetic files, many of them deliberately corrupted."""

from __future__ import annotations

import csv
import hashlib
import io
import json
import os
import random

import pytest
from pyspark.sql import DataFrameWriter

from clientmart.jobs.bronze import (
    DELIVERY_LOG,
    find_changed_files,
    land,
    land_fingerprinted,
    route_deliveries,
)
from clientmart.jobs.runs import Run
from clientmart.operators.sequences import MAX_WINDOW_ROWS_SETTING
from clientmart.operators.validation import DataQualityError
from clientmart.plans import bronze
from clientmart.queries.context import (
    DEFAULT_SETTINGS,
    create_empty_warehouse,
    get_inbox_path,
)
from clientmart.sources.csv_files import header_names_expr, read_csv_files
from clientmart.sources.inbox import read_deliveries
from clientmart.sources.json_files import read_json_arrays, read_json_lines
from clientmart.sources.registry import CHANGE_LOG, MANIFEST, TRADES, VENDOR_DEPOSITS
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.expected import parse_file
from tests.support.inputs import (
    render_source_file,
    make_df,
    overwrite_preserving_mtime,
    utc,
    write_inputs,
)

READERS = {
    TRADES: read_json_arrays,
    CHANGE_LOG: read_json_lines,
    VENDOR_DEPOSITS: read_csv_files,
}


def files(spark, contents):
    rows = [
        (str(i), hashlib.sha256(content.encode()).hexdigest(), content)
        for i, content in enumerate(contents)
    ]
    return make_df(
        spark,
        "source_file_name STRING, source_file_sha256 STRING, content STRING",
        rows,
    )


def assert_matches_python_parser(spark, source, contents, spread=False):
    expected = [
        {
            "source_file_name": str(file_index),
            "source_row_number": row_number,
            **{column: (record or {}).get(column) for column in source.columns},
            **({"is_corrupt": record is None} if source is CHANGE_LOG else {}),
        }
        for file_index, content in enumerate(contents)
        for row_number, record in enumerate(
            (parse_file(source, content) or ((), ()))[1], 1
        )
    ]
    assert expected
    assert_same_rows(
        READERS[source](files(spark, contents), source, spread),
        expected,
        ignore=["source_file_sha256"],
    )


def generate_corrupted_copies(text, count):
    rng = random.Random(3)
    for _ in range(count):
        offset = rng.randrange(len(text))
        yield text[:offset] + rng.choice(["", "", *"\"\\,:{}[]'0.-e \n"]) + text[
            offset + rng.randrange(3) :
        ]


def test_json_array_parsing_is_all_or_nothing(spark):
    valid = '[{"trade_id": "T1"}]'
    unreadable = [
        "",
        "null",
        "{}",
        valid[:-1],
        f"{valid} x",
        valid * 2,
        f"{valid},{valid}",
        f"{valid}]",
        f"\ufeff{valid}",
    ]
    unreadable += [
        "[{}, null]",
        "[{}, 1]",
        '[{}, ""]',
        "[[{}]]",
        "[{},]",
        "[{'a': 1}]",
        '[{"a": NaN}]',
        "[{1.5: 2}]",
    ]
    unreadable += [
        '[{"status": "open\n}]',
        '[{"volume_lots": 01.5}]',
        '[{"volume_lots": 1.}]',
    ]
    readable = [
        valid,
        "[]",
        f" \r\n{valid}\n",
        '[{}, {}, {"Status": "x", "status": "a", "status": "b", "extra": {"a": [1.5]}}]',
    ]
    assert_matches_python_parser(spark, TRADES, [*unreadable, *readable])


def test_json_values_preserve_original_formatting(spark):
    values = [
        "7",
        "100.0",
        "12345678.9",
        "0.0001",
        "-0.50",
        "1e3",
        "9" * 30,
        "null",
        '""',
        '" a "',
        r'": 1.5, \" \\"',
        r'"\u00e9"',
    ]
    content = f"""[{", ".join(f'{{"instrument": {value}, "volume_lots": 2.50}}' for value in values)}]"""
    assert_matches_python_parser(spark, TRADES, [content])


def test_corrupted_json_handling_matches_python_parser(spark):
    row = json.dumps(
        {
            "client_id": 'C "1"\\',
            "lsn": 12,
            "volume_lots": -1.25,
            "meta": {"tags": ["a", 0.5]},
            "op": None,
        }
    )
    assert_matches_python_parser(
        spark, TRADES, list(generate_corrupted_copies(f"[\n{row},\n{row}\n]", 1500))
    )
    assert_matches_python_parser(
        spark, CHANGE_LOG, ["\n".join(generate_corrupted_copies(row, 1500))]
    )


def test_json_lines_row_numbers_include_corrupt_lines_and_skip_blank_lines(spark):
    lines = [
        '{"lsn": 1}\r',
        "",
        " \xa0\r",
        '{"lsn": ',
        "[{}]",
        "null",
        "7",
        "{}",
        "{} {}",
        "{},{}",
        '{"op": "a\u2028b"}',
    ]
    assert_matches_python_parser(spark, CHANGE_LOG, ["\n".join(lines), "", "\n"])


def test_each_csv_file_is_parsed_with_its_own_header(spark):
    contents = [
        "deposit_id,payment_method\nD1,wire\n",
        "method,deposit_id\r\ncard,D2\r\n\r\n,D3",
        'status,Deposit_ID, fee_usd,"client_id",status\na,b,c,d,e,surplus\na\n""\n \n',
        'deposit_id,status\n"a,""b""\r\n\nc",back\\slash\nsay "hi",""\n',
        "deposit_id\n",
        "",
    ]
    assert_matches_python_parser(spark, VENDOR_DEPOSITS, contents)
    headers = collect_sorted_tuples(
        files(spark, contents),
        "source_file_name",
        f"array_join({header_names_expr('content')}, ',')",
    )
    assert [header for _, header in headers] == [
        ",".join(parse_file(VENDOR_DEPOSITS, text)[0]) for text in contents
    ]


def test_csv_writer_output_round_trips(spark):
    rng, contents = random.Random(4), []
    for _ in range(200):
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        )
        writer.writerow(rng.choices([*VENDOR_DEPOSITS.columns, "note"], k=6))
        for _ in range(5):
            writer.writerow(
                "".join(rng.choices('a,"\r\n\\ é😀', k=rng.randrange(4)))
                for _ in range(rng.randrange(8))
            )
        contents.append(buffer.getvalue())
    assert_matches_python_parser(spark, VENDOR_DEPOSITS, contents)


def test_long_files_and_values_are_not_truncated(spark):
    value = 'a"\n' * 30_000
    assert_matches_python_parser(
        spark,
        TRADES,
        [
            json.dumps(
                [*[{"status": "a"}] * 30_000, {"status": value, "volume_lots": 1e-4}]
            )
        ],
    )
    escaped = value.replace('"', '""')
    assert_matches_python_parser(
        spark,
        VENDOR_DEPOSITS,
        ["status\n" + "a\n" * 30_000 + f'"{escaped}"' + ",x" * 30_000],
    )


@pytest.mark.parametrize("source", READERS, ids=lambda source: source.file_format)
def test_single_file_records_can_be_distributed_across_partitions(spark, source):
    content = render_source_file(source, [{"client_id": f"C{i}"} for i in range(200)])
    assert_matches_python_parser(spark, source, [content], spread=True)
    partition_ids_df = (
        READERS[source](files(spark, [content]), source, True)
        .selectExpr("spark_partition_id()")
        .distinct()
    )
    assert partition_ids_df.count() >= min(4, spark.sparkContext.defaultParallelism)


def test_inbox_files_are_routed_by_name_and_hashed_from_raw_bytes(spark, tmp_path):
    source_systems = {
        "client_signup.json": "baseline_signup",
        "client_profile_cdc.json": "baseline_profile",
        "client_profile_cdc 50%+é.jsonl": "client_cdc",
        "deposits_vendor_.csv": "vendor_deposit",
        "deposits_vendor.csv": None,
        "CLIENT_TRADE.JSON": None,
        "client_trade.json.tmp": None,
    }
    content = b"not UTF-8: \xff"
    for name in source_systems:
        (tmp_path / name).write_bytes(content)
    routed_df = route_deliveries(
        create_empty_warehouse(spark).snapshot(), read_deliveries(spark, str(tmp_path))
    )
    expected = sorted(
        (name, system, hashlib.sha256(content).hexdigest())
        for name, system in source_systems.items()
    )
    assert (
        collect_sorted_tuples(
            routed_df, "source_file_name", "source_system", "source_file_sha256"
        )
        == expected
    )


def test_file_modified_after_routing_is_not_ingested(spark, tmp_path):
    (tmp_path / "client_trade.json").write_text("[{}]")
    deliveries_df = read_deliveries(spark, str(tmp_path)).contents()
    routed_df = deliveries_df.selectExpr(
        "delivery_id",
        "file_name AS source_file_name",
        "'old' AS source_file_sha256",
        "'ingest' AS action",
    )
    with pytest.raises(Exception, match="changed while it was being landed"):
        bronze.build_bronze_rows(
            TRADES, deliveries_df, routed_df, utc(2026, 7, 3)
        ).collect()


def ingest_inbox(spark, inbox):
    with Run(create_empty_warehouse(spark), "landing", DEFAULT_SETTINGS) as run:
        run.stage("bronze", land, read_deliveries(spark, str(inbox)))
    return run.warehouse.snapshot()


def test_split_file_ingestion_matches_whole_file_ingestion(spark, configure, tmp_path):
    rng, buffer = random.Random(5), io.StringIO()
    writer = csv.writer(buffer)
    writer.writerow(["status", "no\nte", "deposit_id"])
    writer.writerows(
        [
            "".join(rng.choices('a,"\r\n é', k=rng.randrange(9)))
            for _ in range(rng.randrange(5))
        ]
        for _ in range(150)
    )
    events = render_source_file(CHANGE_LOG, [{"lsn": str(lsn)} for lsn in range(12)])
    contents = {
        "deposits_vendor_[1] %.csv": buffer.getvalue(),
        "deposits_vendor_2.csv": '\ufeffnote,status\n\nsay "hi,a\nb,"never closed\nc,d',
        "deposits_vendor_3.csv": "\n\r\nstatus,deposit_id\n",
        "deposits_vendor_4.csv": "\n\n\n\n",
        "deposits_vendor_empty.csv": "",
        "client_profile_cdc.jsonl": f'{events}\n \r\n{{"lsn":\n{events}{{}}',
        "client_trade_empty.json": "",
    }
    unsplit_snapshot = ingest_inbox(
        spark,
        get_inbox_path(write_inputs(tmp_path / "tables", inbox=list(contents.items()))),
    )
    (tmp_path / "inbox").mkdir()
    for name, content in contents.items():
        (tmp_path / "inbox" / name).write_bytes(content.encode())
    configure(
        {
            "spark.sql.sources.binaryFile.maxLength": 3,
            "spark.sql.files.maxPartitionBytes": 900,
        }
    )
    configure({MAX_WINDOW_ROWS_SETTING: 20})
    split_snapshot = ingest_inbox(spark, tmp_path / "inbox")
    for table in (MANIFEST, VENDOR_DEPOSITS.table, CHANGE_LOG.table):
        assert_same_rows(split_snapshot.read(table), unsplit_snapshot.read(table))
    assert collect_sorted_tuples(
        split_snapshot.read(DELIVERY_LOG).where("source_file_name LIKE '%empty%'"),
        "action",
        "rows_landed",
    ) == [("ingest", 0), ("unreadable", 0)]


def test_ingests_files_exceeding_binary_file_max_length(spark, configure, tmp_path):
    configure({"spark.sql.sources.binaryFile.maxLength": 100})
    for name, source in {
        "client_trade.json": TRADES,
        "deposits_vendor_1.csv": VENDOR_DEPOSITS,
    }.items():
        (tmp_path / name).write_text(render_source_file(source, [{}] * 9), newline="")
    assert collect_sorted_tuples(
        ingest_inbox(spark, tmp_path).read(DELIVERY_LOG), "action", "rows_landed"
    ) == [("ingest", 9), ("ingest", 9)]


def test_split_json_array_ingestion_matches_whole_file_ingestion(
    spark, configure, tmp_path
):
    rng = random.Random(7)

    def fuzz_string():
        return "".join(rng.choices('a{}[],"\\\n é', k=rng.randrange(7)))

    objects = [
        {
            "trade_id": fuzz_string(),
            "note": {fuzz_string(): [{}, {"x": fuzz_string()}]},
            "client_id": 1.5,
        }
        for _ in range(40)
    ]
    valid = json.dumps(objects[:1])
    two_record_array = json.dumps(objects[1:3])
    contents = [
        json.dumps(objects, ensure_ascii=False),
        json.dumps(objects, indent=1) + "\r\n",
        " [  ] ",
        "[{}]",
    ]
    contents += [
        valid[:-1],
        valid[1:],
        valid * 2,
        f"{valid},{valid}",
        f"{valid}]",
        f"{valid}}}",
        f"\ufeff{valid}",
        "[{},]",
    ]
    contents += [
        "[null, {}]",
        "[{}, 1]",
        "[[{}]]",
        "[{} {}]",
        "   ]",
        "no json",
        *generate_corrupted_copies(two_record_array, 25),
    ]
    contents_by_name = {
        f"client_trade_{i}.json": content for i, content in enumerate(contents)
    }
    contents_by_name["client_profile_cdc.jsonl"] = render_source_file(
        CHANGE_LOG, [{"lsn": "1"}, {"lsn": "2"}]
    )

    unsplit_snapshot = ingest_inbox(
        spark,
        get_inbox_path(
            write_inputs(tmp_path / "tables", inbox=list(contents_by_name.items()))
        ),
    )
    (tmp_path / "inbox").mkdir()
    for name, content in contents_by_name.items():
        (tmp_path / "inbox" / name).write_bytes(content.encode())
    configure(
        {
            "spark.sql.sources.binaryFile.maxLength": 3,
            "spark.sql.files.maxPartitionBytes": 900,
        }
    )
    configure({MAX_WINDOW_ROWS_SETTING: 50})
    split_snapshot = ingest_inbox(spark, tmp_path / "inbox")
    assert unsplit_snapshot.read(TRADES.table).count() > 2 * len(objects)
    for table in (MANIFEST, TRADES.table, CHANGE_LOG.table):
        assert_same_rows(split_snapshot.read(table), unsplit_snapshot.read(table))
    log_columns = ("source_file_name", "source_file_sha256", "action", "rows_landed")
    assert_same_rows(
        split_snapshot.read(DELIVERY_LOG).select(*log_columns),
        unsplit_snapshot.read(DELIVERY_LOG).select(*log_columns),
    )


def test_large_files_are_hashed_from_raw_bytes_before_any_shuffle(
    spark, configure, tmp_path
):
    bodies = [
        b"a,b\nc}d" * 400,
        b"\n}\n}",
        b"no ending",
        b"\xff\xfe\r\n" * 300,
        b" [ ] ",
        b"[ ] }",
    ]
    variants = [
        bom + body + suffix
        for body in bodies
        for bom in (b"", "\ufeff".encode())
        for suffix in (b"", b"\n", b"}")
    ]
    name_templates = ("client_trade_{}.json", "deposits_vendor_{}.csv")
    contents = {
        template.format(i): content
        for template in name_templates
        for i, content in enumerate(variants)
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    configure(
        {
            "spark.sql.sources.binaryFile.maxLength": 3,
            "spark.sql.files.maxPartitionBytes": 500,
        }
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 70})
    digests_df = read_deliveries(spark, str(tmp_path)).large_digests()
    assert collect_sorted_tuples(digests_df, "file_name", "digest") == sorted(
        (name, hashlib.sha256(content).hexdigest())
        for name, content in contents.items()
    )
    empty_arrays = {
        contents[name]
        for (name,) in collect_sorted_tuples(
            digests_df.where("is_empty_array"), "file_name"
        )
        if ".json" in name
    }
    assert empty_arrays == {b" [ ] ", b" [ ] \n"}
    plan = digests_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.rpartition("MapInArrow")[2]


def test_small_files_are_hashed_without_python(spark, tmp_path, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    (tmp_path / "deposits_vendor_1.csv").write_text(
        render_source_file(VENDOR_DEPOSITS, [{}] * 9), newline=""
    )
    assert ingest_inbox(spark, tmp_path).read(VENDOR_DEPOSITS.table).count() == 9
    assert not any("MapInArrow" in plan or "FileScan text" in plan for plan in plans)


def test_rerun_on_ingested_files_does_not_write_contents_or_collect_file_listing(
    spark, configure, tmp_path, monkeypatch
):
    configure({"spark.sql.sources.binaryFile.maxLength": 300})
    for i, num_rows in enumerate((1, 9, 9)):
        (tmp_path / f"deposits_vendor_{i}.csv").write_text(
            render_source_file(VENDOR_DEPOSITS, [{}] * num_rows), newline=""
        )
    (tmp_path / "deposits_vendor_empty.csv").touch()
    with Run(create_empty_warehouse(spark), "landing", DEFAULT_SETTINGS) as run:
        assert (
            run.stage("bronze", land, read_deliveries(spark, str(tmp_path))).rows_loaded
            == 19
        )

    written_columns = set()
    collected_rows = []
    original_parquet = DataFrameWriter.parquet
    df_class = type(spark.range(0))
    original_collect = df_class.collect

    def parquet_spy(writer, path):
        written_columns.update(writer._df.columns)
        original_parquet(writer, path)

    def collect_spy(df):
        collected_rows.append(original_collect(df))
        return collected_rows[-1]

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", parquet_spy)
        patch.setattr(df_class, "collect", collect_spy)
        patch.setattr(df_class, "inputFiles", None)
        assert (
            run.stage("bronze", land, read_deliveries(spark, str(tmp_path))).rows_loaded
            == 0
        )
    assert not written_columns & {"line", "record", "content"}
    assert "deposits_vendor" not in str(collected_rows)
    # A file with no rows is indistinguishable from one whose rows were lost, so it is re-ingested.
    statuses = collect_sorted_tuples(
        run.warehouse.read(MANIFEST), "ingest_status", "row_count > 0"
    )
    assert statuses == [*[("duplicate_skip", True)] * 3, ("ingested", False)]


def test_large_file_modified_after_hashing_is_not_ingested(spark, configure, tmp_path):
    configure({"spark.sql.sources.binaryFile.maxLength": 10})
    file = tmp_path / "client_profile_cdc.jsonl"
    warehouse = create_empty_warehouse(spark)
    file.write_text(render_source_file(CHANGE_LOG, [{"lsn": "1"}]))
    deliveries = read_deliveries(spark, str(tmp_path))
    fingerprints_df = find_changed_files(warehouse.snapshot(), deliveries).rows
    overwrite_preserving_mtime(file, render_source_file(CHANGE_LOG, [{"lsn": "2"}]))
    with pytest.raises(DataQualityError, match="changed while it was being landed"):
        Run(warehouse, "landing", DEFAULT_SETTINGS).stage(
            "bronze", land_fingerprinted, deliveries, fingerprints_df
        )
    assert not warehouse.exists()


def test_file_with_unchanged_size_and_mtime_is_rehashed_only_when_forced(
    spark, tmp_path
):
    def render_trades(*trade_ids):
        return render_source_file(
            TRADES, [{"trade_id": trade_id} for trade_id in trade_ids]
        )

    same_size_file = tmp_path / "client_trade_1.json"
    larger_file = tmp_path / "client_trade_2.json"
    for mtime, file in enumerate((same_size_file, larger_file)):
        file.write_text(render_trades("T1"))
        os.utime(file, (mtime, mtime))
    snapshot = ingest_inbox(spark, tmp_path)
    overwrite_preserving_mtime(same_size_file, render_trades("T2"))
    overwrite_preserving_mtime(larger_file, render_trades("T1", "T2"))
    for rehash_condition, expected_files in {
        "false": [larger_file],
        "true": [same_size_file, larger_file],
    }.items():
        changed = find_changed_files(
            snapshot, read_deliveries(spark, str(tmp_path)), rehash_condition
        )
        assert collect_sorted_tuples(changed.rows, "source_file_name") == [
            (file.name,) for file in expected_files
        ]
