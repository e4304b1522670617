"""Builders for small input tables and source files. All people, accounts and card numbers in tests are synthetic."""

from __future__ import annotations

import csv
import hashlib
import io
import json
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from clientmart.sources import registry
from clientmart.sources.registry import INBOX, INPUT_SCHEMAS, MANIFEST, SOURCES, Source
from tests.support.compare import Record

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

# Valid defaults for required columns, so tests only specify their overrides.
_VALID_DEFAULTS = {
    "client_id": "C1",
    "signup_date": "2026-01-01",
    "country": "Arland",
    "kyc_status": "approved",
    "deposit_date": "2026-02-01",
    "amount_usd": "100",
    "payment_method": "wire",
    "trade_date": "2026-02-01",
    "realized_pnl_usd": "1",
    "op": "update",
    "effective_at": "2026-02-01T12:00:00Z",
}


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def _to_arrow_schema(schema: str) -> pa.Schema:
    return pa.schema(
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema.split(","))
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Record | tuple]
) -> DataFrame:
    arrow_schema = _to_arrow_schema(schema)
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def record(source: Source, **overrides: str | None) -> Record:
    defaults = {
        **_VALID_DEFAULTS,
        "status": "closed" if source is registry.TRADES else "completed",
    }
    return {
        column: overrides.get(column, defaults.get(column)) for column in source.columns
    }


def make_bronze_rows(
    source: Source,
    file_name: str,
    rows: Sequence[Record],
    loaded_at: datetime = utc(2026, 6, 1),
) -> list[Record]:
    """Build the bronze rows for one file version, including audit columns."""
    audit_columns = {
        "source_system": source.system,
        "source_file_name": file_name,
        "source_file_sha256": hashlib.sha256(repr(rows).encode()).hexdigest(),
        "load_timestamp": loaded_at,
    }
    return [
        {**record(source, **row), **audit_columns, "source_row_number": row_number}
        for row_number, row in enumerate(rows, 1)
    ]


def render_source_file(
    source: Source, rows: Sequence[Record], header: Sequence[str] | None = None
) -> str:
    """Serialize rows in the source's file format."""
    records = [record(source, **row) for row in rows]
    if source.file_format == registry.JSON_ARRAY:
        return json.dumps(records, indent=1)
    if source.file_format == registry.JSON_LINES:
        return "".join(f"{json.dumps(row)}\n" for row in records)
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, header or source.columns, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def overwrite_preserving_mtime(path: Path, text: str) -> None:
    """Atomically replace a file's content, simulating a copy tool that preserves timestamps."""
    original_stat = path.stat()
    temp_path = path.with_name(".incoming")
    temp_path.write_text(text, newline="")
    os.utime(temp_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    temp_path.replace(path)


def build_manifest(bronze_rows: Iterable[Record]) -> list[Record]:
    sources_by_system = {source.system: source for source in SOURCES}
    entries = {}
    for row in bronze_rows:
        source = sources_by_system[row["source_system"]]
        entries[row["source_file_name"], row["source_file_sha256"]] = {
            **row,
            "source_format": source.file_format,
            "header_columns": ",".join(source.columns),
            "row_count": row["source_row_number"],
            "first_seen_at": row["load_timestamp"],
            "last_seen_at": row["load_timestamp"],
            "ingest_status": "ingested",
        }
    return list(entries.values())


def write_table(path: Path, table: str, rows: Sequence[Record]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), _to_arrow_schema(INPUT_SCHEMAS[table])), path
    )


def write_inputs(
    input_dir: Path,
    bronze_rows: Sequence[Record] = (),
    inbox: Sequence[tuple[str, str]] = (),
    tables: Mapping[str, Sequence[Record]] | None = None,
) -> str:
    """Write all input tables: the bronze rows, their file manifest, and the (name, content) inbox deliveries."""
    deliveries = [
        {
            "delivery_id": i,
            "file_name": name,
            "arrived_at": utc(2026, 7, 2, 0, i % 60),
            "content": content,
        }
        for i, (name, content) in enumerate(inbox)
    ]
    rows_by_table = {
        **{
            source.table: [
                row for row in bronze_rows if row["source_system"] == source.system
            ]
            for source in SOURCES
        },
        MANIFEST: build_manifest(bronze_rows),
        INBOX: deliveries,
        **(tables or {}),
    }
    for table in INPUT_SCHEMAS:
        write_table(input_dir / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(input_dir)
