"""Bronze layer: select the delivered files to ingest, parse their rows and build the ingestion manifest."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from clientmart.functions.sql import case_when, literal, aliased_columns
from clientmart.operators.frames import union_all
from clientmart.operators.joins import lookup_join
from clientmart.operators.ranking import last_per_key
from clientmart.sources import csv_files, json_files, line_files
from clientmart.sources.registry import (
    CSV,
    FILE_KEY,
    JSON_ARRAY,
    JSON_LINES,
    SOURCES,
    Source,
)

NEEDS_INGESTION = "action IN ('ingest', 'reingest')"

_READERS = {
    JSON_ARRAY: json_files.read_json_arrays,
    JSON_LINES: json_files.read_json_lines,
    CSV: csv_files.read_csv_files,
}
_RECORD_READERS = {
    JSON_ARRAY: line_files.array_records,
    JSON_LINES: line_files.json_records,
    CSV: line_files.csv_records,
}


def _header_columns(source: Source) -> str:
    if source.file_format == CSV:
        return f"array_join({csv_files.header_names_expr('content')}, ',')"
    return literal(",".join(source.columns))


def is_pending_for_source(source: Source) -> str:
    """Return a SQL predicate for routed deliveries that belong to ``source`` and need ingestion."""
    return f"(source_system <=> '{source.system}' AND {NEEDS_INGESTION})"


def fingerprint_deliveries(
    contents: DataFrame, large_file_digests: DataFrame | None = None
) -> DataFrame:
    """Return each delivery's hash and metadata, dropping the content so that routing never shuffles whole files."""
    sources = {source.delivers("file_name"): source for source in SOURCES}
    is_empty_array = json_files.is_empty_array("content")
    files = contents.select(
        "*",
        *aliased_columns(
            digest="sha2(content, 256)", is_empty_array=is_empty_array, is_large="false"
        ),
    )
    if large_file_digests is not None:
        files = union_all(
            [files, large_file_digests.selectExpr("*", "true AS is_large")]
        )
    return files.select(
        "delivery_id",
        "arrived_at",
        "size",
        "is_large",
        "is_empty_array",
        *aliased_columns(
            source_file_name="file_name",
            source_file_sha256="digest",
            source_system=case_when(
                {
                    condition: literal(source.system)
                    for condition, source in sources.items()
                }
            ),
            source_format=case_when(
                {
                    condition: literal(source.file_format)
                    for condition, source in sources.items()
                }
            ),
            header_columns=case_when(
                {
                    condition: _header_columns(source)
                    for condition, source in sources.items()
                }
            ),
        ),
    )


def count_rows_per_file(tables: Mapping[Source, DataFrame]) -> DataFrame:
    """Count rows per source system, file name and hash, as ``bronze_rows``."""
    file_keys = [
        df.selectExpr(f"'{source.system}' AS source_system", *FILE_KEY)
        for source, df in tables.items()
    ]
    return (
        union_all(file_keys)
        .groupBy("source_system", *FILE_KEY)
        .agg(*aliased_columns(bronze_rows="count(*)"))
    )


def route(files: DataFrame, manifest: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Assign an ``action`` to each fingerprinted delivery.

    A file is skipped only if it is in the manifest and has rows in bronze. Files whose rows were lost are therefore
    ingested again, as are partially loaded files that were never recorded in the manifest.
    """
    first_deliveries = files.groupBy(*FILE_KEY).agg(
        *aliased_columns(first_delivery_id="min(delivery_id)")
    )
    routed = lookup_join(files, first_deliveries, FILE_KEY)
    routed = lookup_join(routed, manifest.select(*FILE_KEY, "first_seen_at"), FILE_KEY)
    routed = lookup_join(routed, stored_counts, ["source_system", *FILE_KEY])
    action_cases = {
        "source_system IS NULL": "'ignore'",
        "delivery_id > first_delivery_id": "'repeat'",
        "first_seen_at IS NULL": "'ingest'",
        "bronze_rows IS NULL": "'reingest'",
    }
    return routed.select(
        *files.columns,
        *aliased_columns(
            action=case_when(action_cases, "'skip'"), has_rows="bronze_rows IS NOT NULL"
        ),
    )


def build_bronze_rows(
    source: Source,
    deliveries: DataFrame,
    routed: DataFrame,
    run_time: datetime,
    repartition: bool = False,
) -> DataFrame:
    """Parse the source's pending files into bronze rows. ``repartition`` distributes a file's records across tasks."""
    files = (
        deliveries.where(f"{source.delivers('file_name')} AND content IS NOT NULL")
        .selectExpr("delivery_id", "file_name AS source_file_name", "content")
        .join(
            routed.where(NEEDS_INGESTION).select("delivery_id", *FILE_KEY),
            ["delivery_id", "source_file_name"],
        )
    )
    # A file that is overwritten during the run must not be ingested under the hash of its old content.
    mismatch_error = (
        "raise_error(concat(source_file_name, ' changed while it was being landed.'))"
    )
    files = files.selectExpr(
        *FILE_KEY,
        f"IF(sha2(content, 256) = source_file_sha256, content, {mismatch_error}) AS content",
    )
    return with_audit_columns(
        source, _READERS[source.file_format](files, source, repartition), run_time
    )


def read_large_file_records(
    source: Source, lines: DataFrame, files: DataFrame
) -> DataFrame:
    """Extract numbered records from the lines of large files, adding the file name and hash from ``files``.

    JSON array records are parsed at this stage because one malformed record invalidates the whole file.
    """
    records = lookup_join(
        _RECORD_READERS[source.file_format](lines),
        files.select("delivery_id", *FILE_KEY),
        ["delivery_id"],
    )
    return (
        json_files.parse_array_records(records, source)
        if source.file_format == JSON_ARRAY
        else records
    )


def extract_csv_headers(records: DataFrame) -> DataFrame:
    """Extract each file's column names from its first CSV record, as ``header``."""
    return records.where("position = 0").selectExpr(
        "delivery_id", f"{csv_files.header_names_expr('record')} AS header"
    )


def records_to_bronze_rows(
    source: Source, records: DataFrame, run_time: datetime
) -> DataFrame:
    """Convert the output of ``read_large_file_records`` to bronze rows."""
    if source.file_format == JSON_ARRAY:
        return with_audit_columns(
            source, json_files.extract_valid_array_rows(records), run_time
        )
    if source.file_format == JSON_LINES:
        return with_audit_columns(
            source, json_files.parse_json_lines(records, source), run_time
        )
    column_positions = extract_csv_headers(records).selectExpr(
        "delivery_id", f"{csv_files.column_positions_expr('header', source)} AS places"
    )
    parsed = csv_files.parse_csv_records(
        lookup_join(records, column_positions, ["delivery_id"]), source
    )
    return with_audit_columns(source, parsed, run_time)


def with_audit_columns(source: Source, df: DataFrame, run_time: datetime) -> DataFrame:
    """Add ``source_system`` and ``load_timestamp`` to rows that already have a file key and row number."""
    return df.selectExpr(
        "*",
        f"'{source.system}' AS source_system",
        f"{literal(run_time)} AS load_timestamp",
    )


def delivery_outcomes(routed: DataFrame, ingested_counts: DataFrame) -> DataFrame:
    """Return each delivery's outcome (its action, or ``unreadable``) and the number of rows ingested.

    Rows from an earlier partial load are reported as replaced, or as kept if the file is unreadable.
    """
    is_unreadable = f"{NEEDS_INGESTION} AND source_format = '{JSON_ARRAY}' AND bronze_rows IS NULL AND NOT is_empty_array"
    return lookup_join(
        routed, ingested_counts, ["source_system", *FILE_KEY]
    ).selectExpr(
        "delivery_id",
        "arrived_at",
        "size",
        *FILE_KEY,
        "source_system",
        "source_format",
        "header_columns",
        f"IF({is_unreadable}, 'unreadable', action) AS action",
        f"IF({NEEDS_INGESTION}, coalesce(bronze_rows, 0), 0) AS rows_landed",
        f"has_rows AND {NEEDS_INGESTION} AND NOT ({is_unreadable}) AS replaced_rows",
        f"has_rows AND {is_unreadable} AS kept_rows",
    )


def build_manifest_entries(
    manifest: DataFrame, outcomes: DataFrame, run_time: datetime
) -> DataFrame:
    """Build an updated manifest entry for each ingested or skipped file."""
    now = literal(run_time)
    existing_entries = manifest.selectExpr(*FILE_KEY, "struct(*) AS old")
    return (
        outcomes.where(f"{NEEDS_INGESTION} OR action = 'skip'")
        .join(existing_entries, list(FILE_KEY), "left")
        .select(
            *FILE_KEY,
            *aliased_columns(
                source_system="IF(action = 'skip', old.source_system, source_system)",
                source_format="IF(action = 'skip', old.source_format, source_format)",
                header_columns="IF(action = 'skip', old.header_columns, header_columns)",
                row_count="IF(action = 'skip', old.row_count, rows_landed)",
                first_seen_at=f"coalesce(old.first_seen_at, {now})",
                last_seen_at=now,
                ingest_status="IF(action = 'skip', 'duplicate_skip', 'ingested')",
            ),
        )
    )


def audit_manifest(manifest: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Reconcile the manifest with bronze row counts to find missing, partially loaded and changed files."""
    files = (
        union_all([manifest.select(*FILE_KEY, "row_count"), stored_counts])
        .groupBy(*FILE_KEY)
        .agg(
            *aliased_columns(
                manifest_rows="max(row_count)",
                bronze_rows="coalesce(sum(bronze_rows), 0)",
            )
        )
    )
    version_counts = files.groupBy("source_file_name").agg(
        *aliased_columns(version_count="count(*)")
    )
    load_state_cases = {
        "manifest_rows IS NULL": "'unlisted'",
        "manifest_rows = bronze_rows": "'complete'",
        "bronze_rows = 0": "'rows_missing'",
    }
    return lookup_join(files, version_counts, ["source_file_name"]).select(
        *files.columns,
        *aliased_columns(load_state=case_when(load_state_cases, "'count_differs'")),
        "version_count",
    )


def find_superseded_versions(bronze: DataFrame) -> DataFrame:
    """Return the name and hash of all but the latest version of each file, ranked by first load time, then hash."""
    versions = bronze.groupBy(*FILE_KEY).agg(
        *aliased_columns(loaded_at="min(load_timestamp)")
    )
    latest_versions = last_per_key(
        versions, ["source_file_name"], ["loaded_at", "source_file_sha256"]
    )
    return versions.join(latest_versions, list(FILE_KEY), "left_anti").select(*FILE_KEY)
