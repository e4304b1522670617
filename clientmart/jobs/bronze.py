"""Bronze stage: ingest each delivered file exactly once.

Files are routed before parsing. Each file is hashed by the task that reads it, and only new files are
read a second time, so a run over already ingested files costs one scan and doesn't shuffle file contents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientmart.functions.sql import struct
from clientmart.jobs import backlog, client_index
from clientmart.jobs.runs import RowCounts, Run
from clientmart.operators.joins import semi_join_keys, lookup_join
from clientmart.operators.validation import raise_if_any
from clientmart.plans import bronze, quality
from clientmart.plans.entities import CHANGE
from clientmart.runtime import MaterializedResult, run_concurrently, for_each
from clientmart.sources import line_files
from clientmart.sources.inbox import Deliveries, FolderDeliveries, matches_sources_expr
from clientmart.sources.registry import (
    AUDIT_COLUMNS,
    CHANGE_LOG,
    FILE_KEY,
    MANIFEST,
    ROW_KEY,
    SOURCES,
    VENDOR_DEPOSITS,
    Source,
)
from clientmart.sources.tables import Written
from clientmart.sources.warehouse import Draft, Snapshot

DELIVERY_LOG = "delivery_log"
CORRUPT_LINES = "corrupt_lines"

# Above this size, a file that was read whole is worth repartitioning so its records are parsed and written in parallel.
LARGE_FILE_BYTES = 16 * 2**20


def count_stored_rows_per_file(tables: Snapshot) -> DataFrame:
    """Count the rows stored in bronze for each file."""
    return bronze.count_rows_per_file(
        {source: tables.read(source.table) for source in SOURCES}
    )


def _compute_fingerprints(deliveries: Deliveries) -> DataFrame:
    return bronze.fingerprint_deliveries(
        deliveries.contents(), deliveries.large_digests()
    )


def _route_files(tables: Snapshot, files: DataFrame) -> DataFrame:
    file_names_df = files.select("source_file_name").distinct()
    stored_rows_by_source = {
        source: tables.find(source.table, file_names_df) for source in SOURCES
    }
    return bronze.route(
        files,
        tables.find(MANIFEST, file_names_df),
        bronze.count_rows_per_file(stored_rows_by_source),
    )


def route_deliveries(tables: Snapshot, deliveries: Deliveries) -> DataFrame:
    """Fingerprint the delivered files in a single read and determine the ingestion action for each.

    Bronze and the manifest are partitioned by file name, so lookups are pruned to the delivered names.
    """
    return _route_files(tables, tables.hold(_compute_fingerprints(deliveries)))


def _arrival_time_filter(min_micros: int | None, max_micros: int | None) -> str:
    """Build an arrival time predicate from epoch microseconds. Empty files have no arrival time and always match."""
    in_range = (
        "false"
        if min_micros is None
        else f"unix_micros(arrived_at) BETWEEN {min_micros} AND {max_micros}"
    )
    return f"arrived_at IS NULL OR {in_range}"


def find_changed_files(
    tables: Snapshot, deliveries: FolderDeliveries, rehash_condition: str = "true"
) -> MaterializedResult:
    """Return the fingerprints of files that are new or changed according to the delivery log, with their total ``size``.

    A file whose path, arrival time and size are already logged is read only if it matches ``rehash_condition``.
    """

    def exclude_logged(files: DataFrame, *extra_key_columns: str) -> DataFrame:
        if DELIVERY_LOG not in tables:
            return files
        join_key_expr = f"{struct(['delivery_id', 'arrived_at', 'size', *extra_key_columns])} AS sighting"
        logged_df = tables.read(DELIVERY_LOG).selectExpr(join_key_expr)
        return (
            files.selectExpr("*", join_key_expr)
            .join(logged_df, "sighting", "left_anti")
            .drop("sighting")
        )

    if rehash_condition != "true":
        time_range_df = exclude_logged(deliveries.listing()).selectExpr(
            "unix_micros(min(arrived_at))", "unix_micros(max(arrived_at))"
        )
        deliveries = deliveries.where(
            f"{rehash_condition} OR {_arrival_time_filter(*time_range_df.first())}"
        )
    return tables.measure(
        exclude_logged(
            tables.hold(_compute_fingerprints(deliveries)), "source_file_sha256"
        ),
        size="sum(size)",
    )


@dataclass(frozen=True)
class _PendingFiles:
    """Summary statistics for one source's files that are pending ingestion."""

    files: int
    first_arrival: int | None
    last_arrival: int | None
    largest_whole_file: int | None
    large_files: int
    half_loaded_files: int

    @staticmethod
    def aggregate(source: Source) -> str:
        """Build the aggregate expression that computes these fields from the routed deliveries."""
        is_pending = bronze.is_pending_for_source(source)
        arrival_bounds = (
            f"unix_micros({agg_func}(IF({is_pending}, arrived_at, NULL)))"
            for agg_func in ("min", "max")
        )
        flag_counts = (
            f"count_if({is_pending} AND {flag})" for flag in ("is_large", "has_rows")
        )
        return struct(
            [
                f"count_if({is_pending})",
                *arrival_bounds,
                f"max(IF({is_pending} AND NOT is_large, size, NULL))",
                *flag_counts,
            ]
        )


@dataclass(frozen=True)
class _ParsedSource:
    """A source's new bronze rows, plus the numbered records of its large files, if any."""

    written: Written
    large_records: DataFrame | None = None


def _read_large_file_records(
    draft: Draft, source: Source, deliveries: FolderDeliveries, routed_df: DataFrame
) -> DataFrame:
    """Read and number the records of large files, failing if any file changed after it was hashed."""
    large_files_df = routed_df.where(
        f"{bronze.is_pending_for_source(source)} AND is_large"
    )
    lines_df = draft.hold(
        semi_join_keys(deliveries.lines(source), large_files_df.select("delivery_id"))
    )

    def verify_checksums() -> None:
        digests_df = deliveries.large_digests()
        changed_df = large_files_df.withColumnRenamed("source_file_sha256", "digest")
        if digests_df is not None:
            changed_df = changed_df.join(
                digests_df, ["delivery_id", "digest"], "left_anti"
            )
        raise_if_any(
            changed_df.select("source_file_name"),
            "A file changed while it was being landed",
        )

    def read_numbered_records() -> DataFrame:
        return draft.hold(
            bronze.read_large_file_records(
                source,
                line_files.restore_line_endings_and_bom(lines_df),
                large_files_df,
            )
        )

    return run_concurrently(draft.spark, [read_numbered_records, verify_checksums])[0]


def _parse_source(
    draft: Draft,
    run: Run,
    source: Source,
    deliveries: Deliveries,
    routed_df: DataFrame,
    pending: _PendingFiles,
) -> _ParsedSource:
    deliveries = deliveries.where(matches_sources_expr(source)).where(
        _arrival_time_filter(pending.first_arrival, pending.last_arrival)
    )
    should_repartition = (pending.largest_whole_file or 0) > LARGE_FILE_BYTES
    rows_df = bronze.build_bronze_rows(
        source,
        deliveries.contents(),
        routed_df,
        run.settings.run_time,
        should_repartition,
    )
    if not pending.large_files:
        return _ParsedSource(draft.write(source.table, rows_df))
    records_df = _read_large_file_records(draft, source, deliveries, routed_df)
    rows_df = rows_df.unionByName(
        bronze.records_to_bronze_rows(source, records_df, run.settings.run_time)
    )
    return _ParsedSource(draft.write(source.table, rows_df), records_df)


def _append_delivery_log(
    draft: Draft, run: Run, routed_df: DataFrame, parsed: dict[Source, _ParsedSource]
) -> Written:
    if (
        VENDOR_DEPOSITS in parsed
        and (records_df := parsed[VENDOR_DEPOSITS].large_records) is not None
    ):
        with_headers_df = lookup_join(
            routed_df, bronze.extract_csv_headers(records_df), ["delivery_id"]
        )
        header_col = F.when(
            F.col("source_system") == VENDOR_DEPOSITS.system, F.concat_ws(",", "header")
        )
        routed_df = with_headers_df.withColumn(
            "header_columns", F.coalesce("header_columns", header_col)
        )
    new_rows_by_source = {
        source: result.written.rows for source, result in parsed.items()
    }
    row_counts_df = (
        bronze.count_rows_per_file(new_rows_by_source)
        if new_rows_by_source
        else count_stored_rows_per_file(draft).limit(0)
    )
    delivery_log = draft.write(
        DELIVERY_LOG,
        run.stamped(bronze.delivery_outcomes(routed_df, row_counts_df), "seen_at"),
        replacing=_collect_source_systems("replaced_rows"),
        unreadable=_collect_source_systems("action = 'unreadable'"),
        keeping=_collect_source_systems("kept_rows"),
    )
    return draft.append(DELIVERY_LOG, delivery_log)


def _collect_source_systems(condition: str) -> str:
    return f"collect_set(IF({condition}, source_system, NULL))"


def land(
    draft: Draft, run: Run, deliveries: Deliveries, sources: Sequence[Source] = SOURCES
) -> RowCounts:
    """Ingest new files into the bronze tables, update the manifest and log every delivery.

    Earlier versions of a changed file are retained. Rows left by a partial load of the same content are replaced.
    """
    if set(sources) != set(SOURCES):
        deliveries = deliveries.where(matches_sources_expr(*sources))
    return land_fingerprinted(
        draft, run, deliveries, draft.hold(_compute_fingerprints(deliveries))
    )


def land_fingerprinted(
    draft: Draft, run: Run, deliveries: Deliveries, files: DataFrame
) -> RowCounts:
    """Like ``land``, but ingest only the deliveries whose fingerprints are in ``files``."""
    spark = draft.spark
    initial_snapshot = Snapshot(draft.spark, draft.tables)
    routing = draft.measure(
        _route_files(draft, files),
        **{source.system: _PendingFiles.aggregate(source) for source in SOURCES},
    )
    summaries = {
        source: _PendingFiles(*routing.observed[source.system]) for source in SOURCES
    }
    routed_df = routing.rows
    pending = {
        source: summary for source, summary in summaries.items() if summary.files
    }

    def parse_and_log_deliveries() -> (
        tuple[dict[Source, _ParsedSource], Written, DataFrame]
    ):
        parsed = for_each(
            spark,
            pending,
            lambda source: _parse_source(
                draft, run, source, deliveries, routed_df, pending[source]
            ),
        )
        delivery_log = _append_delivery_log(draft, run, routed_df, parsed)
        existing_entries_df = draft.find(MANIFEST, delivery_log.rows.select(*FILE_KEY))
        entries_df = draft.hold(
            bronze.build_manifest_entries(
                existing_entries_df, delivery_log.rows, run.settings.run_time
            )
        )
        return parsed, delivery_log, entries_df

    def delete_partial_loads(source: Source) -> None:
        draft.remove(
            source.table,
            routed_df.where(
                f"{bronze.is_pending_for_source(source)} AND has_rows"
            ).select(*FILE_KEY),
        )

    cleanup_tasks = [
        partial(delete_partial_loads, source)
        for source, summary in pending.items()
        if summary.half_loaded_files
    ]
    (parsed, delivery_log, entries_df), *_ = run_concurrently(
        spark, [parse_and_log_deliveries, *cleanup_tasks]
    )

    def append_bronze_rows(source: Source) -> None:
        source_log_df = delivery_log.rows.where(f"source_system = '{source.system}'")
        if source.system in delivery_log.observed["keeping"]:
            draft.append(
                source.table,
                initial_snapshot.find(
                    source.table, source_log_df.where("kept_rows").select(*FILE_KEY)
                ),
            )
        new_load = draft.append(
            source.table, parsed[source].written.only(*source.columns, *AUDIT_COLUMNS)
        )
        withdrawn_df = (
            source_log_df.where("replaced_rows").select(*FILE_KEY)
            if source.system in delivery_log.observed["replacing"]
            else None
        )
        backlog.enqueue_bronze_changes(
            draft,
            source,
            new_load,
            withdrawn_df,
            entries_df if source is VENDOR_DEPOSITS else None,
        )
        if source is CHANGE_LOG and client_index.is_indexed_on_ingest(initial_snapshot):
            client_index.catch_up(draft, CHANGE)

    def log_corrupt_input() -> None:
        if CHANGE_LOG in parsed:
            corrupt_df = (
                parsed[CHANGE_LOG].written.rows.where("is_corrupt").select(*ROW_KEY)
            )
            draft.append(CORRUPT_LINES, run.stamped(corrupt_df, "detected_at"))
        if delivery_log.observed["unreadable"]:
            run.log_findings(draft, quality.unreadable_file_findings(delivery_log.rows))

    upsert_manifest = partial(
        draft.merge, MANIFEST, entries_df, entries_df.select(*FILE_KEY)
    )
    run_concurrently(
        spark,
        [
            upsert_manifest,
            log_corrupt_input,
            *(partial(append_bronze_rows, source) for source in parsed),
        ],
    )
    rows_ingested = sum(result.written.row_count for result in parsed.values())
    return RowCounts(rows_read=rows_ingested, rows_loaded=rows_ingested)
