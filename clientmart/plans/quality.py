"""Data quality findings, summaries, and the metrics used by quality gates and alerts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from clientmart.functions.sql import case_when, literal, aliased_columns, struct
from clientmart.functions.text import clean
from clientmart.operators.frames import union_all
from clientmart.operators.joins import lookup_join
from clientmart.operators.ranking import last_per_key
from clientmart.operators.sieves import (
    caught,
    key_hash_expr,
    flag_bloom_matches,
    build_bloom_filter,
)
from clientmart.operators.validation import CRITICAL, WARNING
from clientmart.plans import entities, silver
from clientmart.plans.entities import Entity
from clientmart.runtime import is_large
from clientmart.sources.registry import CHANGE_LOG, FILE_KEY, Source

# Names of the checks that report findings without rejecting rows.
BASELINE_OVERLAP = "CDC baseline overlap"
LATE_DIMENSION = "Late-arriving dimensions"
VENDOR_FRESHNESS = "Vendor freshness"
FILE_READABILITY = "File readability"
SHARED_DEPOSIT_ID = "Deposit source overlap"


def _build_findings(
    df: DataFrame, stage: str, check: str, severity: str, key: str, details: str
) -> DataFrame:
    """Build one finding per row. Arguments after ``stage`` are SQL expressions and must not expose PII."""
    return df.selectExpr(
        f"'{stage}' AS stage_name",
        f"{check} AS dq_check",
        f"{severity} AS severity",
        "source_file_name",
        f"string({key}) AS business_key",
        f"{details} AS details",
    )


def _build_warnings(
    df: DataFrame, stage: str, check: str, key: str, details: str
) -> DataFrame:
    return _build_findings(
        df, stage, literal(check), literal(WARNING), key, literal(details)
    )


def unreadable_file_findings(outcomes: DataFrame) -> DataFrame:
    """Return one finding per delivered snapshot that isn't a valid JSON array of objects."""
    details = literal(
        "The file is not one valid JSON array of objects and was not landed."
    )
    files = outcomes.where("action = 'unreadable'")
    return _build_findings(
        files, "bronze", literal(FILE_READABILITY), literal(CRITICAL), "NULL", details
    )


def rejection_findings(quarantine: DataFrame) -> DataFrame:
    """Return one finding per quarantined row."""
    return _build_findings(
        quarantine, "silver", "dq_check", "severity", "business_key", "error_message"
    )


def header_findings(header_results: DataFrame) -> DataFrame:
    """Return one finding per vendor file that is blocked or uses the ``method`` column alias."""
    details = "coalesce('Blocked: the header lacks ' || missing_headers || '.', 'The header uses the alias method.')"
    return _build_findings(
        header_results.where("verdict != 'ok'"),
        "silver",
        literal(entities.VENDOR_SCHEMA),
        "severity",
        "NULL",
        details,
    )


def row_warnings(
    entity: Entity, staged: DataFrame, known_clients: DataFrame | None
) -> list[DataFrame]:
    """Return non-blocking warnings for staged rows with schema drift or implausible birth years."""
    if entity.method_alias:
        check = (
            entities.BASELINE_SCHEMA
            if entity is entities.DEPOSIT
            else entities.VENDOR_SCHEMA
        )
        flagged = staged.where(
            "uses_alias AND deposit_id IS NOT NULL AND client_id IS NOT NULL"
        )
        details = f"The payment method is missing, and {entity.method_alias} is filled instead."
        return [_build_warnings(flagged, "silver", check, "deposit_id", details)]
    if entity is entities.PROFILE:
        flagged = silver.filter_valid_staged(entity, staged, known_clients).where(
            "is_dob_anomaly = 1"
        )
        return [
            _build_warnings(
                flagged,
                "silver",
                entities.PII_PLAUSIBILITY,
                "client_id",
                "The birth year is implausibly early.",
            )
        ]
    return []


def change_log_findings(events: DataFrame, known_clients: DataFrame) -> DataFrame:
    """Return warnings for CDC inserts of clients that already signed up, and for events of unknown clients."""
    rules = {
        "is_known": (
            BASELINE_OVERLAP,
            "The insert of a client that has a signup was applied as an update.",
        ),
        "op = 'insert'": (
            LATE_DIMENSION,
            "The insert of a client without a signup made an inferred member.",
        ),
        "true": (
            entities.CLIENT_INTEGRITY,
            "The event of a client without a signup went to an inferred member.",
        ),
    }
    checks = case_when(
        {condition: literal(check) for condition, (check, _) in rules.items()}
    )
    details = case_when(
        {condition: literal(message) for condition, (_, message) in rules.items()}
    )
    if is_large(events):
        key_hash = key_hash_expr("client_id")
        bloom_filter = build_bloom_filter(
            silver.find_unknown_clients(events, known_clients).selectExpr(key_hash)
        )
        events = flag_bloom_matches(events, bloom_filter, key_hash, "in_doubt").where(
            "op = 'insert' OR in_doubt"
        )
    joined = lookup_join(
        events, known_clients.selectExpr("client_id", "true AS is_known"), ["client_id"]
    )
    return _build_findings(
        joined.where("op = 'insert' OR is_known IS NULL"),
        "gold",
        checks,
        literal(WARNING),
        "client_id",
        details,
    )


def shared_deposit_id_findings(
    baseline: DataFrame, vendor: DataFrame, bloom_filter: DataFrame | None = None
) -> DataFrame:
    """Return a warning for each vendor deposit excluded from the fact table because its id exists in the baseline.

    If given, ``bloom_filter`` holds the duplicate ids across both sources and prefilters both sides of the join.
    """
    if bloom_filter is not None:
        baseline, vendor = (
            caught(df, bloom_filter, key_hash_expr("deposit_id"))
            for df in (baseline, vendor)
        )
    overlapping = vendor.join(baseline, "deposit_id", "left_semi")
    return _build_warnings(
        overlapping,
        "gold",
        SHARED_DEPOSIT_ID,
        "deposit_id",
        "Both sources hold this id; the baseline row is kept.",
    )


def expired_member_findings(members: DataFrame) -> DataFrame:
    """Return a critical finding for each inferred member whose signup didn't arrive in time."""
    expired = members.where("member_state = 'expired'").selectExpr(
        "client_id", "string(NULL) AS source_file_name"
    )
    details = literal(
        "No signup arrived within the allowed time after the client's first row."
    )
    return _build_findings(
        expired,
        "gold",
        literal(entities.CLIENT_INTEGRITY),
        literal(CRITICAL),
        "client_id",
        details,
    )


def summarize_findings(findings: DataFrame) -> DataFrame:
    """Count findings, files and keys per stage, check and severity, and identify the file with the most findings.

    Each finding is unpivoted into a file row and a key row, so the findings are scanned only once.
    """
    group_cols = ["stage_name", "dq_check", "severity"]
    worst_file_expr = "min(IF(is_file, struct(-n AS negated_count, value), NULL))"
    return (
        findings.selectExpr(
            *group_cols,
            "stack(2, true, source_file_name, false, business_key) AS (is_file, value)",
        )
        .groupBy(*group_cols, "is_file", "value")
        .agg(*aliased_columns(n="count(*)"))
        .groupBy(*group_cols)
        .agg(
            *aliased_columns(
                finding_count="sum(IF(is_file, n, 0))",
                file_count="count_if(is_file AND value IS NOT NULL)",
                key_count="count_if(NOT is_file AND value IS NOT NULL)",
                worst_file=f"{worst_file_expr}.value",
                worst_file_findings=f"-{worst_file_expr}.negated_count",
            )
        )
    )


def exceeds_percent(numerator: str, denominator: str, percent: float) -> str:
    """Return a SQL predicate testing whether ``numerator`` exceeds ``percent`` of ``denominator``, without rounding."""
    return f"{numerator} * 100 > {denominator} * {percent}"


def file_metrics(
    rows_read: Mapping[Entity, DataFrame],
    quarantine: DataFrame,
    null_key_percent: float,
) -> DataFrame:
    """Count rows read, loaded and rejected per entity and file, and check the null key rate against its threshold.

    ``rows_read`` holds the ``count`` of rows in each file that silver reads.
    """
    read_counts = [
        files.selectExpr(f"'{entity.name}' AS entity_name", "*")
        for entity, files in rows_read.items()
    ]
    return (
        union_all(
            [*read_counts, quarantine.select("entity_name", *FILE_KEY, "dq_check")]
        )
        .groupBy("entity_name", *FILE_KEY)
        .agg(
            *aliased_columns(
                rows_read="sum(count)",
                rows_quarantined="count(dq_check)",
                null_key_rows=f"count_if(dq_check = '{entities.NULL_KEY}')",
            )
        )
        .where("rows_read > 0")
        .selectExpr(
            "entity_name",
            *FILE_KEY,
            "rows_read",
            "rows_read - rows_quarantined AS rows_loaded",
            "rows_quarantined",
            "null_key_rows",
            "rows_quarantined / rows_read AS rejected_share",
            f"NOT {exceeds_percent('null_key_rows', 'rows_read', null_key_percent)} AS passed",
        )
    )


def blocked_file_metrics(header_results: DataFrame) -> DataFrame:
    """Count each blocked vendor file as one quarantined item, since its rows are never read."""
    blocked = header_results.where("verdict = 'blocked'")
    return blocked.selectExpr(
        f"'{entities.VENDOR_DEPOSIT.name}' AS entity_name", "1L AS rows_quarantined"
    )


def find_duplicate_lsns(change_log: DataFrame) -> DataFrame:
    """Classify each duplicate ``lsn`` in bronze as a ``replay`` if all payloads match, otherwise a ``conflict``."""
    duplicate_lsns = (
        silver.extract_entity_keys(entities.CHANGE, change_log)
        .groupBy("lsn")
        .count()
        .where("count > 1")
        .select("lsn")
    )
    payload = struct(column for column in CHANGE_LOG.columns if column != "lsn")
    return (
        silver.clean_rows(
            CHANGE_LOG, silver.filter_bronze_by_values(change_log, duplicate_lsns)
        )
        .selectExpr("bigint(lsn) AS lsn", "source_file_name", f"{payload} AS payload")
        .groupBy("lsn")
        .agg(
            *aliased_columns(
                copy_count="count(*)",
                file_count="count(DISTINCT source_file_name)",
                first_file_name="min(source_file_name)",
                repeat_kind="IF(min(payload) = max(payload), 'replay', 'conflict')",
            )
        )
    )


def profile_raw_values(source: Source, bronze: DataFrame) -> DataFrame:
    """Count missing, padded and malformed values per raw column in a single pass over the table."""
    profiles = []
    for name in source.columns:
        clean_col = f"_clean_{name}"
        parsed_expr = (
            silver.PARSERS[name](clean_col) if name in silver.PARSERS else clean_col
        )
        metrics = [
            f"'{source.table}' AS table_name",
            f"'{name}' AS column_name",
            "count(*) AS row_count",
            f"count_if({clean_col} IS NULL) AS missing_count",
            f"count_if({clean_col} != {name}) AS padded_count",
            f"count({clean_col}) - count({parsed_expr}) AS malformed_count",
        ]
        profiles.append(struct(metrics))
    return (
        bronze.selectExpr(
            *source.columns,
            *(f"{clean(name)} AS _clean_{name}" for name in source.columns),
        )
        .selectExpr(f"array({', '.join(profiles)}) AS profiles")
        .selectExpr("inline(profiles)")
    )


def build_alerts(findings: DataFrame, sla_breaches: DataFrame) -> DataFrame:
    """Build one alert per file with critical findings, and one per late or missing vendor file."""
    critical = (
        findings.where(f"severity = '{CRITICAL}'")
        .groupBy(
            *aliased_columns(alert_type="'critical_dq'"), "source_file_name", "severity"
        )
        .agg(
            *aliased_columns(
                finding_count="count(*)",
                checks="array_join(sort_array(collect_set(dq_check)), ',')",
            )
        )
    )
    overdue = sla_breaches.selectExpr(
        "status || '_file' AS alert_type",
        "source_file_name",
        "severity",
        "1L AS finding_count",
        f"'{VENDOR_FRESHNESS}' AS checks",
    )
    return critical.unionByName(overdue)


def build_incident_alerts(
    stages: DataFrame, findings: DataFrame, members: DataFrame
) -> DataFrame:
    """Build one alert per failed stage, unreadable file and currently expired member, using its latest log entry."""
    critical = findings.where(f"severity = '{CRITICAL}'")
    # Error messages may contain row data, so alerts include only the error type.
    failed = stages.where("status = 'failed'").selectExpr(
        "'stage_failed' AS alert_type",
        "stage_name AS subject",
        "run_time AS occurred_at",
        "run_id",
        "concat('A stage of the job ', job_name, ' failed: ', substring_index(error_message, ':', 1)) AS message",
    )
    unreadable = critical.where(f"dq_check = '{FILE_READABILITY}'").selectExpr(
        "'unreadable_file'", "source_file_name", "detected_at", "run_id", "details"
    )
    expired = (
        critical.where(f"dq_check = '{entities.CLIENT_INTEGRITY}'")
        .selectExpr("business_key AS client_id", "run_id", "details")
        .join(members.where("member_state = 'expired'"), "client_id")
        .selectExpr("'member_expired'", "client_id", "expires_at", "run_id", "details")
    )
    latest = last_per_key(
        failed.union(unreadable).union(expired), ["alert_type", "subject"], ["run_id"]
    )
    return latest.selectExpr(
        "alert_type",
        "subject",
        f"'{CRITICAL}' AS severity",
        "occurred_at",
        "run_id",
        "message",
    )
