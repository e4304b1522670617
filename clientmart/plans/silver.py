"""Silver layer: clean, cast, validate and mask bronze rows using the rules in ``entities``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from clientmart.functions import parsing
from clientmart.functions.hashing import row_hash
from clientmart.functions.sql import case_when, literals, aliased_columns, struct
from clientmart.functions.text import clean
from clientmart.operators.frames import evaluate_once
from clientmart.operators.joins import find_missing_keys, semi_join_keys, lookup_join
from clientmart.operators.ranking import first_per_key, last_per_key
from clientmart.operators.sieves import (
    key_hash_expr,
    flag_bloom_matches,
    prefilter_by_keys,
    find_duplicate_hashes,
    build_bloom_filter,
    anti_join_keys,
)
from clientmart.operators.validation import (
    CRITICAL,
    WARNING,
    Check,
    failing_rows,
    valid_rows,
)
from clientmart.plans.entities import Entity
from clientmart.settings import Settings
from clientmart.sources.registry import FILE_KEY, LANDING_ORDER, ROW_KEY, Source

# Parsers for the raw columns with a non-string target type.
PARSERS = {
    "signup_date": parsing.as_date,
    "deposit_date": parsing.as_date,
    "trade_date": parsing.as_date,
    "effective_at": parsing.as_timestamp,
    "last_login_at": parsing.as_timestamp,
    "lsn": parsing.as_bigint,
    "processing_days": parsing.as_int,
    "account_balance_usd": parsing.as_number,
    "amount_usd": parsing.as_number,
    "fee_usd": parsing.as_number,
    "realized_pnl_usd": parsing.as_number,
    "volume_lots": parsing.as_number,
}
_CHECKED_TEXT = ("client_id", "deposit_id", "trade_id", "op", "country")
_PII_COLUMNS = ("email", "full_name", "date_of_birth", "phone_number", "credit_card")

# Columns required in a vendor file's header, in addition to payment_method or its alias, method.
REQUIRED_VENDOR_HEADERS = (
    "deposit_id",
    "client_id",
    "deposit_date",
    "amount_usd",
    "fee_usd",
    "processing_days",
    "status",
)


def clean_rows(source: Source, bronze: DataFrame) -> DataFrame:
    """Clean every raw source column."""
    return bronze.selectExpr(
        *(
            f"{clean(name)} AS {name}" if name in source.columns else name
            for name in bronze.columns
        )
    )


def parse_rows(source: Source, bronze: DataFrame) -> DataFrame:
    """Clean and cast the raw columns. A malformed value in column ``x`` becomes null and sets ``x_is_malformed``."""
    typed_columns = [name for name in source.columns if name in PARSERS]
    malformed_flags = [f"{name}_is_malformed" for name in typed_columns]
    rows = (
        clean_rows(source, bronze)
        .selectExpr(
            "*", *(f"{PARSERS[name](name)} AS _typed_{name}" for name in typed_columns)
        )
        .selectExpr(
            *(
                f"_typed_{name} AS {name}" if name in typed_columns else name
                for name in bronze.columns
            ),
            *(
                f"{name} IS NOT NULL AND _typed_{name} IS NULL AS {name}_is_malformed"
                for name in typed_columns
            ),
        )
    )
    return evaluate_once(
        rows,
        [
            *(name for name in source.columns if name in _CHECKED_TEXT),
            *typed_columns,
            *malformed_flags,
        ],
    )


def parsed_column(name: str) -> str:
    """Return a SQL expression that cleans and casts one raw column, for steps that need only that column."""
    return PARSERS[name](clean(name)) if name in PARSERS else clean(name)


def validate_headers(manifest: DataFrame) -> DataFrame:
    """Classify each vendor file's header as ``ok``, ``mapped`` (uses the ``method`` alias) or ``blocked``."""
    missing_required = (
        f"array_except(array({literals(sorted(REQUIRED_VENDOR_HEADERS))}), names)"
    )
    missing_method = "IF(arrays_overlap(names, array('payment_method', 'method')), NULL, 'payment_method_or_method')"
    is_blocked = "missing_headers IS NOT NULL"
    is_mapped = "NOT array_contains(names, 'payment_method')"
    return (
        manifest.where("source_system = 'vendor_deposit'")
        .selectExpr(*FILE_KEY, "split(coalesce(header_columns, ''), ',') AS names")
        .selectExpr(
            "*",
            f"nullif(concat_ws(', ', {missing_required}, {missing_method}), '') AS missing_headers",
        )
        .select(
            *FILE_KEY,
            *aliased_columns(
                verdict=case_when(
                    {is_blocked: "'blocked'", is_mapped: "'mapped'"}, "'ok'"
                ),
                severity=case_when(
                    {is_blocked: f"'{CRITICAL}'", is_mapped: f"'{WARNING}'"}
                ),
            ),
            "missing_headers",
        )
    )


def _readable_files(header_results: DataFrame) -> DataFrame:
    return header_results.where("verdict != 'blocked'").select(*FILE_KEY)


def readable_vendor_rows(bronze: DataFrame, header_results: DataFrame) -> DataFrame:
    """Return vendor rows whose file is in the manifest and not blocked. Other rows are neither loaded nor rejected."""
    return semi_join_keys(bronze, _readable_files(header_results))


def unread_vendor_files(bronze: DataFrame, header_results: DataFrame) -> DataFrame:
    """Return the vendor files in bronze that are blocked or missing from the manifest."""
    return find_missing_keys(bronze, _readable_files(header_results))


def exclude_files(bronze: DataFrame, files: DataFrame) -> DataFrame:
    """Return rows with a non-null file key that is not in ``files``. Very few rows of a large table are shuffled."""
    return anti_join_keys(
        bronze.where(" AND ".join(f"{name} IS NOT NULL" for name in FILE_KEY)), files
    )


def _with_known_client(
    entity: Entity, rows: DataFrame, known_clients: DataFrame | None
) -> DataFrame:
    if not entity.needs_known_client:
        return rows
    return lookup_join(
        rows,
        known_clients.selectExpr("client_id", "true AS is_known_client"),
        ["client_id"],
    )


def candidates(
    entity: Entity, bronze: DataFrame, known_clients: DataFrame | None = None
) -> DataFrame:
    """Return parsed rows that pass every check except uniqueness. They still contain unmasked PII."""
    return valid_rows(
        _with_known_client(entity, parse_rows(entity.source, bronze), known_clients),
        entity.checks,
    )


def _deduplicate_by_key(entity: Entity, rows: DataFrame) -> DataFrame:
    return (first_per_key if entity.first_row_wins else last_per_key)(
        rows, [entity.key], LANDING_ORDER
    )


def find_unknown_clients(rows: DataFrame, known_clients: DataFrame) -> DataFrame:
    """Return the client IDs in the parsed rows that have no signup."""
    return find_missing_keys(rows, known_clients.select("client_id"))


def build_suspect_filter(
    entity: Entity,
    rows: DataFrame,
    known_clients: DataFrame | None,
    unknown_clients: DataFrame | None = None,
) -> DataFrame:
    """Build a Bloom filter of the duplicate keys and unknown client IDs in the parsed rows.

    Rows that don't match the filter need only row-level checks, so they can skip the shuffle. Pass
    ``unknown_clients`` if the clients without a signup have already been computed.
    """
    duplicate_hashes = find_duplicate_hashes(rows, entity.key)
    if not entity.needs_known_client:
        return build_bloom_filter(duplicate_hashes)
    unknown_clients = (
        find_unknown_clients(rows, known_clients)
        if unknown_clients is None
        else unknown_clients
    )
    return build_bloom_filter(
        duplicate_hashes.union(unknown_clients.selectExpr(key_hash_expr("client_id")))
    )


def _flag_suspect_rows(
    entity: Entity,
    rows: DataFrame,
    doubts: DataFrame,
    column_expr: Callable[[str], str] = str,
) -> DataFrame:
    """Flag Bloom filter matches as ``in_doubt``. For unparsed rows, ``column_expr`` returns the SQL to parse a column."""
    flagged = flag_bloom_matches(
        rows, doubts, key_hash_expr(column_expr(entity.key)), "in_doubt"
    )
    if entity.key == "client_id" or not entity.needs_known_client:
        return flagged
    flagged = flag_bloom_matches(
        flagged, doubts, key_hash_expr(column_expr("client_id")), "client_in_doubt"
    )
    return flagged.selectExpr(*rows.columns, "in_doubt OR client_in_doubt AS in_doubt")


def _split_suspect_rows(
    entity: Entity,
    rows: DataFrame,
    doubts: DataFrame,
    column_expr: Callable[[str], str] = str,
) -> tuple[DataFrame, DataFrame]:
    flagged = _flag_suspect_rows(entity, rows, doubts, column_expr)
    return flagged.where("NOT in_doubt").drop("in_doubt"), flagged.where(
        "in_doubt"
    ).drop("in_doubt")


def select_valid_unique_rows(
    entity: Entity,
    bronze: DataFrame,
    known_clients: DataFrame | None = None,
    doubts: DataFrame | None = None,
    unknown_clients: DataFrame | None = None,
) -> DataFrame:
    """Return one valid row per key. If the ``doubts`` Bloom filter is given, only suspect rows are shuffled.

    If ``unknown_clients`` is also given, suspect rows are joined to it instead of the much larger ``known_clients``.
    """
    if doubts is None:
        return _deduplicate_by_key(entity, candidates(entity, bronze, known_clients))
    non_suspects, suspects = _split_suspect_rows(entity, bronze, doubts, parsed_column)
    valid = valid_rows(parse_rows(entity.source, non_suspects), entity.own_checks)
    if unknown_clients is None:
        valid_suspects = candidates(entity, suspects, known_clients)
    else:
        valid_suspects = valid_rows(
            parse_rows(entity.source, suspects), entity.own_checks
        ).where("client_id IS NOT NULL")
        valid_suspects = lookup_join(
            valid_suspects, unknown_clients, ["client_id"], "left_anti"
        )
    return valid.union(
        _deduplicate_by_key(entity, valid_suspects).select(*valid.columns)
    )


def standardize_rows(
    entity: Entity, rows: DataFrame, settings: Settings, *extra_columns: str
) -> DataFrame:
    """Fill in defaults and mask PII in parsed rows, keeping the landing order columns."""
    columns = [
        f"{expression} AS {name}"
        for name, expression in entity.columns(settings).items()
    ]
    return rows.selectExpr(
        *columns, *LANDING_ORDER, *entity.unhashed_columns, *extra_columns
    )


def accepted(
    entity: Entity,
    bronze: DataFrame,
    known_clients: DataFrame | None,
    settings: Settings,
    doubts: DataFrame | None = None,
    unknown_clients: DataFrame | None = None,
) -> DataFrame:
    """Build silver rows directly from bronze, for callers that need only the accepted rows."""
    return standardize_rows(
        entity,
        select_valid_unique_rows(
            entity, bronze, known_clients, doubts, unknown_clients
        ),
        settings,
    )


def _check_flag_columns(entity: Entity) -> dict[Check, str]:
    return {
        check: f"fails_{check.name.lower().replace(' ', '_')}"
        for check in entity.own_checks
    }


def _staged_checks(entity: Entity) -> list[Check]:
    return [
        replace(check, fails=_check_flag_columns(entity).get(check, check.fails))
        for check in entity.checks
    ]


def stage_rows(entity: Entity, bronze: DataFrame, settings: Settings) -> DataFrame:
    """Standardize and mask every row and add its row-level check results, so later steps don't have to reparse it.

    The ``raw`` struct holds the original values, with PII redacted.
    """
    raw = struct(
        f"IF({name} IS NULL, NULL, '***') AS {name}" if name in _PII_COLUMNS else name
        for name in sorted(entity.source.columns)
    )
    uses_alias = (
        f"payment_method IS NULL AND {entity.method_alias} IS NOT NULL"
        if entity.method_alias
        else "false"
    )
    check_flags = [
        f"({check.fails}) IS TRUE AS {flag}"
        for check, flag in _check_flag_columns(entity).items()
    ]
    rows = parse_rows(entity.source, bronze.selectExpr("*", f"{raw} AS raw"))
    return standardize_rows(
        entity, rows, settings, "raw", f"{uses_alias} AS uses_alias", *check_flags
    )


def filter_valid_staged(
    entity: Entity, rows: DataFrame, known_clients: DataFrame | None = None
) -> DataFrame:
    """Return staged rows that pass every check except uniqueness, with the staging columns dropped."""
    valid = valid_rows(
        _with_known_client(entity, rows, known_clients), _staged_checks(entity)
    )
    return valid.drop(
        "raw", "uses_alias", "is_known_client", *_check_flag_columns(entity).values()
    )


def accepted_staged(
    entity: Entity,
    rows: DataFrame,
    known_clients: DataFrame | None = None,
    doubts: DataFrame | None = None,
) -> DataFrame:
    """Build silver rows from staged rows. If the ``doubts`` Bloom filter is given, only suspect rows are shuffled."""
    if doubts is None:
        return _deduplicate_by_key(
            entity, filter_valid_staged(entity, rows, known_clients)
        )
    non_suspects, suspects = _split_suspect_rows(entity, rows, doubts)
    accepted_suspects = accepted_staged(entity, suspects, known_clients)
    return (
        non_suspects.where(f"NOT ({' OR '.join(_check_flag_columns(entity).values())})")
        .select(*accepted_suspects.columns)
        .union(accepted_suspects)
    )


def rejected_staged(
    entity: Entity,
    rows: DataFrame,
    known_clients: DataFrame | None = None,
    doubts: DataFrame | None = None,
) -> DataFrame:
    """Build quarantine rows from staged rows. The ``doubts`` Bloom filter lets known-valid rows skip the shuffle."""
    if doubts is not None:
        may_fail = " OR ".join(["in_doubt", *_check_flag_columns(entity).values()])
        rows = _flag_suspect_rows(entity, rows, doubts).where(may_fail).drop("in_doubt")
    rows = _with_known_client(entity, rows, known_clients)
    return failing_rows(
        rows, _staged_checks(entity), entity.key, LANDING_ORDER
    ).selectExpr(
        f"'{entity.name}' AS entity_name",
        *ROW_KEY,
        "severity",
        "dq_check",
        f"{clean(f'raw.{entity.key}')} AS business_key",
        "to_json(raw, map('ignoreNullFields', 'false')) AS raw_record",
        "error_message",
    )


def get_hash_columns(entity: Entity, settings: Settings) -> list[str]:
    """Return the row hash inputs: the standardized columns plus the source file name and row number."""
    return [*entity.columns(settings), "source_file_name", "source_row_number"]


def with_row_hash(entity: Entity, rows: DataFrame, settings: Settings) -> DataFrame:
    """Add ``row_hash`` to accepted rows."""
    hash_schema = StructType(
        [rows.schema[name] for name in get_hash_columns(entity, settings)]
    )
    return rows.drop("row_hash").selectExpr("*", f"{row_hash(hash_schema)} AS row_hash")


def extract_entity_keys(entity: Entity, bronze: DataFrame) -> DataFrame:
    """Return the parsed entity key of each bronze row, skipping null and malformed keys."""
    keys = bronze.selectExpr(f"{parsed_column(entity.key)} AS {entity.key}")
    return evaluate_once(keys, [entity.key]).where(f"{entity.key} IS NOT NULL")


def select_row_identifiers(entity: Entity, rows: DataFrame) -> DataFrame:
    """Select the columns that uniquely identify a staged row across entities."""
    return rows.selectExpr(*ROW_KEY, f"'{entity.name}' AS entity_name")


def filter_bronze_by_values(bronze: DataFrame, values: DataFrame) -> DataFrame:
    """Return the unmodified bronze rows whose parsed value appears in the single-column DataFrame ``values``."""
    (column,) = values.columns
    keyed = bronze.selectExpr("*", f"{parsed_column(column)} AS _value")
    lookup_keys = values.toDF("_value")
    return semi_join_keys(
        prefilter_by_keys(evaluate_once(keyed, ["_value"]), lookup_keys), lookup_keys
    ).drop("_value")
