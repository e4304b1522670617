"""Definitions of the six source systems and the schemas of the warehouse's input tables."""

from __future__ import annotations

from dataclasses import dataclass

from clientmart.functions.sql import literal

JSON_ARRAY = "json_array"
JSON_LINES = "jsonl"
CSV = "csv"
_EXTENSIONS = {JSON_ARRAY: ".json", JSON_LINES: ".jsonl", CSV: ".csv"}

FILE_KEY = ("source_file_name", "source_file_sha256")
ROW_KEY = (*FILE_KEY, "source_row_number")

# Spark doesn't preserve row order, so "first" and "last" are always defined by these columns.
LANDING_ORDER = (
    "source_file_name",
    "source_row_number",
    "load_timestamp",
    "source_file_sha256",
)

# Audit columns added to every row in the bronze layer.
AUDIT_COLUMNS = {
    "source_system": "STRING",
    "source_file_name": "STRING",
    "source_file_sha256": "STRING",
    "load_timestamp": "TIMESTAMP",
    "source_row_number": "BIGINT",
}


@dataclass(frozen=True)
class Source:
    """A source system that delivers files, and the bronze table they are ingested into."""

    system: str
    table: str
    file_prefix: str
    file_format: str
    columns: tuple[str, ...]

    @property
    def index_table(self) -> str:
        """The name of the table that indexes bronze rows by client."""
        return f"{self.table}_by_client"

    @property
    def key_index_table(self) -> str:
        """The name of the table that indexes bronze rows by a key other than the client."""
        return f"{self.table}_by_key"

    @property
    def raw_schema(self) -> str:
        """The DDL schema of the source columns, all typed as strings."""
        return ", ".join(f"{column} STRING" for column in self.columns)

    @property
    def bronze_schema(self) -> str:
        """The DDL schema of the source columns followed by the five audit columns."""
        return ", ".join(
            [
                self.raw_schema,
                *(f"{name} {data_type}" for name, data_type in AUDIT_COLUMNS.items()),
            ]
        )

    def delivers(self, file_name: str) -> str:
        """Return a SQL predicate that checks whether a file name has this source's prefix and extension."""
        extension = _EXTENSIONS[self.file_format]
        return f"(startswith({file_name}, {literal(self.file_prefix)}) AND endswith({file_name}, '{extension}'))"


# File names, formats and columns as the source systems deliver them.
SIGNUPS = Source(
    system="baseline_signup",
    table="bronze_client_signup",
    file_prefix="client_signup",
    file_format=JSON_ARRAY,
    columns=(
        "client_id",
        "signup_date",
        "country",
        "email",
        "referral_source",
        "account_type",
        "kyc_status",
        "signup_platform",
        "promo_code",
        "assigned_manager",
    ),
)
PROFILES = Source(
    system="baseline_profile",
    table="bronze_client_profile",
    file_prefix="client_profile",
    file_format=JSON_ARRAY,
    columns=(
        "client_id",
        "full_name",
        "date_of_birth",
        "phone_number",
        "risk_category",
        "account_status",
        "account_balance_usd",
        "last_login_at",
    ),
)
BASELINE_DEPOSITS = Source(
    system="baseline_deposit",
    table="bronze_client_deposit",
    file_prefix="client_deposit",
    file_format=JSON_ARRAY,
    columns=(
        "deposit_id",
        "client_id",
        "deposit_date",
        "amount_usd",
        "fee_usd",
        "payment_method",
        "credit_card",
        "processing_days",
        "status",
    ),
)
VENDOR_DEPOSITS = Source(
    system="vendor_deposit",
    table="bronze_vendor_deposit",
    file_prefix="deposits_vendor_",
    file_format=CSV,
    columns=(
        "deposit_id",
        "client_id",
        "deposit_date",
        "amount_usd",
        "fee_usd",
        "payment_method",
        "method",
        "processing_days",
        "status",
    ),
)
TRADES = Source(
    system="baseline_trade",
    table="bronze_client_trade",
    file_prefix="client_trade",
    file_format=JSON_ARRAY,
    columns=(
        "trade_id",
        "client_id",
        "trade_date",
        "instrument",
        "volume_lots",
        "realized_pnl_usd",
        "status",
    ),
)
CHANGE_LOG = Source(
    system="client_cdc",
    table="bronze_client_profile_cdc",
    file_prefix="client_profile_cdc",
    file_format=JSON_LINES,
    columns=(
        "lsn",
        "op",
        "client_id",
        "effective_at",
        "risk_category",
        "account_status",
        "account_balance_usd",
    ),
)
SOURCES = (SIGNUPS, PROFILES, BASELINE_DEPOSITS, VENDOR_DEPOSITS, TRADES, CHANGE_LOG)

MANIFEST = "source_file_manifest"
WITHDRAWN_FILES = "withdrawn_files"
INBOX = "inbox_files"
DELIVERY_CALENDAR = "expected_deliveries"
WIDE_CHANGE_LOG = "wide_client_cdc"

# The wide change log is omitted because it has no fixed schema: its attributes come from the columns in its files.
INPUT_SCHEMAS = {
    **{source.table: source.bronze_schema for source in SOURCES},
    MANIFEST: (
        "source_file_name STRING, source_file_sha256 STRING, source_system STRING, source_format STRING, "
        "header_columns STRING, row_count BIGINT, first_seen_at TIMESTAMP, last_seen_at TIMESTAMP, "
        "ingest_status STRING"
    ),
    INBOX: "delivery_id BIGINT, file_name STRING, arrived_at TIMESTAMP, content STRING",
    DELIVERY_CALENDAR: "source_file_name STRING, expected_delivery_date DATE, due_at TIMESTAMP",
}

# Tables used for lookups by incremental jobs, keyed by the column they are hash-partitioned on.
BUCKETED_TABLES = {
    "deposit_id": (
        BASELINE_DEPOSITS.key_index_table,
        VENDOR_DEPOSITS.key_index_table,
        "staged_client_deposit",
        "staged_vendor_deposit",
        "silver_client_deposit",
    ),
    "trade_id": (
        TRADES.key_index_table,
        "staged_client_trade",
        "silver_client_trade",
        "stream_counted_trades",
    ),
    "lsn": (CHANGE_LOG.key_index_table, "staged_client_cdc"),
    "source_file_name": (
        *(source.table for source in SOURCES),
        MANIFEST,
        "silver_quarantine",
    ),
    "export_name": ("bronze_replicas",),
}

# Tables whose reads and updates target recent dates, keyed by the date column they are partitioned on.
DATE_PARTITIONED_TABLES = {
    "deposit_date": ("silver_vendor_deposit", "vendor_daily_totals"),
    "effective_date": ("clients_by_event_date",),
}
