"""Gold layer: the star schema, derived only from silver rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from clientmart.functions.dates import start_of_day
from clientmart.functions.money import round_to_cents, total
from clientmart.functions.sql import case_when, literal, aliased_columns
from clientmart.functions.text import coalesce_unknown
from clientmart.operators.history import build_history, latest_state
from clientmart.operators.ranking import first_per_key
from clientmart.operators.sieves import caught, key_hash_expr, drop_bloom_matches
from clientmart.settings import Settings
from clientmart.sources.registry import (
    BASELINE_DEPOSITS,
    LANDING_ORDER,
    VENDOR_DEPOSITS,
)

# Primary key columns of each gold table.
TABLE_KEYS = {
    "dim_client_current": ("client_id",),
    "dim_client_status_risk_scd": ("client_id", "version_no"),
    "fact_client_balance_history": ("client_id", "version_no"),
    "fact_signup": ("client_id",),
    "fact_deposit": ("deposit_id",),
    "fact_trade": ("trade_id",),
    "fact_vendor_deposit_reconciliation": ("deposit_id",),
}

IS_COMPLETED = "lower(deposit_status) = 'completed'"
IS_CLOSED = "lower(trade_status) = 'closed'"

# Fallback account status by KYC status, for clients without a profile.
STATUS_BY_KYC = {
    "approved": "active",
    "pending": "pending_review",
    "rejected": "restricted",
}

# Placeholder signup attributes for clients that appear only in events or facts.
INFERRED_MEMBER = {
    "country": "unknown",
    "account_type": "inferred",
    "kyc_status": "unknown",
}

_STATUS_ATTRIBUTES = ("risk_category", "account_status", "is_deleted")
_MONEY_COLUMNS = (
    "account_balance_usd",
    "amount_usd",
    "realized_pnl_usd",
    "variance_amount_usd",
    "total_deposit_amount_usd",
)


def fact_signup(signups: DataFrame) -> DataFrame:
    """Return one row per signup, excluding email-derived columns."""
    return signups.selectExpr(
        "client_id",
        "signup_date",
        "country",
        "referral_source",
        "account_type",
        "kyc_status",
        "signup_platform",
        "promo_code",
        "assigned_manager",
    )


def fact_trade(trades: DataFrame) -> DataFrame:
    """Return one row per trade, regardless of status."""
    return trades.selectExpr(
        "trade_id",
        "client_id",
        "trade_date",
        "instrument",
        "volume_lots",
        "realized_pnl_usd",
        "status AS trade_status",
        "source_file_name",
    )


def as_deposit_facts(deposits: DataFrame, source_system: str) -> DataFrame:
    """Project one source's deposits to the fact table schema, keeping the landing order columns."""
    return deposits.selectExpr(
        "deposit_id",
        "client_id",
        "deposit_date",
        "amount_usd",
        "fee_usd",
        "payment_method",
        "processing_days",
        "status AS deposit_status",
        f"'{source_system}' AS source_system",
        *LANDING_ORDER,
    )


def fact_deposit(
    baseline: DataFrame, vendor: DataFrame, duplicate_filter: DataFrame | None = None
) -> DataFrame:
    """Union both sources and deduplicate by deposit id, preferring the baseline record over the vendor's.

    Within a source the first row is kept, so the inputs may contain duplicates. Given ``duplicate_filter``, a Bloom
    filter of the duplicate ids in the combined inputs, only the rows that match it are shuffled.
    """
    combined = as_deposit_facts(baseline, BASELINE_DEPOSITS.system).union(
        as_deposit_facts(vendor, VENDOR_DEPOSITS.system)
    )
    order_by = [f"source_system = '{VENDOR_DEPOSITS.system}'", *LANDING_ORDER]
    if duplicate_filter is None:
        facts = first_per_key(combined, ["deposit_id"], order_by)
    else:
        key_hash = key_hash_expr("deposit_id")
        facts = drop_bloom_matches(combined, duplicate_filter, key_hash).union(
            first_per_key(
                caught(combined, duplicate_filter, key_hash), ["deposit_id"], order_by
            )
        )
    return facts.drop("source_row_number", "load_timestamp", "source_file_sha256")


def reconcile_vendor_deposits(vendor: DataFrame, deposits: DataFrame) -> DataFrame:
    """Reconcile accepted vendor deposits against the fact table, returning match status and amount variance."""
    facts = deposits.selectExpr(
        "deposit_id",
        "amount_usd AS fact_amount_usd",
        "source_system AS fact_source_system",
    )
    return vendor.join(facts, "deposit_id", "left").selectExpr(
        "deposit_id",
        "client_id",
        "IF(fact_source_system IS NULL, 'missing_from_fact', 'matched_to_fact') AS reconciliation_status",
        "fact_source_system",
        f"{round_to_cents('amount_usd - fact_amount_usd')} AS variance_amount_usd",
        "source_file_name",
    )


def _build_base_state(
    signups: DataFrame,
    profiles: DataFrame,
    changed_clients: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Build the base state of all signed-up or changed clients, appending the other columns of ``changed_clients``."""
    status_from_kyc = case_when(
        {
            f"lower(kyc_status) = '{kyc}'": literal(status)
            for kyc, status in STATUS_BY_KYC.items()
        }
    )
    return (
        signups.join(profiles, "client_id", "left")
        .join(changed_clients, "client_id", "full")
        .selectExpr(
            "client_id",
            "signup_date",
            *(
                f"IF(signup_date IS NULL, '{value}', {name}) AS {name}"
                for name, value in INFERRED_MEMBER.items()
            ),
            f"{coalesce_unknown('risk_category')} AS risk_category",
            f"{coalesce_unknown('account_status', status_from_kyc)} AS account_status",
            "coalesce(account_balance_usd, 0) AS account_balance_usd",
            f"coalesce({start_of_day('signup_date')}, {literal(run_time)}) AS effective_from",
            *(name for name in changed_clients.columns if name != "client_id"),
        )
    )


def build_base_state(
    signups: DataFrame, profiles: DataFrame, events: DataFrame, run_time: datetime
) -> DataFrame:
    """Build each client's state before any CDC event. Clients that appear only in events are inferred members."""
    return _build_base_state(
        signups, profiles, events.select("client_id").distinct(), run_time
    )


def _to_attribute_changes(events: DataFrame, carry_balance: bool) -> DataFrame:
    """Convert CDC events to attribute updates, where null means unchanged.

    Every event sets ``is_deleted``, so a later non-delete event restores a soft-deleted client.
    """
    balance = (
        "IF(states_balance, account_balance_usd, NULL)"
        if carry_balance
        else "account_balance_usd"
    )
    return events.selectExpr(
        "client_id",
        "lsn",
        "effective_at AS effective_from",
        "risk_category",
        "account_status",
        f"{balance} AS account_balance_usd",
        "int(op = 'delete') AS is_deleted",
    )


def status_history(base_state: DataFrame, events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of risk category, account status and the deletion flag."""
    changes = _to_attribute_changes(events, carry_balance=False)
    initial_state = base_state.selectExpr("*", "0 AS is_deleted")
    return build_history(
        changes, "client_id", "lsn", "effective_from", _STATUS_ATTRIBUTES, initial_state
    ).selectExpr(
        "client_id",
        "version_no",
        "risk_category",
        "account_status",
        "effective_from",
        "effective_to",
        "is_current",
        "is_deleted",
    )


def balance_history(
    base_state: DataFrame, events: DataFrame, carry_balance: bool = False
) -> DataFrame:
    """Build the balance history, tracked separately because the balance changes far more often than the status."""
    changes = _to_attribute_changes(events, carry_balance)
    return build_history(
        changes,
        "client_id",
        "lsn",
        "effective_from",
        ["account_balance_usd"],
        base_state,
    ).drop("lsn")


def current_clients(
    signups: DataFrame, profiles: DataFrame, events: DataFrame, settings: Settings
) -> DataFrame:
    """Apply all CDC events to each client's base state. Deleted clients are retained with ``is_deleted`` set."""
    attributes = [*_STATUS_ATTRIBUTES, "account_balance_usd", "effective_from"]
    latest = latest_state(
        _to_attribute_changes(events, settings.carry_balance),
        "client_id",
        "lsn",
        attributes,
    )
    latest = latest.selectExpr(
        "client_id", "lsn", *(f"{name} AS latest_{name}" for name in attributes)
    )
    return _build_base_state(signups, profiles, latest, settings.run_time).selectExpr(
        "client_id",
        "signup_date",
        "country",
        "account_type",
        "kyc_status",
        "coalesce(latest_risk_category, risk_category) AS risk_category",
        "coalesce(latest_account_status, account_status) AS account_status",
        "coalesce(latest_account_balance_usd, account_balance_usd) AS account_balance_usd",
        "coalesce(latest_is_deleted, 0) AS is_deleted",
        "coalesce(latest_effective_from, effective_from) AS current_effective_from",
        "lsn AS latest_cdc_lsn",
    )


def control_totals(table_name: str, df: DataFrame) -> DataFrame:
    """Return one row with a gold table's row count, distinct client count and USD total, for comparing builds."""
    amount_expr = next(
        (column for column in _MONEY_COLUMNS if column in df.columns), "0D"
    )
    return df.agg(
        *aliased_columns(
            table_name=literal(table_name),
            row_count="count(*)",
            client_count="count(DISTINCT client_id)",
            total_usd=total(amount_expr),
        )
    )
