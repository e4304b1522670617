"""Definitions of the six silver tables: key, checks in order of precedence, and standardized columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from clientmart.functions import masking
from clientmart.functions.text import coalesce_unknown
from clientmart.operators.validation import CRITICAL, IS_DUPLICATE_KEY, WARNING, Check
from clientmart.settings import Settings
from clientmart.sources import registry
from clientmart.sources.registry import Source

# Names of the checks, as they appear in the quarantine and the quality log.
NULL_KEY = "Critical key null check"
VALUE_VALIDITY = "Value validity"
CLIENT_INTEGRITY = "Referential integrity to client"
FINANCIAL_VALIDITY = "Financial validity"
DEPOSIT_UNIQUENESS = "Deposit uniqueness"
TRADE_UNIQUENESS = "Trade uniqueness"
SEQUENCE_UNIQUENESS = "CDC sequence uniqueness"
VENDOR_SCHEMA = "Vendor schema conformance"
BASELINE_SCHEMA = "Baseline schema anomaly"
PII_PLAUSIBILITY = "PII plausibility"


@dataclass(frozen=True)
class Entity:
    """Definition of a silver table.

    Checks and column expressions run on the cleaned and cast bronze columns. Each cast column ``x`` has an
    ``x_is_malformed`` flag, and ``is_known_client`` is null for a client without a signup.
    """

    name: str
    source: Source
    key: str
    checks: tuple[Check, ...]
    required: tuple[str, ...]
    columns: Callable[[Settings], dict[str, str]]
    unhashed_columns: tuple[str, ...] = ()
    method_alias: str | None = None

    @property
    def table(self) -> str:
        """The name of the silver table."""
        return f"silver_{self.name}"

    @property
    def staged_table(self) -> str:
        """The name of the staging table, which holds all parsed and masked rows before deduplication."""
        return f"staged_{self.name}"

    @property
    def own_checks(self) -> tuple[Check, ...]:
        """The row-level checks, whose results don't depend on other rows."""
        return tuple(
            check
            for check in self.checks
            if check != _UNKNOWN_CLIENT_CHECK and check.fails != IS_DUPLICATE_KEY
        )

    @property
    def first_row_wins(self) -> bool:
        """Whether to keep the first valid row per key (facts and events) rather than the last (no uniqueness check)."""
        return any(check.fails == IS_DUPLICATE_KEY for check in self.checks)

    @property
    def needs_known_client(self) -> bool:
        """Whether the entity has a referential integrity check against the signups."""
        return _UNKNOWN_CLIENT_CHECK in self.checks


def _null_key_check(failure_condition: str) -> Check:
    return Check(
        NULL_KEY, CRITICAL, failure_condition, "A key or control field is missing."
    )


def _invalid_value_check(
    required: Sequence[str] = (), typed: Sequence[str] = ()
) -> Check:
    conditions = [
        *(f"{column} IS NULL" for column in required),
        *(f"{column}_is_malformed" for column in typed),
    ]
    message = f"Missing or malformed value in {' or '.join([*required, *typed])}."
    return Check(VALUE_VALIDITY, CRITICAL, " OR ".join(conditions), message)


def _uniqueness_check(check_name: str, key: str) -> Check:
    return Check(
        check_name,
        CRITICAL,
        IS_DUPLICATE_KEY,
        f"An earlier valid row holds this {key}.",
    )


_UNKNOWN_CLIENT_CHECK = Check(
    CLIENT_INTEGRITY, WARNING, "is_known_client IS NULL", "The client has no signup."
)
_NEGATIVE_AMOUNT_CHECK = Check(
    FINANCIAL_VALIDITY,
    CRITICAL,
    "amount_usd < 0 AND lower(status) = 'completed'",
    "A completed deposit is negative.",
)


def _passthrough(*columns: str) -> dict[str, str]:
    return {column: column for column in columns}


def _zero_if_null(*columns: str) -> dict[str, str]:
    return {column: f"coalesce({column}, 0)" for column in columns}


def _unknown_if_null(*columns: str) -> dict[str, str]:
    return {column: coalesce_unknown(column) for column in columns}


SIGNUP = Entity(
    name="client_signup",
    source=registry.SIGNUPS,
    key="client_id",
    checks=(
        _null_key_check("client_id IS NULL"),
        _invalid_value_check(required=["signup_date", "country"]),
    ),
    required=("signup_date", "country"),
    columns=lambda settings: {
        **_passthrough("client_id", "signup_date", "country"),
        "email_masked": masking.mask_email("email"),
        "email_token": masking.tokenize_pii("email", settings.token_salt),
        **_passthrough(
            "referral_source",
            "account_type",
            "kyc_status",
            "signup_platform",
            "promo_code",
            "assigned_manager",
        ),
    },
)

PROFILE = Entity(
    name="client_profile",
    source=registry.PROFILES,
    key="client_id",
    checks=(_UNKNOWN_CLIENT_CHECK, _invalid_value_check(typed=["account_balance_usd"])),
    required=("risk_category", "account_status", "account_balance_usd"),
    columns=lambda settings: {
        **_passthrough("client_id"),
        "full_name_masked": masking.mask_name("full_name"),
        "full_name_token": masking.tokenize_pii("full_name", settings.token_salt),
        "age_band": masking.age_band("date_of_birth", settings.run_date.year),
        "phone_masked": masking.mask_all_but_last_four("phone_number"),
        **_unknown_if_null("risk_category", "account_status"),
        **_zero_if_null("account_balance_usd"),
        **_passthrough("last_login_at"),
        "is_dob_anomaly": f"int({masking.is_implausible_birth_date('date_of_birth')})",
    },
)


def _deposit_entity(
    name: str, source: Source, method_alias: str, fallback_method: str
) -> Entity:
    return Entity(
        name=name,
        source=source,
        key="deposit_id",
        checks=(
            _null_key_check("deposit_id IS NULL OR client_id IS NULL"),
            _invalid_value_check(
                required=["deposit_date"],
                typed=["amount_usd", "fee_usd", "processing_days"],
            ),
            _uniqueness_check(DEPOSIT_UNIQUENESS, "deposit_id"),
            _UNKNOWN_CLIENT_CHECK,
            _NEGATIVE_AMOUNT_CHECK,
        ),
        required=("client_id", "deposit_date"),
        columns=lambda _: {
            **_passthrough("deposit_id", "client_id", "deposit_date"),
            **_zero_if_null("amount_usd", "fee_usd"),
            "payment_method": coalesce_unknown("payment_method", fallback_method),
            **_zero_if_null("processing_days"),
            **_unknown_if_null("status"),
        },
        method_alias=method_alias,
    )


# The baseline's alias column holds either a payment method or a card number. Card numbers must not leave bronze.
_METHOD_FROM_CARD_COLUMN = (
    f"IF({masking.is_card_number('credit_card')}, NULL, credit_card)"
)

DEPOSIT = _deposit_entity(
    "client_deposit",
    registry.BASELINE_DEPOSITS,
    "credit_card",
    _METHOD_FROM_CARD_COLUMN,
)
VENDOR_DEPOSIT = _deposit_entity(
    "vendor_deposit", registry.VENDOR_DEPOSITS, "method", "method"
)

TRADE = Entity(
    name="client_trade",
    source=registry.TRADES,
    key="trade_id",
    checks=(
        _null_key_check("trade_id IS NULL OR client_id IS NULL"),
        _UNKNOWN_CLIENT_CHECK,
        _uniqueness_check(TRADE_UNIQUENESS, "trade_id"),
        _invalid_value_check(
            required=["trade_date"], typed=["volume_lots", "realized_pnl_usd"]
        ),
    ),
    required=("client_id", "trade_date"),
    columns=lambda _: {
        **_passthrough("trade_id", "client_id", "trade_date", "instrument"),
        **_zero_if_null("volume_lots", "realized_pnl_usd"),
        **_unknown_if_null("status"),
    },
)

CHANGE = Entity(
    name="client_cdc",
    source=registry.CHANGE_LOG,
    key="lsn",
    checks=(
        _null_key_check(
            "(lsn IS NULL AND NOT lsn_is_malformed) OR op IS NULL OR client_id IS NULL"
        ),
        _invalid_value_check(
            required=["effective_at"], typed=["lsn", "account_balance_usd"]
        ),
        _uniqueness_check(SEQUENCE_UNIQUENESS, "lsn"),
    ),
    required=("op", "client_id", "effective_at"),
    columns=lambda _: {
        **_passthrough(
            "lsn", "op", "client_id", "effective_at", "risk_category", "account_status"
        ),
        **_zero_if_null("account_balance_usd"),
    },
    unhashed_columns=("account_balance_usd IS NOT NULL AS states_balance",),
)

ENTITIES = (SIGNUP, PROFILE, DEPOSIT, VENDOR_DEPOSIT, TRADE, CHANGE)
