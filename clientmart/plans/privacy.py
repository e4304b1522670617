"""PII handling: per-layer field policies, card tokenization, leak detection and linked accounts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from clientmart.functions import masking
from clientmart.functions.sql import case_when, aliased_columns
from clientmart.functions.text import digits_only
from clientmart.operators.components import connected_components
from clientmart.operators.frames import union_all
from clientmart.operators.joins import salted_lookup_join
from clientmart.plans import silver
from clientmart.plans.entities import DEPOSIT, PROFILE
from clientmart.plans.gold import TABLE_KEYS
from clientmart.runtime import materialize

# The PII attributes that each layer may expose. Each layer's fields are a subset of the previous layer's.
FIELD_POLICY = {
    "silver": (
        "email_masked",
        "email_token",
        "full_name_masked",
        "full_name_token",
        "phone_masked",
        "age_band",
        "is_dob_anomaly",
    ),
    "gold": (
        "email_token",
        "full_name_masked",
        "phone_masked",
        "age_band",
        "is_dob_anomaly",
    ),
    "curated": ("age_band",),
}

# Free-text columns of the gold fact tables that could contain PII from a source system.
DESCRIPTIVE_COLUMNS = {
    "fact_signup": (
        "country",
        "referral_source",
        "account_type",
        "kyc_status",
        "signup_platform",
        "promo_code",
        "assigned_manager",
    ),
    "fact_deposit": ("payment_method", "deposit_status"),
    "fact_trade": ("instrument", "trade_status"),
}

# Shorter numbers are extensions or placeholders and cannot identify a client.
_MIN_PHONE_DIGITS = 7


def build_identity_views(
    signups: DataFrame,
    profiles: DataFrame,
    policy: Mapping[str, Sequence[str]] = FIELD_POLICY,
) -> dict[str, DataFrame]:
    """Build a view for each layer, with one row per client and only the attributes that the policy allows."""
    identities = signups.join(profiles, "client_id", "left")
    return {
        layer: identities.select("client_id", *fields)
        for layer, fields in policy.items()
    }


def tokenize_cards(
    bronze_deposits: DataFrame, known_clients: DataFrame, salt: str = ""
) -> DataFrame:
    """Tokenize and mask the card number of each accepted baseline deposit that has one."""
    digits = digits_only("credit_card")
    return (
        silver.select_valid_unique_rows(DEPOSIT, bronze_deposits, known_clients)
        .where(masking.is_card_number("credit_card"))
        .select(
            "deposit_id",
            "client_id",
            *aliased_columns(
                card_token=masking.tokenize_pii(digits, salt),
                card_masked=masking.mask_all_but_last_four(digits),
            ),
        )
    )


def find_pii_leaks(table_name: str, table: DataFrame) -> DataFrame:
    """Locate emails and card numbers in a gold fact table. The leaked value itself is never returned."""
    (key,) = TABLE_KEYS[table_name]
    columns = DESCRIPTIVE_COLUMNS[table_name]
    stack_args = ", ".join(f"'{column}', {column}" for column in columns)
    leak_kind = case_when(
        {
            masking.contains_email("value"): "'email'",
            masking.is_card_number("value"): "'card'",
        }
    )
    return (
        table.selectExpr(
            key, f"stack({len(columns)}, {stack_args}) AS (column_name, value)"
        )
        .selectExpr(
            f"'{table_name}' AS table_name",
            "column_name",
            f"{key} AS business_key",
            f"{leak_kind} AS leak_kind",
        )
        .where("leak_kind IS NOT NULL")
    )


def find_linked_accounts(
    signups: DataFrame, bronze_profiles: DataFrame, salt: str = ""
) -> DataFrame:
    """Group clients that are connected through shared emails and phones. Only tokens are ever written."""
    clients = signups.select("client_id")
    digits = digits_only("phone_number")
    emails = signups.where("email_masked IS NOT NULL").selectExpr(
        "client_id AS node", "email_token AS group"
    )
    phones = (
        silver.select_valid_unique_rows(PROFILE, bronze_profiles, clients)
        .where(f"length({digits}) >= {_MIN_PHONE_DIGITS}")
        .selectExpr(
            "client_id AS node", f"{masking.tokenize_pii(digits, salt)} AS group"
        )
    )
    links = connected_components(materialize(union_all([emails, phones]))).toDF(
        "client_id", "group_id"
    )
    group_sizes = links.groupBy("group_id").agg(
        *aliased_columns(group_size="count(*) + 1")
    )
    non_root_clients = salted_lookup_join(
        links, group_sizes, "group_id", salt_from="client_id"
    )
    linked_clients = non_root_clients.unionByName(
        group_sizes.selectExpr("group_id AS client_id", "*")
    )
    return clients.join(linked_clients, "client_id", "left").selectExpr(
        "client_id",
        "coalesce(group_id, client_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
