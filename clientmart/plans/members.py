"""Late-arriving dimension handling: facts loaded before their client's signup, and the signup grace period."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from clientmart.functions.dates import add_days
from clientmart.functions.sql import case_when, literal, aliased_columns
from clientmart.functions.text import clean
from clientmart.operators.frames import union_all
from clientmart.operators.joins import lookup_join
from clientmart.operators.validation import CRITICAL, WARNING
from clientmart.plans import silver
from clientmart.plans.entities import (
    CLIENT_INTEGRITY,
    DEPOSIT,
    SIGNUP,
    TRADE,
    VENDOR_DEPOSIT,
    Entity,
)
from clientmart.plans.gold import INFERRED_MEMBER
from clientmart.settings import Settings
from clientmart.sources.registry import ROW_KEY

# The fact entities that may be accepted provisionally, with their date and amount columns.
PROVISIONAL_FACTS = {
    DEPOSIT: ("deposit_date", "amount_usd"),
    VENDOR_DEPOSIT: ("deposit_date", "amount_usd"),
    TRADE: ("trade_date", "realized_pnl_usd"),
}


def signup_first_seen(bronze_signups: DataFrame) -> DataFrame:
    """Return the load timestamp of each client's first valid signup row."""
    valid_signups = silver.candidates(SIGNUP, bronze_signups)
    return valid_signups.groupBy("client_id").agg(
        *aliased_columns(signup_seen_at="min(load_timestamp)")
    )


def inferred_member_lifecycle(
    bronze_signups: DataFrame,
    referencing_tables: Iterable[DataFrame],
    settings: Settings,
) -> DataFrame:
    """Return one row per client referenced in bronze before its signup was loaded, with its backfill state."""
    client_references = (
        union_all(df.select("client_id", "load_timestamp") for df in referencing_tables)
        .groupBy(*aliased_columns(client_id=clean("client_id")), "load_timestamp")
        .agg(*aliased_columns(row_count="count(*)"))
        .where("client_id IS NOT NULL")
    )
    state_cases = {
        "signup_seen_at <= expires_at": "'backfilled'",
        "signup_seen_at IS NOT NULL": "'backfilled_late'",
        f"{literal(settings.run_time)} <= expires_at": "'waiting'",
    }
    return (
        lookup_join(client_references, signup_first_seen(bronze_signups), ["client_id"])
        .where("signup_seen_at IS NULL OR load_timestamp < signup_seen_at")
        .groupBy("client_id")
        .agg(
            *aliased_columns(
                first_seen_at="min(load_timestamp)",
                signup_seen_at="min(signup_seen_at)",
                expires_at=add_days("min(load_timestamp)", settings.signup_wait_days),
                early_rows="sum(row_count)",
            )
        )
        .select("*", *aliased_columns(member_state=case_when(state_cases, "'expired'")))
        .selectExpr(
            "*",
            f"IF(member_state IN ('backfilled', 'waiting'), '{WARNING}', '{CRITICAL}') AS severity",
        )
    )


def temporary_members(members: DataFrame) -> DataFrame:
    """Build placeholder dimension rows for clients still awaiting a signup within the grace period."""
    attributes = [f"'{value}' AS {name}" for name, value in INFERRED_MEMBER.items()]
    return members.where("member_state = 'waiting'").selectExpr(
        "client_id", *attributes, "first_seen_at", "expires_at"
    )


def rows_sharing_orphan_keys(
    entity: Entity, bronze: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the rows of clients without a signup, plus all other rows with the same business keys."""
    orphans = silver.filter_bronze_by_values(
        bronze, members.where("signup_seen_at IS NULL").select("client_id")
    )
    return silver.filter_bronze_by_values(
        bronze, silver.extract_entity_keys(entity, orphans).distinct()
    )


def _known_and_temporary_clients(
    known_clients: DataFrame, members: DataFrame
) -> DataFrame:
    return known_clients.union(temporary_members(members).select("client_id"))


def provisional_facts(
    entity: Entity, staged: DataFrame, known_clients: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the rows of waiting clients that silver would accept if those clients had a signup."""
    date_column, amount_column = PROVISIONAL_FACTS[entity]
    accepted = silver.accepted_staged(
        entity, staged, _known_and_temporary_clients(known_clients, members)
    )
    waiting_clients = temporary_members(members).select("client_id", "expires_at")
    return lookup_join(accepted, waiting_clients, ["client_id"], "inner").selectExpr(
        f"'{entity.name}' AS entity_name",
        f"{entity.key} AS business_key",
        "client_id",
        f"{date_column} AS business_date",
        f"{amount_column} AS amount_usd",
        "expires_at",
    )


def expired_facts(
    entity: Entity, staged: DataFrame, known_clients: DataFrame, members: DataFrame
) -> DataFrame:
    """Return quarantine rows, escalated to critical, for facts whose client has no signup after the grace period."""
    return (
        silver.rejected_staged(
            entity, staged, _known_and_temporary_clients(known_clients, members)
        )
        .where(f"dq_check = '{CLIENT_INTEGRITY}'")
        .selectExpr(
            "entity_name",
            *ROW_KEY,
            f"'{CRITICAL}' AS severity",
            "dq_check",
            "business_key",
            "raw_record",
            "'The wait for the signup of this client has expired.' AS error_message",
        )
    )


def deposits_awaiting_signup(bronze: DataFrame, wait_days: int) -> DataFrame:
    """Return vendor rows with non-null deposit and client ids, adding the deadline for loading the client's signup."""
    return bronze.selectExpr(
        *ROW_KEY,
        f"{clean('deposit_id')} AS deposit_id",
        f"{clean('client_id')} AS client_id",
        f"{add_days('load_timestamp', wait_days)} AS deadline_at",
    ).where("deposit_id IS NOT NULL AND client_id IS NOT NULL")


def find_orphan_deposits(
    deposits: DataFrame, signup_load_times: DataFrame
) -> DataFrame:
    """Return deposits whose client's signup wasn't loaded by the deadline, adding ``signup_seen_at``."""
    return lookup_join(deposits, signup_load_times, ["client_id"]).where(
        "signup_seen_at IS NULL OR signup_seen_at > deadline_at"
    )


def with_orphan_outcome(orphans: DataFrame, settings: Settings) -> DataFrame:
    """Add an ``outcome`` column that classifies each orphan as ``late_signup``, ``expired`` or ``waiting``."""
    outcome_cases = {
        "signup_seen_at IS NOT NULL": "'late_signup'",
        f"deadline_at < {literal(settings.run_time)}": "'expired'",
    }
    return orphans.select(
        "*", *aliased_columns(outcome=case_when(outcome_cases, "'waiting'"))
    )
