"""Payment vendor monitoring: SLA breaches, restated files and deposit reconciliation."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from clientmart.functions.dates import seconds_between, utc_date
from clientmart.functions.money import round_to_cents, total
from clientmart.functions.sql import case_when, literal, aliased_columns
from clientmart.functions.text import coalesce_unknown
from clientmart.operators.changes import compare
from clientmart.operators.joins import lookup_join
from clientmart.operators.ranking import first_per_key, last_per_key
from clientmart.operators.validation import WARNING
from clientmart.plans import silver
from clientmart.plans.gold import IS_COMPLETED
from clientmart.sources.registry import (
    BASELINE_DEPOSITS,
    FILE_KEY,
    LANDING_ORDER,
    VENDOR_DEPOSITS,
)

_IS_COMPLETED_IN_SILVER = "lower(status) = 'completed'"


def find_sla_breaches(
    manifest: DataFrame, calendar: DataFrame, run_time: datetime
) -> DataFrame:
    """Find files due before ``run_time`` that are missing or first arrived after their deadline."""
    now = literal(run_time)
    arrivals = manifest.groupBy("source_file_name").agg(
        *aliased_columns(arrived_at="min(first_seen_at)")
    )
    return (
        calendar.where(f"due_at < {now}")
        .join(arrivals, "source_file_name", "left")
        .where("arrived_at IS NULL OR arrived_at > due_at")
        .selectExpr(
            "source_file_name",
            "expected_delivery_date",
            "arrived_at",
            "IF(arrived_at IS NULL, 'missing', 'late') AS status",
            f"'{WARNING}' AS severity",
            f"{seconds_between('due_at', f'coalesce(arrived_at, {now})')} AS delay_seconds",
        )
    )


def diff_file_versions(bronze: DataFrame) -> DataFrame:
    """Return deposits that differ between the first and latest versions of a file delivered under the same name."""
    version = "struct(loaded_at, source_file_sha256)"
    compared_versions = (
        bronze.groupBy(*FILE_KEY)
        .agg(*aliased_columns(loaded_at="min(load_timestamp)"))
        .groupBy("source_file_name")
        .agg(
            *aliased_columns(
                first=f"min({version}).source_file_sha256",
                last=f"max({version}).source_file_sha256",
            )
        )
        .where("first != last")
        .selectExpr(
            "source_file_name",
            "stack(2, first, false, last, true) AS (source_file_sha256, is_last)",
        )
    )
    rows = silver.clean_rows(
        VENDOR_DEPOSITS, lookup_join(bronze, compared_versions, FILE_KEY, "inner")
    )
    deposits = first_per_key(
        rows.where("deposit_id IS NOT NULL"),
        ["deposit_id", *FILE_KEY],
        ["source_row_number"],
    )
    columns = ["source_file_name", *VENDOR_DEPOSITS.columns]
    first_version, latest_version = (
        deposits.where(predicate).select(*columns)
        for predicate in ("NOT is_last", "is_last")
    )
    return (
        compare(first_version, latest_version, ["source_file_name", "deposit_id"])
        .where("change_type != 'unchanged'")
        .selectExpr(
            "source_file_name",
            "deposit_id",
            "decode(change_type, 'inserted', 'added', 'updated', 'changed', change_type) AS change_type",
            "before.amount_usd AS old_amount",
            "after.amount_usd AS new_amount",
        )
    )


def aggregate_daily_totals(vendor_deposits: DataFrame) -> DataFrame:
    """Aggregate completed vendor deposits by business date, regardless of delivery date."""
    completed = vendor_deposits.where(_IS_COMPLETED_IN_SILVER)
    return completed.groupBy("deposit_date").agg(
        *aliased_columns(deposit_count="count(*)", amount_usd=total("amount_usd"))
    )


def build_backfill_report(
    totals: DataFrame, vendor_deposits: DataFrame, load_date: date, lookback_start: date
) -> DataFrame:
    """Report stored totals per business date and how many deposits loaded on ``load_date`` were backfilled or missed."""
    in_lookback = f"deposit_date >= {literal(lookback_start)}"
    return (
        vendor_deposits.where(_IS_COMPLETED_IN_SILVER)
        .groupBy("deposit_date")
        .agg(
            *aliased_columns(
                new_count=f"count_if({utc_date('load_timestamp')} = {literal(load_date)})"
            )
        )
        .join(totals, "deposit_date", "left")
        .selectExpr(
            "deposit_date",
            f"{in_lookback} AS in_lookback",
            "coalesce(deposit_count, 0) AS deposit_count",
            "coalesce(amount_usd, 0) AS amount_usd",
            f"IF({in_lookback}, new_count, 0) AS backfilled_count",
            f"IF({in_lookback}, 0, new_count) AS missed_count",
        )
    )


def find_delivery_mismatches(bronze: DataFrame, deposits: DataFrame) -> DataFrame:
    """Find deposits whose latest vendor record does not match the fact table.

    The warehouse keeps the first valid row per deposit ID, so later vendor corrections show up here.
    """
    vendor_records = silver.parse_rows(VENDOR_DEPOSITS, bronze).where(
        "deposit_id IS NOT NULL"
    )
    latest_records = last_per_key(
        vendor_records, ["deposit_id"], LANDING_ORDER
    ).selectExpr(
        "deposit_id",
        "client_id AS vendor_client_id",
        "IF(amount_usd_is_malformed, NULL, coalesce(amount_usd, 0)) AS vendor_amount_usd",
        f"{coalesce_unknown('status')} AS vendor_status",
        "source_file_name",
    )
    facts = deposits.selectExpr(
        "deposit_id", "client_id", "amount_usd AS fact_amount_usd", "deposit_status"
    )
    mismatch_cases = {
        "client_id IS NULL": "'missing_from_fact'",
        "NOT vendor_client_id <=> client_id": "'client'",
        "NOT variance_amount_usd <=> 0": "'amount'",
        "lower(vendor_status) != lower(deposit_status)": "'status'",
    }
    return (
        latest_records.join(facts, "deposit_id", "left")
        .selectExpr(
            "*",
            f"{round_to_cents('vendor_amount_usd - fact_amount_usd')} AS variance_amount_usd",
        )
        .selectExpr(
            "deposit_id",
            f"{case_when(mismatch_cases)} AS mismatch",
            "vendor_amount_usd",
            "fact_amount_usd",
            "variance_amount_usd",
            "source_file_name",
        )
        .where("mismatch IS NOT NULL")
    )


def find_cross_source_duplicates(deposits: DataFrame) -> DataFrame:
    """Find deposits reported by both sources with different IDs but the same client, date and amount."""
    is_baseline = f"source_system = '{BASELINE_DEPOSITS.system}'"
    return (
        deposits.where(IS_COMPLETED)
        .groupBy("client_id", "deposit_date", "amount_usd")
        .agg(
            *aliased_columns(
                baseline_deposit_id=f"min(IF({is_baseline}, deposit_id, NULL))",
                vendor_deposit_id=f"min(IF({is_baseline}, NULL, deposit_id))",
                baseline_count=f"count_if({is_baseline})",
                vendor_count=f"count_if(NOT {is_baseline})",
            )
        )
        .where("baseline_count > 0 AND vendor_count > 0")
        .selectExpr(
            "baseline_deposit_id",
            "vendor_deposit_id",
            "client_id",
            "deposit_date",
            "amount_usd",
            "baseline_count",
            "vendor_count",
            f"{round_to_cents('amount_usd * least(baseline_count, vendor_count)')} AS overcount_usd",
        )
    )
