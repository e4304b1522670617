"""Point-in-time reports and integrity checks for the status and balance histories."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from clientmart.functions.dates import (
    start_of_month,
    calendar_months_between,
    seconds_between,
    utc_date,
)
from clientmart.functions.money import subtotal, total
from clientmart.functions.sql import case_when, literal, aliased_columns
from clientmart.functions.text import coalesce_unknown
from clientmart.operators.asof import (
    asof_join_daily,
    asof_join_facts,
    merge_history_spans,
)
from clientmart.operators.frames import union_all
from clientmart.operators.history import count_period_defects
from clientmart.operators.sequences import (
    Sequences,
    max_before,
    min_after,
    previous,
    sum_before,
)
from clientmart.plans.gold import IS_CLOSED
from clientmart.plans.reports import daily_activity


def enrich_trades_with_status(
    trades: DataFrame, status_history: DataFrame
) -> DataFrame:
    """Join each trade to the client's risk category and status as of the start of the trade date."""
    facts = trades.select("trade_id", "client_id", "trade_date")
    state_columns = ["risk_category", "account_status", "is_deleted"]
    return asof_join_facts(
        facts, status_history, "client_id", "trade_date", state_columns
    )


def enrich_deposits_with_balance(
    deposits: DataFrame, balance_history: DataFrame
) -> DataFrame:
    """Add the day's opening balance and the amount-to-balance ratio to each deposit."""
    facts = deposits.select("deposit_id", "client_id", "deposit_date", "amount_usd")
    state_columns = ["account_balance_usd", "effective_from"]
    return asof_join_facts(
        facts, balance_history, "client_id", "deposit_date", state_columns
    ).selectExpr(
        *facts.columns,
        "account_balance_usd AS opening_balance_usd",
        "effective_from AS balance_since",
        "IF(account_balance_usd > 0, amount_usd / account_balance_usd, NULL) AS amount_to_balance",
    )


def summarize_restricted_activity(
    deposits: DataFrame, trades: DataFrame, status_history: DataFrame
) -> DataFrame:
    """Summarize each client's deposits and trades made while the account was deleted or restricted."""
    daily = daily_activity(deposits, trades)
    reason = case_when(
        {
            "is_deleted = 1": "'deleted'",
            "lower(account_status) = 'restricted'": "'restricted'",
        }
    )
    return (
        asof_join_daily(
            daily,
            status_history,
            "client_id",
            "activity_date",
            ["account_status", "is_deleted"],
        )
        .selectExpr("*", f"{reason} AS reason")
        .where("reason IS NOT NULL")
        .groupBy("client_id", "reason")
        .agg(
            *aliased_columns(
                deposit_count="sum(deposit_count)",
                deposit_amount_usd=total("deposit_usd"),
                trade_count="sum(trade_count)",
                first_date="min(activity_date)",
                last_date="max(activity_date)",
            )
        )
    )


def aggregate_pnl_by_risk_and_instrument(
    trades: DataFrame, status_history: DataFrame
) -> DataFrame:
    """Aggregate monthly volume and PnL of closed trades by instrument and risk category as of the trade date."""
    daily = (
        trades.where(IS_CLOSED)
        .groupBy(
            "client_id",
            "trade_date",
            *aliased_columns(instrument=coalesce_unknown("instrument")),
        )
        .agg(
            *aliased_columns(
                trades="count(*)",
                wins="count_if(realized_pnl_usd > 0)",
                lots=subtotal("volume_lots"),
                pnl=subtotal("realized_pnl_usd"),
            )
        )
    )
    return (
        asof_join_daily(
            daily, status_history, "client_id", "trade_date", ["risk_category"]
        )
        .groupBy(
            *aliased_columns(
                trade_month=start_of_month("trade_date"),
                risk_category=coalesce_unknown("lower(risk_category)"),
            ),
            "instrument",
        )
        .agg(
            *aliased_columns(
                trade_count="sum(trades)",
                client_count="count(DISTINCT client_id)",
                winning_trades="sum(wins)",
                volume_lots=total("lots"),
                realized_pnl_usd=total("pnl"),
            )
        )
    )


def _build_state_intervals(
    status_history: DataFrame,
    balance_history: DataFrame,
    period_expr: str,
    end_date: date,
) -> DataFrame:
    """Build intervals of constant status and balance up to ``end_date``, excluding those with no client status."""
    keys = ["client_id", "version_no", "effective_from"]
    histories = {
        "status": status_history.select(
            *keys, "risk_category", "account_status", "is_deleted"
        ),
        "balance": balance_history.select(*keys, "account_balance_usd"),
    }
    end_literal = literal(end_date)
    return (
        merge_history_spans(histories, "client_id", period_expr)
        .where(f"status IS NOT NULL AND span_start <= {end_literal}")
        .selectExpr(
            "client_id",
            "status.*",
            "balance.account_balance_usd",
            "span_start",
            f"least(span_end - 1, {end_literal}) AS span_last",
        )
    )


def build_month_end_snapshots(
    status_history: DataFrame,
    balance_history: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return each client's closing risk category, status and balance for every month end in the date range."""
    period_expr = (
        f"last_day(greatest({utc_date('effective_from')}, {literal(start_date)}))"
    )
    month_offsets = f"explode(sequence(0, {calendar_months_between('span_start', 'span_last + 1')} - 1)) AS months"
    return (
        _build_state_intervals(status_history, balance_history, period_expr, end_date)
        .selectExpr("*", month_offsets)
        .selectExpr(
            "client_id",
            "last_day(add_months(span_start, months)) AS month_end",
            "risk_category",
            "account_status",
            "is_deleted",
            "account_balance_usd",
        )
    )


def daily_balance_by_risk(
    status_history: DataFrame,
    balance_history: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return the end-of-day count and total balance of non-deleted clients by risk category.

    Clients with the same interval are aggregated before intervals are exploded into days, so the exploded
    row count depends on the length of the date range rather than the number of clients.
    """
    period_expr = f"greatest({utc_date('effective_from')}, {literal(start_date)})"
    return (
        _build_state_intervals(status_history, balance_history, period_expr, end_date)
        .where("is_deleted = 0")
        .groupBy(
            *aliased_columns(risk_category="lower(risk_category)"),
            "span_start",
            "span_last",
        )
        .agg(
            *aliased_columns(
                clients="count(*)", balance=subtotal("account_balance_usd")
            )
        )
        .selectExpr(
            "*", "explode(sequence(unix_date(span_start), unix_date(span_last))) AS day"
        )
        .groupBy(
            *aliased_columns(balance_date="date_from_unix_date(day)"), "risk_category"
        )
        .agg(
            *aliased_columns(
                client_count="sum(clients)", total_balance_usd=total("balance")
            )
        )
    )


def count_monthly_transitions(status_history: DataFrame) -> DataFrame:
    """Count monthly risk category and status transitions. Including the version number in the join key avoids skew."""
    states = status_history.selectExpr(
        "client_id",
        "version_no",
        "effective_from",
        "lower(risk_category) AS risk",
        "lower(account_status) AS status",
    )
    previous_states = states.selectExpr(
        "client_id",
        "version_no + 1 AS version_no",
        "risk AS old_risk",
        "status AS old_status",
    )
    return (
        states.join(previous_states, ["client_id", "version_no"])
        .selectExpr(
            "client_id",
            f"{start_of_month(utc_date('effective_from'))} AS change_month",
            "stack(2, 'risk_category', old_risk, risk, 'account_status', old_status, status)"
            " AS (attribute_name, from_value, to_value)",
        )
        .where("from_value != to_value")
        .groupBy("change_month", "attribute_name", "from_value", "to_value")
        .agg(
            *aliased_columns(
                transition_count="count(*)", client_count="count(DISTINCT client_id)"
            )
        )
    )


def find_soft_deletes(events: DataFrame) -> DataFrame:
    """Return each run of consecutive delete events per client, with the event that reactivated the client, if any."""
    flagged = events.selectExpr(
        "client_id", "lsn", "effective_at", "op = 'delete' AS is_delete"
    )
    delete_runs = (
        Sequences.of(flagged, ["client_id"], ["lsn"])
        .with_running(was_deleted=previous("is_delete"))
        .where("is_delete OR was_deleted")
        .with_running(earlier_revivals=sum_before("int(NOT is_delete)"))
    )
    return (
        delete_runs.rows.groupBy("client_id", "earlier_revivals")
        .agg(
            *aliased_columns(
                delete_lsn="min(lsn)",
                deleted_at="min_by(effective_at, lsn)",
                delete_events="count_if(is_delete)",
                revive_lsn="max(IF(is_delete, NULL, lsn))",
                revived_at="max(IF(is_delete, NULL, effective_at))",
            )
        )
        .select(
            "delete_lsn",
            "client_id",
            "deleted_at",
            "delete_events",
            "revive_lsn",
            "revived_at",
        )
    )


def find_out_of_order_events(events: DataFrame) -> DataFrame:
    """Find events loaded after a higher-LSN event, or dated before a lower-LSN event, of the same client."""
    event_times = events.select("client_id", "lsn", "effective_at", "load_timestamp")
    with_bounds = Sequences.of(event_times, ["client_id"], ["lsn"]).with_running(
        latest_time_before=max_before("effective_at"),
        first_load_after=min_after("load_timestamp"),
    )
    return with_bounds.rows.selectExpr(
        "lsn",
        "client_id",
        "coalesce(first_load_after < load_timestamp, false) AS arrived_late",
        f"greatest({seconds_between('effective_at', 'latest_time_before')}, 0) AS backdated_seconds",
    ).where("arrived_late OR backdated_seconds > 0")


def find_invalid_timelines(
    status_history: DataFrame, balance_history: DataFrame
) -> DataFrame:
    """Find clients whose status or balance history has inverted, empty or overlapping periods."""
    periods = union_all(
        history.selectExpr(
            f"'{name}' AS history_name", "client_id", "effective_from", "effective_to"
        )
        for name, history in {
            "status": status_history,
            "balance": balance_history,
        }.items()
    )
    defects = count_period_defects(periods, ["history_name", "client_id"])
    return defects.where("inverted_count + empty_count + overlap_count > 0")
