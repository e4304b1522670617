"""Curated layer: consumer-facing client activity, built only from gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clientmart.functions.money import total
from clientmart.functions.sql import aliased_columns
from clientmart.plans.gold import IS_CLOSED, IS_COMPLETED

ACTIVITY_INPUTS = ("dim_client_current", "fact_deposit", "fact_trade")

_DEPOSIT_TOTALS = {
    "total_deposit_count": "count(*)",
    "total_deposit_amount_usd": total("amount_usd"),
    "first_deposit_date": "min(deposit_date)",
    "last_deposit_date": "max(deposit_date)",
}
_TRADE_TOTALS = {
    "total_trade_count": "count(*)",
    "total_realized_pnl_usd": total("realized_pnl_usd"),
    "first_trade_date": "min(trade_date)",
    "last_trade_date": "max(trade_date)",
}
_ACTIVITY_COLUMNS = (
    "client_id",
    "country",
    "signup_date",
    "account_type",
    "kyc_status",
    "first_deposit_date",
    "first_trade_date",
    "coalesce(total_deposit_count, 0) AS total_deposit_count",
    "coalesce(total_deposit_amount_usd, 0) AS total_deposit_amount_usd",
    "coalesce(total_trade_count, 0) AS total_trade_count",
    "coalesce(total_realized_pnl_usd, 0) AS total_realized_pnl_usd",
    "last_trade_date",
    "last_deposit_date",
    "int(first_deposit_date IS NOT NULL) AS is_funded_client",
    "int(first_trade_date IS NOT NULL) AS is_trading_client",
)


def deposit_totals(deposits: DataFrame) -> DataFrame:
    """Aggregate completed deposits by client."""
    return (
        deposits.where(IS_COMPLETED)
        .groupBy("client_id")
        .agg(*aliased_columns(**_DEPOSIT_TOTALS))
    )


def trade_totals(trades: DataFrame) -> DataFrame:
    """Aggregate the given trades by client."""
    return trades.groupBy("client_id").agg(*aliased_columns(**_TRADE_TOTALS))


def _join_activity_totals(
    clients: DataFrame, deposit_agg: DataFrame, trade_agg: DataFrame
) -> DataFrame:
    """Left-join deposit and trade totals to clients. Pre-aggregating the facts avoids join fan-out and skew."""
    return (
        clients.join(deposit_agg, "client_id", "left")
        .join(trade_agg, "client_id", "left")
        .selectExpr(*_ACTIVITY_COLUMNS)
    )


def activity_from_totals(
    clients: DataFrame, deposit_agg: DataFrame, trade_agg: DataFrame
) -> DataFrame:
    """Return one row per non-deleted client with its deposit and trade totals.

    The dimension already has the signup attributes, so the signup fact isn't joined. Inferred members have had
    no KYC check, so their KYC status is null.
    """
    non_deleted_clients = clients.where("is_deleted = 0").selectExpr(
        "client_id",
        "country",
        "signup_date",
        "account_type",
        "IF(signup_date IS NULL, NULL, kyc_status) AS kyc_status",
    )
    return _join_activity_totals(non_deleted_clients, deposit_agg, trade_agg)


def client_activity(
    clients: DataFrame, deposits: DataFrame, trades: DataFrame
) -> DataFrame:
    """Summarize completed deposits and closed trades for each non-deleted client."""
    return activity_from_totals(
        clients, deposit_totals(deposits), trade_totals(trades.where(IS_CLOSED))
    )


def unfiltered_client_activity(
    clients: DataFrame, deposits: DataFrame, trades: DataFrame
) -> DataFrame:
    """Like ``client_activity``, but with deleted clients, trades of every status and the dimension's KYC status."""
    return _join_activity_totals(
        clients, deposit_totals(deposits), trade_totals(trades)
    )


def unfiltered_activity_sql(
    clients_table: str, deposits_table: str, trades_table: str
) -> str:
    """Return the SQL equivalent of ``unfiltered_client_activity`` over the named tables, for a view definition."""

    def build_totals_join(aggregations: dict[str, str], from_clause: str) -> str:
        select_list = ", ".join(
            f"{expression} AS {name}" for name, expression in aggregations.items()
        )
        return f"LEFT JOIN (SELECT client_id, {select_list} FROM {from_clause} GROUP BY client_id) USING (client_id)"

    joins = f"{build_totals_join(_DEPOSIT_TOTALS, f'{deposits_table} WHERE {IS_COMPLETED}')} {build_totals_join(_TRADE_TOTALS, trades_table)}"
    return f"SELECT {', '.join(_ACTIVITY_COLUMNS)} FROM {clients_table} {joins}"


def deposit_count_by_country(clients: DataFrame, deposits: DataFrame) -> DataFrame:
    """Count completed deposits per country, ranking countries with none first and the rest by descending count."""
    per_country = (
        clients.join(deposit_totals(deposits), "client_id", "left")
        .groupBy("country")
        .agg(*aliased_columns(deposit_count="coalesce(sum(total_deposit_count), 0)"))
    )
    # An unpartitioned window is safe here because there is only one row per country.
    position = "row_number() OVER (ORDER BY deposit_count > 0, deposit_count DESC, country) AS sort_position"
    return per_country.selectExpr("*", position)
