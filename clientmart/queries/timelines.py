"""Point-in-time reports, and audits of the CDC log and history tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from clientmart.plans import timelines
from clientmart.plans.layers import Layers
from clientmart.queries.context import DEFAULT_SETTINGS, open_layers
from clientmart.settings import Settings

_STATUS = "dim_client_status_risk_scd"
_BALANCE = "fact_client_balance_history"
_EVENTS = "silver_client_cdc"


def _open_layers_with_events(
    spark: SparkSession, data_dir: str, settings: Settings, *also_kept: str
) -> Layers:
    return open_layers(spark, data_dir, settings).keep(_EVENTS, *also_kept)


def _load_histories(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    layers = (
        _open_layers_with_events(spark, data_dir, settings)
        .keep("client_base_state")
        .keep(_STATUS, _BALANCE)
    )
    return layers[_STATUS], layers[_BALANCE]


def _get_last_twelve_months(settings: Settings) -> tuple[date, date]:
    month_start = settings.run_date.replace(day=1)
    return month_start.replace(year=month_start.year - 1), month_start - timedelta(
        days=1
    )


def trades_with_client_state(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Enrich each trade with the client's risk category and status as of the start of the trade date."""
    layers = _open_layers_with_events(spark, data_dir, settings, "fact_trade")
    return timelines.enrich_trades_with_status(layers["fact_trade"], layers[_STATUS])


def deposits_with_client_balance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Enrich each deposit with the client's balance as of the start of the deposit date."""
    layers = _open_layers_with_events(spark, data_dir, settings, "fact_deposit")
    return timelines.enrich_deposits_with_balance(
        layers["fact_deposit"], layers[_BALANCE]
    )


def restricted_account_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return clients who deposited or traded while their account was restricted or deleted."""
    layers = _open_layers_with_events(spark, data_dir, settings)
    return timelines.summarize_restricted_activity(
        layers["fact_deposit"], layers["fact_trade"], layers[_STATUS]
    )


def pnl_by_risk_and_instrument(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate monthly volume and PnL by instrument and the client's point-in-time risk category."""
    layers = _open_layers_with_events(spark, data_dir, settings)
    return timelines.aggregate_pnl_by_risk_and_instrument(
        layers["fact_trade"], layers[_STATUS]
    )


def client_month_end_snapshots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each client's month-end risk category, status and balance for the last twelve complete months."""
    return timelines.build_month_end_snapshots(
        *_load_histories(spark, data_dir, settings), *_get_last_twelve_months(settings)
    )


def daily_balance_by_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum daily balances of non-deleted clients by risk category for the last twelve complete months."""
    return timelines.daily_balance_by_risk(
        *_load_histories(spark, data_dir, settings), *_get_last_twelve_months(settings)
    )


def risk_status_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count clients per risk category transition and per status transition in each month."""
    return timelines.count_monthly_transitions(
        _open_layers_with_events(spark, data_dir, settings)[_STATUS]
    )


def timeline_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find client histories whose inverted, empty or overlapping intervals make point-in-time lookups unreliable."""
    return timelines.find_invalid_timelines(*_load_histories(spark, data_dir, settings))


def soft_delete_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each client soft delete, with the event that restored the client, if any."""
    return timelines.find_soft_deletes(
        _open_layers_with_events(spark, data_dir, settings)[_EVENTS]
    )


def cdc_order_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find CDC events that arrived late or are backdated relative to their client's LSN order."""
    return timelines.find_out_of_order_events(
        _open_layers_with_events(spark, data_dir, settings)[_EVENTS]
    )
