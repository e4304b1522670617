"""Business reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from clientmart.plans import curated, reports, restatements
from clientmart.queries.context import DEFAULT_SETTINGS, open_layers
from clientmart.settings import Settings

FIRST_CLOSE = date(2025, 8, 1)


def deposit_count_by_country(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count completed deposits per country. Countries with none are included and ranked first."""
    layers = open_layers(spark, data_dir, settings)
    return curated.deposit_count_by_country(
        layers["dim_client_current"], layers["fact_deposit"]
    )


def signup_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count signups that reached the approved, funded and traded stages, by month and referral source."""
    layers = open_layers(spark, data_dir, settings)
    return reports.signup_funnel(layers["client_activity"], layers["fact_signup"])


def cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the share of each monthly signup cohort that deposits or trades in each subsequent month."""
    layers = open_layers(spark, data_dir, settings)
    return reports.cohort_retention(
        layers["fact_signup"], layers["fact_deposit"], layers["fact_trade"]
    )


def deposit_method_monthly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize monthly deposit volume, completion, fees and processing time by payment method and source."""
    return reports.deposit_methods(
        open_layers(spark, data_dir, settings)["fact_deposit"]
    )


def month_close_restatements(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    closes: Sequence[datetime] | None = None,
) -> DataFrame:
    """Return monthly deposit and trade totals as of each close, with restatements caused by late-arriving data.

    ``closes`` defaults to the first of each month starting at ``FIRST_CLOSE``, plus the run time.
    """
    closes = (
        restatements.monthly_closes(FIRST_CLOSE, settings.run_time)
        if closes is None
        else closes
    )
    return restatements.restatements(open_layers(spark, data_dir, settings), closes)


def client_daily_ledger(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each client's daily deposits and realized PnL, with running totals."""
    layers = open_layers(spark, data_dir, settings)
    return reports.daily_ledger(layers["fact_deposit"], layers["fact_trade"])


def top_clients_by_country(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top ten depositors in each country, with their share of its deposits."""
    return reports.top_depositors(
        open_layers(spark, data_dir, settings).keep("client_activity")[
            "client_activity"
        ]
    )


def dormant_funded_clients(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return funded clients inactive for at least 90 days, with their balance and manager for follow-up."""
    layers = (
        open_layers(spark, data_dir, settings)
        .keep("silver_client_signup")
        .keep("dim_client_current")
    )
    return reports.dormant_clients(
        layers["client_activity"],
        layers["dim_client_current"],
        layers["fact_signup"],
        settings.run_date,
    )


def activity_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up client activity by country, account type and age band, with subtotals and a grand total."""
    layers = open_layers(spark, data_dir, settings)
    return reports.activity_rollup(
        layers["client_activity"], layers["silver_client_profile"]
    )


def approx_active_traders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the distinct trader count per day and over a trailing 30-day window."""
    return reports.active_traders(open_layers(spark, data_dir, settings)["fact_trade"])


def approx_deposit_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the median and upper quantiles of deposit amounts per country."""
    layers = open_layers(spark, data_dir, settings)
    return reports.deposit_quantiles(layers["fact_deposit"], layers["fact_signup"])
