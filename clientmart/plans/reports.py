"""Business reports over the gold and curated tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from clientmart.functions.dates import start_of_month, calendar_months_between
from clientmart.functions.money import subtotal, round_to_cents, total
from clientmart.functions.sql import literal, aliased_columns
from clientmart.functions.text import coalesce_unknown
from clientmart.operators.frames import union_all
from clientmart.operators.joins import lookup_join
from clientmart.operators.ranking import top_n_per_key
from clientmart.plans.gold import IS_CLOSED, IS_COMPLETED

# 2**14 HyperLogLog registers estimate distinct counts with a standard error of about 0.8 percent.
_SKETCH_PRECISION = 14
# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def _activity_events(deposits: DataFrame, trades: DataFrame) -> DataFrame:
    return union_all(
        [
            deposits.where(IS_COMPLETED).selectExpr(
                "client_id", "deposit_date AS activity_date", "amount_usd"
            ),
            trades.where(IS_CLOSED).selectExpr(
                "client_id", "trade_date AS activity_date", "realized_pnl_usd"
            ),
        ]
    )


def daily_activity(deposits: DataFrame, trades: DataFrame) -> DataFrame:
    """Aggregate completed deposits and closed trades per client and day, leaving sums unrounded."""
    return (
        _activity_events(deposits, trades)
        .groupBy("client_id", "activity_date")
        .agg(
            *aliased_columns(
                deposit_count="count(amount_usd)",
                deposit_usd=subtotal("amount_usd"),
                trade_count="count(realized_pnl_usd)",
                pnl_usd=subtotal("realized_pnl_usd"),
            )
        )
    )


def daily_ledger(deposits: DataFrame, trades: DataFrame) -> DataFrame:
    """Build each client's daily statement with running totals. Each window partition has one row per day."""
    running_window = (
        "OVER (PARTITION BY client_id ORDER BY activity_date ROWS UNBOUNDED PRECEDING)"
    )
    return daily_activity(deposits, trades).select(
        "client_id",
        "activity_date",
        *aliased_columns(
            deposit_usd=round_to_cents("deposit_usd"),
            pnl_usd=round_to_cents("pnl_usd"),
            running_deposit_usd=total("deposit_usd", running_window),
            running_pnl_usd=total("pnl_usd", running_window),
        ),
    )


def signup_funnel(activity: DataFrame, signups: DataFrame) -> DataFrame:
    """Summarize conversion from signup to approval, funding and trading, by signup month and referral source."""
    return (
        activity.join(signups.select("client_id", "referral_source"), "client_id")
        .groupBy(
            *aliased_columns(
                signup_month=start_of_month("signup_date"),
                referral_source=coalesce_unknown("referral_source"),
            )
        )
        .agg(
            *aliased_columns(
                signup_count="count(*)",
                approved_count="count_if(lower(kyc_status) = 'approved')",
                funded_count="sum(is_funded_client)",
                funded_trading_count="sum(is_funded_client * is_trading_client)",
                avg_days_to_deposit="avg(datediff(first_deposit_date, signup_date))",
            )
        )
    )


def cohort_retention(
    signups: DataFrame, deposits: DataFrame, trades: DataFrame
) -> DataFrame:
    """Compute the share of each monthly signup cohort that is active in the signup month and each later month."""
    cohorts = signups.selectExpr(
        "client_id", f"{start_of_month('signup_date')} AS cohort_month"
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        *aliased_columns(cohort_size="count(*)")
    )
    events = _activity_events(deposits, trades)
    active_months = events.selectExpr(
        "client_id", f"{start_of_month('activity_date')} AS month"
    ).distinct()
    return (
        active_months.join(cohorts, "client_id")
        .where("month >= cohort_month")
        .groupBy(
            "cohort_month",
            *aliased_columns(
                month_offset=calendar_months_between("cohort_month", "month")
            ),
        )
        .agg(*aliased_columns(active_clients="count(*)"))
        .join(cohort_sizes, "cohort_month")
        .selectExpr(
            "cohort_month",
            "month_offset",
            "cohort_size",
            "active_clients",
            "active_clients / cohort_size AS retention",
        )
    )


def deposit_methods(deposits: DataFrame) -> DataFrame:
    """Summarize deposit volume, completion, fees and processing time by business month, source and payment method."""
    return (
        deposits.selectExpr("*", f"{IS_COMPLETED} AS is_completed")
        .groupBy(
            *aliased_columns(deposit_month=start_of_month("deposit_date")),
            "source_system",
            *aliased_columns(payment_method="lower(payment_method)"),
        )
        .agg(
            *aliased_columns(
                deposit_count="count(*)",
                completed_count="count_if(is_completed)",
                amount_usd=total("IF(is_completed, amount_usd, 0)"),
                fee_usd=total("IF(is_completed, fee_usd, 0)"),
                avg_processing_days="avg(IF(is_completed, processing_days, NULL))",
            )
        )
    )


def top_depositors(activity: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` largest depositors per country, with their share of that country's deposits."""
    funded = activity.where("is_funded_client = 1")
    country_totals = funded.groupBy("country").agg(
        *aliased_columns(country_usd=total("total_deposit_amount_usd"))
    )
    return (
        top_n_per_key(
            funded,
            ["country"],
            ["total_deposit_amount_usd DESC", "client_id"],
            top_n,
            "client_rank",
        )
        .join(country_totals, "country")
        .selectExpr(
            "country",
            "client_rank",
            "client_id",
            "total_deposit_amount_usd",
            "total_realized_pnl_usd",
            "try_divide(total_deposit_amount_usd, country_usd) AS country_share",
        )
    )


def dormant_clients(
    activity: DataFrame,
    clients: DataFrame,
    signups: DataFrame,
    as_of_date: date,
    min_idle_days: int = 90,
) -> DataFrame:
    """Return funded clients with no completed deposit or closed trade in ``min_idle_days``, and their managers."""
    last_activity = "greatest(last_deposit_date, last_trade_date)"
    idle_days_expr = f"datediff({literal(as_of_date)}, {last_activity})"
    return (
        activity.where(f"is_funded_client = 1 AND {idle_days_expr} >= {min_idle_days}")
        .join(
            clients.select("client_id", "account_status", "account_balance_usd"),
            "client_id",
        )
        .join(signups.select("client_id", "assigned_manager"), "client_id", "left")
        .selectExpr(
            "client_id",
            "assigned_manager",
            "account_status",
            "account_balance_usd",
            f"{last_activity} AS last_activity_date",
            f"{idle_days_expr} AS idle_days",
            "is_trading_client = 0 AS never_traded",
        )
    )


def activity_rollup(activity: DataFrame, profiles: DataFrame) -> DataFrame:
    """Roll up activity by country, account type and age band, with subtotals and a grand total."""
    levels = ["country", "account_type", "age_band"]
    measures = {
        "client_count": "count(*)",
        "funded_count": "sum(is_funded_client)",
        "trading_count": "sum(is_trading_client)",
        "deposit_usd": total("total_deposit_amount_usd"),
        "pnl_usd": total("total_realized_pnl_usd"),
    }
    return (
        activity.join(profiles.select("client_id", "age_band"), "client_id", "left")
        .fillna("unknown", levels)
        .rollup(*levels)
        .agg(
            *aliased_columns(
                detail_level=f"{len(levels)} - bit_count(grouping_id())", **measures
            )
        )
        .selectExpr(
            "detail_level",
            *(f"coalesce({level}, 'all') AS {level}" for level in levels),
            *measures,
        )
    )


def active_traders(trades: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct traders per trading day and over the trailing ``window_days``, including that day.

    Trades are scanned once to build a HyperLogLog sketch per day. The trailing count merges these sketches
    rather than individual client ids.
    """
    return (
        trades.where(IS_CLOSED)
        .groupBy("trade_date")
        .agg(
            *aliased_columns(
                trades="count(*)",
                traders=f"hll_sketch_agg(client_id, {_SKETCH_PRECISION})",
            )
        )
        .selectExpr("*", f"explode(sequence(0, {window_days - 1})) AS age")
        .groupBy(*aliased_columns(trade_date="date_add(trade_date, age)"))
        .agg(
            *aliased_columns(
                trade_count="max(IF(age = 0, trades, NULL))",
                daily_traders="max(IF(age = 0, hll_sketch_estimate(traders), NULL))",
                monthly_traders="hll_sketch_estimate(hll_union_agg(traders))",
            )
        )
        .where("trade_count IS NOT NULL")
    )


def deposit_quantiles(deposits: DataFrame, signups: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of completed deposits per country using mergeable sketches."""
    quantiles = (
        f"percentile_approx(amount_usd, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        lookup_join(
            deposits.where(IS_COMPLETED),
            signups.select("client_id", "country"),
            ["client_id"],
            "inner",
        )
        .groupBy("country")
        .agg(*aliased_columns(deposit_count="count(*)", quantiles=quantiles))
        .selectExpr(
            "country",
            "deposit_count",
            "quantiles[0] AS p50_usd",
            "quantiles[1] AS p90_usd",
            "quantiles[2] AS p99_usd",
        )
    )
