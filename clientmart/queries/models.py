"""Client model queries: funding propensity, risk classification and segmentation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clientmart.plans import models
from clientmart.queries.context import DEFAULT_SETTINGS, open_layers
from clientmart.settings import Settings

# Score clients who signed up in the current month or this many preceding months; train on earlier signups.
_SCORED_MONTHS = 4


def funding_propensity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each recent signup's probability of a completed deposit within 30 days, with the observed outcome."""
    layers = open_layers(spark, data_dir, settings)
    year, month = divmod(
        settings.run_date.year * 12 + settings.run_date.month - 1 - _SCORED_MONTHS, 12
    )
    return models.score_funding_propensity(
        layers["fact_signup"],
        layers["fact_deposit"],
        scored_from=date(year, month + 1, 1),
    )


def risk_category_estimate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict risk categories from trading behaviour for unlabelled clients and a holdout sample."""
    layers = open_layers(spark, data_dir, settings)
    return models.estimate_risk_categories(
        layers["silver_client_profile"], layers["fact_trade"]
    )


def client_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group funded clients into five behavioural segments by deposits, trading and profit."""
    return models.segments(open_layers(spark, data_dir, settings)["client_activity"])
