"""PII queries: per-layer views, card tokenization, leak detection and linked accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientmart.jobs import views
from clientmart.operators.frames import union_all
from clientmart.plans import privacy
from clientmart.queries.context import DEFAULT_SETTINGS, open_layers
from clientmart.settings import Settings


def pii_layer_views(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish each layer's client identity view and return their union. Fields a layer does not expose are null."""
    layers = open_layers(spark, data_dir, settings).keep(
        "silver_client_signup", "silver_client_profile"
    )
    view_names = views.publish_identity_views(layers)
    return union_all(
        spark.table(view).selectExpr(f"'{layer}' AS layer", "*")
        for layer, view in view_names.items()
    )


def payment_detail_tokens(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Tokenize and mask the card numbers of accepted baseline deposits."""
    layers = open_layers(spark, data_dir, settings)
    return privacy.tokenize_cards(
        layers["bronze_client_deposit"], layers["known_clients"], settings.token_salt
    )


def pii_leak_scan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the rows and columns in gold fact tables that contain an unmasked email or card number."""
    layers = open_layers(spark, data_dir, settings)
    return union_all(
        privacy.find_pii_leaks(table, layers[table])
        for table in privacy.DESCRIPTIVE_COLUMNS
    )


def linked_accounts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group client accounts that are transitively linked to one person by shared emails or phone numbers."""
    layers = open_layers(spark, data_dir, settings).keep("silver_client_signup")
    return privacy.find_linked_accounts(
        layers["silver_client_signup"],
        layers["bronze_client_profile"],
        settings.token_salt,
    )
