"""Session-scoped temporary views for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clientmart.jobs.runs import read_run_tables
from clientmart.plans import curated, privacy
from clientmart.plans.layers import Layers
from clientmart.sources.warehouse import Warehouse

ACTIVITY_VIEW = "client_activity_all"


def _create_view(layers: Layers, name: str, df: DataFrame) -> None:
    """Create a temporary view in the user's session.

    Large tables are read in a separate session. A union takes the session of its left side, so a union with an empty
    DataFrame rebinds them to the user's session.
    """
    spark = layers.stored.opened_by
    if df.sparkSession is not spark:
        df = spark.createDataFrame([], df.schema).limit(0).union(df)
    df.createOrReplaceTempView(name)


def publish_activity_view(layers: Layers) -> None:
    """Create or replace the client activity view that includes deleted clients and open trades."""
    activity = curated.unfiltered_client_activity(
        *(layers[table] for table in curated.ACTIVITY_INPUTS)
    )
    _create_view(layers, ACTIVITY_VIEW, activity)


def publish_identity_views(layers: Layers) -> dict[str, str]:
    """Create or replace one view per layer with the PII columns that it may expose. Return the view names by layer."""
    views = privacy.build_identity_views(
        layers["silver_client_signup"], layers["silver_client_profile"]
    )
    view_names = {layer: f"{layer}_client_identity" for layer in views}
    for layer, df in views.items():
        _create_view(layers, view_names[layer], df)
    return view_names


def publish_all_views(layers: Layers) -> None:
    """Register every stored table, plus the activity and identity views, for use in ``spark.sql``."""
    for table in layers.stored.tables:
        _create_view(layers, table, layers[table])
    publish_activity_view(layers)
    publish_identity_views(layers)


def publish_run_views(warehouse: Warehouse) -> None:
    """Register the run and stage history tables for use in ``spark.sql``."""
    for name, df in read_run_tables(warehouse).items():
        df.createOrReplaceTempView(name)
