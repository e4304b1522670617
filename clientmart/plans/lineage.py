"""Row-level lineage from bronze deposits and trades to the curated totals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clientmart.functions.sql import case_when, struct
from clientmart.functions.text import clean
from clientmart.operators.frames import union_all
from clientmart.operators.joins import lookup_join
from clientmart.plans.entities import DEPOSIT, TRADE, VENDOR_DEPOSIT, Entity
from clientmart.plans.layers import Layers
from clientmart.sources.registry import FILE_KEY, ROW_KEY

# For each fact source, the amount column to sum and the status a row needs to be included in the totals.
_AMOUNT_SPECS = {
    DEPOSIT: ("amount_usd", "completed"),
    VENDOR_DEPOSIT: ("amount_usd", "completed"),
    TRADE: ("realized_pnl_usd", "closed"),
}


def _accepted_rows_by_key(layers: Layers, entity: Entity) -> DataFrame:
    """Return the accepted row for each ``business_key`` as a struct column named after the entity."""
    amount_column, status = _AMOUNT_SPECS[entity]
    row_struct = struct(
        [
            f"{struct(ROW_KEY)} AS origin",
            f"{amount_column} AS amount",
            f"lower(status) = '{status}' AS counts",
        ]
    )
    return layers[entity.table].selectExpr(
        f"{entity.key} AS business_key", f"{row_struct} AS {entity.name}"
    )


def _flag_bronze_rows(
    layers: Layers, entity: Entity, deleted_clients: DataFrame
) -> DataFrame:
    """Return the keys of each bronze row with ``is_unread`` and ``is_deleted`` flags.

    The lookup tables hold only unread files and deleted clients. They are materialized first, so that Spark can choose
    a broadcast join before it shuffles the bronze rows.
    """
    bronze = layers[entity.source.table]
    files = bronze.select(*FILE_KEY).distinct()
    unread_files = layers.stored.hold(
        files.exceptAll(layers.readable(entity, files)).selectExpr(
            "*", "true AS is_unread"
        )
    )
    row_keys = bronze.selectExpr(
        f"'{entity.name}' AS entity_name",
        *ROW_KEY,
        f"{clean(entity.key)} AS business_key",
        f"{clean('client_id')} AS client_id",
    )
    return lookup_join(
        lookup_join(row_keys, unread_files, FILE_KEY), deleted_clients, ["client_id"]
    )


def fact_row_lineage(layers: Layers) -> DataFrame:
    """Return each bronze deposit and trade row's outcome (``fate``), its id's gold row, and its counted amount.

    Any row that silver read but didn't accept for its id must be quarantined, so the quarantine table doesn't need to
    be joined.
    """
    baseline = DEPOSIT.name
    vendor = VENDOR_DEPOSIT.name
    accepted_deposits = _accepted_rows_by_key(layers, DEPOSIT).join(
        _accepted_rows_by_key(layers, VENDOR_DEPOSIT), "business_key", "full"
    )
    deleted_clients = layers.stored.hold(
        layers["dim_client_current"]
        .where("is_deleted = 1")
        .select("client_id", "is_deleted")
    )
    deposits = union_all(
        _flag_bronze_rows(layers, entity, deleted_clients)
        for entity in (DEPOSIT, VENDOR_DEPOSIT)
    )
    fact_rows = union_all(
        [
            lookup_join(deposits, accepted_deposits, ["business_key"]).selectExpr(
                *deposits.columns,
                f"IF(entity_name = '{baseline}', {baseline}, {vendor}) AS silver",
                f"coalesce({baseline}, {vendor}).origin AS gold",
            ),
            lookup_join(
                _flag_bronze_rows(layers, TRADE, deleted_clients),
                _accepted_rows_by_key(layers, TRADE),
                ["business_key"],
            ).selectExpr(
                *deposits.columns,
                f"{TRADE.name} AS silver",
                f"{TRADE.name}.origin AS gold",
            ),
        ]
    )
    outcome_cases = {
        "is_unread": "'unread'",
        f"NOT silver.origin <=> {struct(ROW_KEY)}": "'quarantined'",
        "gold != silver.origin": "'shadowed'",
        "NOT silver.counts": "'status_excluded'",
        "is_deleted = 1": "'client_deleted'",
    }
    return fact_rows.selectExpr(
        "*", f"""{case_when(outcome_cases, "'counted'")} AS fate"""
    ).selectExpr(
        "entity_name",
        *ROW_KEY,
        "business_key",
        "client_id",
        "fate",
        *(f"gold.{name} AS {name.replace('source', 'gold')}" for name in ROW_KEY),
        "IF(fate = 'counted', silver.amount, NULL) AS counted_usd",
    )
