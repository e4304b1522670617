"""Index of quarantined rows pending a client signup, used to avoid a full scan of the quarantine table.

The quarantine table is partitioned by file, so the keys of these rows are stored separately, partitioned by client.
The index is built from that table when the first signup arrives after a rebuild, then updated on every merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clientmart.functions.text import clean
from clientmart.plans.entities import CLIENT_INTEGRITY
from clientmart.sources.warehouse import Draft

PENDING_SIGNUP_KEYS = "keys_awaiting_signup"


def _build_pending_keys(rejected_df: DataFrame) -> DataFrame:
    client_id_expr = clean("get_json_object(raw_record, '$.client_id')")
    pending_df = rejected_df.where(f"dq_check = '{CLIENT_INTEGRITY}'")
    return pending_df.selectExpr(
        f"{client_id_expr} AS client_id", "entity_name", "business_key"
    ).distinct()


def note(draft: Draft, newly_rejected: DataFrame) -> None:
    """Append the keys of newly rejected rows that are pending a signup, if the index exists."""
    if PENDING_SIGNUP_KEYS in draft:
        draft.append(PENDING_SIGNUP_KEYS, _build_pending_keys(newly_rejected))


def release_pending_keys(
    draft: Draft, quarantine_table: str, clients_df: DataFrame
) -> DataFrame:
    """Remove and return the pending keys (``entity_name``, ``business_key``) for the given clients."""
    if PENDING_SIGNUP_KEYS not in draft:
        draft.replace(
            PENDING_SIGNUP_KEYS, _build_pending_keys(draft.read(quarantine_table))
        )
    return draft.merge(
        PENDING_SIGNUP_KEYS, draft.read(PENDING_SIGNUP_KEYS).limit(0), clients_df
    ).removed
