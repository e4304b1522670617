"""Maintain per-client totals incrementally, without rescanning historical facts.

New facts are merged into the stored subtotals, so the cost doesn't depend on the size of a client's history. First and
last dates can't be updated by subtraction, so a client's subtotals are recomputed when one of its facts is removed.
Subtotals are built lazily on first use after a rebuild, so they add no cost to the rebuild itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clientmart.jobs import backlog
from clientmart.operators.frames import union_all
from clientmart.plans.subtotals import SubtotalSpec, merge_subtotals
from clientmart.sources.warehouse import Draft


def note(
    draft: Draft, kind: SubtotalSpec, gained: DataFrame, afresh: DataFrame
) -> None:
    """Record fact changes in the backlog, if the subtotals table exists.

    ``gained`` contains the added facts. ``afresh`` contains the clients (``client_id``) whose facts changed in any
    other way and whose subtotals must be recomputed.
    """
    if kind.table in draft:
        backlog.add(
            draft,
            kind.fact_table,
            union_all([kind.of(gained), afresh.select("client_id").distinct()]),
        )


def reset_totals(draft: Draft, kind: SubtotalSpec) -> None:
    """Drop the subtotals and their backlog after the fact table has been rebuilt."""
    backlog.clear_backlog(draft, kind.fact_table)
    draft.drop(kind.table)


def refresh_totals(draft: Draft, kind: SubtotalSpec, clients: DataFrame) -> DataFrame:
    """Apply the backlog to the subtotals and return the totals for the given clients."""
    pending_df = backlog.take(draft, kind.fact_table)
    if kind.table not in draft:
        draft.replace(
            kind.table, kind.of(draft.read(kind.fact_table)), grouped_by="client_id"
        )
    elif pending_df is not None:
        existing_df = draft.hold(draft.find(kind.table, pending_df.select("client_id")))
        clients_to_recompute = pending_df.where("fact_count IS NULL").select(
            "client_id"
        )
        incremental_df = existing_df.unionByName(pending_df).join(
            clients_to_recompute, "client_id", "left_anti"
        )
        subtotals = merge_subtotals(
            incremental_df.unionByName(
                kind.of(draft.find(kind.fact_table, clients_to_recompute))
            )
        )
        draft.exchange(kind.table, existing_df, subtotals, ["client_id"])
    return kind.published(draft.find(kind.table, clients))
