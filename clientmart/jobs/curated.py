"""Curated stage: rebuild ``client_activity``, or incrementally merge the clients whose gold rows changed."""

from __future__ import annotations

from clientmart.jobs import backlog, running_totals
from clientmart.jobs.gold import GOLD_CLIENTS
from clientmart.jobs.runs import RowCounts, Run
from clientmart.operators.changes import compare
from clientmart.plans.curated import activity_from_totals
from clientmart.plans.layers import Layers
from clientmart.plans.subtotals import ACTIVITY_SUBTOTALS
from clientmart.runtime import for_each
from clientmart.sources.warehouse import Draft

ACTIVITY = "client_activity"
ACTIVITY_CHANGES = "client_activity_changes"


def rebuild(draft: Draft, run: Run) -> RowCounts:
    """Fully rebuild the curated table from the gold layer."""
    backlog.clear_backlog(draft, GOLD_CLIENTS)
    backlog.mark_rebuilt(draft, ACTIVITY)
    for kind in ACTIVITY_SUBTOTALS:
        running_totals.reset_totals(draft, kind)
    activity_load = draft.replace(
        ACTIVITY, Layers(draft, run.settings).derive(ACTIVITY), grouped_by="client_id"
    )
    return RowCounts(rows_loaded=activity_load.row_count)


def update(draft: Draft, run: Run) -> RowCounts:
    """Upsert or delete the rows of affected clients, and log each change for downstream consumers."""
    if backlog.needs_rebuild(draft, ACTIVITY):
        return rebuild(draft, run)
    clients_df = backlog.take(draft, GOLD_CLIENTS)
    if clients_df is None:
        return RowCounts()
    totals = for_each(
        draft.spark,
        ACTIVITY_SUBTOTALS,
        lambda kind: running_totals.refresh_totals(draft, kind, clients_df),
    )
    activity_df = activity_from_totals(
        draft.find("dim_client_current", clients_df), *totals.values()
    )
    merge_result = draft.merge(ACTIVITY, activity_df, clients_df)
    changes_df = (
        compare(merge_result.removed, merge_result.added, ["client_id"])
        .selectExpr("client_id", "coalesce(after, before) AS shown", "change_type")
        .select("client_id", "shown.*", "change_type")
    )
    upsert_count_expr = "count_if(change_type != 'removed')"
    changes_load = draft.write(
        ACTIVITY_CHANGES, run.stamped(changes_df, "changed_at"), live=upsert_count_expr
    )
    return RowCounts(
        rows_loaded=draft.append(ACTIVITY_CHANGES, changes_load).observed["live"]
    )
