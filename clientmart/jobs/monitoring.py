"""Stages that monitor late and missing data. Findings are recorded but never fail the run."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from clientmart.functions.dates import utc_date
from clientmart.jobs.runs import DQ_FAILURES, RowCounts, Run, read_stage_log
from clientmart.operators.frames import union_all
from clientmart.plans import members, quality, silver, vendor
from clientmart.plans.entities import CHANGE, SIGNUP, VENDOR_DEPOSIT
from clientmart.plans.layers import Layers
from clientmart.runtime import run_concurrently
from clientmart.sources.registry import DELIVERY_CALENDAR, MANIFEST
from clientmart.sources.warehouse import Draft

SLA_BREACHES = "sla_breaches"
ALERTS = "alerts"
INCIDENT_ALERTS = "incident_alerts"
LATE_MEMBERS = "late_members"
TEMPORARY_MEMBERS = "dim_client_temporary"
PROVISIONAL_FACTS = "fact_provisional"
EXPIRED_FACTS = "expired_member_quarantine"
VENDOR_TOTALS = "vendor_daily_totals"

_LAST_VENDOR_LOAD = "last_vendor_load"


def _find_sla_breaches(draft: Draft, run: Run) -> DataFrame:
    return vendor.find_sla_breaches(
        draft.read(MANIFEST), draft.read(DELIVERY_CALENDAR), run.settings.run_time
    )


def record_sla_breaches(draft: Draft, run: Run) -> RowCounts:
    """Append an SLA breach for each vendor file that is missing or late according to the delivery calendar."""
    breaches = run.stamped(_find_sla_breaches(draft, run), "detected_at")
    return RowCounts(rows_loaded=draft.append(SLA_BREACHES, breaches).row_count)


def publish_alerts(draft: Draft, run: Run) -> RowCounts:
    """Overwrite the table of open alerts for a downstream notifier to consume."""
    alerts = quality.build_alerts(
        Layers(draft, run.settings).keep_rejections()["current_findings"],
        _find_sla_breaches(draft, run),
    )
    return RowCounts(
        rows_loaded=draft.replace(ALERTS, run.stamped(alerts, "raised_at")).row_count
    )


def track_late_members(draft: Draft, run: Run) -> RowCounts:
    """Write clients with a late-arriving signup as temporary members, and log those whose grace period has expired."""
    layers = Layers(draft, run.settings)
    entities = (SIGNUP, *members.PROVISIONAL_FACTS, CHANGE)
    signups, *referencing_dfs = (
        layers.without_withdrawn(layers[entity.source.table]) for entity in entities
    )
    late_members = draft.replace(
        LATE_MEMBERS,
        members.inferred_member_lifecycle(signups, referencing_dfs, run.settings),
    )
    write_temporary = partial(
        draft.replace, TEMPORARY_MEMBERS, members.temporary_members(late_members.rows)
    )
    log_expired = partial(
        run.log_findings, draft, quality.expired_member_findings(late_members.rows)
    )
    run_concurrently(draft.spark, [write_temporary, log_expired])
    return RowCounts(rows_loaded=late_members.row_count)


def publish_incident_alerts(draft: Draft, run: Run) -> RowCounts:
    """Rebuild the incident alerts from the logs of all jobs. Must run after ``track_late_members``."""
    alerts = quality.build_incident_alerts(
        read_stage_log(run.warehouse), draft.read(DQ_FAILURES), draft.read(LATE_MEMBERS)
    )
    return RowCounts(rows_loaded=draft.replace(INCIDENT_ALERTS, alerts).row_count)


def admit_provisional_facts(draft: Draft, run: Run) -> RowCounts:
    """Write facts of temporary members and quarantine those of expired ones. Must run after ``track_late_members``."""
    layers = Layers(draft, run.settings)
    late_members = draft.read(LATE_MEMBERS)
    entities = members.PROVISIONAL_FACTS
    candidate_dfs = [
        silver.stage_rows(
            entity,
            members.rows_sharing_orphan_keys(
                entity, layers.rows_read(entity), late_members
            ),
            run.settings,
        )
        for entity in entities
    ]
    materialize_tasks = [
        partial(draft.hold, df) for df in (layers["known_clients"], *candidate_dfs)
    ]
    known_clients, *materialized_dfs = run_concurrently(draft.spark, materialize_tasks)
    entity_dfs = list(zip(entities, materialized_dfs, strict=True))

    def write_provisional() -> int:
        facts = union_all(
            members.provisional_facts(entity, df, known_clients, late_members)
            for entity, df in entity_dfs
        )
        return draft.replace(PROVISIONAL_FACTS, facts).row_count

    def quarantine_expired() -> int:
        facts = union_all(
            members.expired_facts(entity, df, known_clients, late_members)
            for entity, df in entity_dfs
        )
        return draft.replace(
            EXPIRED_FACTS, run.stamped(facts, "quarantined_at")
        ).row_count

    provisional_count, expired_count = run_concurrently(
        draft.spark, [write_provisional, quarantine_expired]
    )
    return RowCounts(
        provisional_count + expired_count, provisional_count, expired_count
    )


def get_last_vendor_load_date(draft: Draft) -> date | None:
    """Return the UTC date of the latest vendor load. The result is checkpointed so each load is scanned only once."""
    if (bronze := draft.tables.get(VENDOR_DEPOSIT.source.table)) is None:
        return None
    checkpoint = draft.marks.get(_LAST_VENDOR_LOAD, {"loads": [], "day": ""})
    new_df = bronze.added_since(set(checkpoint["loads"])).scan(draft.spark).rows()
    last_day = max(
        checkpoint["day"],
        new_df.selectExpr(f"string({utc_date('max(load_timestamp)')})").first()[0]
        or "",
    )
    draft.marks[_LAST_VENDOR_LOAD] = {"loads": bronze.load_names, "day": last_day}
    return date.fromisoformat(last_day) if last_day else None


def get_recent_vendor_totals(layers: Layers, start_date: date) -> DataFrame:
    """Return daily vendor totals for business dates from ``start_date`` on, pruning earlier silver partitions."""
    return vendor.aggregate_daily_totals(
        layers.since(VENDOR_DEPOSIT.table, "deposit_date", start_date)
    )


def backfill_vendor_totals(draft: Draft, run: Run) -> RowCounts:
    """Recompute daily vendor totals for business dates within the lookback window. Earlier dates are final."""
    layers = Layers(draft, run.settings)
    load_date = get_last_vendor_load_date(draft)
    if VENDOR_TOTALS not in draft or load_date is None:
        totals = draft.replace(
            VENDOR_TOTALS, vendor.aggregate_daily_totals(layers[VENDOR_DEPOSIT.table])
        )
    else:
        start_date = load_date - timedelta(run.settings.lookback_days)
        backfill_dates = draft.read_since(
            VENDOR_TOTALS, "deposit_date", start_date
        ).select("deposit_date")
        totals = draft.merge(
            VENDOR_TOTALS, get_recent_vendor_totals(layers, start_date), backfill_dates
        )
    return RowCounts(rows_loaded=totals.row_count)
