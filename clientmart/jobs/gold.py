"""Gold stage: fully rebuild the star schema, or incrementally refresh the rows affected by silver changes."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from clientmart.jobs import backlog, running_totals
from clientmart.jobs.runs import RowCounts, Run
from clientmart.jobs.silver import find_accepted
from clientmart.operators.changes import ChangeSet, net_changes
from clientmart.operators.frames import union_all
from clientmart.operators.joins import semi_join_keys
from clientmart.operators.validation import raise_if_any, verify_table
from clientmart.plans import quality
from clientmart.plans.entities import (
    CHANGE,
    DEPOSIT,
    PROFILE,
    SIGNUP,
    TRADE,
    VENDOR_DEPOSIT,
    Entity,
)
from clientmart.plans.gold import TABLE_KEYS, reconcile_vendor_deposits
from clientmart.plans.layers import Layers
from clientmart.plans.subtotals import ACTIVITY_SUBTOTALS
from clientmart.runtime import run_concurrently, for_each
from clientmart.sources.tables import Written
from clientmart.sources.warehouse import Draft, MergeResult

GOLD_TABLES = tuple(TABLE_KEYS)
_HISTORY_TABLES = ("dim_client_status_risk_scd", "fact_client_balance_history")
CLIENT_TABLES = ("dim_client_current", *_HISTORY_TABLES)
RECONCILIATION = "fact_vendor_deposit_reconciliation"

# Name of the backlog that tells the curated stage which clients have changed gold rows.
GOLD_CLIENTS = "gold_clients"


@dataclass(frozen=True)
class _BuildContext:
    """Context for building gold tables from ``layers``: in full, or only for ``keys`` if silver is filtered to them."""

    draft: Draft
    run: Run
    tables: tuple[str, ...]
    layers: Layers
    keys: DataFrame | None = None
    new_events: DataFrame | None = None

    def store(self, table: str, df: DataFrame | None = None) -> Written | MergeResult:
        """Overwrite or merge into a table and validate its key. Derive the rows from ``layers`` if ``df`` is omitted."""
        df = self.layers.derive(table) if df is None else df
        if self.keys is None:
            written, subtotal_tasks = self.draft.replace(table, df), []
        else:
            written = self.draft.merge(table, df, self.keys)
            specs = [
                spec
                for spec in ACTIVITY_SUBTOTALS
                if spec.fact_table == table and written.changed_count
            ]
            subtotal_tasks = [
                partial(
                    running_totals.note,
                    self.draft,
                    spec,
                    written.added,
                    written.removed,
                )
                for spec in specs
            ]
        run_concurrently(
            self.draft.spark,
            [
                partial(verify_table, table, written.rows, TABLE_KEYS[table]),
                *subtotal_tasks,
            ],
        )
        return written


def _build_clients(build: _BuildContext) -> RowCounts:
    layers = build.layers
    # Materialize inputs that are read more than once. This is a no-op for stored silver tables.
    if len(build.tables) > 1:
        layers.keep(SIGNUP.table, PROFILE.table, CHANGE.table)
    elif "fact_signup" not in build.tables:
        layers.keep(CHANGE.table)
    if set(_HISTORY_TABLES) <= set(build.tables):
        layers.keep("client_base_state")

    def log_findings() -> None:
        events = layers[CHANGE.table] if build.keys is None else build.new_events
        if "dim_client_current" in build.tables and events is not None:
            build.run.log_findings(
                build.draft,
                quality.change_log_findings(events, layers["known_clients"]),
            )

    spark = build.draft.spark
    results, _ = run_concurrently(
        spark, [partial(for_each, spark, build.tables, build.store), log_findings]
    )
    counts = {table: result.row_count for table, result in results.items()}
    return RowCounts(
        rows_read=counts.get("fact_signup", 0), rows_loaded=sum(counts.values())
    )


def _build_deposits(build: _BuildContext) -> RowCounts:
    """Build the deposit facts and reconciliation. Both read vendor deposits, which count twice in ``rows_read``."""
    draft = build.draft
    run = build.run
    layers = build.layers.keep(DEPOSIT.table, VENDOR_DEPOSIT.table)
    duplicates = layers.deposit_repeats()
    findings = quality.shared_deposit_id_findings(
        layers[DEPOSIT.table], layers[VENDOR_DEPOSIT.table], duplicates
    )
    tasks = [
        partial(build.store, "fact_deposit"),
        partial(run.log_findings, draft, findings),
    ]
    facts, id_conflicts = run_concurrently(draft.spark, tasks)
    if run.settings.strict:
        raise_if_any(
            id_conflicts.rows.select("business_key", "source_file_name"),
            "Both deposit sources hold the same id",
        )
    reconciled_count = 0
    if RECONCILIATION in build.tables:
        df = reconcile_vendor_deposits(layers[VENDOR_DEPOSIT.table], facts.rows)
        reconciled_count = build.store(
            RECONCILIATION, run.stamped(df, "reconciled_at", "reconciliation_run_id")
        ).row_count
    return RowCounts(
        facts.row_count + id_conflicts.row_count + reconciled_count,
        facts.row_count + reconciled_count,
    )


def _build_trades(build: _BuildContext) -> RowCounts:
    trade_count = build.store("fact_trade").row_count
    return RowCounts(rows_read=trade_count, rows_loaded=trade_count)


@dataclass(frozen=True)
class _SubjectArea:
    """A group of gold tables whose rows for a given ``key`` value depend only on the silver rows with that value."""

    key: str
    entities: tuple[Entity, ...]
    tables: tuple[str, ...]
    build: Callable[[_BuildContext], RowCounts]


_SUBJECT_AREAS = (
    _SubjectArea(
        "client_id",
        (SIGNUP, PROFILE, CHANGE),
        (*CLIENT_TABLES, "fact_signup"),
        _build_clients,
    ),
    _SubjectArea(
        "deposit_id",
        (DEPOSIT, VENDOR_DEPOSIT),
        ("fact_deposit", RECONCILIATION),
        _build_deposits,
    ),
    _SubjectArea("trade_id", (TRADE,), ("fact_trade",), _build_trades),
)


def rebuild(draft: Draft, run: Run, tables: Sequence[str] = GOLD_TABLES) -> RowCounts:
    """Fully rebuild gold tables from silver, validating their keys before anything is published."""
    return _build_subject_areas(
        draft, run, rebuilt=_get_subject_areas(draft, tables), refreshed=[]
    )


def update(draft: Draft, run: Run, tables: Sequence[str] = GOLD_TABLES) -> RowCounts:
    """Incrementally refresh the clients, deposits and trades whose silver rows changed.

    The result matches a full rebuild. A client's history is always recomputed from its base state and all its events,
    never patched in place.
    """
    subjects = _get_subject_areas(draft, tables)
    rebuilt = [
        subject
        for subject in subjects
        if any(backlog.needs_rebuild(draft, table) for table in subject.tables)
    ]
    return _build_subject_areas(
        draft,
        run,
        rebuilt,
        refreshed=[subject for subject in subjects if subject not in rebuilt],
    )


def _get_subject_areas(draft: Draft, tables: Sequence[str]) -> list[_SubjectArea]:
    """Return the tables' subject areas. Other existing tables in an area are included, as they share its backlog."""
    return [
        replace(
            subject,
            tables=tuple(
                table for table in subject.tables if table in tables or table in draft
            ),
        )
        for subject in _SUBJECT_AREAS
        if set(subject.tables) & set(tables)
    ]


def _build_subject_areas(
    draft: Draft,
    run: Run,
    rebuilt: Sequence[_SubjectArea],
    refreshed: Sequence[_SubjectArea],
) -> RowCounts:
    for subject in rebuilt:
        backlog.mark_rebuilt(draft, *subject.tables)
        backlog.mark_stale(draft, "client_activity")
    tasks = [partial(_rebuild_subject_area, draft, run, subject) for subject in rebuilt]
    tasks += [
        partial(_refresh_subject_area, draft, run, subject) for subject in refreshed
    ]
    results = run_concurrently(draft.spark, tasks)
    return RowCounts(
        sum(result.rows_read for result in results),
        sum(result.rows_loaded for result in results),
    )


def _rebuild_subject_area(draft: Draft, run: Run, subject: _SubjectArea) -> RowCounts:
    for entity in subject.entities:
        backlog.clear_backlog(draft, entity.table)
    for table in subject.tables:
        backlog.mark_in_sync(draft, table)
    return subject.build(
        _BuildContext(draft, run, subject.tables, Layers(draft, run.settings))
    )


def _prepare_incremental_client_build(
    draft: Draft, run: Run, subject: _SubjectArea, steps: Mapping[Entity, DataFrame]
) -> _BuildContext:
    """Return a build context with all silver rows of the changed clients."""
    keys = draft.hold(union_all(steps.values()).select(subject.key).distinct())
    full_layers = Layers(draft, run.settings)
    filtered_dfs = {
        entity.table: full_layers.find(entity.table, keys)
        for entity in subject.entities
    }
    layers = Layers(draft, run.settings, filtered_dfs).keep(*filtered_dfs)
    new_events = (
        semi_join_keys(layers[CHANGE.table], steps[CHANGE].select("lsn").distinct())
        if CHANGE in steps
        else None
    )
    return _BuildContext(draft, run, subject.tables, layers, keys, new_events)


def _prepare_incremental_fact_build(
    draft: Draft, run: Run, subject: _SubjectArea, steps: Mapping[Entity, DataFrame]
) -> _BuildContext:
    """Return a build context with the changed IDs' silver rows and the clients they may already be stored under.

    A source's change set already contains its rows for the IDs it changed. The source is queried only for IDs changed
    by another source, because a vendor deposit leaves or enters the fact table when the baseline adds or removes the
    same ID. A new ID has no existing client, so it is appended without scanning the fact table.
    """
    full_layers = Layers(draft, run.settings)
    key = subject.key
    is_patched = any(backlog.is_patched(draft, table) for table in subject.tables)

    def get_current_and_previous(entity: Entity) -> tuple[DataFrame, DataFrame]:
        lookup_keys = [
            df.select(key)
            for other, df in steps.items()
            if other is not entity or is_patched
        ]
        matched_df = full_layers[entity.table].limit(0)
        if lookup_keys:
            matched_df = draft.hold(
                find_accepted(
                    draft,
                    full_layers,
                    entity,
                    draft.hold(union_all(lookup_keys).distinct()),
                )
            )
        if entity not in steps:
            return matched_df, matched_df
        changes = ChangeSet(draft.hold(net_changes(steps[entity])))
        if is_patched:
            return matched_df, union_all([matched_df, changes.added, changes.removed])
        unchanged_df = matched_df.join(changes.added, key, "left_anti")
        return changes.added.unionByName(unchanged_df), changes.removed.unionByName(
            unchanged_df
        )

    states = for_each(draft.spark, subject.entities, get_current_and_previous)
    merge_keys = draft.hold(
        union_all(
            previous.select("client_id", key) for _, previous in states.values()
        ).distinct()
    )
    layers = Layers(
        draft,
        run.settings,
        {entity.table: current for entity, (current, _) in states.items()},
    )
    return _BuildContext(draft, run, subject.tables, layers, merge_keys)


def _refresh_subject_area(draft: Draft, run: Run, subject: _SubjectArea) -> RowCounts:
    changes = {
        entity: df
        for entity in subject.entities
        if (df := backlog.take(draft, entity.table)) is not None
    }
    if not changes:
        return RowCounts()
    build = (
        _prepare_incremental_client_build
        if subject.key == "client_id"
        else _prepare_incremental_fact_build
    )(draft, run, subject, changes)
    for table in subject.tables:
        backlog.mark_in_sync(draft, table)
    changed_clients = union_all(
        df.select("client_id") for df in (build.keys, *changes.values())
    ).distinct()
    enqueue_clients = partial(backlog.add, draft, GOLD_CLIENTS, changed_clients)
    return run_concurrently(
        draft.spark, [partial(subject.build, build), enqueue_clients]
    )[0]
