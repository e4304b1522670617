"""The silver stage: rebuild tables from all of bronze, or incrementally merge newly landed rows into them.

Each bronze row is parsed and masked once, into its entity's staged table. Accepted rows, quarantine, findings and
metrics are all derived from it. Staged tables are partitioned by key, so a merge can look up the existing rows that
share a key with a new row. Validating those rows without and with the new rows gives the current and the target state
of silver. Silver itself is therefore read only where a row must be removed, and gold receives the exact change set.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from clientmart.functions.sql import literal, literals
from clientmart.jobs import awaited, backlog, gates
from clientmart.jobs.runs import RowCounts, Run
from clientmart.operators.frames import union_all
from clientmart.operators.validation import verify_table
from clientmart.plans import gold, quality, silver
from clientmart.plans.entities import CHANGE, ENTITIES, SIGNUP, VENDOR_DEPOSIT, Entity
from clientmart.plans.layers import Layers
from clientmart.runtime import run_concurrently, for_each, is_large
from clientmart.sources.registry import ROW_KEY
from clientmart.sources.tables import Written
from clientmart.sources.warehouse import Draft, MergeResult

QUARANTINE = "silver_quarantine"

_QUARANTINE_KEY = [*ROW_KEY, "entity_name"]
_MAX_LSN = "greatest_lsn"


@dataclass(frozen=True)
class _StagedRows:
    """An entity's staged rows, and a set of known clients that covers every signed-up client they reference."""

    rows: DataFrame
    known_clients: DataFrame | None


def _enforce_sequence_gate(draft: Draft, run: Run, entities: Sequence[Entity]) -> None:
    """Enforce the sequence gate. It needs only bronze, so it runs first to avoid writes that a failure would discard."""
    if CHANGE in entities:
        gates.enforce_sequence_gate(
            Layers(draft, run.settings).rows_read(CHANGE), run.settings
        )


def rebuild(draft: Draft, run: Run, entities: Sequence[Entity] = ENTITIES) -> RowCounts:
    """Replace the entities' silver tables and their quarantine rows, verify the tables and log the findings."""
    entities = _with_dependents(draft, entities)
    _enforce_sequence_gate(draft, run, entities)
    for entity in entities:
        draft.drop(entity.table)
        backlog.dequeue_bronze_changes(draft, entity.source)
        backlog.mark_in_sync(draft, entity.table)
    draft.drop(awaited.PENDING_SIGNUP_KEYS)
    backlog.mark_stale(draft, *gold.TABLE_KEYS)
    layers = Layers(draft, run.settings)

    def stage_entity(entity: Entity) -> DataFrame:
        return draft.replace(
            entity.staged_table,
            silver.stage_rows(entity, layers.rows_read(entity), run.settings),
        ).rows

    def stage_signups() -> tuple[dict[Entity, DataFrame], DataFrame | None]:
        staged_signups = {SIGNUP: stage_entity(SIGNUP)} if SIGNUP in entities else {}
        if not any(entity.needs_known_client for entity in entities):
            return staged_signups, None
        clients = (
            silver.filter_valid_staged(SIGNUP, staged_signups[SIGNUP])
            if staged_signups
            else layers["known_clients"]
        )
        return staged_signups, draft.hold(clients.select("client_id").distinct())

    stage_others = partial(
        for_each,
        draft.spark,
        [entity for entity in entities if entity is not SIGNUP],
        stage_entity,
    )
    (staged_signups, known_clients), staged_others = run_concurrently(
        draft.spark, [stage_signups, stage_others]
    )
    staged = staged_signups | staged_others
    large_entities = [entity for entity, df in staged.items() if is_large(df)]
    suspect_filters = for_each(
        draft.spark,
        large_entities,
        lambda entity: draft.hold(
            silver.build_suspect_filter(entity, staged[entity], known_clients)
        ),
    )

    def write_table(entity: Entity) -> Written:
        accepted = silver.accepted_staged(
            entity, staged[entity], known_clients, suspect_filters.get(entity)
        )
        hashed = silver.with_row_hash(entity, accepted, run.settings)
        load = draft.write(
            entity.table,
            hashed,
            grouped_by=entity.key,
            greatest_key=f"max({entity.key})",
        )
        verify_table(entity.table, load.rows, [entity.key], entity.required)
        return draft.replace(entity.table, load)

    def quarantine_and_check() -> RowCounts:
        rejected_by_entity = {
            entity: silver.rejected_staged(
                entity, df, known_clients, suspect_filters.get(entity)
            )
            for entity, df in staged.items()
        }
        rejected = _quarantine_rejected(draft, run, rejected_by_entity)
        staged_rows = {
            entity: _StagedRows(df, known_clients) for entity, df in staged.items()
        }
        run_checks = partial(
            _run_quality_checks,
            draft,
            run,
            staged_rows,
            layers["vendor_headers"],
            rejected,
            newly_rejected=rejected,
        )
        return run_concurrently(
            draft.spark,
            [run_checks, partial(_replace_rejected, draft, entities, rejected)],
        )[0]

    counts, loads = run_concurrently(
        draft.spark,
        [quarantine_and_check, partial(for_each, draft.spark, entities, write_table)],
    )
    if CHANGE not in loads:
        return counts
    draft.marks[_MAX_LSN] = loads[CHANGE].observed["greatest_key"]
    return replace(counts, max_lsn_applied=draft.marks[_MAX_LSN])


def rebuild_quarantine(draft: Draft, run: Run) -> RowCounts:
    """Replace only the quarantine table, to preview what a rebuild would reject."""
    layers = Layers(draft, run.settings).keep("known_clients")
    rejected_by_entity = {entity: layers.rejected(entity) for entity in ENTITIES}
    quarantine = _replace_rejected(
        draft, ENTITIES, _quarantine_rejected(draft, run, rejected_by_entity)
    )
    draft.drop(awaited.PENDING_SIGNUP_KEYS)
    return RowCounts(rows_quarantined=quarantine.row_count)


def _quarantine_rejected(
    draft: Draft, run: Run, verdicts: Mapping[Entity, DataFrame]
) -> DataFrame:
    timestamp_expr = f"{literal(run.settings.run_time)} AS quarantined_at"
    materialized = for_each(
        draft.spark,
        verdicts,
        lambda entity: draft.hold(verdicts[entity].selectExpr("*", timestamp_expr)),
    )
    return union_all(materialized.values())


def _replace_rejected(
    draft: Draft, entities: Sequence[Entity], rejected: DataFrame
) -> Written:
    if QUARANTINE in draft and set(entities) != set(ENTITIES):
        entity_names = literals(entity.name for entity in entities)
        rejected = rejected.unionByName(
            draft.read(QUARANTINE).where(f"entity_name NOT IN ({entity_names})")
        )
    return draft.replace(QUARANTINE, rejected)


@dataclass(frozen=True)
class _RevalidationResult:
    """The result of revalidating a subset of an entity's keys."""

    arrived: _StagedRows | None
    accepted: MergeResult
    rejected: DataFrame
    judged: DataFrame


@dataclass(frozen=True)
class _SignupChanges:
    """Clients that gained or lost a signup, and the quarantined keys that were pending on a new one (``waited``)."""

    gained: DataFrame | None = None
    lost: DataFrame | None = None
    waited: DataFrame | None = None

    @property
    def has_changed(self) -> bool:
        """Whether the set of known clients changed, in which case rows may need revalidation."""
        return self.gained is not None or self.lost is not None

    def before(self, known_clients: DataFrame | None) -> DataFrame | None:
        """Return the known clients as they were before these changes."""
        if known_clients is not None and self.gained is not None:
            known_clients = known_clients.join(self.gained, "client_id", "left_anti")
        return (
            known_clients
            if known_clients is None or self.lost is None
            else known_clients.union(self.lost)
        )


def update(draft: Draft, run: Run, entities: Sequence[Entity] = ENTITIES) -> RowCounts:
    """Merge the rows that landed since the entities were last built. The result is identical to a full rebuild.

    A new row can take precedence over the stored row for its key, and a late-arriving signup can make quarantined rows
    valid. Both are handled by reapplying the standard rules to the staged rows of only the affected keys.
    """
    if any(
        table not in draft
        for entity in entities
        for table in (entity.table, entity.staged_table)
    ):
        return rebuild(draft, run, entities)
    bronze_changes = {
        entity: changes
        for entity in entities
        if (changes := backlog.dequeue_bronze_changes(draft, entity.source))
    }
    _enforce_sequence_gate(draft, run, list(bronze_changes))
    results, signup_changes = {}, _SignupChanges()
    if SIGNUP in bronze_changes:
        results[SIGNUP] = _revalidate_and_merge(
            draft, run, SIGNUP, bronze_changes[SIGNUP], signup_changes
        )
        signup_changes = _detect_signup_changes(draft, results[SIGNUP].accepted)
    affected_entities = (
        _with_dependents(draft, list(bronze_changes))
        if signup_changes.has_changed
        else bronze_changes
    )
    other_entities = [entity for entity in affected_entities if entity is not SIGNUP]
    results |= for_each(
        draft.spark,
        other_entities,
        lambda entity: _revalidate_and_merge(
            draft, run, entity, bronze_changes.get(entity), signup_changes
        ),
    )

    counts = (
        _merge_rejected(draft, run, bronze_changes, results)
        if bronze_changes
        else RowCounts()
    )
    if CHANGE in results:
        # The maximum LSN can only decrease when rows are withdrawn.
        is_append_only = bronze_changes[CHANGE].withdrawn is None
        change_rows = (
            results[CHANGE].accepted.rows
            if is_append_only
            else draft.read(CHANGE.table)
        )
        candidate_lsns = [
            change_rows.selectExpr("max(lsn)").first()[0],
            draft.marks.get(_MAX_LSN) if is_append_only else None,
        ]
        draft.marks[_MAX_LSN] = max(
            (lsn for lsn in candidate_lsns if lsn is not None), default=None
        )
    return (
        replace(counts, max_lsn_applied=draft.marks.get(_MAX_LSN))
        if CHANGE in entities
        else counts
    )


def _detect_signup_changes(draft: Draft, signup_merge: MergeResult) -> _SignupChanges:
    if not signup_merge.changed_count:
        return _SignupChanges()
    deltas = signup_merge.removed.selectExpr("client_id", "-1 AS step").union(
        signup_merge.added.selectExpr("client_id", "1")
    )
    net_deltas = (
        deltas.groupBy("client_id")
        .sum("step")
        .toDF("client_id", "step")
        .where("step != 0")
    )
    conditions = {"gained": "step > 0", "lost": "step < 0"}
    measured = draft.measure(
        net_deltas,
        **{name: f"count_if({condition})" for name, condition in conditions.items()},
    )
    clients = {
        name: measured.rows.where(condition).select("client_id")
        for name, condition in conditions.items()
    }
    released_keys = (
        awaited.release_pending_keys(draft, QUARANTINE, clients["gained"])
        if measured.observed["gained"]
        else None
    )
    return _SignupChanges(
        **{name: df for name, df in clients.items() if measured.observed[name]},
        waited=released_keys,
    )


def _find_affected_keys(
    draft: Draft, entity: Entity, signup_changes: _SignupChanges
) -> Iterator[DataFrame]:
    """Yield the keys whose validation result may change because clients gained or lost a signup."""
    if signup_changes.waited is not None:
        yield signup_changes.waited.where(f"entity_name = '{entity.name}'").selectExpr(
            f"business_key AS {entity.key}"
        )
    if signup_changes.lost is not None:
        yield draft.find(entity.staged_table, signup_changes.lost).select(entity.key)


def _stage_bronze_changes(
    draft: Draft, run: Run, entity: Entity, changes: backlog.BronzeChanges
) -> tuple[Written, DataFrame]:
    """Write the new rows as a load for the staged table and delete its withdrawn rows. Return the load and those rows."""
    new_rows = silver.stage_rows(
        entity, Layers(draft, run.settings).readable(entity, changes.rows), run.settings
    )

    def delete_withdrawn() -> DataFrame:
        if changes.withdrawn is None:
            return draft.read(entity.staged_table).limit(0)
        matched = draft.measure(draft.find(entity.staged_table, changes.withdrawn))
        if matched.row_count:
            draft.remove(entity.staged_table, changes.withdrawn)
        return matched.rows

    load, deleted_rows = run_concurrently(
        draft.spark,
        [partial(draft.write, entity.staged_table, new_rows), delete_withdrawn],
    )
    return load, deleted_rows


def _get_key_partitions(draft: Draft, entity: Entity, staged: DataFrame) -> DataFrame:
    """Select the key and the silver table's partition column from staged rows."""
    return staged.select(
        *dict.fromkeys([entity.key, draft.tables[entity.table].layout.column])
    )


def find_accepted(
    draft: Draft, layers: Layers, entity: Entity, keys: DataFrame
) -> DataFrame:
    """Look up silver rows by key. If the keys lack the partition column, it is resolved from the staged table."""
    is_stored = entity.table in draft and entity.staged_table in draft
    if is_stored and draft.tables[entity.table].layout.column not in keys.columns:
        keys = draft.hold(
            _get_key_partitions(draft, entity, draft.find(entity.staged_table, keys))
        )
    return layers.find(entity.table, keys)


def _revalidate_and_merge(
    draft: Draft,
    run: Run,
    entity: Entity,
    changes: backlog.BronzeChanges | None,
    signup_changes: _SignupChanges,
) -> _RevalidationResult:
    """Revalidate the keys affected by bronze or signup changes, and merge the accepted rows into silver."""
    empty_df = draft.read(entity.staged_table).limit(0)
    load, deleted_rows = (
        _stage_bronze_changes(draft, run, entity, changes)
        if changes
        else (None, empty_df)
    )
    new_rows = load.rows if load else empty_df
    affected_keys = [new_rows.select(entity.key), deleted_rows.select(entity.key)]
    if entity.needs_known_client:
        affected_keys += _find_affected_keys(draft, entity, signup_changes)
    existing_rows = draft.find_few(
        entity.staged_table, draft.hold(union_all(affected_keys).dropna().distinct())
    )
    if load:
        draft.append(entity.staged_table, load)
    current_rows, known_clients = existing_rows.unionByName(new_rows), None
    affected_rows = current_rows.unionByName(deleted_rows)
    if entity.needs_known_client:
        known_clients = draft.hold(
            Layers(draft, run.settings).known_among(
                affected_rows.select("client_id").distinct()
            )
        )

    def build_silver_rows(staged: DataFrame, clients: DataFrame | None) -> DataFrame:
        return silver.with_row_hash(
            entity, silver.accepted_staged(entity, staged, clients), run.settings
        )

    def merge_accepted() -> MergeResult:
        # Signups that aren't stored in silver may have changed without being detected.
        if backlog.is_patched(draft, entity.table) or (
            entity.needs_known_client and SIGNUP.table not in draft
        ):
            stored_rows = draft.find(
                entity.table,
                _get_key_partitions(draft, entity, affected_rows).distinct(),
            )
        else:
            stored_rows = build_silver_rows(
                existing_rows.unionByName(deleted_rows),
                signup_changes.before(known_clients),
            )
        merge_result = draft.exchange(
            entity.table,
            stored_rows,
            build_silver_rows(current_rows, known_clients),
            [entity.key],
        )
        if merge_result.changed_count:
            backlog.add(draft, entity.table, merge_result.steps)
        if changes:
            backlog.mark_in_sync(draft, entity.table)
        return merge_result

    materialize_rejected = partial(
        _quarantine_rejected,
        draft,
        run,
        {entity: silver.rejected_staged(entity, current_rows, known_clients)},
    )
    accepted, rejected = run_concurrently(
        draft.spark, [merge_accepted, materialize_rejected]
    )
    newly_staged = _StagedRows(new_rows, known_clients) if changes else None
    return _RevalidationResult(
        newly_staged,
        accepted,
        rejected,
        silver.select_row_identifiers(entity, affected_rows),
    )


def _merge_rejected(
    draft: Draft,
    run: Run,
    bronze_changes: Mapping[Entity, backlog.BronzeChanges],
    results: Mapping[Entity, _RevalidationResult],
) -> RowCounts:
    """Merge the revalidation results into the quarantine table, and run the quality checks on the new rows."""
    revalidated_ids = draft.hold(
        union_all(result.judged for result in results.values())
    )
    rejected = union_all(result.rejected for result in results.values())
    previously_rejected = draft.hold(draft.find(QUARANTINE, revalidated_ids))
    newly_rejected = rejected.join(
        previously_rejected, [*_QUARANTINE_KEY, "dq_check"], "left_anti"
    )

    newly_staged = {entity: results[entity].arrived for entity in bronze_changes}
    new_row_ids = union_all(
        silver.select_row_identifiers(entity, staged.rows)
        for entity, staged in newly_staged.items()
    )
    # Rows are read using the full manifest, but a header is reported only when its file lands.
    new_files = (
        bronze_changes.get(VENDOR_DEPOSIT) or next(iter(bronze_changes.values()))
    ).files
    run_checks = partial(
        _run_quality_checks,
        draft,
        run,
        newly_staged,
        silver.validate_headers(new_files),
        rejected.join(new_row_ids, _QUARANTINE_KEY, "left_semi"),
        newly_rejected,
    )
    merge_quarantine = partial(
        draft.exchange, QUARANTINE, previously_rejected, rejected, _QUARANTINE_KEY
    )
    return run_concurrently(
        draft.spark,
        [run_checks, merge_quarantine, partial(awaited.note, draft, newly_rejected)],
    )[0]


def _run_quality_checks(
    draft: Draft,
    run: Run,
    read: Mapping[Entity, _StagedRows],
    vendor_headers: DataFrame,
    rejected: DataFrame,
    newly_rejected: DataFrame,
) -> RowCounts:
    """Enforce the quality gates, log the findings and store the metrics for the staged rows in ``read``."""
    gates.enforce_strict_mode(newly_rejected, run.settings)

    def log_findings() -> None:
        findings = [quality.rejection_findings(newly_rejected)]
        findings += (
            [quality.header_findings(vendor_headers)] if VENDOR_DEPOSIT in read else []
        )
        for entity, staged in read.items():
            findings += quality.row_warnings(entity, staged.rows, staged.known_clients)
        run.log_findings(draft, union_all(findings))

    rows_read = {entity: staged.rows for entity, staged in read.items()}
    record_metrics = partial(
        gates.measure_files, draft, run, rows_read, vendor_headers, rejected
    )
    counts, _ = run_concurrently(draft.spark, [record_metrics, log_findings])
    return counts


def _with_dependents(draft: Draft, entities: Sequence[Entity]) -> list[Entity]:
    """Return the entities and, if they include signups, every stored entity that is validated against signups."""
    return [
        entity
        for entity in ENTITIES
        if entity in entities
        or (SIGNUP in entities and entity.needs_known_client and entity.table in draft)
    ]
