"""Secondary indexes for looking up a client's bronze rows without parsing the whole table.

Bronze stores raw strings and is partitioned by file. Each bronze table has an index of every row's location, parsed
business key and client. One copy is partitioned by client and another by key, to find rows that share a key with a
client's rows. Clients in the change log are also indexed by event date. Each load is indexed once.

Indexes only store pointers. Rows are always read from bronze, so stale entries for deleted rows are harmless.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame

from clientmart.functions.dates import utc_date
from clientmart.plans.entities import CHANGE, ENTITIES, Entity
from clientmart.plans.silver import parsed_column
from clientmart.runtime import for_each
from clientmart.sources.registry import ROW_KEY
from clientmart.sources.warehouse import Draft, Snapshot

CLIENTS_BY_EVENT_DATE = "clients_by_event_date"


def _build_index_entries(entity: Entity, bronze_df: DataFrame) -> DataFrame:
    key_exprs = [
        f"{parsed_column(name)} AS {name}"
        for name in dict.fromkeys([entity.key, "client_id"])
    ]
    date_exprs = (
        [f"{utc_date(parsed_column('effective_at'))} AS effective_date"]
        if entity is CHANGE
        else []
    )
    return bronze_df.selectExpr(*ROW_KEY, *key_exprs, *date_exprs)


def _indexed_loads_name(entity: Entity) -> str:
    return f"loads_in_{entity.source.index_table}"


def _write_index(
    draft: Draft, entity: Entity, bronze_df: DataFrame, is_whole: bool
) -> None:
    write = draft.replace if is_whole else draft.append
    entries_df = write(
        entity.source.index_table, _build_index_entries(entity, bronze_df)
    ).rows
    extra_indexes = {}
    if entity.key != "client_id":
        extra_indexes[entity.source.key_index_table] = entries_df
    if entity is CHANGE:
        extra_indexes[CLIENTS_BY_EVENT_DATE] = entries_df.select(
            "effective_date", "client_id"
        ).distinct()
    for_each(
        draft.spark, extra_indexes, lambda table: write(table, extra_indexes[table])
    )


def catch_up(draft: Draft, entity: Entity) -> None:
    """Index any loads of the entity's bronze table that haven't been indexed yet."""
    checkpoint_key = _indexed_loads_name(entity)
    bronze_table = draft.tables.get(entity.source.table)
    if bronze_table is None or entity.source.index_table not in draft:
        _write_index(draft, entity, draft.read(entity.source.table), is_whole=True)
    elif not (
        unindexed := bronze_table.added_since(set(draft.marks[checkpoint_key]))
    ).is_empty:
        _write_index(
            draft,
            entity,
            unindexed.scan(draft.spark).rows(),
            is_whole=unindexed == bronze_table,
        )
    draft.marks[checkpoint_key] = bronze_table.load_names if bronze_table else []


@contextmanager
def kept_through_rewriting(draft: Draft, tables: Collection[str]) -> Iterator[None]:
    """Preserve the indexes while the block rewrites the given tables into new loads, so rows aren't indexed twice."""
    indexed_entities = [
        entity
        for entity in ENTITIES
        if entity.source.table in tables and entity.source.index_table in draft
    ]
    for entity in indexed_entities:
        catch_up(draft, entity)
    yield
    draft.marks |= {
        _indexed_loads_name(entity): draft.tables[entity.source.table].load_names
        for entity in indexed_entities
    }


def is_indexed_on_ingest(tables: Snapshot) -> bool:
    """Check whether to index the change log during ingestion. True unless that would first require a backfill."""
    return CHANGE.source.index_table in tables or CHANGE.source.table not in tables


def find_clients_with_events(
    tables: Snapshot, start_date: date, end_date: date
) -> DataFrame:
    """Return the clients with any ingested event, valid or invalid, between two UTC dates."""
    return (
        tables.read_since(CLIENTS_BY_EVENT_DATE, "effective_date", start_date, end_date)
        .select("client_id")
        .distinct()
    )


def find_competing_entries(
    tables: Snapshot, entity: Entity, clients_df: DataFrame
) -> DataFrame:
    """Return the index entries for the clients' rows and for other clients' rows with the same business keys."""
    client_entries_df = tables.find(entity.source.index_table, clients_df)
    if entity.key == "client_id":
        return client_entries_df
    return tables.find(
        entity.source.key_index_table,
        tables.hold(client_entries_df.select(entity.key).distinct()),
    )


def lookup_bronze_rows(
    tables: Snapshot, entity: Entity, entries_df: DataFrame
) -> DataFrame:
    """Return the bronze rows referenced by the index entries, reading only the partitions for their files."""
    return tables.find(entity.source.table, entries_df.select(*ROW_KEY))
