"""Change tracking between stages.

An incremental stage commits a backlog of the rows or keys it changed together with its tables. The
next stage consumes the backlog and drops it in the same transaction. A job can therefore stop between stages, or
leave the next stage to another job, without losing changes. A full rebuild doesn't track changes; it marks the next
layer as stale, which makes an incremental stage rebuild it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from clientmart.sources.registry import MANIFEST, Source
from clientmart.sources.tables import Written
from clientmart.sources.warehouse import Draft

_STALE_TABLES = "outdated_tables"


def _backlog_table_name(table: str) -> str:
    return f"backlog_of_{table}"


def add(draft: Draft, table: str, changes: DataFrame | Written) -> Written:
    """Append changes to a table's backlog for the downstream stage."""
    return draft.append(_backlog_table_name(table), changes)


def take(draft: Draft, table: str) -> DataFrame | None:
    """Dequeue a table's pending changes, if any. They count as processed once the transaction commits."""
    if _backlog_table_name(table) not in draft:
        return None
    changes_df = draft.read(_backlog_table_name(table))
    clear_backlog(draft, table)
    return changes_df


def clear_backlog(draft: Draft, table: str) -> None:
    """Discard a table's pending changes, for example when all of its downstream tables are being rebuilt."""
    draft.drop(_backlog_table_name(table))


@dataclass(frozen=True)
class BronzeChanges:
    """Bronze changes pending for silver: new rows, file versions whose earlier rows are withdrawn, and new files."""

    rows: DataFrame
    withdrawn: DataFrame | None
    files: DataFrame


def enqueue_bronze_changes(
    draft: Draft,
    source: Source,
    rows: Written | None,
    withdrawn_df: DataFrame | None = None,
    files_df: DataFrame | None = None,
) -> None:
    """Enqueue changes to a bronze table. The backlog references the new rows' folders instead of copying them."""
    for kind, changes in {
        "rows": rows,
        "withdrawn": withdrawn_df,
        "files": files_df,
    }.items():
        if changes is not None:
            add(draft, f"{source.table}_{kind}", changes)


def dequeue_bronze_changes(draft: Draft, source: Source) -> BronzeChanges | None:
    """Dequeue all bronze changes for a source that silver hasn't consumed yet."""
    rows_df, withdrawn_df, files_df = (
        take(draft, f"{source.table}_{kind}") for kind in ("rows", "withdrawn", "files")
    )
    if rows_df is None and withdrawn_df is None:
        return None
    rows_df = draft.read(source.table).limit(0) if rows_df is None else rows_df
    files_df = (
        draft.read(MANIFEST).limit(0)
        if files_df is None
        else files_df.where("ingest_status = 'ingested'")
    )
    return BronzeChanges(rows_df, withdrawn_df, files_df)


def mark_patched(draft: Draft, table: str) -> None:
    """Mark a table as patched by a repair. It may now contain rows that are still pending in its backlog."""
    draft.marks[f"{table}_is_patched"] = True


def is_patched(draft: Draft, table: str) -> bool:
    """Check whether a table was patched, so its rows must be looked up rather than inferred from processed input."""
    return f"{table}_is_patched" in draft.marks


def mark_in_sync(draft: Draft, table: str) -> None:
    """Clear the patched flag once the backlog is processed, including any changes that a repair applied early."""
    draft.marks.pop(f"{table}_is_patched", None)


def mark_stale(draft: Draft, *tables: str) -> None:
    """Mark tables as stale because their upstream input was rebuilt."""
    draft.marks[_STALE_TABLES] = sorted({*draft.marks.get(_STALE_TABLES, ()), *tables})


def mark_rebuilt(draft: Draft, *tables: str) -> None:
    """Clear the stale flag on tables that are up to date with their input again."""
    draft.marks[_STALE_TABLES] = [
        table for table in draft.marks.get(_STALE_TABLES, ()) if table not in tables
    ]


def needs_rebuild(draft: Draft, table: str) -> bool:
    """Check whether a table is missing or stale, and so can't be updated incrementally."""
    return table not in draft or table in draft.marks.get(_STALE_TABLES, ())
