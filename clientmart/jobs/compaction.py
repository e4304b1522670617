"""Small-file compaction: combine the small loads appended by merges into one. Larger loads are not rewritten."""

from __future__ import annotations

from dataclasses import replace

from clientmart.jobs import client_index
from clientmart.jobs.runs import RowCounts, Run
from clientmart.runtime import for_each, input_bytes
from clientmart.sources.layouts import get_target_partition_bytes, is_layout_suitable
from clientmart.sources.warehouse import Draft, Snapshot

COMPACT_AFTER_LOADS_SETTING = "spark.clientmart.compactAfterLoads"

_STREAM_LOADS, _JOB_LOADS = 64, 16
# A load is small if its average folder size is below this fraction of the target partition size.
_SMALL_LOAD_RATIO = 1 / 8
_LOADS_AFTER_COMPACTION = "loads_after_compaction"


def _find_fragmented_tables(tables: Snapshot, new_loads: int) -> list[str]:
    """Return the tables with at least ``new_loads`` loads since their last compaction.

    Backlogs that reference another table's files are skipped.
    """
    compacted_loads = tables.marks.get(_LOADS_AFTER_COMPACTION, {})
    return [
        name
        for name, table in tables.tables.items()
        if len(table.added_since(compacted_loads.get(name, ())).loads) >= new_loads
        and table.base_folder.endswith(f"/{name}")
    ]


def _compact_table(draft: Draft, name: str) -> int:
    table = draft.tables[name]
    if not is_layout_suitable(table.layout, name, draft.read(name)):
        return draft.replace(name, draft.read(name)).row_count

    def is_small(load: str) -> bool:
        single_load = replace(table, loads={load: table.loads[load]}, adopted=())
        target_bytes = len(single_load.folders) * get_target_partition_bytes(
            draft.spark
        )
        return (
            input_bytes(single_load.scan(draft.spark).rows())
            < target_bytes * _SMALL_LOAD_RATIO
        )

    small_loads = replace(
        table,
        loads={
            load: metadata for load, metadata in table.loads.items() if is_small(load)
        },
        adopted=(),
    )
    if len(small_loads.loads) < 2:
        return 0
    compacted_load = draft.write(
        name, small_loads.scan(draft.spark).rows().hint("rebalance")
    )
    draft.tables[name] = table.added_since(small_loads.load_names)
    return draft.append(name, compacted_load).row_count


def compact(draft: Draft, _: Run, new_loads: int = _JOB_LOADS) -> RowCounts:
    """Compact tables with at least ``new_loads`` new loads, fully rewriting any whose partitioning no longer fits."""
    table_names = _find_fragmented_tables(draft, new_loads)
    with client_index.kept_through_rewriting(draft, table_names):
        rows_written = for_each(
            draft.spark, table_names, lambda name: _compact_table(draft, name)
        )
    draft.marks[_LOADS_AFTER_COMPACTION] = draft.marks.get(
        _LOADS_AFTER_COMPACTION, {}
    ) | {name: draft.tables[name].load_names for name in table_names}
    return RowCounts(rows_loaded=sum(rows_written.values()))


def compact_if_due(run: Run) -> None:
    """Run compaction within a streaming run when needed, since no other job can write while the stream is active."""
    new_loads = int(
        run.warehouse.spark.conf.get(COMPACT_AFTER_LOADS_SETTING, str(_STREAM_LOADS))
    )
    if _find_fragmented_tables(run.warehouse.snapshot(), new_loads):
        run.stage("compact", compact, new_loads)
