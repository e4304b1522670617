"""Helpers for verifying partition pruning and which files a query scans."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame


def get_partition_names(folders: Iterable[str]) -> set[str]:
    """Return the last path component of each folder, such as ``client_id_bucket=3``."""
    return {folder.rpartition("/")[2] for folder in folders}


@contextmanager
def unreadable(folders: Iterable[str]) -> Iterator[None]:
    """Corrupt the Parquet files in ``folders`` so that any task reading one fails, and restore them on exit."""
    files = [
        file
        for folder in folders
        for file in Path(folder.removeprefix("file:")).glob("*.parquet")
    ]
    contents = {file: file.read_bytes() for file in files}
    assert contents
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in contents.items():
            file.write_bytes(content)


def _iter_file_scans(node: Any) -> Iterator[Any]:
    node_type = node.getClass().getSimpleName()
    if node_type == "FileSourceScanExec":
        yield node
    elif node_type == "AdaptiveSparkPlanExec":
        yield from _iter_file_scans(node.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _iter_file_scans(node.plan())
    else:
        children = node.children()
        for index in range(children.size()):
            yield from _iter_file_scans(children.apply(index))


def count_partitions_read(df: DataFrame, table: str) -> int:
    """Return the number of partitions of ``table`` scanned by ``df``, which must already have been collected."""
    scans = _iter_file_scans(df._jdf.queryExecution().executedPlan())
    (scan,) = (
        scan
        for scan in scans
        if f"/{table}/" in scan.relation().location().rootPaths().head().toString()
    )
    return scan.metrics().apply("numPartitions").value()
