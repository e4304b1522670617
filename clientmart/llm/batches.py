"""Helpers for vectorized batch processing inside a Spark task, with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

ColumnDict = Mapping[str, Any]

SLICE_SIZE = 2_000_000


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(DataType.fromDDL(ddl))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``size`` bytes or list elements in ``column``."""
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        slice_ids = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // size
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], ColumnDict],
    schema: str,
    column: str = "text",
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply ``func`` to each slice from ``slice_batches``. It must return the columns of ``schema``, keyed by name."""
    result_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_slice in slice_batches(batches, column, size):
            yield pa.RecordBatch.from_pydict(func(batch_slice), result_schema)
            # Workers are reused across tasks, so Arrow's pool would otherwise withhold freed memory from later stages.
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each sequence in their concatenation, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def iterate_in_lockstep(offsets: np.ndarray) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Iterate over many sequences at once, so that each step of a sequential algorithm is one array operation.

    Returns the sequence indices sorted by descending length, and an iterator that yields, for each step, the current
    positions in the sequences that are still active. The active sequences are always a prefix of that order.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts = offsets[order]
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return order, (starts[:count] + step for step, count in enumerate(active_counts))
