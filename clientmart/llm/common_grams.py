"""A bounded-size broadcast table of total counts for the words or bigrams that occur in the most blocks.

These few n-grams are the hot keys in the join between blocks and totals, and account for a large share of its rows.
Each block looks them up here and joins only the rest, so the table's contents affect performance but never the counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientmart.llm.batches import ColumnDict
from clientmart.llm.token_blocks import SIDES

_LEVELS_PER_DOUBLING = 8


@dataclass(frozen=True)
class CommonGrams:
    """A hash table with one n-gram per slot. On a collision, the rarer n-gram falls back to the join."""

    table: Broadcast

    @classmethod
    def among(cls, totals: DataFrame, limit: int) -> CommonGrams:
        """Broadcast up to ``limit`` rows of ``totals`` with the most ``blocks``, counting rows before collecting any."""
        bucket_col = F.floor(F.log2("blocks") * _LEVELS_PER_DOUBLING)
        histogram = dict(
            sorted(totals.groupBy(bucket_col).count().collect(), reverse=True)
        )
        top_buckets = [
            bucket
            for bucket, cum_count in zip(
                histogram, accumulate(histogram.values()), strict=True
            )
            if cum_count <= limit
        ]
        top_rows = (
            totals.where(bucket_col.isin(top_buckets)).toArrow().sort_by("blocks")
        )
        grams = top_rows["gram"].to_numpy()
        slots = np.zeros(2 ** (2 * len(grams)).bit_length(), np.int32)
        slots[grams & (len(slots) - 1)] = np.arange(len(grams))
        counts = np.stack([top_rows[side].to_numpy() for side in SIDES])
        return cls(totals.sparkSession.sparkContext.broadcast((slots, grams, counts)))

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slots, grams, _ = self.table.value
        entries = slots.take(keys & (len(slots) - 1))
        return entries, (
            grams.take(entries) == keys if len(grams) else np.zeros(len(keys), bool)
        )

    def others(self, rows: ColumnDict) -> ColumnDict:
        """Return the rows whose ``gram`` is not in the table."""
        miss_indices = np.flatnonzero(~self._find(rows["gram"])[1])
        return {name: values.take(miss_indices) for name, values in rows.items()}

    def fill_in(self, grams: np.ndarray, counts: np.ndarray) -> None:
        """Overwrite ``counts`` (one row per side) in place with the totals of the n-grams found in the table."""
        entries, is_hit = self._find(grams)
        hit_indices = np.flatnonzero(is_hit)
        for side_counts, side_totals in zip(counts, self.table.value[-1], strict=True):
            side_counts[hit_indices] = side_totals.take(entries.take(hit_indices))

    def free(self) -> None:
        """Destroy the broadcast table on the driver and executors."""
        self.table.destroy()
