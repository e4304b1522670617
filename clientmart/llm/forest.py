"""MinHash LSH Forest for generating candidates in a set similarity search.

Based on Bawa et al., "LSH Forest: Self-Tuning Indexes for Similarity Search" (WWW 2005). A signature has one label
per tree, and each label is a sequence of MinHash values. The sorted labels of a tree are the leaves of its prefix
trie. Two sets with similarity s share a prefix of d values with probability s**d, so a shorter prefix improves recall
at the cost of more false positives.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientmart.llm.batches import ColumnDict, map_slices
from clientmart.operators.joins import lookup_join
from clientmart.runtime import materialize
from clientmart.sources.files import Folder

_VALUE_BYTES = 2
_ELEMENTS_PER_CHUNK = 256


@dataclass(frozen=True)
class LshForest:
    """A forest of ``trees`` tries with ``depth`` levels. ``recall`` is the target for pairs at the threshold."""

    trees: int = 32
    depth: int = 8
    recall: float = 0.99999
    seed: int = 0

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            np.random.RandomState(self.seed).randint(
                1 << 32, size=self.trees * self.depth, dtype=np.uint32
            )
            | 1
        )

    def signature(self, hashes: np.ndarray) -> bytes:
        """Compute the MinHash signature of a set of 64-bit hashes.

        Multiplying by an odd number permutes the hashes. Only 16 bits of each minimum are kept.
        """
        elements = (hashes >> np.uint64(32)).astype(np.uint32)[:, None] | 1
        min_hashes = np.full(len(self._multipliers), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(elements), _ELEMENTS_PER_CHUNK):
            permuted = elements[start : start + _ELEMENTS_PER_CHUNK] * self._multipliers
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return (min_hashes >> 1).astype("<u2").tobytes()

    def reaches_recall(self, lengths: Sequence[int], threshold: float) -> bool:
        """Return whether the given prefix lengths, one per tree, meet the target recall."""
        return 1 - math.prod(1 - threshold**length for length in lengths) >= self.recall

    def shortest_prefix(self, threshold: float) -> int:
        """Return the shortest prefix length any tree needs: the target recall is met once all trees use it."""
        for length in range(self.depth, 0, -1):
            if self.reaches_recall([length] * self.trees, threshold):
                return length
        raise ValueError(
            f"{self.trees} trees can't reach a recall of {self.recall} at a similarity of {threshold}"
        )

    def prefix_lengths(
        self,
        pair_counts: Mapping[tuple[int, int], float],
        n_sets: int,
        threshold: float,
    ) -> list[int]:
        """Choose each tree's prefix length, shortening one tree at a time from full depth until the recall is met.

        ``pair_counts[tree, length]`` is the number of candidate pairs at that level. Prefixes are shortened level by
        level, but a tree whose next step adds more pairs than there are sets is deferred while any other tree can
        be shortened. Such a jump indicates boilerplate shared by many sets.
        """
        min_length = self.shortest_prefix(threshold)
        lengths = [self.depth] * self.trees

        def shortening_cost(tree: int) -> tuple[float, int]:
            added_pairs = pair_counts.get(
                (tree, lengths[tree] - 1), 0
            ) - pair_counts.get((tree, lengths[tree]), 0)
            return added_pairs if added_pairs > n_sets else 0, -lengths[tree]

        while not self.reaches_recall(lengths, threshold):
            lengths[
                min(
                    (
                        tree
                        for tree, length in enumerate(lengths)
                        if length > min_length
                    ),
                    key=shortening_cost,
                )
            ] -= 1
        return lengths


def _label_prefix(length: Column) -> Column:
    return F.substring("label", 1, length * _VALUE_BYTES).alias("prefix")


def _find_colliding_leaves(
    signatures: DataFrame, forest: LshForest, min_length: int
) -> DataFrame:
    """Sort the leaves of each trie and keep those that share a ``min_length`` prefix with an adjacent leaf.

    Range boundaries can fall between any two leaves, so a skewed bucket is spread over many tasks. A leaf at a
    boundary can't be compared with its neighbour and is always kept.
    """
    label_bytes = forest.depth * _VALUE_BYTES
    labels = F.array(
        *(
            F.substring("signature", 1 + tree * label_bytes, label_bytes)
            for tree in range(forest.trees)
        )
    )
    leaves = signatures.select(F.posexplode(labels).alias("tree", "label"), "node")

    def filter_collisions(batch: pa.RecordBatch) -> ColumnDict:
        prefixes = pc.binary_slice(batch["label"], 0, min_length * _VALUE_BYTES)
        same_prefix = np.r_[
            True,
            pc.equal(prefixes[1:], prefixes[:-1]).to_numpy(zero_copy_only=False),
            True,
        ]
        colliding = batch.filter(same_prefix[1:] | same_prefix[:-1])
        return dict(zip(colliding.column_names, colliding.columns, strict=True))

    sorted_leaves = leaves.repartitionByRange(*leaves.columns).sortWithinPartitions(
        "tree", "label"
    )
    return map_slices(
        sorted_leaves,
        filter_collisions,
        "tree int, label binary, node long",
        column="label",
    )


def find_bucket_representatives(
    signatures: DataFrame,
    n_sets: int,
    threshold: float,
    forest: LshForest,
    scratch: Folder,
) -> DataFrame:
    """Return the sorted bucket representatives (``leaders``) of each ``node`` that shares a bucket with another.

    A bucket holds the leaves of one tree whose ``signature`` labels have the same prefix, and is represented by its
    smallest node. Two sets are candidates if they share a representative. Candidate pairs are never enumerated.
    """
    min_length = forest.shortest_prefix(threshold)
    leaves = materialize(
        _find_colliding_leaves(signatures, forest, min_length), scratch
    )
    buckets = materialize(
        leaves.withColumn(
            "length", F.explode(F.sequence(F.lit(min_length), F.lit(forest.depth)))
        )
        .groupBy("tree", "length", _label_prefix(F.col("length")))
        .agg(F.count("*").alias("size"), F.min("node").alias("leader"))
        .where("size > 1"),
        scratch,
    )
    level_stats = (
        buckets.groupBy("tree", "length")
        .agg(F.expr("sum(size / 2 * (size - 1)) AS pairs"))
        .collect()
    )
    lengths = forest.prefix_lengths(
        {(row.tree, row.length): row.pairs for row in level_stats}, n_sets, threshold
    )

    prefix_length = F.lit(lengths)[F.col("tree")]
    selected_buckets = buckets.where(F.col("length") == prefix_length).select(
        "tree", "prefix", "leader"
    )
    memberships = lookup_join(
        leaves.select("node", "tree", _label_prefix(prefix_length)),
        selected_buckets,
        ["tree", "prefix"],
        "inner",
    )
    return memberships.groupBy("node").agg(
        F.sort_array(F.collect_set("leader")).alias("leaders")
    )
