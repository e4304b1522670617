"""Prune comparisons in dense clusters: cells of the similarity join that are too large for all-pairs comparison.

Texts are shingled once and the shingle frequencies counted, which resolves most pairs exactly and in linear time:

- A text is *light* if it has too many rare shingles to match on boilerplate alone. It is removed from its clusters and
  compared only with texts that share one of its rarest shingles (the prefix filter of Chaudhuri et al., ICDE 2006).
- Near duplicates of a text are all close to their *core*, the shingles that most of them contain. Those close enough
  that any two must be similar form a *clique*, whose edges can be derived from its size.
- Texts are *far* if they have so many unique shingles that no two of them can be similar.

Texts that still need comparing are reduced to their symmetric difference from a core, which preserves all distances.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientmart.llm.batches import ColumnDict, map_slices
from clientmart.llm.shingles import shingle_hashes
from clientmart.llm.sieve import bloom_prefilter
from clientmart.operators.joins import semi_join_keys, lookup_join
from clientmart.runtime import materialize
from clientmart.sources.files import Folder


@dataclass(frozen=True)
class DenseClusters:
    """The shingled ``texts`` of all dense clusters, the ``cores`` of their homes, and ``rare`` shingle counts per text.

    A text's ``home`` is the first dense cluster it belongs to. Its rare shingle counts are grouped by document
    frequency ``n`` and by ``leader``, the smallest node ID containing the shingle.
    """

    texts: DataFrame
    cores: DataFrame
    rare: DataFrame

    @classmethod
    def count(
        cls,
        clustered_texts: DataFrame,
        shingle_words: int,
        max_doc_freq: int,
        scratch: Folder,
    ) -> DenseClusters:
        """Count shingles in texts (``node``, ``home``, ``text``). Those in at most ``max_doc_freq`` texts are rare."""

        def shingle_batch(batch: pa.RecordBatch) -> ColumnDict:
            shingle_sets = [
                shingle_hashes(text, shingle_words).view(np.int64)
                for text in batch["text"].to_pylist()
            ]
            return {
                "node": batch["node"],
                "home": batch["home"],
                "size": list(map(len, shingle_sets)),
                "shingles": shingle_sets,
            }

        schema = "node long, home long, size long, shingles array<long>"
        texts = materialize(
            map_slices(
                clustered_texts.select("node", "home", "text"), shingle_batch, schema
            ),
            scratch,
        )
        postings = texts.select("node", "home", F.explode("shingles").alias("probe"))
        cluster_freqs = postings.groupBy("home", "probe").agg(
            F.count("*").alias("n"), F.min("node").alias("leader")
        )
        cluster_freqs = materialize(cluster_freqs, scratch)
        core_shingles = lookup_join(
            cluster_freqs.where("n > 1"), texts.groupBy("home").count(), ["home"]
        ).where("2 * n > count")
        cores = materialize(
            core_shingles.groupBy("home").agg(F.collect_list("probe").alias("core")),
            scratch,
        )

        doc_freqs = cluster_freqs.groupBy("probe").agg(
            F.sum("n").alias("n"), F.min("leader").alias("leader")
        )
        rare_shingles = materialize(
            doc_freqs.where(F.col("n") <= max(1, max_doc_freq)), scratch
        )
        shared = rare_shingles.where("n > 1")
        shared_postings = lookup_join(
            bloom_prefilter(postings, shared, shared.count()),
            shared,
            ["probe"],
            "inner",
        ).select("node", "n", "leader")
        rare_counts = (
            shared_postings.union(
                rare_shingles.where("n = 1").select("leader", "n", "leader")
            )
            .groupBy(*shared_postings.columns)
            .count()
        )
        return cls(texts, cores, materialize(rare_counts, scratch))

    def verdicts(self, threshold: float) -> DataFrame:
        """Classify each ``node``, returning its ``home``, its ``clique`` if any, and ``is_light`` and ``is_far`` flags.

        Suppose a text is missing m of the c core shingles and has e extra shingles. If (c - 2m) / (c + 2e) meets the
        threshold, so does its similarity to any other such text.
        """
        rare_counts = self.rare.groupBy("node").agg(
            F.expr("sum(count) AS rare"), F.expr("sum(IF(n = 1, count, 0)) AS private")
        )
        core_overlap = lookup_join(self.texts, self.cores, ["home"]).selectExpr(
            "node",
            "home",
            "size",
            "array_size(core) AS c",
            "array_size(array_intersect(shingles, core)) AS common",
        )
        similarity_lower_bound = F.expr(
            "(c - 2 * (c - common)) / (c + 2 * (size - common))"
        )
        return core_overlap.join(rare_counts, "node", "left").select(
            "node",
            "home",
            F.when(similarity_lower_bound >= threshold, F.col("home")).alias("clique"),
            (F.expr("(size - coalesce(rare, 0)) / size") < threshold).alias("is_light"),
            (
                F.expr("coalesce((size - private) / (size + private), 1)") < threshold
            ).alias("is_far"),
        )

    def prefix_cells(self, light_nodes: DataFrame, threshold: float) -> DataFrame:
        """Return extra (``node``, ``cell``) assignments that group ``light_nodes`` with all their candidate matches.

        Two similar texts must share a shingle in their prefixes (their rarest shingles). Texts with the same prefix
        shingle are grouped by its leader, in a cell with a negative ID.
        """
        offset_expr = (
            "sum(count) OVER (PARTITION BY node ORDER BY n, leader) - count AS before"
        )
        ranked = self.rare.join(self.texts.select("node", "size"), "node").selectExpr(
            "*", offset_expr
        )
        in_prefix = ranked.where(
            (F.col("n") > 1)
            & (F.col("before") <= F.ceil(F.col("size") * (1 - threshold)))
        )
        members = in_prefix.selectExpr("node", "-1 - leader AS cell").distinct()
        return semi_join_keys(
            members, members.join(light_nodes, "node").select("cell").distinct()
        )

    def with_differences(self, members: DataFrame) -> DataFrame:
        """Add each ``node``'s symmetric ``difference`` from the core of the most common home in its ``cell``."""
        home_counts = members.groupBy("cell", "home").count()
        references = home_counts.groupBy("cell").agg(
            F.max(F.struct("count", "home")).home.alias("reference")
        )
        members_with_ref = lookup_join(members, references, ["cell"])
        texts = (
            members_with_ref.select("node", "reference")
            .distinct()
            .join(self.texts, "node")
        )
        difference_expr = (
            "concat(array_except(shingles, core), array_except(core, shingles))"
        )
        differences = lookup_join(
            texts, self.cores.toDF("reference", "core"), ["reference"]
        ).selectExpr(
            "node", "reference", f"coalesce({difference_expr}, shingles) AS difference"
        )
        return members_with_ref.join(differences, ["node", "reference"]).drop(
            "reference"
        )
