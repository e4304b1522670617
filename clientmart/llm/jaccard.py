"""Self-join a corpus on the Jaccard similarity of word shingles to find and drop near duplicates.

A single scan computes a digest and a MinHash signature of each document's shingles. All documents with the same digest
are collapsed into one node. The LSH forest (``forest``) selects candidate nodes, and only their texts are read again
and compared exactly (``links``). Each connected component forms a cluster.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from clientmart.llm.batches import ColumnDict, map_slices
from clientmart.llm.documents import (
    KEY_TYPE,
    broadcast_if_small,
    document_key,
    semi_join_keys,
    anti_join_keys,
)
from clientmart.llm.expressions import make_struct
from clientmart.llm.forest import LshForest, find_bucket_representatives
from clientmart.llm.links import SimilarityConfig, verify_candidates
from clientmart.llm.shingles import shingle_hashes
from clientmart.operators.components import find_roots
from clientmart.operators.joins import lookup_join
from clientmart.runtime import materialize, create_scratch_folder
from clientmart.sources.files import Folder


def _compute_signatures(
    docs: DataFrame, config: SimilarityConfig, forest: LshForest
) -> DataFrame:
    """Return each document's unique ``row`` number and, if it has words, its shingle ``digest`` and ``signature``."""

    def sketch_batch(batch: pa.RecordBatch) -> ColumnDict:
        shingle_sets = [
            shingle_hashes(text, config.shingle_words)
            for text in batch["text"].to_pylist()
        ]
        return {
            "key": batch["key"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [
                xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in shingle_sets
            ],
            "signature": [
                forest.signature(shingles) if len(shingles) else None
                for shingles in shingle_sets
            ],
        }

    keyed_docs = docs.select(document_key(docs).alias("key"), "text")
    sketches = map_slices(
        keyed_docs,
        sketch_batch,
        f"key {KEY_TYPE}, n_shingles long, digest binary, signature binary",
    )
    return sketches.withColumn("row", F.monotonically_increasing_id())


def _generate_candidates(
    docs: DataFrame, nodes: DataFrame, representatives: DataFrame, scratch: Folder
) -> DataFrame:
    """Return the nodes that share an LSH bucket with another node, each with the text of one of its documents."""
    candidate_nodes = nodes.select("node", "first.key", "copies", "n_shingles").join(
        representatives, "node"
    )
    candidate_lookup = broadcast_if_small(materialize(candidate_nodes, scratch))
    candidate_texts = docs.select(document_key(docs).alias("key"), "text").join(
        candidate_lookup, "key"
    )
    return materialize(candidate_texts.drop("key").distinct(), scratch)


def _assign_clusters(
    docs: DataFrame, config: SimilarityConfig, forest: LshForest
) -> DataFrame:
    """Return each input row's ``key``, the key of the ``first`` document in its cluster, and ``n_links``."""
    scratch = create_scratch_folder(docs.sparkSession)
    sketches = materialize(_compute_signatures(docs, config, forest), scratch)
    non_empty_sketches = sketches.where("n_shingles > 0")
    node_id = F.min("row").alias("node")
    nodes = materialize(
        non_empty_sketches.groupBy("digest", "n_shingles").agg(
            node_id,
            F.count("*").alias("copies"),
            F.min(make_struct(unnamed=F.isnull("key.doc_id"), key=F.col("key"))).alias(
                "first"
            ),
        ),
        scratch,
    )
    signatures = non_empty_sketches.groupBy("digest", "signature").agg(node_id)
    representatives = find_bucket_representatives(
        signatures, nodes.count(), config.threshold, forest, scratch
    )
    links = verify_candidates(
        _generate_candidates(docs, nodes, representatives, scratch), config, scratch
    )

    roots = find_roots(
        links.where("node > root").selectExpr("node", "root AS parent").distinct(),
        scratch,
    )
    neighbour_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    linked_nodes = materialize(
        nodes.join(neighbour_counts, "node", "left")
        .join(roots, "node", "left")
        .selectExpr(
            "digest",
            "first",
            "coalesce(root, node) AS root",
            "copies - 1 + coalesce(partners, 0) AS n_links",
        )
        .where("n_links > 0"),
        scratch,
    )
    canonical_keys = linked_nodes.groupBy("root").agg(F.min("first").key.alias("first"))
    clusters = lookup_join(linked_nodes.drop("first"), canonical_keys, ["root"])
    assignments = materialize(
        lookup_join(sketches.select("key", "digest"), clusters, ["digest"]).selectExpr(
            "key", "coalesce(first, key) AS first", "coalesce(n_links, 0) AS n_links"
        )
    )
    scratch.remove()
    return assignments


def jaccard_join(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Link similar documents and cluster them into connected components.

    Returns one row per input row: ``doc_id``; ``class_id``, the smallest id in its cluster; and ``n_links``, the number
    of other rows similar to it, including exact duplicates. Every link is verified against the full texts. A pair
    exactly at the threshold is found with probability ``forest.recall``, and more similar pairs with higher
    probability.

    A text without words matches nothing, not even another empty text. Repeated rows count as duplicates of each other.
    Rows with a null or shared id are compared by their own texts, and a cluster has a null id only if all its ids are
    null. Extra columns are ignored, and empty input produces empty output.
    """
    assignments = _assign_clusters(docs, config, forest)
    return assignments.select(
        "key.doc_id", F.col("first.doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each ``jaccard_join`` cluster, with all its columns.

    Ties between rows with the same id are broken deterministically by their content.
    """
    linked_docs = _assign_clusters(docs, config, forest).where("n_links > 0")
    duplicate_keys = materialize(
        linked_docs.groupBy("key", F.expr("key = first AS stays"))
        .count()
        .where("NOT stays OR count > 1")
    )
    unique_docs = anti_join_keys(docs, duplicate_keys)
    tied_keys = duplicate_keys.where("stays")
    if tied_keys.count() == 0:
        return unique_docs

    # Spark pushes the rank limit down to each map task, so a row's duplicates aren't all shuffled to one task.
    tied_rows = semi_join_keys(docs, tied_keys).select(
        document_key(docs).alias("key"), F.struct("*").alias("row")
    )
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.to_json("row")))
    return unique_docs.union(
        tied_rows.withColumn("rank", rank).where("rank = 1").select("row.*")
    )
