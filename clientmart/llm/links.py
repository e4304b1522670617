"""Exact verification of similarity join candidates without materializing pairs.

Texts that share a blocking key (``leaders``) form a cell. Each task computes the similarity matrix for a cell and
returns one row per text: the number of documents it is linked to and the smallest node in its connected component. A
pair that occurs in several cells is counted only in the first.

A cell too large for one task is treated as a dense cluster (``crowd``). Most of its pairs are either resolved without a
comparison (see the ``crowds`` module) or already covered by an earlier dense cluster. The remaining texts are split
into blocks, and each pair of blocks is compared in one tile.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientmart.llm.crowds import DenseClusters
from clientmart.llm.expressions import index_range
from clientmart.llm.shingles import intersection_sizes, shingle_hashes
from clientmart.operators.frames import union_all
from clientmart.operators.joins import semi_join_keys, lookup_join
from clientmart.runtime import materialize
from clientmart.sources.files import Folder

# Members of the same group need no pairwise comparison. Apart from these sentinels, group IDs are dense cluster IDs.
_NO_GROUP, _FAR = -1, -2
# Fixed cost per text on top of its shingle count, accounting for its row and column in the tile matrix.
_TEXT_WEIGHT = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings.

    Two texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. ``block_weight`` bounds the work per task: a block holds up to about that many shingles, or a
    thousandth as many texts.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    block_weight: int = 600_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle needs a word"
            )


def _explode_cell_members(candidates_df: DataFrame) -> DataFrame:
    """Explode candidates to one row per text and ``cell``, listing the text's preceding cells in ``earlier``."""
    exploded_df = candidates_df.select(
        "*", F.posexplode("leaders").alias("place", "cell")
    )
    return exploded_df.withColumns(
        {
            "earlier": F.slice("leaders", 1, F.col("place")),
            "weight": F.col("n_shingles") + _TEXT_WEIGHT,
        }
    )


def _prefilter_candidates(
    candidates_df: DataFrame, config: SimilarityConfig, scratch_dir: Folder
) -> tuple[DataFrame, DataFrame | None]:
    """Return the cell members with their ``group`` and ``text`` or ``difference``, and the clique members.

    The second result is ``None`` if no cell is oversized.
    """
    node_cells_df = _explode_cell_members(candidates_df).select(
        "node", "cell", "weight"
    )
    cell_weights_df = node_cells_df.groupBy("cell").agg(F.sum("weight").alias("weight"))
    oversized_df = cell_weights_df.where(
        F.col("weight") > config.block_weight
    ).selectExpr("cell", "true AS crowd")
    if (oversized_df := materialize(oversized_df, scratch_dir)).count() == 0:
        null_columns = {
            "group": F.lit(None).cast("long"),
            "difference": F.lit(None).cast("array<long>"),
        }
        return _explode_cell_members(candidates_df).withColumns(null_columns), None

    home_cells_df = (
        semi_join_keys(node_cells_df, oversized_df.select("cell"))
        .groupBy("node")
        .agg(F.min("cell").alias("home"))
    )
    half_block_size = config.block_weight // _TEXT_WEIGHT // 2
    clusters = DenseClusters.count(
        candidates_df.join(home_cells_df, "node"),
        config.shingle_words,
        half_block_size,
        scratch_dir,
    )
    classified_df = materialize(clusters.verdicts(config.threshold), scratch_dir)

    light_df = classified_df.where("is_light").select("node", "is_light")
    retained_df = lookup_join(
        node_cells_df.join(light_df, "node", "left"), oversized_df, ["cell"]
    ).where("crowd IS NULL OR is_light IS NULL")
    cells_df = retained_df.select("node", "cell").union(
        clusters.prefix_cells(light_df, config.threshold)
    )
    blocking_keys_df = cells_df.groupBy("node").agg(
        F.sort_array(F.collect_list("cell")).alias("leaders")
    )
    enriched_df = candidates_df.drop("leaders", "text").join(
        classified_df, "node", "left"
    )
    members = materialize(
        lookup_join(
            _explode_cell_members(enriched_df.join(blocking_keys_df, "node")).drop(
                "leaders"
            ),
            oversized_df,
            ["cell"],
        ),
        scratch_dir,
    )

    dense_df = clusters.with_differences(members.where("crowd")).withColumns(
        {
            "group": F.expr(
                f"coalesce(nullif(home, cell), clique, IF(is_far, {_FAR}, NULL))"
            ),
            "weight": F.size("difference") + _TEXT_WEIGHT,
        }
    )
    regular_df = members.where("crowd IS NULL").join(
        candidates_df.select("node", "text"), "node"
    )
    clique_members_df = enriched_df.where("clique IS NOT NULL").select(
        "node", "copies", "clique"
    )
    return (
        union_all(
            [
                materialize(dense_df, scratch_dir),
                regular_df.withColumn("group", F.col("clique")),
            ]
        ),
        clique_members_df,
    )


def _tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Hash-partition each cell into blocks and replicate each block to its tiles.

    The cell's heaviest group gets the last blocks, which are not compared with each other.
    """
    group_weights_df = members.groupBy("cell", "group").agg(
        F.sum("weight").alias("weight")
    )
    main_group = F.max(F.when(F.col("group").isNotNull(), F.struct("weight", "group")))
    main_group_weight = F.coalesce(main_group.weight, F.lit(0))
    block_counts_df = group_weights_df.groupBy("cell").agg(
        main_group.group.alias("main_group"),
        F.ceil((F.sum("weight") - main_group_weight) / block_weight).alias("n_open"),
        F.ceil(main_group_weight / block_weight).alias("n_settled"),
    )
    n_open, n_settled, block, other_block = map(
        F.col, ("n_open", "n_settled", "block", "other")
    )
    in_main_group = F.col("group") == F.col("main_group")
    node_hash = F.xxhash64("node")
    return (
        lookup_join(members, block_counts_df.where("n_open > 0"), ["cell"], "inner")
        .withColumn(
            "block",
            F.when(in_main_group, n_open + F.pmod(node_hash, n_settled)).otherwise(
                F.pmod(node_hash, n_open)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                index_range(
                    F.lit(0),
                    F.when(in_main_group, n_open).otherwise(n_open + n_settled),
                )
            ),
        )
        .select(
            "cell",
            F.least(block, other_block).alias("low"),
            F.greatest(block, other_block).alias("high"),
            F.coalesce("group", F.lit(_NO_GROUP)).alias("group"),
            *("block", "node", "copies", "n_shingles", "earlier", "text", "difference"),
        )
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of an adjacency matrix with the smallest index in its connected component, or -1 if isolated."""
    roots = np.full(len(adjacency), -1)
    for seed in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [seed] if roots[seed] < 0 else []
        while len(frontier):
            roots[frontier] = seed
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _compute_similarities(
    tile: pa.Table, low: np.ndarray, high: np.ndarray, shingle_words: int
) -> np.ndarray:
    """Return the Jaccard similarity matrix between the ``low`` and ``high`` rows.

    ``difference`` can stand in for the full shingle sets, because the symmetric difference of two sets is unchanged
    when each is replaced by its symmetric difference with a common reference set.
    """
    if tile["difference"].null_count:
        hash_sets = [
            shingle_hashes(text, shingle_words) for text in tile["text"].to_pylist()
        ]
    else:
        hash_sets = list(tile["difference"].to_numpy())
    sizes = tile["n_shingles"].to_numpy()
    correction = (sizes - [len(hashes) for hashes in hash_sets]) / 2
    intersections = (
        intersection_sizes(hash_sets, low, high)
        + correction[low, None]
        + correction[high]
    )
    return intersections / (sizes[low, None] + sizes[high] - intersections)


def _verify_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    tile = tile.sort_by("node")
    nodes, copies, groups, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "group", "block")
    )
    low, high = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    is_similar = (
        _compute_similarities(tile, low, high, config.shingle_words) >= config.threshold
    )
    should_count = intersection_sizes(list(tile["earlier"].to_numpy()), low, high) == 0
    should_count &= (groups[low, None] != groups[high]) | (groups[high] == _NO_GROUP)

    def to_adjacency(pair_mask: np.ndarray) -> np.ndarray:
        matrix, (rows, columns) = np.zeros((len(tile), len(tile)), bool), np.nonzero(
            pair_mask
        )
        matrix[low[rows], high[columns]] = matrix[high[columns], low[rows]] = (
            low[rows] != high[columns]
        )
        return matrix

    adjacency = to_adjacency(is_similar)
    match_counts = np.einsum("ab,b->a", to_adjacency(is_similar & should_count), copies)
    links = pa.table(
        {
            "node": nodes,
            "root": nodes[_label_components(adjacency)],
            "partners": match_counts,
        }
    )
    return links.filter(adjacency.any(axis=1))


def verify_candidates(
    candidates_df: DataFrame, config: SimilarityConfig, scratch_dir: Folder
) -> DataFrame:
    """Verify candidates by exact Jaccard similarity and return the resulting links.

    ``candidates_df`` has one row per distinct text, with ``node``, ``text``, ``n_shingles``, ``copies`` and
    ``leaders``.

    Returns one or more rows per linked ``node``, each connecting it to a ``root`` with ``root <= node``. A node's
    ``partners`` values sum to the number of documents with similar but not identical text.
    """
    members, clique_members_df = _prefilter_candidates(
        candidates_df, config, scratch_dir
    )
    tiles = _tiles(members, config.block_weight).groupBy("cell", "low", "high")
    links_df = tiles.applyInArrow(
        lambda tile: _verify_tile(tile, config), "node long, root long, partners long"
    )
    if clique_members_df is not None:
        cliques_df = clique_members_df.groupBy("clique").agg(
            F.min("node").alias("root"), F.sum("copies").alias("size")
        )
        links_df = links_df.union(
            lookup_join(clique_members_df, cliques_df, ["clique"]).selectExpr(
                "node", "root", "size - copies"
            )
        )
    return materialize(links_df, scratch_dir)
