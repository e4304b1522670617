"""Mine training triplets: an anchor, a positive with the same label, and hard negatives with other labels.

Negatives are selected relative to their positive, because one that scores as high as the positive is probably
mislabelled (Moreira et al., "NV-Retriever", 2024). Scores are inner products of integer vectors, and results are exact.

Every row is quantized once (``bit_codes``). Anchors and rows are hash-partitioned into blocks by row number, so
frequent labels or vectors don't cause skew, and each pair of an anchor block and a row block forms one tile. Within a
tile, the binary codes give lower and upper bounds on each pair's score. Only pairs whose bounds overlap the remaining
score range are scored exactly, and each tile returns only its top k per anchor. The search runs twice: first for
positives, then for negatives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientmart.llm.batches import (
    ColumnDict,
    arrow_schema,
    map_slices,
    lengths_to_offsets,
)
from clientmart.llm.bit_codes import BinaryQuantizer, BinaryCodes
from clientmart.llm.expressions import make_struct
from clientmart.operators.ranking import top_n_per_key
from clientmart.runtime import materialize

# The inner product of two vectors can't overflow if both squared norms are below this bound.
_SCORE_BOUND = 2**62
_STEP_ANCHORS, _STEP_ROWS = 32, 1024
_INDEX_SCHEMA = (
    "vec_id long, label string, is_anchor boolean, vector array<int>, "
    "words array<long>, alignments array<double>, residual double"
)
_MATCHES_SCHEMA = "anchor long, window int, row long, vec_id long, score long"


@dataclass(frozen=True)
class MiningConfig:
    """Selection criteria and performance settings for hard negative mining.

    Attributes:
        scale: Scale factor that converts a component ``x`` to the integer ``floor(scale * x)``.
        positives: Number of top-scoring rows with the same label to select per anchor.
        negatives: Number of rows with other labels to select per positive.
        min_percent: Minimum score of a negative, as a percentage of its positive's score.
        max_percent: Maximum score of a negative, as a percentage of its positive's score.
        code_levels: Number of one-bit codes per row. This and the next two settings affect only performance.
        query_bits: Number of bits per anchor component.
        block_components: Number of vector components on each side of a tile.
    """

    scale: int = 256
    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    code_levels: int = 4
    query_bits: int = 5
    block_components: int = 2**22


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * math.prod(matrix.shape[1:]), matrix.ravel()
    )


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _to_padded_matrix(
    lists: pa.ListArray, values: np.ndarray, width: int, filler: int = 0
) -> np.ndarray:
    """Reshape the flattened ``values`` into a matrix with one row per list, padded with ``filler``."""
    lengths = lists.value_lengths().to_numpy()
    parent_idx = lists.value_parent_indices().to_numpy()
    matrix = np.full((len(lists), width), filler, values.dtype)
    matrix[
        parent_idx, np.arange(len(values)) - lengths_to_offsets(lengths)[parent_idx]
    ] = values
    return matrix


def _build_index(df: DataFrame, quantizer: BinaryQuantizer, scale: int) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> ColumnDict:
        components = batch["embedding"].flatten().to_numpy(zero_copy_only=False)
        with np.errstate(over="ignore"):
            vectors = np.floor(
                _to_padded_matrix(batch["embedding"], components, quantizer.width)
                * scale
            )
            is_valid = (vectors**2).sum(axis=1) < _SCORE_BOUND
        codes = quantizer.encode(vectors[is_valid])
        return {
            name: batch[name].filter(is_valid)
            for name in ("vec_id", "label", "is_anchor")
        } | {
            "vector": _to_list_array(vectors[is_valid].astype(np.int32)),
            "words": _to_list_array(codes.words.view(np.int64)),
            "alignments": _to_list_array(codes.alignments),
            "residual": codes.residuals,
        }

    # Materialize so that row numbers stay stable when a task is retried.
    encoded = map_slices(
        df, encode_batch, _INDEX_SCHEMA, column="embedding", size=500_000
    )
    return materialize(encoded.withColumn("row", F.monotonically_increasing_id()))


class _TopKTracker:
    """Track the top k rows per anchor and score window. ``floors`` holds the minimum score a new row must reach."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray, count: int):
        self.floors = lows.copy()
        self.highs = highs
        self.count = count
        self.slots = self.rows = self.scores = np.zeros(0, np.int64)

    def may_want(
        self, lower_bounds: np.ndarray, upper_bounds: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the (anchor, row) pairs whose score bounds overlap the span of the anchor's open windows."""
        is_open = self.floors <= self.highs
        min_score = np.where(is_open, self.floors, np.inf).min(axis=1, keepdims=True)
        return (upper_bounds >= min_score) & (
            lower_bounds
            <= np.where(is_open, self.highs, -np.inf).max(axis=1, keepdims=True)
        )

    def offer(self, anchors: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        """Merge exact scores into the top k. Rows arrive in tie-break order, so later ones must be strictly better."""
        in_window = (self.floors[anchors] <= scores[:, None]) & (
            scores[:, None] <= self.highs[anchors]
        )
        pair_idx, window_idx = np.nonzero(in_window)
        slots = np.append(
            self.slots, anchors[pair_idx] * self.floors.shape[1] + window_idx
        )
        rows = np.append(self.rows, rows[pair_idx])
        scores = np.append(self.scores, scores[pair_idx])
        order = np.lexsort((rows, -scores, slots))
        ranks = np.arange(len(order)) - np.searchsorted(slots[order], slots[order])
        top_k_idx = order[ranks < self.count]
        kth_idx = order[ranks == self.count - 1]
        self.slots, self.rows, self.scores = (
            slots[top_k_idx],
            rows[top_k_idx],
            scores[top_k_idx],
        )
        self.floors.flat[slots[kth_idx]] = scores[kth_idx] + 1


def _search_tile(
    anchors: pa.Table,
    rows: pa.Table,
    quantizer: BinaryQuantizer,
    count: int,
    same_label: bool,
) -> list[ColumnDict]:
    """Return the top ``count`` rows per anchor and score window, among rows with the same or a different label."""
    anchors = anchors.sort_by("label")
    rows = rows.sort_by(
        [(name, "ascending") for name in ["label"] * same_label + ["vec_id", "row"]]
    )
    labels = (
        pa.chunked_array([*rows["label"].chunks, *anchors["label"].chunks])
        .combine_chunks()
        .dictionary_encode()
    )
    row_labels, anchor_labels = np.split(labels.indices.to_numpy(), [len(rows)])
    row_numbers = rows["row"].to_numpy()
    anchor_numbers = anchors["row"].to_numpy()
    vec_ids = rows["vec_id"].to_numpy()
    vectors = _to_matrix(rows["vector"])
    queries = _to_matrix(anchors["vector"])
    words = (
        _to_matrix(rows["words"])
        .view(np.uint64)
        .reshape(len(rows), quantizer.levels, -1)
    )
    codes = BinaryCodes(
        words, _to_matrix(rows["alignments"]), rows["residual"].to_numpy()
    )
    windows = anchors["windows"].combine_chunks()
    n_windows = windows.value_lengths().to_numpy().max()
    lows = _to_padded_matrix(
        windows, windows.flatten().field("low").to_numpy(), n_windows, filler=1
    )
    highs = _to_padded_matrix(
        windows, windows.flatten().field("high").to_numpy(), n_windows, filler=0
    )

    results = []
    for anchor_slice in (
        slice(start, start + _STEP_ANCHORS)
        for start in range(0, len(anchors), _STEP_ANCHORS)
    ):
        probes = quantizer.probe(queries[anchor_slice])
        top_k = _TopKTracker(lows[anchor_slice], highs[anchor_slice], count)
        eligible = (
            np.flatnonzero(np.isin(row_labels, anchor_labels[anchor_slice]))
            if same_label
            else np.arange(len(rows))
        )
        for row_batch in (
            eligible[start : start + _STEP_ROWS]
            for start in range(0, len(eligible), _STEP_ROWS)
        ):
            is_candidate = top_k.may_want(*probes.intervals(codes[row_batch]))
            is_candidate &= (
                anchor_labels[anchor_slice, None] == row_labels[row_batch]
            ) == same_label
            is_candidate &= anchor_numbers[anchor_slice, None] != row_numbers[row_batch]
            anchor_idx, row_idx = np.nonzero(is_candidate)
            exact_scores = np.einsum(
                "pc,pc->p",
                queries[anchor_slice][anchor_idx],
                vectors[row_batch[row_idx]],
                dtype=np.int64,
            )
            top_k.offer(anchor_idx, row_batch[row_idx], exact_scores)
        anchor_idx, window_idx = np.divmod(top_k.slots, n_windows)
        matches = {
            "row": row_numbers[top_k.rows],
            "vec_id": vec_ids[top_k.rows],
            "score": top_k.scores,
        }
        results.append(
            {
                "anchor": anchor_numbers[anchor_slice][anchor_idx],
                "window": window_idx,
                **matches,
            }
        )
    return results


@dataclass(frozen=True)
class _SearchIndex:
    """The quantized rows, with the number of blocks that anchors and rows are partitioned into."""

    index: DataFrame
    coder: BinaryQuantizer
    anchor_blocks: int
    row_blocks: int

    def best(self, anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
        """Return the top ``count`` rows per ``anchor`` and score ``window``, with their ``rank`` and ``score``."""
        quantizer = self.coder
        schema = arrow_schema(_MATCHES_SCHEMA)

        def search(tile_anchors: pa.Table, tile_rows: pa.Table) -> pa.Table:
            has_pairs = len(tile_anchors) and len(tile_rows)
            results = (
                _search_tile(tile_anchors, tile_rows, quantizer, count, same_label)
                if has_pairs
                else []
            )
            return pa.Table.from_batches(
                [pa.RecordBatch.from_pydict(columns, schema) for columns in results],
                schema,
            )

        def assign_block(n_blocks: int) -> Column:
            return F.pmod(F.hash("row"), F.lit(n_blocks))

        def explode_blocks(n_blocks: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))

        queries = anchors.select(
            "row",
            "label",
            "vector",
            "windows",
            assign_block(self.anchor_blocks).alias("anchor_block"),
        )
        queries = queries.withColumn("row_block", explode_blocks(self.row_blocks))
        rows = self.index.withColumn("row_block", assign_block(self.row_blocks))
        rows = rows.withColumn("anchor_block", explode_blocks(self.anchor_blocks))
        tile_keys = ("anchor_block", "row_block")
        matches = (
            queries.groupBy(*tile_keys)
            .cogroup(rows.groupBy(*tile_keys))
            .applyInArrow(search, _MATCHES_SCHEMA)
        )
        return top_n_per_key(
            matches,
            ["anchor", "window"],
            ["score DESC", "vec_id", "row"],
            count,
            "rank",
        )


def _percent_of(score_column: str, percent: int, rounding_func: str) -> Column:
    scaled_expr = (
        f"{rounding_func}(CAST({score_column} AS DECIMAL(19, 0)) * {percent} / 100)"
    )
    return F.expr(
        f"bigint(least(greatest({scaled_expr}, -{_SCORE_BOUND}), {_SCORE_BOUND}))"
    )


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine triplets from ``vectors`` (``vec_id``, ``label``, ``embedding``) for each row where ``is_anchor`` is true.

    Returns one row per triplet: ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. Higher scores rank first, and ties go to the smaller id. A positive with
    no qualifying negative produces no row, which is always the case when its score is below zero.

    A row is excluded if its id, label or vector is null, if a component is null or not finite, or if its integer
    vector has a norm of 2**31 or more, where scores could overflow. Shorter vectors, including empty ones, are
    zero-padded. Duplicate rows and rows that share an id are treated independently and can be each other's positives.
    Extra columns are ignored, and empty input produces empty output.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("string"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        F.col("embedding").cast("array<double>"),
    ).dropna()
    n_rows, n_anchors, max_dim = rows.agg(
        F.count("*"), F.count_if("is_anchor"), F.max(F.size("embedding"))
    ).first()
    quantizer = BinaryQuantizer(max_dim or 0, config.code_levels, config.query_bits)
    index = _build_index(rows, quantizer, config.scale)
    anchors = materialize(
        index.where("is_anchor").select("row", "vec_id", "label", "vector")
    )

    rows_per_block = max(1, config.block_components // quantizer.width)
    anchor_blocks = max(1, math.ceil(n_anchors / rows_per_block))
    cores_per_anchor_block = (
        vectors.sparkSession.sparkContext.defaultParallelism / anchor_blocks
    )
    search_index = _SearchIndex(
        index,
        quantizer,
        anchor_blocks,
        math.ceil(max(n_rows / rows_per_block, cores_per_anchor_block)),
    )

    full_score_range = F.array(
        make_struct(low=F.lit(-_SCORE_BOUND), high=F.lit(_SCORE_BOUND))
    )
    positives = search_index.best(
        anchors.withColumn("windows", full_score_range),
        config.positives,
        same_label=True,
    )
    low = _percent_of("score", config.min_percent, "ceil")
    high = _percent_of("score", config.max_percent, "floor")
    window = F.struct("rank", "vec_id", "score", low.alias("low"), high.alias("high"))
    windows = positives.groupBy(F.col("anchor").alias("row")).agg(
        F.sort_array(F.collect_list(window)).alias("windows")
    )
    anchors = materialize(anchors.join(windows, "row"))

    negatives = search_index.best(anchors, config.negatives, same_label=False)
    return negatives.join(
        anchors.selectExpr("row AS anchor", "vec_id AS anchor_id", "windows"), "anchor"
    ).selectExpr(
        "anchor_id",
        "windows[window].vec_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "windows[window].score AS positive_score",
        "score AS negative_score",
    )
