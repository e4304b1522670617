"""Score documents by the cross-entropy difference between a target language model and a whole-corpus model.

The method is from Moore and Lewis, "Intelligent Selection of Language Model Training Data" (ACL 2010). Both models
are word bigram models with a shared vocabulary and the same smoothing, trained on every token.

The vocabulary and bigram counts grow with the corpus, so they are never collected on one node. Each block of documents
(``token_blocks``) counts its distinct words, and later its bigrams. Spark sums these counts and joins back the totals
of n-grams that occur in multiple blocks; for the rest, the block's local count is already the total. The hot keys of
that join use a broadcast lookup instead (``common_grams``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientmart.llm.batches import ColumnDict, lengths_to_offsets
from clientmart.llm.common_grams import CommonGrams
from clientmart.llm.token_blocks import (
    BLOCK_COLUMNS,
    COUNT_COLUMNS,
    POSITION_COLUMNS,
    SIDES,
    TokenBlock,
    apply_totals,
    group_totals_by_block,
    count_rows,
    build_token_blocks,
    dense_ranks,
)
from clientmart.operators.frames import union_all
from clientmart.runtime import create_scratch_folder, clone_session

_MIN_WORD_COUNT = 2
_SCORES_SCHEMA = "doc_id long, n_tokens long, target_entropy double, background_entropy double, score double"

# The Parquet reader loads thousands of rows per batch, so cap the blocks per file to bound its memory use.
_BLOCKS_PER_FILE = 16

# Every step is materialized, so its shuffle files can be deleted immediately. Use a shuffled hash join when the totals
# are small enough. Most n-grams in a task are distinct, so two-level aggregation's first-level map would always miss.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}


@dataclass(frozen=True)
class BigramConfig:
    """Settings shared by the target and background models.

    Attributes:
        prior: The smoothing weight, in tokens, given to the next lower-order model in each estimate.
        block_tokens: The number of tokens per block. Like the next two settings, it does not affect the result.
        shares: The number of bigram shards, aggregated sequentially. More shards reduce peak disk usage.
        common_grams: The maximum number of words, and of bigrams per shard, whose totals are broadcast, not joined.
    """

    prior: float = 1000.0
    block_tokens: int = 2_000_000
    shares: int = 3
    common_grams: int = 500_000


@dataclass(frozen=True)
class _CorpusStats:
    """Vocabulary size, plus token and unknown-token counts for the target and the whole corpus."""

    n_words: int
    n_tokens: tuple[int, int]
    n_unknown: tuple[int, int]


class _Step:
    """A DataFrame materialized in its own scratch folder, so it can be deleted once the next step is written."""

    def __init__(
        self,
        rows: DataFrame,
        reader_session: SparkSession | None = None,
        rows_per_file: int = 0,
    ):
        self._folder = create_scratch_folder(rows.sparkSession)
        path = f"{self._folder.path}/rows"
        rows.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        self.rows = (
            (reader_session or rows.sparkSession).read.schema(rows.schema).parquet(path)
        )

    def free(self) -> None:
        """Delete the materialized data."""
        self._folder.remove()


def _aggregate_gram_counts(
    blocks: DataFrame, count: Callable[[TokenBlock], ColumnDict]
) -> DataFrame:
    sums = (F.sum(side).alias(side) for side in SIDES)
    return (
        count_rows(blocks, count, COUNT_COLUMNS)
        .groupBy("gram")
        .agg(*sums, F.count("*").alias("blocks"))
    )


def _distribute_gram_counts(
    blocks: DataFrame,
    count: Callable[[TokenBlock], ColumnDict],
    totals: _Step,
    config: BigramConfig,
) -> tuple[CommonGrams, _Step]:
    """Return broadcast totals for the most common n-grams, and per-``block`` totals for the other shared n-grams."""
    shared_totals = totals.rows.where("blocks > 1")
    common = CommonGrams.among(shared_totals, config.common_grams)
    gram_positions = count_rows(
        blocks, lambda block: common.others(count(block)), POSITION_COLUMNS
    )
    block_totals = _Step(
        group_totals_by_block(
            gram_positions.join(shared_totals, "gram").select("block", "place", *SIDES)
        )
    )
    totals.free()
    return common, block_totals


def _apply_vocabulary(
    blocks: _Step, config: BigramConfig
) -> tuple[_Step, _CorpusStats]:
    """Rewrite the blocks with corpus-wide word counts, mapping words that occur only once to the unknown token."""
    word_totals = _Step(_aggregate_gram_counts(blocks.rows, TokenBlock.word_rows))
    in_vocab = F.col("corpus") >= _MIN_WORD_COUNT
    unknown_sums = (F.sum(F.when(~in_vocab, F.col(side))) for side in SIDES)
    n_known, *sums = (
        n or 0
        for n in word_totals.rows.agg(
            F.count_if(in_vocab), *map(F.sum, SIDES), *unknown_sums
        ).first()
    )
    n_tokens = tuple(sums[:2])
    n_unknown = tuple(sums[2:])
    common, block_totals = _distribute_gram_counts(
        blocks.rows, TokenBlock.word_rows, word_totals, config
    )

    def update_block(
        block: TokenBlock, places: np.ndarray, totals: np.ndarray
    ) -> Iterator[ColumnDict]:
        word_counts = block.word_counts.copy()
        word_counts[:, places] = totals
        common.fill_in(block.words, word_counts)
        yield block.with_vocabulary(
            word_counts, word_counts[-1] >= _MIN_WORD_COUNT, n_unknown
        ).as_row()

    updated_blocks = _Step(
        apply_totals(blocks.rows, block_totals.rows, update_block, BLOCK_COLUMNS),
        rows_per_file=_BLOCKS_PER_FILE,
    )
    for step in (blocks, common, block_totals):
        step.free()
    return updated_blocks, _CorpusStats(n_known + any(n_unknown), n_tokens, n_unknown)


def _compute_bigram_totals(
    blocks: DataFrame, share: int, config: BigramConfig
) -> tuple[CommonGrams, _Step]:
    count_bigrams = partial(TokenBlock.bigram_rows, share=share, shares=config.shares)
    return _distribute_gram_counts(
        blocks,
        count_bigrams,
        _Step(_aggregate_gram_counts(blocks, count_bigrams).where("blocks > 1")),
        config,
    )


def _score_block(
    block: TokenBlock,
    places: np.ndarray,
    totals: np.ndarray,
    common: Sequence[CommonGrams],
    census: _CorpusStats,
    prior: float,
) -> Iterator[ColumnDict]:
    """Compute each token's loss in bits under the target and background models, leaving its document out of both."""
    bigram_ids, bigram_counts = block.bigrams()
    bigram_counts[:, bigram_ids[places]] = totals
    grams = block.bigram_grams(bigram_ids, np.arange(len(bigram_ids)))[1]
    for shard_lookup in common:
        shard_lookup.fill_in(grams, bigram_counts)

    def score_documents(doc_slice: slice, token_slice: slice) -> ColumnDict:
        lengths = block.lengths[doc_slice]
        tokens = block.tokens[token_slice]
        token_bigrams = bigram_ids[token_slice]
        doc_indices = np.repeat(np.arange(len(lengths)), lengths)
        prev_indices = block.previous[token_slice] - token_slice.start

        def count_within_document(gram_ids: np.ndarray) -> np.ndarray:
            pair_ids = dense_ranks(gram_ids * len(lengths) + doc_indices)
            return np.bincount(pair_ids)[pair_ids]

        def compute_losses(
            word_totals: np.ndarray,
            bigram_totals: np.ndarray,
            n_tokens: int,
            is_member: np.ndarray | bool,
        ) -> np.ndarray:
            word_freq = word_totals[tokens] - doc_word_counts * is_member
            unigram_prob = (word_freq + prior / max(1, census.n_words)) / (
                n_tokens - lengths[doc_indices] * is_member + prior
            )
            bigram_freq = bigram_totals[token_bigrams] - doc_bigram_counts * is_member
            return -np.log2(
                (bigram_freq + prior * unigram_prob) / (word_freq[prev_indices] + prior)
            )

        def mean_per_document(losses: np.ndarray) -> pa.Array:
            return pa.array(
                np.bincount(doc_indices, losses, len(lengths)) / np.maximum(lengths, 1),
                mask=lengths == 0,
            )

        doc_word_counts = count_within_document(tokens)
        doc_bigram_counts = count_within_document(token_bigrams)
        memberships = (block.token_in_target[token_slice], True)
        target_losses, background_losses = map(
            compute_losses,
            block.word_counts,
            bigram_counts,
            census.n_tokens,
            memberships,
        )
        differences = target_losses - background_losses
        return {
            "doc_id": block.doc_ids[doc_slice],
            "n_tokens": lengths,
            "target_entropy": mean_per_document(target_losses),
            "background_entropy": mean_per_document(background_losses),
            "score": mean_per_document(differences),
            "token_differences": pa.ListArray.from_arrays(
                lengths_to_offsets(lengths), differences.astype(np.float32)
            ),
        }

    return (score_documents(*slices) for slices in block.runs())


def score_cross_entropy(
    docs: DataFrame,
    in_target: Column,
    config: BigramConfig = BigramConfig(),
    per_token: bool = False,
) -> DataFrame:
    """Score every document, training the target model on ``in_target`` rows and the background model on all rows.

    Returns one row per input row: ``doc_id``; ``n_tokens``, the number of lowercased words plus one end token; the
    mean loss per token in bits, as ``target_entropy`` and ``background_entropy``; and their difference, ``score``.
    Lower scores mean the document is more similar to the target. ``per_token`` adds the ``token_differences`` array.
    Scoring is leave-one-out: a document's own counts are excluded, so being in the target set gives no advantage.

    The vocabulary is every word that occurs at least twice, regardless of corpus size. Words that occur once are
    counted and scored as a single unknown token. Bigrams are not pruned.

    Text with no words gets zero tokens and null scores, and long text is never truncated. A null ``in_target`` is
    treated as false, and the target model is uniform if there are no target documents. IDs and extra columns do not
    affect scores, duplicate rows are counted each time they occur, and empty input gives empty output.
    """
    spark = docs.sparkSession
    is_target = F.coalesce(in_target, F.lit(False))
    labeled_docs = docs.select(
        F.col("doc_id").cast("long"), "text", is_target.alias("in_target")
    )
    raw_blocks = _Step(
        build_token_blocks(labeled_docs, config.block_tokens),
        clone_session(spark, _STEP_SETTINGS),
        _BLOCKS_PER_FILE,
    )
    blocks, corpus_stats = _apply_vocabulary(raw_blocks, config)
    common, totals = zip(
        *(
            _compute_bigram_totals(blocks.rows, shard, config)
            for shard in range(config.shares)
        ),
        strict=True,
    )

    score_fn = partial(
        _score_block, common=common, census=corpus_stats, prior=config.prior
    )
    schema = _SCORES_SCHEMA + (", token_differences array<float>" if per_token else "")
    scores = _Step(
        apply_totals(
            blocks.rows, union_all(step.rows for step in totals), score_fn, schema
        ),
        spark,
    )
    for step in (blocks, *common, *totals):
        step.free()
    return scores.rows
