"""Detect toxic passages and use them to score documents.

Each word is scored by the log-odds of its stem in toxic versus clean documents, with a Dirichlet prior that shrinks
rare stems toward zero. Stems that aren't significantly toxic share one small negative score. A linear scan finds all
maximal-scoring segments (see ``segments``), so short passages are detected in texts of any length. An extreme value
distribution fitted to the clean documents identifies the significant segments and combines them into an evidence score.

Training reads a bounded sample of the labelled documents. Scoring is one pass over the corpus without a shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientmart.llm.batches import ColumnDict, map_slices
from clientmart.llm.documents import broadcast_if_small
from clientmart.llm.expressions import coalesce_empty
from clientmart.llm.segments import (
    ExtremeValueDistribution,
    Segment,
    evidence,
    maximal_segments,
)
from clientmart.operators.ranking import first_per_key
from clientmart.runtime import materialize, create_scratch_folder
from clientmart.sources.files import Folder

_WORD = r"\p{L}[\p{L}\p{M}]*"
_COPY_BANDS, _COPY_WORDS = 3, 4
_EVIDENCE_STEP, _DECISIVE_EVIDENCE = 0.25, 50
_SCORES_SCHEMA = (
    "doc_id long, n_words long, evidence double, score double, "
    "passages array<struct<start: long, end: long, log_odds: double, expected: double>>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the toxicity model.

    Attributes:
        max_documents: Approximate maximum number of labelled documents to read, sampled by ID hash.
        max_stems: Maximum number of individually scored stems. The most significant are kept.
        stem_letters: Length of the lowercase prefix used as a word's stem, which groups its inflected forms.
        prior: Dirichlet prior weight per stem, in documents, split between the classes in proportion to their size.
        min_significance: Minimum log-likelihood ratio for a stem to count as more common in toxic documents.
        min_log_odds: Minimum score for a segment to be considered.
        max_expected: E-value threshold for a significant passage: the maximum number of passages scoring at least
            as high that its document is expected to contain by chance.
    """

    max_documents: int = 200_000
    max_stems: int = 100_000
    stem_letters: int = 6
    prior: float = 1.0
    min_significance: float = 7.0
    min_log_odds: float = 2.0
    max_expected: float = 0.01

    def stems(self, text: str) -> list[str]:
        """Return the stem of each word in ``text``."""
        prefixes = regex.findall(
            rf"(\p{{L}}[\p{{L}}\p{{M}}]{{,{self.stem_letters - 1}}})[\p{{L}}\p{{M}}]*",
            text,
        )
        return list(map(str.lower, prefixes))


@dataclass(frozen=True)
class WordScores:
    """Log-odds of each toxic stem, with ``other`` as the default for all remaining stems."""

    toxic: Mapping[str, float]
    other: float

    def segments(self, stems: list[str], min_score: float) -> list[Segment]:
        """Return the maximal segments of ``stems`` that score at least ``min_score``."""
        if self.toxic.keys().isdisjoint(stems):
            return []
        scores = np.fromiter(
            map(self.toxic.get, stems, repeat(self.other)), float, len(stems)
        )
        return [
            segment
            for segment in maximal_segments(scores)
            if segment.score >= min_score
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the null distribution of segment scores, and a logistic calibration from evidence to probability."""

    training: TrainingConfig
    words: WordScores
    chance: ExtremeValueDistribution
    intercept: float = 0.0
    slope: float = 1.0

    def evidence(self, segment_scores: list[float], n_words: int) -> float:
        """Return the negative log-probability of such segment scores in a clean text of ``n_words`` words."""
        surprisals = [self.chance.surprise(score, n_words) for score in segment_scores]
        return evidence(surprisals, significant=-math.log(self.training.max_expected))

    def judge(self, text: str) -> dict[str, object]:
        """Score one text and return its column values for ``score_toxicity``."""
        stems = self.training.stems(text)
        segments = self.words.segments(stems, self.training.min_log_odds)
        scored = [
            (segment, math.exp(-self.chance.surprise(segment.score, len(stems))))
            for segment in segments
        ]
        significant = [
            (segment, e_value)
            for segment, e_value in scored
            if e_value <= self.training.max_expected
        ]
        spans = (
            [word.span() for word in regex.finditer(_WORD, text)] if significant else []
        )
        evidence_score = self.evidence(
            [segment.score for segment in segments], len(stems)
        )
        return {
            "n_words": len(stems),
            "evidence": evidence_score,
            "score": 1 / (1 + math.exp(-self.intercept - self.slope * evidence_score)),
            "passages": [
                (spans[start][0], spans[end - 1][1], score, e_value)
                for (start, end, score), e_value in significant
            ],
        }


def _labelled_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    sampled = valid_labels.where(
        F.pmod(F.xxhash64("doc_id"), F.lit(max(1, valid_labels.count())))
        < max_documents
    )
    doc_labels = broadcast_if_small(
        sampled.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    return docs.select(
        F.col("doc_id").cast("long"), coalesce_empty("text").alias("text")
    ).join(doc_labels, "doc_id")


def _deduplicate_sample(sample: DataFrame, scratch: Folder) -> DataFrame:
    """Deduplicate documents by label and MinHash, so that heavily duplicated texts don't bias the word scores."""

    def compute_minhash(batch: pa.RecordBatch) -> ColumnDict:
        signatures = []
        for words in map(str.split, batch["text"].to_pylist()):
            shingles = (
                " ".join(words[i : i + _COPY_WORDS])
                for i in range(max(1, len(words) - _COPY_WORDS + 1))
            )
            hashes = np.fromiter(
                (xxhash.xxh3_64_intdigest(shingle.encode()) for shingle in shingles),
                np.uint64,
            )
            signatures.append(
                (hashes[:, None] * multipliers).min(axis=0).view(np.int64)
            )
        return {
            name: batch[name] for name in ("row", "doc_id", "text_hash", "toxic")
        } | {"signatures": signatures}

    multipliers = np.random.default_rng(0).integers(
        2**63, size=_COPY_BANDS, dtype=np.uint64
    ) | np.uint64(1)
    id_columns = {
        "row": F.monotonically_increasing_id(),
        "text_hash": F.xxhash64("text"),
    }
    rows = materialize(sample.withColumns(id_columns), scratch)
    hashed = map_slices(
        rows,
        compute_minhash,
        "row long, doc_id long, text_hash long, toxic boolean, signatures array<long>",
    )
    bands = hashed.select(
        "*", F.posexplode("signatures").alias("band", "signature")
    ).drop("signatures")
    first_per_bucket = first_per_key(
        bands, ["signature", "band", "toxic"], ["doc_id", "text_hash", "row"]
    )
    retained_ids = materialize(
        first_per_bucket.groupBy("row")
        .count()
        .where(F.col("count") == _COPY_BANDS)
        .select("row"),
        scratch,
    )
    return rows.join(broadcast_if_small(retained_ids), "row").select("toxic", "text")


@dataclass(frozen=True)
class _StemCounts:
    """Toxic and clean document frequencies of each candidate stem, plus their totals over all stems."""

    stems: list[str]
    toxic: np.ndarray
    clean: np.ndarray
    all_toxic: int
    all_clean: int

    def scores(
        self, config: TrainingConfig, without_toxic: int = 0, without_clean: int = 0
    ) -> WordScores:
        """Compute word scores, optionally decrementing each stem's document frequency for leave-one-out scoring."""
        if not self.stems:
            return WordScores({}, 0.0)
        base_rate = self.all_toxic / (self.all_toxic + self.all_clean)
        toxic = np.maximum(self.toxic - without_toxic, 0)
        clean = np.maximum(self.clean - without_clean, 0)
        doc_freq = np.maximum(toxic + clean, 1)
        llr = sum(
            n * np.log(np.maximum(n, 1) / doc_freq / p)
            for n, p in ((toxic, base_rate), (clean, 1 - base_rate))
        )
        is_toxic = (llr >= config.min_significance) & (toxic > base_rate * doc_freq)

        def log_probs(counts: np.ndarray, total: int, prior: float) -> np.ndarray:
            smoothed = (
                np.append(counts[is_toxic], total - counts[is_toxic].sum()) + prior
            )
            return np.log(smoothed / smoothed.sum())

        toxic_log_probs = log_probs(toxic, self.all_toxic, config.prior * base_rate)
        *log_odds, other = (
            toxic_log_probs
            - log_probs(clean, self.all_clean, config.prior * (1 - base_rate))
        ).tolist()
        return WordScores(
            {
                self.stems[i]: score
                for i, score in zip(np.flatnonzero(is_toxic), log_odds, strict=True)
            },
            other,
        )


def _count_stems(
    examples: DataFrame, config: TrainingConfig, scratch: Folder
) -> _StemCounts:
    def count_batch(batch: pa.RecordBatch) -> ColumnDict:
        clean, toxic = counts_by_label = Counter(), Counter()
        for is_toxic, text in zip(
            batch["toxic"].to_pylist(), batch["text"].to_pylist(), strict=True
        ):
            counts_by_label[is_toxic].update(set(config.stems(text)))
        stems = list(clean.keys() | toxic.keys())
        return {
            "stem": stems,
            "toxic": [toxic[stem] for stem in stems],
            "clean": [clean[stem] for stem in stems],
        }

    sum_exprs = [
        F.coalesce(F.sum(label), F.lit(0)).alias(label) for label in ("toxic", "clean")
    ]
    partial_counts = map_slices(
        examples, count_batch, "stem string, toxic long, clean long"
    )
    stem_counts = materialize(partial_counts.groupBy("stem").agg(*sum_exprs), scratch)
    all_toxic, all_clean = stem_counts.agg(*sum_exprs).first()
    if not (all_toxic and all_clean):
        return _StemCounts([], np.zeros(0), np.zeros(0), all_toxic, all_clean)

    # Include candidate stems that only become significant when one clean document is left out.
    base_rate = all_toxic / (all_toxic + all_clean)
    toxic = F.col("toxic")
    clean = F.greatest(F.col("clean") - 1, F.lit(0))

    def log_likelihood_term(count: Column, expected_rate: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / (toxic + clean) / expected_rate)
        ).otherwise(0.0)

    llr = log_likelihood_term(toxic, base_rate) + log_likelihood_term(
        clean, 1 - base_rate
    )
    candidates = stem_counts.where(
        (toxic > base_rate * (toxic + clean)) & (llr >= config.min_significance)
    )
    top = candidates.orderBy(llr.desc(), "stem").limit(config.max_stems).toArrow()
    return _StemCounts(
        top["stem"].to_pylist(),
        top["toxic"].to_numpy(),
        top["clean"].to_numpy(),
        all_toxic,
        all_clean,
    )


def _leave_one_out_segments(
    examples: DataFrame, counts: _StemCounts, config: TrainingConfig
) -> DataFrame:
    """Compute each example's segment scores with that example held out of the stem counts."""
    scores_by_label = (
        counts.scores(config, without_clean=1),
        counts.scores(config, without_toxic=1),
    )

    def score_batch(batch: pa.RecordBatch) -> ColumnDict:
        doc_stems = list(map(config.stems, batch["text"].to_pylist()))
        scores = [
            [
                segment.score
                for segment in scores_by_label[is_toxic].segments(
                    stems, config.min_log_odds
                )
            ]
            for is_toxic, stems in zip(
                batch["toxic"].to_pylist(), doc_stems, strict=True
            )
        ]
        return {
            "toxic": batch["toxic"],
            "n_words": list(map(len, doc_stems)),
            "scores": scores,
        }

    return map_slices(
        examples, score_batch, "toxic boolean, n_words long, scores array<double>"
    )


def _fit_null_distribution(
    segment_scores: DataFrame, min_score: float
) -> ExtremeValueDistribution:
    excess = F.aggregate(
        "scores", F.lit(0.0), lambda acc, score: acc + score - min_score
    )
    stats = segment_scores.where("NOT toxic").agg(
        F.sum("n_words"), F.sum(F.size("scores")), F.round(F.sum(excess), 6)
    )
    return ExtremeValueDistribution.fit(
        min_score, *(value or 0 for value in stats.first())
    )


def _fit_calibration_curve(
    segment_scores: DataFrame, model: ToxicityModel
) -> ToxicityModel:
    """Fit an increasing logistic curve by grid search. A weak prior keeps it from becoming a step function."""

    def bin_evidence(batch: pa.RecordBatch) -> ColumnDict:
        values = np.fromiter(
            map(
                model.evidence,
                batch["scores"].to_pylist(),
                batch["n_words"].to_pylist(),
            ),
            float,
        )
        return {
            "toxic": batch["toxic"],
            "level": np.rint(np.minimum(values, _DECISIVE_EVIDENCE) / _EVIDENCE_STEP),
        }

    binned = map_slices(
        segment_scores, bin_evidence, "toxic boolean, level double", column="scores"
    )
    intercepts, slopes = np.meshgrid(
        np.linspace(-12, 12, 481), np.linspace(0.02, 4, 200)
    )
    loss = intercepts**2 / 50 + (slopes - 1) ** 2 / 2
    for is_toxic, level, count in sorted(
        binned.groupBy("toxic", "level").count().collect()
    ):
        loss += count * np.logaddexp(
            0, (intercepts + slopes * level * _EVIDENCE_STEP) * (-1 if is_toxic else 1)
        )
    return replace(
        model,
        intercept=float(intercepts.flat[loss.argmin()]),
        slope=float(slopes.flat[loss.argmin()]),
    )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents marked 1 or 0 in ``labels`` (``doc_id``, ``toxic``).

    The null distribution and calibration curve are fitted on leave-one-out scores to mimic unseen text. Null IDs and
    labels are ignored, a document with several labels is toxic if any of them is, and exact and near duplicates count
    once. If either class has no examples, no word is toxic and every text gets the same score (0.5 if both are empty).
    """
    scratch = create_scratch_folder(docs.sparkSession)
    examples = _deduplicate_sample(
        _labelled_sample(docs, labels, config.max_documents), scratch
    )
    counts = _count_stems(examples, config, scratch)
    segment_scores = materialize(
        _leave_one_out_segments(examples, counts, config), scratch
    )
    null_distribution = _fit_null_distribution(segment_scores, config.min_log_odds)
    model = _fit_calibration_curve(
        segment_scores, ToxicityModel(config, counts.scores(config), null_distribution)
    )
    scratch.remove()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each document for toxicity using only its text.

    Returns one row per input row: ``doc_id``, ``n_words``, ``evidence`` against the document being clean, ``score``
    (the probability that it is toxic) and its significant ``passages`` in order. Each passage has ``start`` and
    ``end`` offsets in code points, its ``log_odds``, and ``expected`` (its E-value: the number of passages expected to
    score at least as high by chance).

    Null or empty texts have no words or evidence and get the lowest score. Ties between segments go to the shorter
    one. Texts are never truncated, null IDs and duplicate rows are scored normally, extra columns are ignored, and
    empty input produces empty output.
    """

    def score_batch(batch: pa.RecordBatch) -> ColumnDict:
        results = list(map(model.judge, batch["text"].to_pylist()))
        return {"doc_id": batch["doc_id"]} | {
            name: [result[name] for result in results] for name in results[0]
        }

    return map_slices(
        docs.select(F.col("doc_id").cast("long"), coalesce_empty("text").alias("text")),
        score_batch,
        _SCORES_SCHEMA,
    )
