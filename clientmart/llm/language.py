"""Span-level language identification.

A word is a run of letters in a single script. Each word is scored with naive Bayes over hashed character n-grams,
considering only the languages written in its script. Viterbi decoding then finds the best label sequence over all
words, with a penalty for every language switch.

Training pre-aggregates counts within each task before the shuffle, and the model size depends only on the number of
languages. Inference requires no shuffle.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientmart.llm.batches import (
    ColumnDict,
    to_code_points,
    iterate_in_lockstep,
    map_slices,
    lengths_to_offsets,
    slice_batches,
)

UNDETERMINED = "und"

# Unicode blocks by script. Letters outside these ranges share a single fallback script.
SCRIPT_RANGES = {
    "Latin": (
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
_NO_LETTER = 0
_OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
_SCRIPT_COUNT = _OTHER_SCRIPT + 1

_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
_UNSEEN_SHARE = 0.01
_MIN_SCRIPT_SHARE = 0.02
# Cap (in nats) on one word's evidence against a language, so that a name or loanword does not start a new span.
_MAX_WORD_EVIDENCE = 6.0
_SLICE_CELLS = 8_000_000


@dataclass(frozen=True)
class _CharacterTable:
    """Lookup tables from code point to script ID and to lowercase code point (0 for non-word characters)."""

    scripts: np.ndarray
    folded: np.ndarray


@cache
def _build_character_table() -> _CharacterTable:
    word_codes = [
        code
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code))[0] in "LM"
    ]
    last_letter = next(code for code in reversed(word_codes) if chr(code).isalpha())
    word_codes = [code for code in word_codes if code <= last_letter]
    folded = np.zeros(last_letter + 2, np.uint32)
    folded[word_codes] = [ord(chr(code).lower()[0]) for code in word_codes]
    scripts = np.full(len(folded), _OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in ranges:
            scripts[first : last + 1] = script_id
    scripts[folded == 0] = _NO_LETTER
    return _CharacterTable(scripts, folded)


class _WordFeatures:
    """Word boundaries for a batch of texts, with the hashed character 1-, 2- and 3-grams around each letter."""

    def __init__(self, texts: Sequence[str | None], alphabet: _CharacterTable):
        texts = [text if text and any(map(str.isalpha, text)) else "" for text in texts]
        codes = to_code_points(f" {' '.join(texts)} ")
        scripts = alphabet.scripts.take(codes, mode="clip")
        folded = alphabet.folded.take(codes, mode="clip")
        letter_indices = np.flatnonzero(scripts)

        self.grams = []
        hashes = np.zeros(len(letter_indices), np.uint32)
        for offset in (0, -1, 1):
            hashes = (
                hashes + folded[letter_indices + offset] + np.uint32(1)
            ) * np.uint32(0x9E3779B1)
            self.grams.append((hashes >> np.uint32(32 - _BUCKET_BITS)).astype(np.intp))

        self.first_letters = np.flatnonzero(
            scripts[letter_indices] != scripts[letter_indices - 1]
        )
        self.lengths = np.diff(self.first_letters, append=len(letter_indices))
        self.starts = letter_indices[self.first_letters]
        self.scripts = scripts[self.starts]
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.text_offsets = np.searchsorted(self.starts, self.text_starts)

    def feature_counts(self) -> np.ndarray:
        """Return the n-gram count per hash bucket, followed by the letter count per script."""
        ngram_counts = sum(
            np.bincount(buckets, minlength=_BUCKETS) for buckets in self.grams
        )
        return np.concatenate(
            [
                ngram_counts,
                np.bincount(self.scripts, self.lengths, _SCRIPT_COUNT).astype(np.int64),
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model over hashed character n-grams, about 0.5 MB per language.

    ``log_shares[language, bucket]`` holds the n-gram log probabilities, and ``candidates[script, language]`` marks the
    languages allowed for each script.
    """

    languages: tuple[str, ...]
    log_shares: np.ndarray
    candidates: np.ndarray

    def word_scores(self, words: _WordFeatures) -> np.ndarray:
        """Return the log-likelihood of each word in each language, relative to the word's most likely language."""
        scores = np.empty((len(words.starts), len(self.languages)), np.float32)
        for lang_index, log_probs in enumerate(self.log_shares):
            letter_scores = sum(log_probs[buckets] for buckets in words.grams)
            scores[:, lang_index] = np.add.reduceat(
                letter_scores, words.first_letters
            ) / len(words.grams)
        allowed = self.candidates[words.scripts]
        scores -= scores.max(axis=1, keepdims=True, where=allowed, initial=-np.inf)
        return np.where(allowed, np.maximum(scores, -_MAX_WORD_EVIDENCE), -np.inf)


def train_language_model(
    labelled_df: DataFrame, max_languages: int = 256
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, ignoring rows with a null in either or with no letters.

    To bound the model size, raises ``ValueError`` if there are more than ``max_languages`` distinct labels.
    """
    training_df = labelled_df.where(F.col("lang").isNotNull()).select("lang", "text")
    if training_df.select("lang").distinct().count() > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    alphabet = _build_character_table()

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, Any] = defaultdict(int)
        for batch in slice_batches(batches):
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
                totals[lang.as_py()] += _WordFeatures(texts, alphabet).feature_counts()
        for lang, counts in totals.items():
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(nonzero)),
                    "feature": nonzero,
                    "n": counts[nonzero],
                }
            )

    partial_counts_df = training_df.mapInArrow(
        count_features, "lang string, feature long, n long"
    )
    counts_table = (
        partial_counts_df.groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(counts_table["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), _BUCKETS + _SCRIPT_COUNT))
    lang_indices = pc.index_in(counts_table["lang"], pa.array(languages, pa.string()))
    counts[lang_indices.to_numpy(), counts_table["feature"].to_numpy()] = counts_table[
        "n"
    ].to_numpy()

    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True) for part in np.hsplit(counts, [_BUCKETS])
    )
    candidates = script_freqs.T >= _MIN_SCRIPT_SHARE
    candidates[~candidates.any(axis=1)] = True
    log_probs = np.log((1 - _UNSEEN_SHARE) * ngram_freqs + _UNSEEN_SHARE / _BUCKETS)
    return LanguageModel(tuple(languages), log_probs.astype(np.float32), candidates)


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> list[list[tuple[int, int, int]]]:
    """Return the best labelling of each sequence delimited by ``offsets``, as (start row, end row, label) runs.

    At each step a path either keeps its label or switches from the current best path and pays ``penalty``. A step
    therefore costs one comparison per label, and backtracking only needs the row where each path's current run
    started. Ties prefer the current label, then the lowest label index.
    """
    order, steps = iterate_in_lockstep(offsets)
    path_scores = np.zeros((len(order), scores.shape[1]), scores.dtype)
    run_starts = np.repeat(offsets[order, None], scores.shape[1], axis=1).astype(
        np.int32
    )
    best_labels = np.zeros(len(scores), np.int32)
    best_starts = np.zeros(len(scores), np.int32)
    for rows in steps:
        active_scores = path_scores[: len(rows)]
        seq_indices = np.arange(len(rows))
        np.copyto(
            run_starts[: len(rows)],
            rows[:, None],
            where=active_scores < -penalty,
            casting="same_kind",
        )
        np.maximum(active_scores, -penalty, out=active_scores)
        active_scores += scores[rows]
        best = active_scores.argmax(axis=1)
        active_scores -= active_scores[seq_indices, best, None]
        best_labels[rows], best_starts[rows] = best, run_starts[seq_indices, best]

    def backtrack(start: int, end: int) -> list[tuple[int, int, int]]:
        runs = []
        while end > start:
            runs.append((int(best_starts[end - 1]), end, int(best_labels[end - 1])))
            end = runs[-1][0]
        return runs[::-1]

    return [backtrack(start, end) for start, end in pairwise(offsets.tolist())]


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Identify the languages in each document, with a penalty of ``switch_penalty`` nats per language switch.

    Returns one row per input row: ``doc_id``; ``lang_pred``, the language covering the most letters; ``score``, its
    fraction of the letters times the model's confidence in them; and ``spans``, an array of ``start``, ``end``
    (zero-based code point offsets, end exclusive) and ``lang``.

    Null texts and texts with no letters are labelled ``und`` with a score of 0, as is every text if the model has no
    languages. Any language may be assigned to a script that no language uses. Ties are broken alphabetically. Long
    texts are not truncated. IDs and extra columns do not affect the result, and duplicate rows are preserved. Empty
    input returns an empty DataFrame.
    """
    alphabet = _build_character_table()

    def predict(
        words: _WordFeatures, scores: np.ndarray, runs: list[tuple[int, int, int]]
    ) -> tuple[str, float]:
        if not runs:
            return UNDETERMINED, 0.0
        letter_counts = np.bincount(
            [label for *_, label in runs],
            [words.lengths[start:end].sum() for start, end, _ in runs],
        )
        best = letter_counts.argmax()
        evidence = sum(
            scores[start:end].sum(axis=0, dtype=np.float64)
            for start, end, label in runs
            if label == best
        )
        odds = np.exp(evidence - evidence.max())
        return (
            model.languages[best],
            letter_counts[best] / letter_counts.sum() * odds[best] / odds.sum(),
        )

    def to_spans(
        words: _WordFeatures, offset: int, runs: list[tuple[int, int, int]]
    ) -> list[tuple[int, int, str]]:
        return [
            (
                words.starts[start] - offset,
                words.starts[end - 1] + words.lengths[end - 1] - offset,
                model.languages[label],
            )
            for start, end, label in runs
        ]

    def predict_batch(batch: pa.RecordBatch) -> ColumnDict:
        words = _WordFeatures(
            batch["text"].to_pylist() if model.languages else [None] * len(batch),
            alphabet,
        )
        scores = model.word_scores(words)
        paths = viterbi_decode(scores, words.text_offsets, switch_penalty)
        predictions, confidences = zip(
            *(predict(words, scores, runs) for runs in paths), strict=True
        )
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": predictions,
            "score": confidences,
            "spans": [
                to_spans(words, offset, runs)
                for offset, runs in zip(words.text_starts[:-1], paths, strict=True)
            ],
        }

    return map_slices(
        docs_df.select(F.col("doc_id").cast("long"), "text"),
        predict_batch,
        "doc_id long, lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>",
        size=_SLICE_CELLS // max(4, len(model.languages)),
    )
