"""Maximal-scoring segments of a score sequence and their statistical significance."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """The half-open index range ``[start, end)`` and the sum of its scores."""

    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    """A candidate segment with the prefix sums ``before`` and ``after`` it.

    ``lower`` is the index of the nearest earlier candidate with a smaller ``before``, or -1 if there is none.
    """

    start: int
    end: int
    before: float
    after: float
    lower: int


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal segments in order: the top-scoring one and, recursively, those to its left and right.

    Implements Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring Subsequences" (ISMB 1999).
    Only positive scores are visited, and the ``lower`` back pointers keep the backward search linear overall.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    positive_indices = np.flatnonzero(scores > 0)
    candidates: list[_Candidate] = []
    steps = zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
        strict=True,
    )
    for index, before, after in steps:
        start, lower = index, len(candidates) - 1
        while True:
            while lower >= 0 and candidates[lower].before >= before:
                lower = candidates[lower].lower
            if lower < 0 or candidates[lower].after >= after:
                break
            merged = candidates[lower]
            del candidates[lower:]
            start = merged.start
            before = merged.before
            lower = merged.lower
        candidates.append(_Candidate(start, index + 1, before, after, lower))
    return [
        Segment(candidate.start, candidate.end, candidate.after - candidate.before)
        for candidate in candidates
    ]


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null distribution of segment scores (Karlin and Altschul, PNAS 1990 and 1993).

    Segments scoring at least ``floor`` occur at ``rate`` per item, and their frequency falls exponentially with the
    score at rate ``decay``. The maximum segment score therefore follows a Gumbel distribution whose location depends
    on the sequence length.
    """

    floor: float
    rate: float
    decay: float

    @classmethod
    def fit(
        cls, floor: float, n_items: int, n_peaks: int, total_excess: float
    ) -> ExtremeValueDistribution:
        """Fit to segments above ``floor``. With few samples, the prior keeps decay near 1, its value for exact log-odds."""
        prior_peaks = 10
        return cls(
            floor,
            (n_peaks + 1) / (n_items + 1),
            (n_peaks + prior_peaks) / (total_excess + prior_peaks),
        )

    def surprise(self, score: float, length: int) -> float:
        """Return the negative log E-value of a segment with this score in a sequence of the given length."""
        return self.decay * (score - self.floor) - math.log(self.rate * length)


def evidence(surprises: Sequence[float], significant: float) -> float:
    """Return the negative log p-value of the best segment or of all significant segments combined, whichever is larger."""
    if not surprises:
        return 0.0
    max_surprise = max(surprises)
    single_evidence = (
        max_surprise
        if max_surprise > 30
        else -math.log(-math.expm1(-math.exp(-max_surprise)))
    )
    significant_scores = [
        surprise for surprise in surprises if surprise >= max(significant, 1)
    ]
    if (count := len(significant_scores)) < 2:
        return single_evidence
    return max(
        single_evidence,
        sum(significant_scores)
        - (count - 1) * math.log(sum(significant_scores))
        + math.lgamma(count + 1)
        + math.lgamma(count),
    )
