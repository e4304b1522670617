"""Binary quantization of vectors, giving guaranteed bounds on inner products from popcounts.

Each vector is randomly rotated and stored as one sign bit per component, plus its alignment: its inner product with the
unit vector of those signs (Gao and Long, "RaBitQ", SIGMOD 2024). The quantization error is the residual. By the
Cauchy-Schwarz inequality, it changes an inner product by at most the residual's norm times the query's norm.

A single code leaves a residual of about 0.6 times the vector's norm, too large to prune any but near-opposite
candidates. The residual is therefore quantized again under a new rotation, and each such level narrows the bounds by
the same factor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_WORD_BITS = 64
# A generous margin for float64 rounding error, relative to the product of the two norms.
_ROUNDING_TOLERANCE = 1e-9


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=-1)).view(np.uint64)


@dataclass(frozen=True)
class BinaryCodes:
    """Per vector: the packed sign bits (``words``) and ``alignments`` of each level, and the final residual norm."""

    words: np.ndarray
    alignments: np.ndarray
    residuals: np.ndarray

    def __getitem__(self, index: slice | np.ndarray) -> BinaryCodes:
        return BinaryCodes(
            self.words[index], self.alignments[index], self.residuals[index]
        )


@dataclass(frozen=True)
class QuantizedQueries:
    """Per query and level: the rotated query's bit ``planes``, their scale (``unit``) and quantization ``errors``."""

    planes: np.ndarray
    unit: np.ndarray
    errors: np.ndarray
    norms: np.ndarray

    def intervals(self, codes: BinaryCodes) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the inner product of each query with each encoded vector."""
        n_queries, n_levels, n_planes, n_words = self.planes.shape
        shape = (n_queries, len(codes.residuals))
        width = n_words * _WORD_BITS
        words = np.ascontiguousarray(codes.words.transpose(1, 2, 0))
        estimate = np.zeros(shape)
        xor_buffer = np.empty(shape, np.uint64)
        for level in range(n_levels):
            weighted_hamming = np.zeros(shape, np.int32)
            for plane in range(n_planes):
                weighted_hamming *= 2
                for word in range(n_words):
                    np.bitwise_xor(
                        self.planes[:, level, plane, word, None],
                        words[level, word],
                        out=xor_buffer,
                    )
                    weighted_hamming += np.bitwise_count(xor_buffer)
            scale = np.outer(
                self.unit[:, level] / np.sqrt(width), codes.alignments[:, level]
            )
            estimate += scale * (width * (2**n_planes - 1) - 2 * weighted_hamming)
        error_bound = np.outer(self.norms, codes.residuals) + np.einsum(
            "ql,vl->qv", self.errors, codes.alignments
        )
        return estimate - error_bound, estimate + error_bound


class BinaryQuantizer:
    """Quantizes vectors of ``width`` components, which is ``dim`` rounded up to a whole number of 64-bit words.

    Each rotation permutes the components and then rotates each block of 64, so its cost is linear in the width.
    """

    def __init__(self, dim: int, levels: int, query_bits: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.width = max(1, -(-dim // _WORD_BITS)) * _WORD_BITS
        self.levels, self.query_bits = levels, query_bits
        self._orders = [rng.permutation(self.width) for _ in range(levels)]
        self._turns = [
            np.linalg.qr(rng.normal(size=(_WORD_BITS, _WORD_BITS))).Q
            for _ in range(levels)
        ]

    def _rotated_further(self, vectors: np.ndarray, level: int) -> np.ndarray:
        return (
            vectors[:, self._orders[level]].reshape(-1, _WORD_BITS) @ self._turns[level]
        ).reshape(vectors.shape)

    def encode(self, vectors: np.ndarray) -> BinaryCodes:
        """Encode the corpus vectors as multi-level binary codes."""
        residual = vectors.astype(float)
        words = []
        alignments = []
        tolerance = _ROUNDING_TOLERANCE * np.linalg.norm(residual, axis=1)
        for level in range(self.levels):
            residual = self._rotated_further(residual, level)
            signs = residual >= 0
            alignment = np.abs(residual).sum(axis=1) / np.sqrt(self.width)
            residual -= (
                np.where(signs, 1, -1) * (alignment / np.sqrt(self.width))[:, None]
            )
            words.append(_pack_bits(signs))
            alignments.append(alignment)
        return BinaryCodes(
            np.stack(words, axis=1),
            np.stack(alignments, axis=1),
            np.linalg.norm(residual, axis=1) + tolerance,
        )

    def probe(self, queries: np.ndarray) -> QuantizedQueries:
        """Quantize the rotated queries to odd multiples of a scale, so that each bit plane is a vector of signs."""
        rotated = queries.astype(float)
        n_bins = 2**self.query_bits
        per_level = []
        norms = np.linalg.norm(rotated, axis=1)
        for level in range(self.levels):
            rotated = self._rotated_further(rotated, level)
            scale = np.abs(rotated).max(axis=1, keepdims=True) / n_bins
            bins = np.clip(
                rotated / np.where(scale > 0, 2 * scale, 1) + n_bins / 2, 0, n_bins - 1
            ).astype(np.int64)
            planes = [
                _pack_bits(bins >> bit & 1) for bit in reversed(range(self.query_bits))
            ]
            errors = np.linalg.norm(rotated - scale * (2 * bins + 1 - n_bins), axis=1)
            per_level.append((np.stack(planes, axis=1), scale[:, 0], errors))
        return QuantizedQueries(
            *(np.stack(arrays, axis=1) for arrays in zip(*per_level, strict=True)),
            norms,
        )
