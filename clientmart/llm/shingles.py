"""Word shingle hashing and pairwise set intersection sizes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_MAX_MATRIX_CELLS = 4_000_000


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``width``-word shingles.

    Text is lowercased and split on ASCII whitespace. Text with at least one but fewer than ``width`` words produces a
    single shingle.
    """
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, (text or "").lower().encode().split()), np.uint64
    )
    if not len(word_hashes):
        return word_hashes
    width = min(width, len(word_hashes))
    hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for offset in range(width):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(
            0x9E3779B97F4A7C15
        ) + word_hashes[offset:][: len(hashes)]
    hashes.sort()
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]


def intersection_sizes(
    sets: Sequence[np.ndarray], left_indices: np.ndarray, right_indices: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes between the left and right sets by multiplying incidence matrices.

    Entries that pair a set with itself are not valid, because elements found in only one set are dropped.
    """
    set_ids = np.repeat(np.arange(len(sets)), [len(values) for values in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    is_duplicate = np.zeros(len(order) + 1, bool)
    is_duplicate[1:-1] = np.diff(elements[order]) == 0
    is_shared = is_duplicate[1:] | is_duplicate[:-1]
    set_ids = set_ids[order][is_shared]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    sizes = np.zeros((len(left_indices), len(right_indices)), np.int32)
    n_columns = columns.max(initial=-1) + 1
    batch_size = max(1, _MAX_MATRIX_CELLS // len(sets))
    for offset in range(0, n_columns, batch_size):
        start, end = np.searchsorted(columns, [offset, offset + batch_size])
        incidence = np.zeros(
            (len(sets), min(batch_size, n_columns - offset)), np.float32
        )
        incidence[set_ids[start:end], columns[start:end] - offset] = 1
        sizes += (incidence[left_indices] @ incidence[right_indices].T).astype(np.int32)
    return sizes
