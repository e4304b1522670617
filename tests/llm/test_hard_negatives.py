"""Test hard negative mining against brute-force pairwise scoring. All vectors are synthetic."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientmart.llm import queries
from clientmart.llm.bit_codes import BinaryQuantizer
from clientmart.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.llm.support import (
    collect_row_counts,
    duckdb_row_counts,
    make_df,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, label int, embedding array<double>"


def reference_triples(rows, anchor_stride):
    complete_rows = [
        row
        for row in rows
        if None not in row and all(x is not None and math.isfinite(x) for x in row[2])
    ]
    quantized_rows = [
        (vec_id, label, [math.floor(256 * x) for x in vector])
        for vec_id, label, vector in complete_rows
    ]
    valid_rows = [row for row in quantized_rows if sum(x * x for x in row[2]) < 2**62]
    triples = Counter()
    for i, (anchor_id, label, anchor) in enumerate(valid_rows):
        candidates = (
            valid_rows[:i] + valid_rows[i + 1 :]
            if anchor_id % anchor_stride == 0
            else []
        )
        scored = [
            (sum(a * b for a, b in zip(anchor, vector)), vec_id, candidate_label)
            for vec_id, candidate_label, vector in candidates
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for positive_score, positive_id, _ in [
            row for row in scored if row[2] == label
        ][:5]:
            negatives = [
                row
                for row in scored
                if row[2] != label
                and 50 * positive_score <= 100 * row[0] <= 95 * positive_score
            ]
            for rank, (negative_score, negative_id, _) in enumerate(negatives[:3], 1):
                triples[
                    anchor_id,
                    positive_id,
                    rank,
                    negative_id,
                    positive_score,
                    negative_score,
                ] += 1
    return triples


def collect_hard_negatives(spark, rows, anchor_stride, config=MiningConfig()):
    vectors_df = with_conflicting_columns(make_df(spark, rows, VECTORS_SCHEMA))
    return collect_row_counts(
        mine_hard_negatives(vectors_df, F.col("vec_id") % anchor_stride == 0, config)
    )


@pytest.mark.parametrize(
    ("length", "levels", "bits"), [(3, 1, 1), (64, 1, 4), (64, 4, 5), (200, 3, 8)]
)
def test_score_bounds_contain_exact_score(length, levels, bits):
    rng = np.random.default_rng(length)
    quantizer = BinaryQuantizer(length, levels, bits)
    vectors = np.zeros((600, quantizer.width), np.int64)
    vectors[1:, :length] = rng.normal(size=(599, length)) * 10.0 ** rng.integers(
        8, size=(599, 1)
    )
    vectors[300:350] = -vectors[:50]
    lower_bounds, upper_bounds = quantizer.probe(vectors[:80]).intervals(
        quantizer.encode(vectors)
    )
    exact_scores = vectors[:80] @ vectors.T
    assert ((lower_bounds <= exact_scores) & (exact_scores <= upper_bounds)).all()


def test_default_quantization_prunes_most_candidates():
    vectors = np.floor(np.random.default_rng(0).normal(size=(20_000, 64)) * 32).astype(
        np.int64
    )
    quantizer = BinaryQuantizer(
        64, MiningConfig().code_levels, MiningConfig().query_bits
    )
    _, upper_bounds = quantizer.probe(vectors[:20]).intervals(
        quantizer.encode(vectors[20:])
    )
    fifth_best = np.sort(vectors[:20] @ vectors[20:].T)[:, [-5]]
    assert (upper_bounds >= fifth_best).mean() < 0.1


@pytest.mark.parametrize(
    "mining",
    [
        MiningConfig(),
        MiningConfig(code_levels=1, query_bits=2, block_components=64 * 25),
    ],
)
def test_ties_duplicates_and_edge_cases_match_brute_force(spark, mining):
    rng = np.random.default_rng(3)
    rows = [
        (n, int(rng.integers(4)), (rng.integers(-3, 4, 4) / 256).tolist())
        for n in range(-20, 200)
    ]
    rows += [(n, n % 2, [0.01, 0.01, 0.0, -0.004]) for n in range(200, 300)]
    rows += [
        *rows[:12],
        (0, 1, [0.02] * 4),
        (305, 9, [0.01] * 4),
        (310, 0, [0.0] * 4),
        (315, 1, []),
        (320, 1, [0.01]),
    ]
    rows += [
        (None, 0, [1.0]),
        (325, None, [1.0]),
        (330, 0, None),
        (335, 0, [1.0, None]),
        (340, 0, [math.nan]),
    ]
    rows += [
        (345, 0, [-math.inf]),
        (350, 0, [1e300]),
        (355, 7, [8e6]),
        (356, 7, [8e6]),
        (357, 8, [7e6]),
    ]
    expected = reference_triples(rows, 5)
    assert {310, 315, 355} <= {triple[0] for triple in expected}
    assert collect_hard_negatives(spark, rows, 5, mining) == expected


def test_high_dimensional_vectors_across_batches_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = (
        rng.normal(size=(12_000, 70)) / 8
        + rng.normal(size=(6, 70))[np.arange(12_000) % 6] / 16
    )
    rows = [
        (n, int(n % 3 == 0 or rng.integers(5)), vector)
        for n, vector in enumerate(vectors.tolist())
    ]
    assert collect_hard_negatives(spark, rows, 333) == reference_triples(rows, 333)


@pytest.mark.parametrize(
    "rows", [[], [(0, 1, [math.nan])], [(1, 1, [1.0])], [(0, 1, [1.0]), (5, 1, [1.0])]]
)
def test_returns_no_triples_without_anchors_positives_or_negatives(spark, rows):
    assert not collect_hard_negatives(spark, rows, 5)


def test_query_matches_reference_sql(spark, generated_dir):
    triples_df = queries.hard_negative_triples(spark, str(generated_dir))
    assert [data_type for _, data_type in triples_df.dtypes] == [
        "bigint",
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
    ]
    assert (
        collect_row_counts(triples_df)
        == duckdb_row_counts(
            queries.HARD_NEGATIVE_TRIPLES_SQL, generated_dir, "embeddings"
        )
        != Counter()
    )
