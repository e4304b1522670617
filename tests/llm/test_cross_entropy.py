from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import pairwise
from pathlib import Path
from statistics import fmean, mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientmart.llm import cross_entropy, queries
from clientmart.llm.common_grams import CommonGrams
from clientmart.llm.cross_entropy import BigramConfig, score_cross_entropy
from clientmart.llm.token_blocks import dense_ranks
from tests.llm.support import make_df, read_parquet_rows, with_conflicting_columns

FLAGGED_DOCUMENTS_SCHEMA = "doc_id long, text string, good boolean"


def reference_loss_differences(docs, config):
    """Compute each document's per-token loss differences between leave-one-out target and corpus models."""
    tokenized_docs = [
        [*words, "END"] if (words := (text or "").lower().split()) else []
        for _, text, _ in docs
    ]
    training_sets = [[i for i, doc in enumerate(docs) if doc[2]], range(len(docs))]
    vocab = {
        word
        for word, n in Counter(
            word for tokens in tokenized_docs for word in tokens
        ).items()
        if n >= 2
    }
    tokenized_docs = [
        [word if word in vocab else "UNKNOWN" for word in tokens]
        for tokens in tokenized_docs
    ]
    vocab_size = len({word for tokens in tokenized_docs for word in tokens})
    prior = config.prior

    def compute_losses(held_out, training_set):
        unigram_counts = Counter(
            word for i in training_set if i != held_out for word in tokenized_docs[i]
        )
        bigram_counts = Counter(
            bigram
            for i in training_set
            if i != held_out
            for bigram in pairwise(tokenized_docs[i][-1:] + tokenized_docs[i])
        )
        for prev_word, word in pairwise(
            tokenized_docs[held_out][-1:] + tokenized_docs[held_out]
        ):
            unigram_prob = (unigram_counts[word] + prior / vocab_size) / (
                unigram_counts.total() + prior
            )
            yield -math.log2(
                (bigram_counts[prev_word, word] + prior * unigram_prob)
                / (unigram_counts[prev_word] + prior)
            )

    return [
        [
            a - b
            for a, b in zip(
                *(
                    compute_losses(held_out, training_set)
                    for training_set in training_sets
                ),
                strict=True,
            )
        ]
        for held_out in range(len(docs))
    ]


@pytest.mark.parametrize("block_tokens", [1, 20, 100_000])
def test_losses_match_reference(spark, block_tokens):
    rng = random.Random(5)
    words = [f"W{i}" for i in range(40)]
    weights = [1 / (1 + i) for i in range(40)]
    docs = [
        (n, " ".join(rng.choices(words, weights, k=rng.randint(1, 40))), n % 3 == 0)
        for n in range(30)
    ]
    docs += [
        (30, None, True),
        (31, " \n", False),
        (None, " w1\u00a0 w2\n", None),
        (32, "w1 w2 " * 300, False),
    ]
    docs += [
        docs[0],
        (33, "once w1 twice", True),
        (34, "twice single w1", False),
        (35, "alone", False),
    ]
    config = BigramConfig(prior=5, block_tokens=block_tokens)
    scored_df = score_cross_entropy(
        with_conflicting_columns(make_df(spark, docs, FLAGGED_DOCUMENTS_SCHEMA)),
        F.col("good"),
        config,
        True,
    )
    rows = scored_df.collect()
    expected = dict(
        zip(
            (doc[0] for doc in docs),
            reference_loss_differences(docs, config),
            strict=True,
        )
    )
    assert len(rows) == len(docs)
    for row in rows:
        differences = expected[row.doc_id]
        assert row.n_tokens == len(
            differences
        ) and row.token_differences == pytest.approx(differences, abs=1e-5)
        assert row.score == (pytest.approx(mean(differences)) if differences else None)


def test_vocabulary_includes_word_seen_twice_in_large_corpus(spark):
    docs = [
        (1, "rare pair", True),
        (2, "rare pair", False),
        (3, "two singles", False),
        (4, "a b " * 1_100_000, True),
    ]
    scores = dict(
        score_cross_entropy(
            make_df(spark, docs, FLAGGED_DOCUMENTS_SCHEMA), F.col("good")
        )
        .select("doc_id", "score")
        .collect()
    )
    assert scores[2] != pytest.approx(scores[3])
    assert [scores[doc[0]] for doc in docs] == pytest.approx(
        list(map(fmean, reference_loss_differences(docs, BigramConfig())))
    )


def test_skewed_bigram_uses_native_partial_aggregation(spark, monkeypatch):
    docs = [(n, f"of the w{n % 50}", n % 3 == 0) for n in range(150)]
    config = BigramConfig(block_tokens=1, shares=2)
    plans, original_step = [], cross_entropy._Step

    def capture_plan(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_step(df, *args, **kwargs)

    monkeypatch.setattr(cross_entropy, "_Step", capture_plan)
    scored_df = score_cross_entropy(
        make_df(spark, docs, FLAGGED_DOCUMENTS_SCHEMA), F.col("good"), config
    )
    partial_sum_plans = [
        plan
        for plan in plans
        if re.search(r"hashpartitioning\(gram#.*\n.*partial_sum\(corpus", plan)
    ]
    assert len(partial_sum_plans) == 1 + config.shares and not any(
        "Window" in plan for plan in plans
    )
    assert [row.score for row in sorted(scored_df.collect())] == pytest.approx(
        list(map(fmean, reference_loss_differences(docs, config)))
    )


@pytest.mark.parametrize("common_grams", [0, 12])
def test_scores_are_independent_of_ngram_broadcast_limit(spark, common_grams):
    docs = [
        (n, f"of the w{n % 50} x{n % 7} y{n // 2} z{n}", n % 3 == 0) for n in range(150)
    ]
    config = BigramConfig(block_tokens=20, shares=2, common_grams=common_grams)
    scored_df = score_cross_entropy(
        make_df(spark, docs, FLAGGED_DOCUMENTS_SCHEMA), F.col("good"), config
    )
    assert [row.score for row in sorted(scored_df.collect())] == pytest.approx(
        list(map(fmean, reference_loss_differences(docs, config)))
    )


@pytest.mark.parametrize(
    ("limit", "joined"), [(0, [-1, 2, 3, 4]), (2, [2, 3, 4]), (3, [4]), (4, [])]
)
def test_ngram_broadcast_respects_limit_with_tied_counts(spark, limit, joined):
    totals = [(-1, 1, 90, 90), (2, 0, 9, 9), (3, 0, 9, 9), (4, 0, 2, 2)]
    common_grams = CommonGrams.among(
        make_df(spark, totals, "gram long, target long, corpus long, blocks long"),
        limit,
    )
    assert (
        common_grams.others({"gram": np.array([-1, 2, 3, 4])})["gram"].tolist()
        == joined
    )


@pytest.mark.parametrize("largest", [9, 2**60 - 1, 2**62])
def test_dense_ranks_handles_small_and_large_integers(largest):
    assert dense_ranks(np.array([largest, 0, 5, largest, 5])).tolist() == [
        2,
        0,
        1,
        2,
        1,
    ]


def test_scoring_keeps_only_result_checkpoint_and_preserves_session_config(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    dirs_before = set(checkpoint_dir.iterdir())
    conf_before = spark.conf.getAll
    scored_df = score_cross_entropy(
        make_df(spark, [(1, "a b a"), (2, "b a")]), F.lit(True), BigramConfig(shares=1)
    )
    assert len(set(checkpoint_dir.iterdir()) - dirs_before) == 1
    assert scored_df.sparkSession is spark and spark.conf.getAll == conf_before


def test_empty_tables_empty_targets_and_long_texts(spark):
    assert score_cross_entropy(make_df(spark, []), F.lit(True)).count() == 0
    assert score_cross_entropy(make_df(spark, [(1, None)]), F.lit(True)).first()[
        1:
    ] == (0, None, None, None)
    row = score_cross_entropy(
        make_df(spark, [(1, "a b c " * 100_000)]), F.lit(False)
    ).first()
    assert (row.n_tokens, row.target_entropy) == (300_001, pytest.approx(2))


def test_documents_labelled_as_good_score_lower(spark, generated_dir):
    scores = dict(
        queries.cross_entropy_scores(spark, str(generated_dir))
        .select("doc_id", "score")
        .collect()
    )
    labels = read_parquet_rows(generated_dir, "labels")
    good_scores, bad_scores = (
        [scores[row["doc_id"]] for row in labels if row["quality"] == quality]
        for quality in (1, 0)
    )
    assert mean(a < b for a in good_scores for b in bad_scores) > 0.8
