from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clientmart.llm import queries
from clientmart.llm.batches import lengths_to_offsets
from clientmart.llm.language import (
    viterbi_decode,
    identify_languages,
    train_language_model,
)
from tests.llm.support import make_df, read_parquet_rows, with_conflicting_columns

LABELLED_TEXT_SCHEMA = "lang string, text string"

# Synthetic sample sentences.
ENGLISH = "the weather is fine and the children are playing in the garden with their little friends"
GERMAN = "das Wetter ist schön und die Kinder spielen mit ihren kleinen Freunden im großen Garten"
RUSSIAN = "погода хорошая и дети играют в саду"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("en", ENGLISH),
        ("de", GERMAN),
        ("ru", RUSSIAN),
        (None, "unlabelled"),
        ("xx", None),
        ("yy", "123"),
    ]
    return train_language_model(make_df(spark, rows, LABELLED_TEXT_SCHEMA))


def test_viterbi_finds_optimal_label_sequence():
    offsets = lengths_to_offsets([6, 0, 1, 7, 3] * 4)
    scores = (
        np.random.default_rng(0).integers(-6, 1, (offsets[-1], 3)).astype(np.float32)
    )

    def score_path(offset, labels):
        return scores[range(offset, offset + len(labels)), labels].sum() - 2 * sum(
            a != b for a, b in pairwise(labels)
        )

    for (offset, end), runs in zip(
        pairwise(offsets), viterbi_decode(scores, offsets, 2), strict=True
    ):
        labels = [label for start, stop, label in runs for _ in range(start, stop)]
        assert len(labels) == end - offset
        assert score_path(offset, labels) == max(
            score_path(offset, list(path))
            for path in product(range(3), repeat=end - offset)
        )


def ngram_buckets(word):
    code_points = [0, *map(ord, word.lower()), 0]
    for i in range(1, len(word) + 1):
        ngram_hash = 0
        for code_point in (code_points[i], code_points[i - 1], code_points[i + 1]):
            ngram_hash = (ngram_hash + code_point + 1) * 0x9E3779B1 % 2**32
            yield ngram_hash >> 15


def reference_word_scores(word, counts_by_lang):
    """Return naive Bayes scores for the languages that use the word's script."""
    candidates = {
        lang: counts
        for lang, counts in counts_by_lang.items()
        if (lang == "ru") == (word[0] > "\u0400")
    }
    log_likelihoods = {
        lang: sum(
            math.log(0.99 * counts[bucket] / counts.total() + 0.01 / 2**17)
            for bucket in ngram_buckets(word)
        )
        / 3
        for lang, counts in candidates.items()
    }
    return {
        lang: max(-6, score - max(log_likelihoods.values()))
        for lang, score in log_likelihoods.items()
    }


def test_query_matches_brute_force_reference(spark, tmp_path):
    rng = random.Random(1)
    sentences = {"en": ENGLISH, "de": GERMAN, "ru": RUSSIAN}
    docs = []
    counts_by_lang = defaultdict(Counter)
    for doc_id in range(150):
        lang, other_lang = rng.sample(sorted(sentences), 2)
        words = rng.choices(sentences[lang].split(), k=rng.randint(1, 5))
        if crc32(str(doc_id).encode()) % 3 == 1:
            words += rng.choices(sentences[other_lang].split(), k=rng.randint(0, 5))
        else:
            counts_by_lang[lang].update(
                bucket for word in words for bucket in ngram_buckets(word)
            )
        docs.append({"doc_id": doc_id, "lang": lang, "text": ", ".join(words)})
    pq.write_table(pa.Table.from_pylist(docs), tmp_path / "documents.parquet")

    def score_path(labels, scores):
        return sum(map(dict.get, scores, labels)) - 12 * sum(
            a != b for a, b in pairwise(labels)
        )

    for row in queries.document_languages(spark, str(tmp_path)).collect():
        words = list(re.finditer(r"\w+", docs[row.doc_id]["text"]))
        scores = [reference_word_scores(word[0], counts_by_lang) for word in words]
        labels = [
            span.lang
            for word in words
            for span in row.spans
            if span.start <= word.start() < span.end
        ]
        assert score_path(labels, scores) == pytest.approx(
            max(score_path(path, scores) for path in product(*scores)), abs=1e-4
        )

        letter_counts = Counter(
            label for word, label in zip(words, labels, strict=True) for _ in word[0]
        )
        pred_word_scores = [
            score
            for score, label in zip(scores, labels, strict=True)
            if label == row.lang_pred
        ]
        odds = {
            lang: math.exp(sum(score[lang] for score in pred_word_scores))
            for lang in pred_word_scores[0]
        }
        assert row.lang_pred == max(sorted(letter_counts), key=letter_counts.get)
        expected = (
            letter_counts[row.lang_pred]
            / letter_counts.total()
            * odds[row.lang_pred]
            / sum(odds.values())
        )
        assert row.score == pytest.approx(expected, abs=1e-4)


def test_splits_multilingual_text_into_spans(spark, model):
    text = f"😀 {ENGLISH}. {GERMAN}! Да; {ENGLISH.upper()}"
    row = identify_languages(make_df(spark, [(1, text)]), model).first()
    spans = [(span.lang, text[span.start : span.end]) for span in row.spans]
    assert spans == [
        ("en", ENGLISH),
        ("de", GERMAN),
        ("ru", "Да"),
        ("en", ENGLISH.upper()),
    ]
    assert row.lang_pred == "en" and 0.6 < row.score < 0.7


def test_handles_edge_case_rows_and_empty_input(spark, model):
    assert model.languages == ("de", "en", "ru")
    docs = [
        (1, None),
        (2, ""),
        (3, "12 \u0301!"),
        (4, "漢字"),
        (None, GERMAN),
        (5, f"{RUSSIAN} " * 5000),
        (5, RUSSIAN),
    ]
    rows = identify_languages(
        with_conflicting_columns(make_df(spark, docs)), model
    ).collect()
    assert len(rows) == len(docs) and all(0 <= row.score <= 1 for row in rows)
    predictions = {row.doc_id: row.lang_pred for row in rows}
    assert predictions.pop(4) in model.languages
    assert predictions == {1: "und", 2: "und", 3: "und", None: "de", 5: "ru"}
    assert identify_languages(make_df(spark, []), model).count() == 0


def test_training_with_empty_input_tied_languages_and_too_many_languages(spark):
    docs_df = make_df(spark, [(1, ENGLISH)])
    training_df = make_df(spark, [("b", ENGLISH), ("a", ENGLISH)], LABELLED_TEXT_SCHEMA)
    assert identify_languages(
        docs_df, train_language_model(training_df.limit(0))
    ).first()[1:3] == ("und", 0)
    assert identify_languages(docs_df, train_language_model(training_df)).first()[
        1:3
    ] == ("a", 0.5)
    with pytest.raises(ValueError):
        train_language_model(training_df, max_languages=1)


def test_held_out_accuracy(spark, generated_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_parquet_rows(generated_dir, "documents")
    }
    rows = queries.document_languages(spark, str(generated_dir)).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: crc32(str(doc_id).encode()) % 3 == 1 for doc_id in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
