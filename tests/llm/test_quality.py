from __future__ import annotations

import math
import random
import re
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from clientmart.llm import queries
from clientmart.llm.quality import (
    drop_low_quality,
    jensen_shannon_distance,
    evaluate_quality,
    build_language_references,
)
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    collect_row_counts,
    make_df,
    random_words,
    uses_python_udf,
    read_parquet_rows,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


def reference_quality_metrics(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text := text or "")
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_word_count = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 100 * repeated_word_count > 50 * len(words)
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
    )


def generate_prose(seed, word_count=400):
    """Generate synthetic prose that alternates stop words with random words."""
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice(['the', 'of', 'and', 'to'])} {word}"
        for word in random_words(seed, word_count // 2)
    )


@pytest.fixture(scope="module")
def references(spark):
    docs = [(seed, generate_prose(seed), "en") for seed in range(20)] + [
        (None, None, None),
        (20, "too few words", "xx"),
    ]
    return build_language_references(
        with_conflicting_columns(make_df(spark, docs, DOCUMENTS_SCHEMA))
    )


def test_metrics_match_brute_force_reference(spark, references):
    rng = random.Random(6)
    fragments = [
        "a ",
        "b ",
        "A ",
        "a\n",
        "\n",
        "\r\n",
        "\x0b",
        "\u00a0",
        "#<",
        "😀 ",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(200)]
    texts += [
        None,
        "",
        "a",
        "a a a",
        "a a a a",
        "ab c d a bc d",
        generate_prose(1, 200_000),
        "same " * 50_000,
    ]
    docs_df = with_conflicting_columns(
        make_df(
            spark, [(i, text, "en") for i, text in enumerate(texts)], DOCUMENTS_SCHEMA
        )
    )
    for row in evaluate_quality(docs_df, references).collect():
        assert tuple(row)[1:7] == reference_quality_metrics(texts[row.doc_id])
        assert row.kept is False or not row.base_failed


def test_jensen_shannon_distance(spark):
    cases = [([1, 3], [2, 6]), ([5, 0], [0, 1]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    row = (
        spark.range(1)
        .select(*(jensen_shannon_distance(F.lit(p), F.lit(q)) for p, q in cases))
        .first()
    )
    assert list(row) == [
        0,
        1,
        pytest.approx(math.sqrt(1.5 - 0.75 * math.log2(3))),
        None,
    ]


def test_word_distance_matches_manual_word_counts(spark, references):
    english_reference = references.where("lang = 'en'").first()
    text = f"the the\tthe of, thethe {generate_prose(5)}\nof"
    counts = [text.split().count(word) for word in english_reference.common_words]
    histogram = F.lit([*counts, len(text.split()) - sum(counts)])
    (expected,) = (
        spark.range(1)
        .select(
            jensen_shannon_distance(histogram, F.lit(english_reference.word_counts))
        )
        .first()
    )
    actual = evaluate_quality(
        make_df(spark, [(1, text, "en")], DOCUMENTS_SCHEMA), references
    ).first()
    assert actual.word_distance == pytest.approx(expected)


def test_drops_documents_that_diverge_from_language_reference(spark, references):
    assert {row.lang for row in references.collect()} == {"en", None}
    keywords = " ".join(random_words(7, 400))
    good_docs = [
        (1, generate_prose(99), "en"),
        (1, generate_prose(99), "en"),
        (None, generate_prose(98, 50), "en"),
    ]
    good_docs += [(2, keywords, None), (3, keywords, "xx")]
    bad_docs = [
        (4, keywords, "en"),
        (5, generate_prose(97).upper(), None),
        (6, generate_prose(96).replace(" ", " | "), "en"),
        (7, None, "en"),
    ]
    filtered_df = drop_low_quality(
        with_conflicting_columns(
            make_df(spark, good_docs + bad_docs, DOCUMENTS_SCHEMA)
        ),
        references,
    )
    assert collect_row_counts(filtered_df) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in good_docs
    )


def test_drops_short_keyword_lists_but_keeps_short_prose(spark, references):
    lengths = (56, 64, 72)
    good_docs = [
        (length, generate_prose(length, length), lang)
        for length in lengths
        for lang in ("en", None)
    ]
    # These synthetic lists have no language-specific reference, so only their character distribution can flag them.
    bad_docs = [
        (-length, " | ".join(random_words(length, length // 2 + 2)), None)
        for length in lengths
    ]
    assert collect_row_counts(
        drop_low_quality(
            make_df(spark, good_docs + bad_docs, DOCUMENTS_SCHEMA), references
        )
    ) == Counter(good_docs)


def test_applies_only_base_rules_without_references(spark):
    docs_df = make_df(spark, [(1, generate_prose(1).upper(), "en")], DOCUMENTS_SCHEMA)
    assert evaluate_quality(docs_df).first()[-3:] == (True, None, None)
    assert evaluate_quality(docs_df.limit(0)).count() == 0


def test_query_matches_labels_without_python_udfs(spark, generated_dir):
    result_df = queries.document_quality(spark, str(generated_dir))
    assert not uses_python_udf(result_df)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    for doc in read_parquet_rows(generated_dir, "documents"):
        assert tuple(rows_by_id[doc["doc_id"]])[1:7] == reference_quality_metrics(
            doc["text"]
        )
    labelled_rows = [
        (label["quality"], rows_by_id[label["doc_id"]])
        for label in read_parquet_rows(generated_dir, "labels")
    ]
    assert (
        mean(
            row.kept
            for is_good, row in labelled_rows
            if is_good and not row.base_failed
        )
        > 0.99
    )
    assert (
        mean(
            row.kept
            for is_good, row in labelled_rows
            if not is_good and not row.base_failed
        )
        < 0.3
    )
