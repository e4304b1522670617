"""Tests for secret scanning and redaction. All credentials are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from clientmart.llm import queries
from clientmart.llm.secrets import KINDS, peak_entropy, redact_secrets, scan_secrets
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    collect_row_counts,
    make_df,
    uses_python_udf,
    read_parquet_rows,
    with_conflicting_columns,
)

RANDOM_KEY = "q7Zp2LxV9rTb4NwK8mYc3HdF"
HEX = "9f3a6c1e7b5d2840"


def reference_secret_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text or "", re.I | re.A)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span())
        for m in re.finditer("[0-9a-f]+", text or "")
        if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def test_known_patterns_match_brute_force_reference(spark):
    rng = random.Random(3)
    fragments = [
        "Token",
        "api_key",
        "ſecret",
        "=",
        " : ",
        '"',
        "AKIA",
        "ABCDEFG",
        "deadbeef",
        "0123",
        "😀",
        "é",
        " ",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    texts += [None, "", 'token=secret: "swallowed-by-the-first"', f"😀{HEX} " * 20_000]
    for row in scan_secrets(
        with_conflicting_columns(make_df(spark, enumerate(texts)))
    ).collect():
        assert [
            tuple(span) for span in row.spans if span.kind != "entropy"
        ] == reference_secret_spans(texts[row.doc_id])


def test_peak_entropy_is_maximum_over_sliding_windows(spark):
    def entropy(window):
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = random.Random(4)
    tokens = [
        "".join(rng.choices("abcdefgh"[: rng.randint(1, 8)], k=rng.randint(6, 50)))
        for _ in range(60)
    ]
    peaks_df = make_df(spark, enumerate(tokens)).select(
        "text", peak_entropy(F.col("text"), F.lit("abcdefgh"), 6)
    )
    for token, peak in peaks_df.collect():
        assert peak == pytest.approx(
            max(entropy(token[i : i + 6]) for i in range(len(token) - 5)), abs=1e-9
        )


def test_detects_high_entropy_tokens_without_false_positives(spark):
    secret_texts = [
        RANDOM_KEY,
        RANDOM_KEY + "==",
        "A" * 200 + RANDOM_KEY,
        (HEX + HEX[::-1]).upper(),
    ]
    benign_texts = [
        "quickbrownfoxjumpsoverlazydog",
        "QuickBrownFoxJumpsOverLazyDogs",
        "docs/guide-2024/Quick_START",
        "9F3A6C1E-7B5D-2840-A1C3-5E7F9B2D4680",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        "x1Y2" * 10,
        "word-" * 20_000,
    ]
    texts = secret_texts + benign_texts
    spans_by_text = {
        texts[row.doc_id]: row.spans
        for row in scan_secrets(make_df(spark, enumerate(texts))).collect()
    }
    assert {
        text: [tuple(span) for span in spans]
        for text, spans in spans_by_text.items()
        if spans
    } == {text: [("entropy", 0, len(text))] for text in secret_texts}


def test_redaction_replaces_each_span_once(spark):
    cases = {
        f'é token = "{HEX}" and {RANDOM_KEY}.': 'é [SECRET]" and [SECRET].',
        HEX: "[SECRET]",
        f"😀{HEX} {HEX}": "😀[SECRET] [SECRET]",
        "clean": "clean",
        "": "",
        None: None,
    }
    docs_df = with_conflicting_columns(
        make_df(spark, [(None, text) for text in cases] * 2)
    )
    assert collect_row_counts(redact_secrets(docs_df)) == {
        (None, text, *CONFLICTING_COLUMN_NAMES): 2 for text in cases.values()
    }
    assert scan_secrets(docs_df.limit(0)).count() == 0


def test_query_matches_brute_force_reference_without_python_udfs(spark, generated_dir):
    result_df = queries.document_secrets(spark, str(generated_dir))
    assert not uses_python_udf(result_df)
    rows_by_id = {row.doc_id: tuple(row)[1:] for row in result_df.collect()}
    for doc in read_parquet_rows(generated_dir, "documents"):
        expected_spans = [
            ":".join(map(str, span)) for span in reference_secret_spans(doc["text"])
        ]
        *counts, digest, actual_spans = rows_by_id[doc["doc_id"]]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans) for kind in KINDS[:3]
        ]
        assert digest == sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(actual_spans.split(",")) and bool(
            actual_spans
        ) == bool(expected_spans)
