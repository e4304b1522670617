"""Test fill-in-the-middle against Python and SQL references and check exact round trips. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from clientmart.llm import queries
from clientmart.llm.infilling import (
    InfillingConfig,
    rearrange_documents,
    assemble_documents,
    fill_in_middle,
    restore_original_texts,
    restore_chunks,
)
from tests.llm.support import (
    collect_row_counts,
    duckdb_row_counts,
    make_df,
    with_conflicting_columns,
)

RNG = random.Random(1)
EDGE_CASE_ROWS = [
    *(
        (doc_id, "".join(RNG.choices("<<>PSMa é\n😀́", k=RNG.randrange(30))))
        for doc_id in range(-20, 300)
    ),
    *[
        (1, None),
        (1, ""),
        (None, "no id"),
        (None, "no id either"),
        (2, "has <M> in it"),
        (3, "x"),
        (2**63 - 1, "last"),
    ],
    *[(4, "the same row again")] * 7,
    (5, "very long 😀 <P" * 4000),
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_infilling(doc_id, text):
    text = text or ""
    digest = sha256(f"1:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(digest[offset : offset + 8], 16) for offset in (0, 8, 16, 24))
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h3 % 100 >= 90:
        return doc_id, len(text), "plain", None, None, sha256(text), text
    start, end = sorted([h1 % (len(text) + 1), h2 % (len(text) + 1)])
    prefix = f"<P>{text[:start]}"
    middle = f"<M>{text[start:end]}"
    suffix = f"<S>{text[end:]}"
    form, output = (
        ("spm", suffix + prefix + middle)
        if h4 % 100 < 20
        else ("psm", prefix + suffix + middle)
    )
    return doc_id, len(text), form, start, end - start, sha256(output), output


@pytest.mark.parametrize("chunk_chars", [1, 5, 8192])
def test_outputs_match_reference_and_round_trip(spark, chunk_chars):
    docs_df = with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS))
    config = InfillingConfig(chunk_chars=chunk_chars)
    expected = [reference_infilling(*row) for row in EDGE_CASE_ROWS]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}

    infilled_df = fill_in_middle(docs_df, config)
    assert collect_row_counts(infilled_df) == Counter(expected)
    assert collect_row_counts(restore_original_texts(infilled_df, config)) == Counter(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    digests_df = assemble_documents(
        restore_chunks(rearrange_documents(docs_df, config), config), keep_text=False
    )
    assert collect_row_counts(digests_df) == Counter(
        (*row[:-1], sha256(text or ""))
        for row, (_, text) in zip(expected, EDGE_CASE_ROWS)
    )


def test_chunks_respect_size_limit_and_are_shuffled_once(spark):
    chunks_df = restore_chunks(
        rearrange_documents(
            spark.range(3).selectExpr("id AS doc_id", "repeat('é', 300000) AS text")
        )
    )
    assert (
        chunks_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert tuple(
        chunks_df.selectExpr("max(length(text))", "sum(length(text))").first()
    ) == (8192, 900_000)


def test_custom_markers_and_rates_round_trip(spark):
    config = InfillingConfig(
        "x",
        rate_percent=100,
        spm_percent=100,
        markers=("[pre]", "[mid]", "[suffix]"),
        chunk_chars=2,
    )
    rows = [(doc_id, "<P> [pre [suffi [[ mid]" * 3) for doc_id in range(60)]
    infilled_df = fill_in_middle(make_df(spark, rows), config)
    assert all(
        row.form == "spm" and row.output.startswith("[suffix]")
        for row in infilled_df.collect()
    )
    assert collect_row_counts(restore_original_texts(infilled_df, config)) == Counter(
        rows
    )


@pytest.mark.parametrize(
    "markers",
    [("##", "<M>", "<S>"), ("<P>", "<P>", "<S>"), ("<P>", ">M", "<S>"), ("", "a", "b")],
)
def test_rejects_overlapping_markers(markers):
    with pytest.raises(ValueError, match="overlap"):
        InfillingConfig(markers=markers)


def test_empty_input_returns_no_rows(spark):
    assert restore_original_texts(fill_in_middle(make_df(spark, []))).collect() == []


def test_query_matches_reference_sql(spark, generated_dir):
    expected = duckdb_row_counts(
        queries.INFILLED_DIGESTS_SQL, generated_dir, "documents"
    )
    assert (
        collect_row_counts(queries.infilled_digests(spark, str(generated_dir)))
        == expected
    )
