from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    collect_row_counts,
    make_df,
    random_words,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def make_document(doc_id, seed, n_words=100, lang="en", source="web"):
    text = " ".join(random_words(seed, n_words))
    return doc_id, text, lang, source, len(text)


EDGE_CASE_ROWS = {
    "original": make_document(1, seed=1),
    "repeated": make_document(1, seed=1),
    "copy": make_document(2, seed=1),
    "same_id": make_document(1, seed=2),
    "only_text": make_document(None, seed=3, lang=None, source=None),
    "long": make_document(3, seed=4, n_words=30_000),
    "empty": make_document(4, seed=5, n_words=0),
    "no_text": (5, None, "en", "web", None),
    "all_null": (None,) * 5,
}


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    """Return a directory with an empty documents table and a benchmark that overlaps no edge case row."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    items = [(1, " ".join(random_words(9, 12))), (None, None)]
    make_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make_df(spark, items, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(
        make_df(spark, EDGE_CASE_ROWS.values(), DOCUMENTS_SCHEMA)
    )


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("quality_rules", {"empty", "no_text", "all_null"}),
        ("near_duplicates", {"repeated", "copy"}),
        ("decontamination", set()),
        ("secret_scan", set()),
    ],
)
def test_stage_leaves_retained_edge_case_rows_unchanged(
    spark, empty_corpus, odd_docs, stage, dropped
):
    result_df = STAGES[stage](spark, odd_docs, empty_corpus)
    assert result_df.dtypes == odd_docs.dtypes
    assert collect_row_counts(result_df) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES)
        for name, row in EDGE_CASE_ROWS.items()
        if name not in dropped
    )


def test_encodes_all_edge_case_rows(spark, empty_corpus, odd_docs):
    encoded_rows = STAGES["bpe_encoding"](spark, odd_docs, empty_corpus).collect()
    actual = Counter(
        (row.doc_id, row.decoded.replace(" ", "").replace("</w>", " ").strip())
        for row in encoded_rows
    )
    assert actual == Counter(
        (doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS.values()
    )


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    result_df = corpus_pipeline.run(spark, empty_corpus)
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "token_ids", "decoded", "n_tokens"],
        0,
    )


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    clean_text, contaminated_text, secret_text, null_id_text = (
        " ".join(random_words(seed, 100)) for seed in range(4)
    )
    benchmark_text = " ".join(random_words(9, 12))
    # The password is a dummy value.
    texts = [
        clean_text,
        f"{clean_text} again",
        "too short",
        None,
        f"{contaminated_text} {benchmark_text}",
        f"{secret_text} password=not-a-real-one",
    ]
    docs = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    docs += [docs[0], (None, null_id_text, None, None, None)]
    make_df(spark, docs, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_df(spark, [(1, benchmark_text)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    input_ids_by_stage = {}

    def spy_on_stage(name, stage):
        def run(session, df, corpus_dir):
            assert df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            input_ids_by_stage[name] = sorted(
                (row.doc_id for row in df.collect()), key=str
            )
            return stage(session, df, corpus_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    result = {
        row.doc_id: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert input_ids_by_stage == {
        "quality_rules": [0, 0, 1, 2, 3, 4, 5, None],
        "near_duplicates": [0, 0, 1, 4, 5, None],
        "decontamination": [0, 4, 5, None],
        "secret_scan": [0, 5, None],
        "bpe_encoding": [0, 5, None],
    }
    assert result.keys() == {0, 5, None} and all(
        row.n_tokens == len(row.token_ids) > 0 for row in result.values()
    )
    assert result[5].decoded.endswith("[</w> secret</w> ]</w>")
