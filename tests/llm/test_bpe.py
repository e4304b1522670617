from __future__ import annotations

import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clientmart.llm import bpe, queries
from tests.llm.support import make_df, read_parquet_rows, with_conflicting_columns

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's ΟΔΟΣ İstanbul's e\u0301cole 'LL !'s",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|>",
    "no\u00a0break\u0085next\x1cfile\u3000漢字 😀 12.5",
    "a" * 5000,
    "".join(random.Random(0).choices("abc", k=3000)),
]


@pytest.fixture(scope="module", params=[queries.VOCABULARY_FILE, "byte_bpe_50k.json"])
def both(request) -> tuple[bpe.Vocabulary, Tokenizer]:
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return bpe.Vocabulary(path), Tokenizer.from_file(str(path))


def assert_matches_reference_tokenizer(tokenizer_pair, texts):
    vocabulary, reference = tokenizer_pair
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]
    ids = vocabulary.encode(pa.array(["cut off", *texts], pa.string())[1:])
    assert ids.to_pylist() == expected
    assert vocabulary.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_edge_case_texts_match_reference(both):
    assert_matches_reference_tokenizer(both, EDGE_CASE_TEXTS)
    assert_matches_reference_tokenizer(both, [None, ""])


def test_low_code_points_match_reference_in_multiple_contexts(both):
    characters = map(chr, range(0x600))
    assert_matches_reference_tokenizer(
        both,
        [f"{char} A{char}\u0323b 1{char}{char}'s a\u0301{char}" for char in characters],
    )


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.text(max_size=30) | st.text("aeéth' .Σ\u0301\n", max_size=40),
        min_size=1,
        max_size=5,
    )
)
def test_arbitrary_texts_match_reference(both, texts):
    assert_matches_reference_tokenizer(both, texts)


def test_byte_level_bpe_round_trips_every_row(spark):
    vocabulary = bpe.Vocabulary(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
        (2, "very long " * 30_000),
    ]
    decoded_df = bpe.decode(
        bpe.encode(with_conflicting_columns(make_df(spark, docs)), vocabulary),
        vocabulary,
    )
    assert sorted(map(tuple, decoded_df.collect()), key=repr) == sorted(
        ((doc_id, text or "") for doc_id, text in docs), key=repr
    )
    assert bpe.encode(make_df(spark, []), vocabulary).count() == 0

    invalid_df = make_df(
        spark,
        [(1, None), (2, [64, None, -1, 10**6, 65])],
        "doc_id long, token_ids array<int>",
    )
    assert dict(bpe.decode(invalid_df, vocabulary).collect()) == {1: "", 2: "ab"}


def test_token_digests_match_reference(spark, generated_dir):
    reference = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE))
    )
    docs = read_parquet_rows(generated_dir, "documents")
    expected = [
        (
            doc["doc_id"],
            len(encoding.ids),
            sha256(" ".join(map(str, encoding.ids)).encode()).hexdigest(),
            sha256(
                reference.decode(encoding.ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for doc, encoding in zip(
            docs, reference.encode_batch([doc["text"] for doc in docs]), strict=True
        )
    ]
    assert sorted(
        map(tuple, queries.token_digests(spark, str(generated_dir)).collect())
    ) == sorted(expected)


def test_large_partition_is_fully_encoded_in_bounded_batches(spark):
    class BatchSizeSpy:
        """Stub vocabulary that encodes each text as a single token id: the size of its batch in bytes."""

        def encode(self, texts):
            return pa.array(
                [[sum(map(len, texts.to_pylist()))]] * len(texts), pa.list_(pa.int32())
            )

    docs = spark.range(800, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('word ', 2000) AS text"
    )
    rows = bpe.encode(docs, BatchSizeSpy()).collect()
    assert sorted(row.doc_id for row in rows) == list(range(800))
    assert max(row.token_ids[0] for row in rows) <= 2**20
