from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from clientmart.llm import links, queries
from clientmart.llm.documents import BROADCAST_ROWS_SETTING
from clientmart.llm.forest import LshForest
from clientmart.llm.jaccard import drop_near_duplicates, jaccard_join
from clientmart.llm.links import SimilarityConfig
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    collect_row_counts,
    make_df,
    random_words,
    read_parquet_rows,
    with_conflicting_columns,
)


def reference_duplicate_clusters(docs):
    def get_shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)) if words}

    shingle_sets = [get_shingles(text) for _, text in docs]
    match_counts = Counter()
    clusters = [{i} for i in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if (
            min_size
            and min_size >= 0.79 * max_size
            and len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b])
            >= 0.8
        ):
            match_counts.update((a, b))
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    return Counter(
        (
            doc_id,
            min(
                (docs[j][0] for j in clusters[i] if docs[j][0] is not None),
                default=None,
            ),
            match_counts[i],
        )
        for i, (doc_id, _) in enumerate(docs)
    )


def apply_random_edits(words, rng, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_varied_corpus():
    rng = random.Random(8)
    base_words = random_words(1, 150)
    chain_words = random_words(2, 400)
    boilerplate = random_words(3, 80)
    texts = [apply_random_edits(base_words, rng, rng.randrange(5)) for _ in range(90)]
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 300, 10)]
    texts += [
        " ".join(boilerplate + random_words(100 + seed, 5 + seed)) for seed in range(40)
    ]
    texts += ["Short text", "short  TEXT", "short", None, None, "", " "]
    texts += [apply_random_edits(random_words(4, 30_000), rng, 20) for _ in range(2)]
    ids = rng.sample(range(-50, 1000), len(texts))
    return [
        *zip(ids, texts, strict=True),
        (None, texts[0]),
        (None, "nameless"),
        (ids[0], texts[0]),
        (ids[0], "other"),
    ]


@pytest.mark.parametrize(
    ("block_weight", "broadcast_rows"), [(600_000, 1_000_000), (12_000, 0)]
)
def test_clusters_and_link_counts_match_brute_force(
    spark, configure, block_weight, broadcast_rows
):
    configure({BROADCAST_ROWS_SETTING: broadcast_rows})
    docs = make_varied_corpus()
    clusters_df = jaccard_join(
        with_conflicting_columns(make_df(spark, docs)),
        SimilarityConfig(block_weight=block_weight),
    )
    assert collect_row_counts(clusters_df) == reference_duplicate_clusters(docs)


def test_large_near_duplicate_and_boilerplate_groups_need_few_comparisons(
    spark, monkeypatch
):
    base_words = random_words(1, 200)
    boilerplate = random_words(2, 100)
    tile_row_counts = []
    docs = [
        (i, " ".join([*base_words[:i], "edit", *base_words[i + 1 :]]))
        for i in range(200)
    ]
    docs += [(i, " ".join(boilerplate + random_words(i, 30))) for i in range(200, 400)]
    original_tiles = links._tiles
    monkeypatch.setattr(
        links,
        "_tiles",
        lambda *args: tile_row_counts.append(original_tiles(*args).count())
        or original_tiles(*args),
    )
    clusters_df = jaccard_join(
        make_df(spark, docs), SimilarityConfig(block_weight=6_000)
    )
    assert collect_row_counts(clusters_df) == Counter(
        (i, 0, 199) if i < 200 else (i, i, 0) for i in range(400)
    )
    assert tile_row_counts[0] < 50


def test_delta_encodes_templated_docs_but_not_pairs_sharing_boilerplate(
    spark, monkeypatch
):
    rng = random.Random(3)
    template = random_words(1, 200)
    boilerplate = random_words(2, 100)
    tile_rows = []
    pages = [boilerplate + random_words(1000 + i, 40) for i in range(100)]
    texts = [
        " ".join([*page, suffix]) for page in pages for suffix in ("first", "second")
    ]
    for i in range(200):
        edit_positions = rng.sample(range(200), rng.randint(2, 6))
        texts.append(
            " ".join(
                f"own{i}" if position in edit_positions else word
                for position, word in enumerate(template)
            )
        )
    docs = list(enumerate(texts))
    original_tiles = links._tiles
    monkeypatch.setattr(
        links,
        "_tiles",
        lambda *args: tile_rows.extend(original_tiles(*args).collect())
        or original_tiles(*args),
    )
    assert collect_row_counts(
        jaccard_join(make_df(spark, docs), SimilarityConfig(block_weight=20_000))
    ) == reference_duplicate_clusters(docs)
    delta_rows = [row for row in tile_rows if row.text is None]
    assert {row.n_shingles for row in delta_rows} == {196} and max(
        len(row.difference) for row in delta_rows
    ) <= 60


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = " ".join(random_words(1, 100))
    docs = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (5, "unlike"),
        (7, None),
        (8, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_df(spark, docs))
    )
    assert collect_row_counts(deduplicated_df) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in [docs[1], *docs[4:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_df(spark, [])).count() == 0


def test_signature_collision_rate_approximates_jaccard_similarity():
    forest = LshForest()
    rng = np.random.default_rng(0)
    hashes = rng.integers(1 << 64, size=(200, 500), dtype=np.uint64)
    sides = hashes[:, :450], hashes[:, 50:]
    left, right = (
        np.array([np.frombuffer(forest.signature(row), "<u2") for row in side])
        for side in sides
    )
    assert (left == right).mean() == pytest.approx(0.8, abs=0.01)
    assert (left == right).reshape(-1, forest.depth)[:, :5].all(
        axis=1
    ).mean() == pytest.approx(0.8**5, abs=0.02)


def test_prefixes_shorten_to_meet_target_recall_except_in_skewed_trees():
    forest = LshForest()
    balanced_lengths = forest.prefix_lengths({}, 100, 0.8)
    assert (
        set(balanced_lengths) == {5, 6}
        and forest.reaches_recall(balanced_lengths, 0.8)
        and not forest.reaches_recall([6, *balanced_lengths[1:]], 0.8)
    )
    skewed_lengths = forest.prefix_lengths(
        {(0, 7): 1e6, (0, 6): 2e6, (0, 5): 3e6}, 100, 0.8
    )
    assert skewed_lengths[0] == forest.depth and forest.reaches_recall(
        skewed_lengths, 0.8
    )
    with pytest.raises(ValueError):
        forest.shortest_prefix(0.05)


def test_query_matches_brute_force(spark, generated_dir):
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in read_parquet_rows(generated_dir, "documents")
    ]
    assert collect_row_counts(
        queries.near_duplicate_classes(spark, str(generated_dir))
    ) == reference_duplicate_clusters(docs)
