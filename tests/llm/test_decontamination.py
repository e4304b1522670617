from __future__ import annotations

import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from clientmart.llm import queries, sieve
from clientmart.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from clientmart.llm.documents import BROADCAST_ROWS_SETTING
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    collect_row_counts,
    make_df,
    random_words,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_contamination(text, items):
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        ngram_size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
            if ngram_size
        }
        for i in range(len(words) - ngram_size + 1):
            if tuple(words[i : i + ngram_size]) in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_item_ids.update([] if item_id is None else [str(item_id)])
    return len(words), len(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_contamination_matches_brute_force_search(spark, configure, broadcast_rows):
    configure(
        {
            BROADCAST_ROWS_SETTING: broadcast_rows,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    rng = random.Random(1)

    def make_random_text(n_words):
        return " ".join(rng.choices(["a", "B,"], k=n_words))

    items = [
        (9, PASSAGE),
        (10, PASSAGE),
        (10, PASSAGE),
        (11, "École"),
        (12, None),
        (13, "?!"),
        (None, "lone pair"),
    ]
    items += [(20 + length, make_random_text(length)) for length in (4, 5, 7, 10, 14)]
    docs = [(doc_id, make_random_text(rng.randrange(40))) for doc_id in range(100, 140)]
    docs += [
        (1, f"So: {PASSAGE.upper().replace(' ', ' -- ')}."),
        (1, "the same id with another text"),
        (2, "one two three four five six seven eight nine"),
        (2, "one two three four five six seven eight nine"),
        (3, "école ÉCOLE École"),
        (4, "a lone\npair"),
        (None, PASSAGE),
        (None, None),
        (5, ""),
        (6, " ".join([*random_words(0, 30_000), PASSAGE])),
    ]
    rows = find_contamination(
        with_conflicting_columns(make_df(spark, docs)),
        make_df(spark, items, ITEMS_SCHEMA),
    ).collect()
    expected = [
        (doc_id, *reference_contamination(text, items)) for doc_id, text in docs
    ]
    assert sorted(
        ((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in rows), key=repr
    ) == sorted(expected, key=repr)


def test_containment_detects_full_item_with_one_replaced_word(spark):
    item_words = random_words(1, 34)
    one_edit = [*item_words[:15], "x", *item_words[16:]]
    two_edits = [*item_words[:8], "x", *item_words[9:20], "x", *item_words[21:]]
    docs_df = make_df(
        spark,
        [
            (1, " ".join(["lead", *one_edit])),
            (2, " ".join(two_edits)),
            (3, " ".join(item_words[2:])),
        ],
    )
    result_df = find_contamination(
        docs_df,
        make_df(spark, [(7, " ".join(item_words))], ITEMS_SCHEMA),
        OverlapConfig(None, containment=0.8),
    )
    assert {
        row.doc_id: [tuple(span) for span in row.spans] for row in result_df.collect()
    } == {1: [(1, 35)], 2: [], 3: []}


@pytest.mark.parametrize(("max_lines", "most_others"), [(2**19, 300), (1, 100_000)])
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, max_lines, most_others
):
    monkeypatch.setattr(sieve, "_MAX_LINES", max_lines)
    df = spark.range(120_000).withColumn("probe", F.xxhash64("id"))
    filtered_df = sieve.bloom_prefilter(df, df.where("id < 20000"), 20_000)
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000 and false_positives <= most_others


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    docs_df = make_df(
        spark,
        [
            (1, PASSAGE),
            (1, "clean"),
            (None, PASSAGE),
            (None, None),
            (2, "twice"),
            (2, "twice"),
        ],
    )
    clean_df = drop_contaminated(
        with_conflicting_columns(docs_df), make_df(spark, [(1, PASSAGE)], ITEMS_SCHEMA)
    )
    expected = {(1, "clean"): 1, (None, None): 1, (2, "twice"): 2}
    assert collect_row_counts(clean_df) == {
        (*row, *CONFLICTING_COLUMN_NAMES): count for row, count in expected.items()
    }


def test_empty_tables(spark):
    docs_df = make_df(spark, [(1, PASSAGE)])
    items_df = make_df(spark, [(1, PASSAGE)], ITEMS_SCHEMA)
    assert find_contamination(docs_df.limit(0), items_df).count() == 0
    assert find_contamination(docs_df, items_df.limit(0)).first().n_hit == 0


def test_query_matches_reference_sql(spark, generated_dir):
    conn = duckdb.connect()
    for table in ("documents", "benchmark"):
        conn.read_parquet(str(generated_dir / f"{table}.parquet")).create_view(table)
    expected = conn.sql(queries.BENCHMARK_CONTAMINATION_SQL).fetchall()
    assert sorted(
        collect_row_counts(
            queries.benchmark_contamination(spark, str(generated_dir))
        ).elements()
    ) == sorted(expected)
    assert any(contaminated for *_, contaminated in expected)
