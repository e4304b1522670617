"""Queries that run the operators with default settings on full tables stored as ``<table>.parquet`` in one directory."""

from __future__ import annotations

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientmart.llm import bpe, infilling
from clientmart.llm.chat import format_chats
from clientmart.llm.cross_entropy import score_cross_entropy
from clientmart.llm.decontamination import find_contamination
from clientmart.llm.documents import broadcast_if_small
from clientmart.llm.hard_negatives import mine_hard_negatives
from clientmart.llm.jaccard import jaccard_join
from clientmart.llm.language import identify_languages, train_language_model
from clientmart.llm.pseudonyms import ACCOUNT_NUMBER, PII_TYPES, pseudonymize
from clientmart.llm.quality import evaluate_quality
from clientmart.llm.schemas import Schema
from clientmart.llm.secrets import PATTERN_KINDS, scan_secrets
from clientmart.llm.toxicity import score_toxicity, train_toxicity_model
from clientmart.llm.urls import ALLOW, BLOCK, SiteRule, filter_urls

VOCABULARY_FILE = "word_bpe_49k.json"
PSEUDONYM_SECRET_SETTING = "spark.clientmart.pseudonymSecret"
_DEMO_SECRET = "known to everyone who reads this file"
TOXICITY_THRESHOLD = 0.7

SITE_RULES = (
    SiteRule("net", "/", BLOCK),
    SiteRule("example.net", "/en/", ALLOW),
    SiteRule("example.com", "/de/", BLOCK),
    SiteRule("org", "/fr/", ALLOW),
)

# DuckDB reference implementation of ``benchmark_contamination``, not optimized for scale.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH item_words AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), doc_words AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), item_windows AS (
    SELECT item_id, width,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM (SELECT *, least(len(words), 10) AS width FROM item_words WHERE len(words) > 0)
), doc_windows AS (
    SELECT doc, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM doc_words JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(words)
), hits AS (
    SELECT doc, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT doc, item_id, unnest(range(start, start + width)) AS position
        FROM doc_windows JOIN item_windows USING (passage)
    )
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM doc_words LEFT JOIN hits USING (doc)
"""

# DuckDB reference implementation of ``infilled_digests``.
INFILLED_DIGESTS_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS text, length(coalesce(text, '')) AS n,
        [('0x' || substr(sha256(concat('1:', doc_id)), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        CASE WHEN n = 0 OR regexp_matches(text, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
             WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), parts AS (
    SELECT *, '<P>' || substr(text, 1, low) AS p, '<M>' || substr(text, low + 1, high - low) AS m,
        '<S>' || substr(text, high + 1) AS s
    FROM cut
)
SELECT doc_id, n, form,
    CASE WHEN form != 'plain' THEN low END AS prefix_chars,
    CASE WHEN form != 'plain' THEN high - low END AS middle_chars,
    sha256(CASE form WHEN 'plain' THEN text WHEN 'psm' THEN p || s || m ELSE s || p || m END) AS output_sha256,
    sha256(text) AS restored_sha256
FROM parts
"""

# DuckDB reference implementation of ``hard_negative_triples``, scoring every pair by brute force.
HARD_NEGATIVE_TRIPLES_SQL = """
WITH usable AS MATERIALIZED (
    SELECT vec_id, CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END AS label,
        [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS MATERIALIZED (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS same_label,
        list_inner_product(anchor.vector, other.vector)::BIGINT AS score
    FROM usable AS anchor JOIN usable AS other ON anchor.vec_id != other.vec_id
    WHERE anchor.vec_id % 50 = 0
), positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score
    FROM scored
    WHERE same_label
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive_id,
    (row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scored USING (anchor_id)
WHERE NOT same_label AND 100 * score BETWEEN 50 * positive_score AND 95 * positive_score
QUALIFY rank <= 3
"""


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_word_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Load the lowercase BPE vocabulary with end-of-word markers from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary(Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"),
        load_word_vocabulary(tokenizer_dir),
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document, including 16-digit account numbers.

    The secret is read from the ``spark.clientmart.pseudonymSecret`` session config. If it is unset, a public demo
    secret is used and anyone can reverse the pseudonyms.
    """
    secret = spark.conf.get(PSEUDONYM_SECRET_SETTING, _DEMO_SECRET)
    return pseudonymize(
        read_table(spark, data_dir, "documents"), secret, (*PII_TYPES, ACCOUNT_NUMBER)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages. A third of the documents are ``held_out`` from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out()
    predictions = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def chat_transcripts(
    spark: SparkSession, data_dir: str, tools: Mapping[str, Schema] | None = None
) -> DataFrame:
    """Format conversations as canonical JSON, with calls to ``tools`` ordered, validated and linked to their results."""
    return format_chats(read_table(spark, data_dir, "conversations"), tools or {})


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of pattern-matched secrets, plus all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document against those labeled high-quality and non-toxic. Lower scores mean greater similarity."""
    reference_ids = (
        read_table(spark, data_dir, "labels")
        .where("quality = 1 AND toxic = 0")
        .select("doc_id")
        .distinct()
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    flagged = docs.join(
        broadcast_if_small(reference_ids.withColumn("good", F.lit(True))),
        "doc_id",
        "left",
    )
    return score_cross_entropy(flagged, F.col("good"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``SITE_RULES``, falling back to the blocklist globs when no rule matches."""
    return filter_urls(read_table(spark, data_dir, "pages"), SITE_RULES)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (5-word shingles, Jaccard threshold 0.8)."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def infilled_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split points and digests of the output and the restored text."""
    restored = infilling.restore_chunks(
        infilling.rearrange_documents(read_table(spark, data_dir, "documents"))
    )
    return infilling.assemble_documents(restored, keep_text=False).withColumnRenamed(
        "sha256", "restored_sha256"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages. A third of the labels are ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~_is_held_out())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "passages"
    )


def hard_negative_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine training triples for every 50th embedding, after shifting every 7th label to simulate label noise."""
    noisy_label = F.when(
        F.col("vec_id") % 7 == 0, (F.col("label").cast("long") + 1) % 10
    ).otherwise(F.col("label"))
    vectors = read_table(spark, data_dir, "embeddings").withColumn("label", noisy_label)
    return mine_hard_negatives(vectors, is_anchor=F.col("vec_id") % 50 == 0)
