"""Corpus pipeline: quality filtering, near-duplicate removal, decontamination, secret redaction and tokenization.

Each stage takes the session, the previous stage's output, and the input table directory. All but the last stage
return the columns of ``documents`` and pass extra columns through unchanged, regardless of their names. Empty input
produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientmart.llm import bpe
from clientmart.llm.decontamination import drop_contaminated
from clientmart.llm.jaccard import drop_near_duplicates
from clientmart.llm.quality import drop_low_quality
from clientmart.llm.queries import read_table, load_word_vocabulary
from clientmart.llm.secrets import redact_secrets
from clientmart.runtime import materialize, create_scratch_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or atypical for their language.

    Null and empty texts are dropped, and long texts are scored in full. A text with a null ``lang`` is compared with
    the corpus-wide character distribution. Nulls in other columns are ignored, and duplicate rows get the same result.
    """
    return drop_low_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each cluster of near duplicates.

    Texts are compared in full. Null and empty texts never match, so all of them are kept. Other duplicate rows are
    reduced to one. Null ids sort last, and ties on id are broken by content.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage anywhere in their text.

    Null and empty texts are kept. Rows with a null or duplicate id are evaluated on their own text, and duplicate rows
    get the same result.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``.

    All rows are kept, including duplicates, and each text is scanned in full. An empty text stays empty, and a null
    text stays null with a null ``n_chars``.
    """
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into ``doc_id``, ``token_ids``, the ``decoded`` text as a model will see it, and ``n_tokens``.

    Returns one row per input row, regardless of id. Texts are never truncated, and null or empty texts have no tokens.
    """
    encoded_df = bpe.encode(docs, load_word_vocabulary(), with_decoded=True)
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", keep_prose),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", remove_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written to shared scratch space and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for _, stage in STAGES:
        folder = create_scratch_folder(spark)
        docs = materialize(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
