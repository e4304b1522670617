"""Document keys and size-aware broadcast join helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientmart.llm.expressions import make_struct

KEY_TYPE = "struct<doc_id: long, text_hash: long>"
BROADCAST_ROWS_SETTING = "spark.clientmart.maxBroadcastRows"
BROADCAST_BYTES_SETTING = "spark.clientmart.maxBroadcastBytes"
_DEFAULT_BROADCAST_ROWS = 1_000_000
_DEFAULT_BROADCAST_BYTES = 128_000_000


def document_key(docs: DataFrame) -> Column:
    """Build a composite key that tolerates null or duplicate IDs. Rows with the same ID and text share a key."""
    return make_struct(
        doc_id=docs["doc_id"].cast("long"), text_hash=F.xxhash64(docs["text"])
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure ``df`` and add a broadcast hint if it is within the row and byte limits. Otherwise joins will shuffle.

    Size is measured on the rows serialized as JSON, which accounts for strings and arrays of any length and nesting.
    """
    conf = df.sparkSession.conf
    max_rows = int(conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS)))
    max_bytes = int(conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)))
    n_rows, n_bytes = df.agg(
        F.count("*"), F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    return F.broadcast(df) if n_rows <= max_rows and (n_bytes or 0) <= max_bytes else df


def _filter_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    join_keys = broadcast_if_small(keys.select("key"))
    return docs.join(join_keys, document_key(docs) == join_keys["key"], how)


def semi_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose key is in the ``key`` column of ``keys``."""
    return _filter_by_key(docs, keys, "left_semi")


def anti_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose key is not in the ``key`` column of ``keys``."""
    return _filter_by_key(docs, keys, "left_anti")
