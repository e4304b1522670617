"""Bloom filters for pruning rows that can't match a set of keys before a shuffle.

A filter is stored as a table of 64-bit words. Its size is bounded regardless of the number of keys, so it can always
be broadcast. It has no false negatives but some false positives, so matches need an exact check afterwards.
Adding too many keys only increases the false positive rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientmart.functions.sql import aliased_columns
from clientmart.operators.joins import lookup_join
from clientmart.runtime import is_large

# With three bits set per key, four million keys give a false positive rate of about 3%.
_BLOOM_WORDS = 2**19


def key_hash_expr(*exprs: str) -> str:
    """Return the SQL expression that hashes a key for a Bloom filter. Values must have the same type to match."""
    return f"xxhash64({', '.join(exprs)})"


def find_duplicate_hashes(df: DataFrame, key: str) -> DataFrame:
    """Return the key hashes that occur in more than one row, shuffling only the hashes."""
    return (
        df.groupBy(*aliased_columns(number=key_hash_expr(key)))
        .count()
        .where("count > 1")
        .select("number")
    )


def _word_index_expr(key_hash: str) -> str:
    return f"pmod(shiftright({key_hash}, 18), {_BLOOM_WORDS})"


def _bit_mask_expr(key_hash: str) -> str:
    return f"({' | '.join(f'shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))' for shift in (0, 6, 12))})"


def build_bloom_filter(hashes: DataFrame) -> DataFrame:
    """Build a Bloom filter from a single-column DataFrame of key hashes."""
    words = hashes.toDF("number").groupBy(
        *aliased_columns(_word=_word_index_expr("number"))
    )
    return words.agg(*aliased_columns(_bits=f"bit_or({_bit_mask_expr('number')})"))


def _probe_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, key_hash: str, how: str
) -> DataFrame:
    is_match = F.expr(
        f"_word = {_word_index_expr('_probe')} AND ({_bit_mask_expr('_probe')} & ~_bits) = 0"
    )
    return (
        df.selectExpr("*", f"{key_hash} AS _probe")
        .join(F.broadcast(bloom_filter), is_match, how)
        .drop("_probe")
    )


def flag_bloom_matches(
    df: DataFrame, bloom_filter: DataFrame, key_hash: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row's ``key_hash`` matches the Bloom filter."""
    return _probe_bloom_filter(df, bloom_filter, key_hash, "left").selectExpr(
        *df.columns, f"_word IS NOT NULL AS {flag_col}"
    )


def caught(df: DataFrame, bloom_filter: DataFrame, key_hash: str) -> DataFrame:
    """Return the rows whose ``key_hash`` matches the Bloom filter."""
    return _probe_bloom_filter(df, bloom_filter, key_hash, "left_semi")


def drop_bloom_matches(
    df: DataFrame, bloom_filter: DataFrame, key_hash: str
) -> DataFrame:
    """Drop the rows whose ``key_hash`` matches the Bloom filter."""
    return _probe_bloom_filter(df, bloom_filter, key_hash, "left_anti")


def _bloom_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    key_hash = key_hash_expr(*keys_df.columns)
    return _probe_bloom_filter(
        df,
        build_bloom_filter(keys_df.selectExpr(f"{key_hash} AS number")),
        key_hash,
        how,
    )


def _should_use_bloom_filter(df: DataFrame, keys_df: DataFrame) -> bool:
    return is_large(df) and set(keys_df.dtypes) <= set(df.dtypes)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the rows that match ``keys_df``. Small inputs are returned unchanged."""
    return (
        _bloom_join(df, keys_df, "left_semi")
        if _should_use_bloom_filter(df, keys_df)
        else df
    )


def anti_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys_df``. When a Bloom filter is used, only its matches are shuffled."""
    unmatched = lookup_join(
        prefilter_by_keys(df, keys_df), keys_df, keys_df.columns, "left_anti"
    )
    return (
        unmatched.union(_bloom_join(df, keys_df, "left_anti"))
        if _should_use_bloom_filter(df, keys_df)
        else unmatched
    )
