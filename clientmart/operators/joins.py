"""Many-to-one joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Maximum number of tasks that a single key's rows can be distributed across.
_SALT_BUCKETS = 1024


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per join key.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution (AQE) splits
    skewed partitions across tasks. AQE skips this when the lookup table was just aggregated by the same key, or
    when the next step groups by it, because both reuse the join's partitioning. Joining on computed copies
    of the keys forces separate shuffles for the join, so skew handling always applies.
    """
    join_keys = [f"_lookup_{key}" for key in keys]
    key_exprs = [
        f"greatest({key}, {key}) AS {name}"
        for key, name in zip(keys, join_keys, strict=True)
    ]
    value_cols = [name for name in lookup_df.columns if name not in keys]
    return (
        df.selectExpr("*", *key_exprs)
        .join(lookup_df.selectExpr(*key_exprs, *value_cols), join_keys, how)
        .drop(*join_keys)
    )


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_from: str, how: str = "left"
) -> DataFrame:
    """Run a salted ``lookup_join``, for narrow rows that hold little more than the join key.

    AQE detects skew from compressed sizes, and a repeated key compresses to almost nothing. Each key is therefore
    salted with a hash of the ``salt_from`` column. Lookup rows are replicated only for the salts that occur with
    their key, so the lookup side never has more rows than ``df``. This scans ``df`` twice.
    """
    salted = df.selectExpr(
        "*", f"pmod(xxhash64({salt_from}), {_SALT_BUCKETS}) AS _salt"
    )
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup_df, key)
    return lookup_join(salted, salted_lookup, [key, "_salt"], how).drop("_salt")


def semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join ``df`` to ``keys_df`` on all columns of ``keys_df``."""
    return lookup_join(df, keys_df, keys_df.columns, "left_semi")


def find_missing_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the distinct keys in ``df`` that are missing from ``keys_df``. Null keys always count as missing."""
    # Spark would push an anti join below the aggregation and shuffle the keys before deduplicating them.
    joined = lookup_join(
        df.select(*keys_df.columns).distinct(),
        keys_df.selectExpr("*", "true AS _occurs"),
        keys_df.columns,
    )
    return joined.where("_occurs IS NULL").drop("_occurs")
