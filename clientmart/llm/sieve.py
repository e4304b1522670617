"""A Bloom filter made of built-in functions, which thins rows out before an exact join would shuffle them."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_BITS, _LINE_WORDS = 64, 16
_MARKS, _BITS_PER_PROBE = 4, 32
# With 128 bytes each, the bits never take more than 64 MiB, however many probes there are.
_MAX_LINES = 2**19


def _bloom_bit_mask(probe: Column) -> Column:
    """A word with the bits set that the lowest digits of the probe name."""
    places = (
        F.shiftright(probe, 6 * mark).bitwiseAND(_WORD_BITS - 1).cast("int")
        for mark in range(_MARKS)
    )
    return reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", F.expr("1L"), at) for at in places),
    )


def bloom_prefilter(rows: DataFrame, wanted: DataFrame, n_wanted: int) -> DataFrame:
    """All rows whose 64-bit hash ``probe`` is among those of ``wanted``, and a few others. No row is shuffled.

    About one in a thousand others passes, and gradually more once ``n_wanted`` exceeds 16 million.
    """
    n_lines = min(
        max(1, math.ceil(n_wanted * _BITS_PER_PROBE / _WORD_BITS / _LINE_WORDS)),
        _MAX_LINES,
    )
    probe = F.col("probe")
    word = F.pmod(F.shiftright(probe, 6 * _MARKS), F.lit(n_lines * _LINE_WORDS))
    line = F.floor(word / _LINE_WORDS)
    lane = (word % _LINE_WORDS).cast("int")
    marks = _bloom_bit_mask(probe)

    marked = wanted.select(
        line.alias("_line"), lane.alias("lane"), marks.alias("marks")
    )
    words = (
        F.expr(f"bit_or(IF(lane = {number}, marks, 0))")
        for number in range(_LINE_WORDS)
    )
    bits = marked.groupBy("_line").agg(F.array(*words).alias("_words"))
    is_marked = (line == F.col("_line")) & (
        F.col("_words")[lane].bitwiseAND(marks) == marks
    )
    return rows.join(F.broadcast(bits), is_marked, "left_semi")
