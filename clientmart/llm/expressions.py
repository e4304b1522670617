"""Column expressions for the words and regex matches in a text. Each is at most O(n log n) in the text length."""

from __future__ import annotations

import operator
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def make_struct(**fields: Column) -> Column:
    """Build a struct with one field per keyword argument."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def coalesce_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def find_all(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of ``pattern``, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def index_range(start: Column, stop: Column) -> Column:
    """Return the integers from ``start`` to ``stop`` (exclusive). Unlike ``sequence``, it never counts down."""
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array())


def words_at(words: Column, position: Column, count: int) -> list[Column]:
    """Return ``count`` consecutive words from a zero-based position. Avoids ``slice``, which copies the array."""
    return [F.get(words, position + offset) for offset in range(count)]


def total(numbers: Column) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def prefix_sums(
    numbers: Column, add: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an array's inclusive prefix sums with a Hillis-Steele scan. 0 must be the identity for ``add``."""

    def add_shifted(partial_sums: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            partial_sums,
            lambda x, i: add(x, F.coalesce(F.get(partial_sums, i - stride), F.lit(0))),
        )

    def scan(values: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(levels, values, add_shifted)

    return let(numbers, scan)


def locate_all(text: Column, pattern: str) -> Column:
    """Like ``find_all``, but return structs of ``start``, ``end`` (zero-based code points, end exclusive) and ``match``."""

    def locate_matches(matches: Column) -> Column:
        def build_spans(ends: Column) -> Column:
            return F.transform(
                matches,
                lambda match, index: make_struct(
                    start=ends[index] - F.length(match), end=ends[index], match=match
                ),
            )

        segment_lengths = F.zip_with(
            F.split(text, pattern),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        return F.when(
            F.size(matches) > 0, let(prefix_sums(segment_lengths), build_spans)
        ).otherwise(F.array())

    return let(find_all(text, pattern), locate_matches)


def replace_all(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` with the n-th element of ``replacements``."""
    segments = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda gap, replacement: F.concat(gap, coalesce_empty(replacement)),
    )
    return F.array_join(segments, "")
