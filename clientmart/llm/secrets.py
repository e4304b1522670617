"""Finding and removing credentials, in built-in functions only.

Three patterns catch secrets of a known shape. Keys of any other shape give themselves away by being random: a window
slides over every long run of key characters, and the run is reported if the window's Shannon entropy ever reaches
the limit of the run's character class. An allow-list suppresses runs that are varied but harmless.

Everything is an expression over one text, so a scan shuffles nothing.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientmart.llm.expressions import (
    make_struct,
    index_range,
    let,
    locate_all,
    coalesce_empty,
)

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "entropy")
PLACEHOLDER = "[SECRET]"

# Secrets of a known shape: a value assigned to a telling name, a cloud access key id and a long hexadecimal number.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
_HEXADECIMAL = r"[0-9a-f]{16,}"

_KEY_CHARACTER = "[A-Za-z0-9+/_-]"


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet that keys are written in, and the entropy in bits from which a window of it looks random."""

    alphabet: str
    min_entropy: float


# Narrowest first. A random window of 20 characters averages 3.4, 3.9, 3.9 and 4.0 bits.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, 3.0),
    CharacterClass(string.ascii_lowercase + string.digits + "_-", 3.6),
    CharacterClass(string.ascii_uppercase + string.digits + "_-", 3.6),
    CharacterClass(string.ascii_letters + string.digits + "+/_-=", 3.75),
)

# Harmless runs: words and numbers joined by separators, camel case, UUIDs, integrity digests and placeholders.
ALLOW_LIST = (
    r"(?:(?:[A-Z]?[a-z]++|[A-Z]++)?[0-9]*+(?:[+/_=-]++|$))++",
    r"[a-z]*+(?:[A-Z][a-z]{2,}+)++[0-9]*+",
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    r"sha(?:1|256|384|512)-.*",
    r"(?i).*(?:example|placeholder|changeme|abcdefgh|01234567).*",
)


@dataclass(frozen=True)
class EntropyScan:
    """How random runs are told from others. A run must fill a ``window``, and fit no pattern of ``allow_list``."""

    window: int = 20
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST


def peak_entropy(run: Column, alphabet: Column, window: int) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` consecutive characters of a run over ``alphabet``.

    The entropy is ``log2(window) - weight / window``, where ``weight`` sums ``n * log2(n)`` over the counts in the
    window. A step changes two counts, and the weight by their two terms.
    """

    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    def change(state: Column, symbol: Column, by: int) -> Column:
        count = F.get(state.counts, symbol)
        return make_struct(
            counts=F.transform(
                state.counts,
                lambda n, index: F.when(index == symbol, n + by).otherwise(n),
            ),
            weight=state.weight + term(count + by) - term(count),
            lightest=state.lightest,
        )

    def slide_over(symbols: Column) -> Column:
        def step(state: Column, index: Column) -> Column:
            def note(moved: Column) -> Column:
                lightest = F.least(
                    moved.lightest, F.when(index >= window - 1, moved.weight)
                )
                return make_struct(
                    counts=moved.counts, weight=moved.weight, lightest=lightest
                )

            without_oldest = change(state, F.get(symbols, index - window), -1)
            return let(
                let(without_oldest, lambda rest: change(rest, symbols[index], 1)), note
            )

        empty = make_struct(
            counts=F.array_repeat(F.lit(0), F.length(alphabet)),
            weight=F.lit(0.0),
            lightest=F.lit(None).cast("double"),
        )
        return F.aggregate(index_range(F.lit(0), F.size(symbols)), empty, step).lightest

    symbols = F.transform(
        F.split(run, ""), lambda character: F.position(character, alphabet) - 1
    )
    return F.log2(F.lit(window)) - let(symbols, slide_over) / window


def _looks_random(run: Column, scan: EntropyScan) -> Column:
    narrowest = F.coalesce(
        *(
            F.when(
                run.rlike(f"^[{re.escape(each.alphabet)}]+$"),
                make_struct(
                    alphabet=F.lit(each.alphabet), min_entropy=F.lit(each.min_entropy)
                ),
            )
            for each in scan.classes
        )
    )
    allowed = F.array_contains(
        F.array(
            F.lit(False), *(run.rlike(f"^(?:{each})$") for each in scan.allow_list)
        ),
        True,
    )
    return ~allowed & let(
        narrowest,
        lambda own: peak_entropy(run, own.alphabet, scan.window) >= own.min_entropy,
    )


def _is_long_assignment(found: Column) -> Column:
    return (
        F.length(F.regexp_extract(found.match, _ASSIGNMENT, 2)) >= _MIN_ASSIGNED_LENGTH
    )


def secret_spans(text: Column, scan: EntropyScan = EntropyScan()) -> Column:
    """The secrets of a text as ``kind``, ``start`` and ``end``, by start and then in the order of ``KINDS``."""
    text = coalesce_empty(text)
    assignments = F.when(
        text.contains("=") | text.contains(":"), locate_all(text, _ASSIGNMENT)
    ).otherwise(F.array())
    runs = locate_all(
        text, f"(?<!{_KEY_CHARACTER}){_KEY_CHARACTER}{{{scan.window},}}+={{0,2}}"
    )
    by_kind = (
        F.filter(assignments, _is_long_assignment),
        locate_all(text, _ACCESS_KEY),
        locate_all(text, _HEXADECIMAL),
        F.filter(runs, lambda found: _looks_random(found.match, scan)),
    )

    def ranked(matches: Column, rank: int) -> Column:
        return F.transform(
            matches,
            lambda found: make_struct(
                start=found.start, rank=F.lit(rank), end=found.end
            ),
        )

    spans = F.sort_array(
        F.concat(*(ranked(matches, rank) for rank, matches in enumerate(by_kind)))
    )
    return F.transform(
        spans,
        lambda span: make_struct(
            kind=F.lit(list(KINDS))[span.rank], start=span.start, end=span.end
        ),
    )


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """The text with one placeholder for each stretch of spans that overlap or touch.

    With starts and ends sorted apart, text survives exactly where the n-th end lies before the start after the n-th.
    """
    starts = F.array_append(spans.start, F.length(text))
    ends = F.array_prepend(F.sort_array(spans.end), 0)
    gaps = F.filter(
        F.zip_with(ends, starts, lambda end, start: make_struct(start=end, end=start)),
        lambda gap, index: (gap.start < gap.end)
        | (index == 0)
        | (index == F.size(spans)),
    )

    # ``substring`` would count characters from the beginning for every gap.
    def kept(characters: Column) -> Column:
        return F.transform(
            gaps,
            lambda gap: F.array_join(
                F.transform(index_range(gap.start, gap.end), lambda i: characters[i]),
                "",
            ),
        )

    return F.array_join(let(F.split(text, ""), kept), placeholder)


def scan_secrets(docs: DataFrame, scan: EntropyScan = EntropyScan()) -> DataFrame:
    """One row per input row: ``doc_id`` and ``spans``, in code points from 0 with exclusive ends.

    An assignment's span runs from the name to the end of the value. Spans of different kinds may overlap, and the
    allow-list holds back only those of kind ``entropy``. A null or empty text has none, and a long one is scanned to
    its end. Ids and further columns play no part, so repeated rows stay repeated. An empty table gives an empty table.
    """
    return docs.select("doc_id", secret_spans(F.col("text"), scan).alias("spans"))


def redact_secrets(
    docs: DataFrame, scan: EntropyScan = EntropyScan(), placeholder: str = PLACEHOLDER
) -> DataFrame:
    """All rows and columns, with what ``scan_secrets`` finds replaced in ``text``. Other texts stay, null included."""
    text = F.col("text")

    def redacted(spans: Column) -> Column:
        return F.when(
            F.size(spans) > 0, _redact_spans(text, spans, placeholder)
        ).otherwise(text)

    return docs.withColumn("text", let(secret_spans(text, scan), redacted))
