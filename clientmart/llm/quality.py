"""Document quality filtering based on per-language statistics, using only built-in Spark functions.

Two heuristic rules apply first: a minimum word count and a maximum share of repeated words. The document's
character-class and common-word histograms are then compared with the reference histograms for its language by
Jensen-Shannon distance. Tables, keyword lists, markup and all-caps text are far from both references.

The references are aggregated from a single word count. Evaluation is a single scan that does not shuffle text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientmart.llm.documents import broadcast_if_small
from clientmart.llm.expressions import (
    make_struct,
    index_range,
    let,
    coalesce_empty,
    total,
    words_at,
)
from clientmart.operators.frames import evaluate_once
from clientmart.runtime import materialize, create_scratch_folder

WORD = r"\S+"
REPEAT_WORDS = 3

# Character classes. Caseless letters count as lowercase, and unclassified characters form a separate class.
_LOWER_CASE = r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}"
_SYMBOLS = "#*$%&|<>"
_MINORITY_CHAR_CLASSES = (
    _SYMBOLS,
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    rf"\p{{P}}&&[^{_SYMBOLS}]",
)
_CLASS_COUNT = len(_MINORITY_CHAR_CLASSES) + 2
_MAX_COMMON_WORD_LENGTH = 32

_REPORT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "class_distance",
    "word_distance",
)


@dataclass(frozen=True)
class DistanceLimit:
    """Maximum distance between a histogram of ``n`` observations and its reference.

    The check is skipped below ``min_observations``. Small samples above that are still noisy, so the squared distance
    may exceed ``distance ** 2`` by ``allowance / n``.
    """

    distance: float
    min_observations: int
    allowance: float

    def exceeded(self, distance: Column, observations: Column) -> Column:
        """Return whether the distance exceeds the limit. A null distance returns false."""
        limit = self.distance**2 + F.try_divide(F.lit(self.allowance), observations)
        return F.coalesce(F.pow(distance, 2) > limit, F.lit(False))


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and settings for building per-language references."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # Sampling noise adds about chi-squared / (8 ln 2) / n, which for six classes is below 4 / n in 99.9% of samples.
    character_classes: DistanceLimit = DistanceLimit(
        distance=0.2, min_observations=200, allowance=4
    )
    common_words: DistanceLimit = DistanceLimit(
        distance=0.28, min_observations=50, allowance=6
    )
    n_common_words: int = 16
    min_reference_words: int = 2000


def _words(text: Column) -> Column:
    """Tokenize text into ``WORD`` matches. Splitting on one literal character is several times faster than matching."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\t-\r]", " "), " "), "")


def _char_class_counts(text: Column, n_chars: Column) -> Column:
    """Count characters per class, symbols first. ``n_chars`` is the number of non-whitespace characters."""

    def count_classes(remainder: Column) -> Column:
        minority_counts = [
            F.length(remainder)
            - F.length(F.regexp_replace(remainder, f"[{char_class}]+", ""))
            for char_class in _MINORITY_CHAR_CLASSES
        ]
        return let(
            F.array(*minority_counts),
            lambda counts: F.concat(
                counts,
                F.array(
                    n_chars - F.length(remainder),
                    F.length(remainder) - total(counts).cast("int"),
                ),
            ),
        )

    # Prose is mostly lowercase, so strip that first and count the other classes in the short remainder. The first
    # regex alternative matches ASCII runs without a Unicode table lookup.
    return let(
        F.regexp_replace(text, rf"[ a-z]+|[{_LOWER_CASE}\s]+", ""), count_classes
    )


def build_language_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build reference histograms for each ``lang``, excluding words that contain markup symbols.

    Returns one row per language with at least ``rules.min_reference_words`` words: ``lang``, ``class_counts``,
    ``common_words`` and ``word_counts`` (one count per common word, then the total of all other words). The row with
    a null ``lang`` holds corpus-wide character-class counts and no words. The result can be persisted and reused for
    other documents.
    """
    scratch = create_scratch_folder(docs.sparkSession)
    words = docs.select("lang", F.explode(_words(F.col("text"))).alias("word"))
    counts = materialize(words.groupBy("lang", "word").count(), scratch).where(
        ~F.col("word").rlike(f"[{_SYMBOLS}]")
    )

    classified = counts.select(
        "lang",
        "count",
        _char_class_counts(F.col("word"), F.length("word")).alias("classes"),
    )
    class_totals = F.array(
        *(
            F.sum(F.col("classes")[index] * F.col("count"))
            for index in range(_CLASS_COUNT)
        )
    )
    language_stats = (
        classified.rollup("lang")
        .agg(
            class_totals.alias("class_counts"),
            F.sum("count").alias("size"),
            F.grouping("lang").alias("pooled"),
        )
        .where(
            (F.col("size") >= rules.min_reference_words)
            & (F.col("lang").isNotNull() | (F.col("pooled") == 1))
        )
    )

    # Spark pushes the rank limit down to each map task, so no single task receives a language's entire vocabulary.
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words = (
        counts.where(F.length("word") <= _MAX_COMMON_WORD_LENGTH)
        .withColumn("rank", rank)
        .where(F.col("rank") <= rules.n_common_words)
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias(
                "top"
            ),
            F.sum("count").alias("hits"),
        )
    )
    references = materialize(
        language_stats.join(top_words, "lang", "left").select(
            "lang",
            "class_counts",
            F.col("top.word").alias("common_words"),
            F.array_append("top.count", F.col("size") - F.col("hits")).alias(
                "word_counts"
            ),
        )
    )
    scratch.remove()
    return references


def jensen_shannon_distance(counts: Column, reference_counts: Column) -> Column:
    """Return the distance between two histograms: 0 if proportional, 1 if disjoint, null if either is empty."""

    def normalize(histogram: Column) -> Column:
        return let(
            total(histogram),
            lambda size: F.transform(
                histogram, lambda count: F.try_divide(count, size)
            ),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    terms = F.zip_with(
        let(counts, normalize),
        let(reference_counts, normalize),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return F.sqrt(F.abs(total(terms)) / 2)


def _common_word_counts(words: Column, common_words: Column) -> Column:
    """Return the count of each common word, followed by the total count of all other words.

    Substring search is much cheaper than comparing array elements, so words short enough to match are concatenated
    into one string, each padded with its own leading and trailing space.
    """

    def build_histogram(joined: Column) -> Column:
        def count_occurrences(word: Column) -> Column:
            padded = F.concat(F.lit(" "), word, F.lit(" "))
            return (
                F.octet_length(joined) - F.octet_length(F.replace(joined, padded))
            ) / F.octet_length(padded)

        counts = F.transform(common_words, count_occurrences)
        return let(
            counts, lambda values: F.array_append(values, F.size(words) - total(values))
        )

    max_length = F.array_max(
        F.transform(common_words, lambda word: F.octet_length(word))
    )
    candidates = let(
        max_length,
        lambda limit: F.filter(words, lambda word: F.octet_length(word) <= limit),
    )
    return let(
        F.concat(F.lit(" "), F.concat_ws("  ", candidates), F.lit(" ")), build_histogram
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        lines, lambda non_blank: F.size(non_blank) - F.size(F.array_distinct(non_blank))
    )


def _sorted_ngram_codes(words: Column) -> Column:
    """Encode each word n-gram as a long (hash in the upper 32 bits, position in the lower 32) and sort the codes."""
    starts = index_range(F.lit(0), F.size(words) - REPEAT_WORDS + 1)

    def encode_ngram(start: Column, index: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(*words_at(words, start, REPEAT_WORDS)), 32
        ).bitwiseOR(index.cast("long"))

    return F.sort_array(F.transform(starts, encode_ngram))


def _count_repeated_words(words: Column, codes: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Numbers sort much faster than strings, so only n-grams that share a hash are sorted by their text.
    """

    def select_duplicates(values: Column, duplicate_indices: Column) -> Column:
        """Return the sorted values at ``duplicate_indices``, which equal their predecessors, plus those predecessors."""
        indices = let(
            duplicate_indices,
            lambda positions: F.array_union(
                positions, F.transform(positions, lambda index: index - 1)
            ),
        )
        return F.transform(indices, lambda index: values[index])

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND(0x7FFFFFFF).cast("int")
        return make_struct(
            text=F.concat_ws(" ", *words_at(words, start, REPEAT_WORDS)), start=start
        )

    def count_covered(ngrams: Column) -> Column:
        same_text = F.filter(
            index_range(F.lit(1), F.size(ngrams)),
            lambda i: ngrams[i].text == ngrams[i - 1].text,
        )
        covered = F.transform(
            select_duplicates(ngrams, same_text),
            lambda ngram: F.sequence(ngram.start, ngram.start + REPEAT_WORDS - 1),
        )
        return F.size(F.array_distinct(F.flatten(covered)))

    same_hash = F.filter(
        index_range(F.lit(1), F.size(codes)),
        lambda i: F.shiftright(codes[i].bitwiseXOR(codes[i - 1]), 32) == 0,
    )
    return let(
        F.sort_array(F.transform(select_duplicates(codes, same_hash), decode_ngram)),
        count_covered,
    )


def _with_quality_metrics(
    docs: DataFrame,
    passthrough: Column,
    references: DataFrame | None,
    rules: QualityRules,
) -> DataFrame:
    """Compute the report columns. ``passthrough`` is aliased as ``carried`` to avoid collisions with working columns."""
    references = (
        build_language_references(docs, rules) if references is None else references
    )
    pooled = references.where(F.col("lang").isNull()).first()
    pooled_counts = F.lit(pooled and pooled.class_counts).cast("array<long>")
    text, words, n_words, word_chars = map(
        F.col, ("text", "words", "n_words", "word_chars")
    )

    tokenized = (
        docs.select(
            passthrough.alias("carried"), "lang", coalesce_empty("text").alias("text")
        )
        .join(broadcast_if_small(references), "lang", "left")
        .withColumn("words", _words(text))
        .withColumns(
            {
                "codes": _sorted_ngram_codes(words),
                "word_chars": F.length(F.concat_ws("", words)),
            }
        )
    )
    metrics = tokenized.select(
        "carried",
        F.size(words).cast("long").alias("n_words"),
        word_chars.cast("long"),
        _count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
        _count_repeated_words(words, F.col("codes"))
        .cast("long")
        .alias("n_repeat_words"),
        _char_class_counts(text, word_chars).alias("own_classes"),
        _common_word_counts(words, F.col("common_words")).alias("own_words"),
        F.coalesce("class_counts", pooled_counts).alias("class_counts"),
        "word_counts",
    )

    def compute_distance(
        observed_col: str,
        reference_col: str,
        observations: Column,
        limit: DistanceLimit,
    ) -> Column:
        return F.when(
            observations >= limit.min_observations,
            jensen_shannon_distance(F.col(observed_col), F.col(reference_col)),
        )

    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    with_distances = metrics.withColumns(
        {
            "n_symbols": F.col("own_classes")[0].cast("long"),
            "base_failed": (n_words < rules.min_words) | too_repetitive,
            "class_distance": compute_distance(
                "own_classes", "class_counts", word_chars, rules.character_classes
            ),
            "word_distance": compute_distance(
                "own_words", "word_counts", n_words, rules.common_words
            ),
        }
    )
    is_char_outlier = rules.character_classes.exceeded(
        F.col("class_distance"), word_chars
    )
    is_word_outlier = rules.common_words.exceeded(F.col("word_distance"), n_words)
    return with_distances.withColumn(
        "kept", ~(F.col("base_failed") | is_char_outlier | is_word_outlier)
    )


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute quality metrics for documents (``doc_id``, ``text``, ``lang``) against per-language references.

    ``references`` is the output of ``build_language_references`` and is built from ``docs`` by default.

    Returns one row per input row: ``doc_id``; ``n_words`` (tokens split on ASCII whitespace) and their ``word_chars``;
    ``n_symbols``; ``n_dup_lines`` (non-blank lines that duplicate an earlier line); ``n_repeat_words`` (words in a
    trigram that occurs more than once); ``base_failed`` (too short or too repetitive); ``kept``; and
    ``class_distance`` and ``word_distance``, which are null if there are too few observations or no reference.

    Null or empty text has no words and fails. A null language, or one with too little data for a reference, is
    compared only with the corpus-wide character classes; that check is skipped if the corpus is also too small. Word
    frequency ties are broken alphabetically. IDs do not affect the result, and duplicate rows are counted each time.
    Text is never truncated, extra columns are ignored, and empty input produces empty output.
    """
    evaluated = _with_quality_metrics(docs, F.col("doc_id"), references, rules)
    return evaluated.select(F.col("carried").alias("doc_id"), *_REPORT_COLUMNS)


def drop_low_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all input columns."""
    evaluated = _with_quality_metrics(docs, F.struct("*"), references, rules).select(
        "carried", "kept"
    )
    return evaluate_once(evaluated, ["kept"]).where("kept").select("carried.*")
