"""Finding passages of benchmark items in documents, by a prefix-filtered set join in built-in functions only.

Each item is cut into windows, and a window is the set of its word shingles with their offsets. A stretch of a
document contains the window if it has enough of those shingles at the same offsets. If ``needed`` of ``n`` shingles
must be there, one of any ``n - needed + 1`` is, so only that many are joined: the rarest in the corpus, which yield
the fewest candidates (Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning", ICDE 2006).

The corpus is shingled once, and a sieve of bounded size lets only the benchmark's shingles, and a few others, leave the
scan. Those that both sides have get a number, and windows are built from these alone. No shingle is shuffled as text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientmart.llm.documents import broadcast_if_small, document_key, anti_join_keys
from clientmart.llm.expressions import (
    ascii_lower,
    make_struct,
    find_all,
    index_range,
    coalesce_empty,
    words_at,
)
from clientmart.llm.sieve import bloom_prefilter
from clientmart.operators.joins import lookup_join
from clientmart.runtime import materialize, create_scratch_folder
from clientmart.sources.files import Folder

# A word is a run of ASCII letters and digits and of any characters beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class OverlapConfig:
    """What counts as a benchmark passage.

    ``window_words`` consecutive words of an item are a window. A shorter item is one window, and so is every item if
    it is None. ``containment`` is the share of a window's shingles that must be found: at 1 the window occurs word
    for word, and below it some words may have been replaced.
    """

    window_words: int | None = 10
    shingle_words: int = 5
    containment: float = 1.0

    def __post_init__(self) -> None:
        if not 0 < self.containment <= 1:
            raise ValueError("containment must be above 0 and at most 1")
        if self.shingle_words < 1 or (
            self.window_words is not None and self.window_words < 1
        ):
            raise ValueError("windows and shingles need at least one word")

    @property
    def width(self) -> int:
        """The words of a shingle, which is no longer than a window. A shorter item is one shingle."""
        return min(self.shingle_words, self.window_words or self.shingle_words)


def _words(text: str) -> Column:
    return find_all(ascii_lower(coalesce_empty(text)), WORD_PATTERN)


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _build_shingles(words: Column, width: int) -> Column:
    starts = index_range(F.lit(0), F.size(words) - width + 1)
    return F.transform(
        starts, lambda start: F.concat_ws(" ", *words_at(words, start, width))
    )


def _prepare_benchmark_items(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Each ``item`` that has words, with the ``length`` of its windows and how many shingles each has and needs."""
    spread = benchmark.select("item_id", "text").repartition(
        benchmark.sparkSession.sparkContext.defaultParallelism
    )
    n_words = F.size("words")
    length = F.least(n_words, F.lit(overlap.window_words).cast("int"))
    n_shingles = F.greatest(F.lit(1), length - overlap.width + 1)
    return (
        spread.select(F.col("item_id").cast("string"), _words("text").alias("words"))
        .where(n_words > 0)
        .select(
            "*",
            F.monotonically_increasing_id().alias("item"),
            n_words.alias("n_words"),
            length.alias("length"),
            n_shingles.alias("n_shingles"),
            F.ceil(F.round(n_shingles * overlap.containment, 9))
            .cast("int")
            .alias("needed"),
        )
    )


def _build_item_shingles(items: DataFrame, overlap: OverlapConfig) -> DataFrame:
    words = F.col("words")
    shingles = F.when(
        F.size(words) > overlap.width, _build_shingles(words, overlap.width)
    )
    or_whole = F.posexplode(shingles.otherwise(F.array(F.array_join(words, " "))))
    return (
        items.select("*", or_whole.alias("position", "text"))
        .drop("words")
        .withColumn("probe", F.xxhash64("text"))
    )


def _build_corpus_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    by_width = F.array(
        *(_build_shingles(F.col("words"), width) for width in sorted(widths))
    )
    return (
        docs.select(document_key(docs).alias("key"), _words("text").alias("words"))
        .select(
            "key",
            F.size("words").alias("n_words"),
            F.explode(by_width).alias("shingles"),
        )
        .select("key", "n_words", F.posexplode("shingles").alias("position", "text"))
        .withColumn("probe", F.xxhash64("text"))
    )


def _find_shared_shingles(
    docs: DataFrame, items: DataFrame, overlap: OverlapConfig, scratch: Folder
) -> tuple[DataFrame, DataFrame]:
    """Each ``position`` of a ``shingle`` that both sides have: in documents, and in items with its ``count``."""

    def digested(shingles: DataFrame, wanted: DataFrame, n_wanted: int) -> DataFrame:
        return (
            bloom_prefilter(shingles, wanted, n_wanted)
            .withColumn("digest", _digest(F.col("text")))
            .drop("text")
        )

    n_words, widths = items.agg(
        F.sum("n_words"), F.collect_set(F.least("n_words", F.lit(overlap.width)))
    ).first()
    of_items = _build_item_shingles(items, overlap)
    of_docs = _build_corpus_shingles(docs, widths or [overlap.width])
    passed = materialize(digested(of_docs, of_items, n_words or 0), scratch)
    counted = passed.groupBy("digest", "probe").count()
    found = materialize(
        counted.withColumn("shingle", F.monotonically_increasing_id()), scratch
    )
    in_items = lookup_join(
        digested(of_items, found, found.count()).drop("probe"),
        found.drop("probe"),
        ["digest"],
        "inner",
    )
    in_items = materialize(in_items, scratch)
    in_docs = lookup_join(
        passed,
        broadcast_if_small(in_items.select("digest", "shingle").distinct()),
        ["digest"],
        "inner",
    )
    return (
        materialize(
            in_docs.select("key", "n_words", "position", "shingle").distinct(), scratch
        ),
        in_items,
    )


def _build_windows(in_items: DataFrame) -> DataFrame:
    """Each ``window`` of which the corpus has enough ``shingles``, rarest first, with its ``item_ids``."""
    starts = "explode(sequence(greatest(0, position - n_shingles + 1), least(position, n_words - length))) AS start"
    shingle = make_struct(
        count=F.col("count"),
        offset=F.col("position") - F.col("start"),
        shingle=F.col("shingle"),
    )
    return (
        in_items.selectExpr("*", starts)
        .groupBy("item", "start", "item_id", "length", "needed")
        .agg(F.sort_array(F.collect_list(shingle)).alias("shingles"))
        .where("size(shingles) >= needed")
        .groupBy("length", "needed", "shingles")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("window", F.monotonically_increasing_id())
    )


def _select_prefix_shingles(windows: DataFrame) -> DataFrame:
    """The rarest shingles of each window, so many that a stretch which contains the window has one of them."""
    return windows.selectExpr(
        "window", "length", "inline(slice(shingles, 1, size(shingles) - needed + 1))"
    )


def _generate_candidates(occurrences: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Where a window may ``start``: the document is long enough, and has room on both sides of a prefix shingle."""
    return (
        occurrences.join(broadcast_if_small(prefixes), "shingle")
        .where(
            "n_words >= length AND position >= offset AND n_words - position >= length - offset"
        )
        .selectExpr("key", "window", "position - offset AS start")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, windows: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """The candidates that have the needed shingles of their window in the right places."""
    wanted = broadcast_if_small(
        windows.select("window", "length", "needed", F.inline("shingles")).drop("count")
    )
    return (
        candidates.join(wanted, "window")
        .withColumn("position", F.col("start") + F.col("offset"))
        .join(occurrences, ["key", "position", "shingle"], "left_semi")
        .groupBy("key", "window", "start", "length", "needed")
        .count()
        .where("count >= needed")
        .selectExpr(
            "key",
            "window",
            "named_struct('start', start, 'end', start + length) AS span",
        )
    )


def _count_covered_words(sorted_spans: Column) -> Column:
    def extend(state: Column, span: Column) -> Column:
        reach = F.greatest(state.reach, span.end)
        return make_struct(
            covered=state.covered + reach - F.greatest(state.reach, span.start),
            reach=reach,
        )

    return F.aggregate(
        sorted_spans, make_struct(covered=F.lit(0), reach=F.lit(0)), extend
    ).covered


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """``key``, ``spans`` and ``item_ids`` of the documents that contain a window."""
    scratch = create_scratch_folder(docs.sparkSession)
    occurrences, in_items = _find_shared_shingles(
        docs,
        materialize(_prepare_benchmark_items(benchmark, overlap), scratch),
        overlap,
        scratch,
    )
    windows = materialize(_build_windows(in_items), scratch)
    hits = materialize(
        _verify_candidates(
            _generate_candidates(occurrences, _select_prefix_shingles(windows)),
            windows,
            occurrences,
        )
        .join(
            broadcast_if_small(
                windows.select("window", F.explode_outer("item_ids").alias("item_id"))
            ),
            "window",
        )
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set("span")).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    scratch.remove()
    return hits


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Report which windows of ``benchmark`` (``item_id``, ``text``) each document contains. A to Z match in any case.

    One row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence), ``spans`` (the
    occurrences, as word positions from 0 with exclusive ``end``) and ``item_ids`` (as sorted strings).

    A null or empty text has no words, so it neither has nor causes a hit. Null and repeated document ids are
    reported like any other, each by its own text. Items that share a window are all listed, and a repeated item
    once. An item without an id marks words but isn't listed. Against an empty benchmark everything is clean.
    Texts and items of any length are searched whole, further columns are ignored, and no documents give no rows.
    """
    n_words = F.regexp_count(coalesce_empty("text"), F.lit(WORD_PATTERN)).cast("long")
    counted = docs.select(document_key(docs).alias("key"), n_words.alias("n_words"))
    spans = F.coalesce("spans", F.array())
    return counted.join(_find_matches(docs, benchmark, overlap), "key", "left").select(
        "key.doc_id",
        "n_words",
        _count_covered_words(spans).cast("long").alias("n_hit"),
        spans.alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """The rows in which ``find_contamination`` finds nothing, with all their columns."""
    return anti_join_keys(docs, _find_matches(docs, benchmark, overlap))
