"""Column expressions for finding, resolving and replacing overlapping matches.

A span is a struct with a ``start`` and an exclusive ``end``. Both are byte offsets, which allow constant-time slicing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientmart.llm.expressions import make_struct, index_range, let, prefix_sums


def find_overlapping_matches(
    text: Column, pattern: str, start_assertion: str = "", end_assertion: str = ""
) -> Column:
    """Return a (``start``, ``match``) struct for every position where ``pattern`` matches, including overlaps.

    ``start_assertion`` and ``end_assertion`` are zero-width regex assertions checked at the match boundaries.
    """
    regex = f"{start_assertion}(?=({pattern}){end_assertion})(?s:.)"

    def first_char_bytes(match: Column) -> Column:
        return F.octet_length(F.substring(match, 1, 1))

    def add_offsets(matches: Column) -> Column:
        def to_structs(offsets: Column) -> Column:
            return F.transform(
                matches,
                lambda match, i: make_struct(
                    start=offsets[i] - first_char_bytes(match), match=match
                ),
            )

        strides = F.zip_with(
            F.split(text, regex),
            matches,
            lambda gap, match: F.octet_length(gap) + first_char_bytes(match),
        )
        return F.when(
            F.size(matches) > 0, let(prefix_sums(strides), to_structs)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(regex), 1), add_offsets)


def select_max_weight_spans(spans: Column) -> Column:
    """Return the non-overlapping subset of spans with the maximum total integer ``weight``, sorted by position.

    This is weighted interval scheduling, solved left to right by dynamic programming for each cluster of transitively
    overlapping spans. Each span extends the best partial solution that ends at or before its start. Other partial
    solutions are pruned unless they end after that start.
    """

    def select_spans(sorted_spans: Column) -> Column:
        def update_solutions(solutions: Column, index: Column) -> Column:
            span = sorted_spans[index]

            def extend_best(best: Column) -> Column:
                extended = make_struct(
                    weight=best.weight + span.weight,
                    end=span.end,
                    picks=F.array_append(best.picks, index),
                )
                return F.concat(
                    F.filter(solutions, lambda solution: solution.end > span.start),
                    F.array(best, extended),
                )

            return let(
                F.array_max(
                    F.filter(solutions, lambda solution: solution.end <= span.start)
                ),
                extend_best,
            )

        def find_cluster_starts(running_max_end: Column) -> Column:
            indices = index_range(F.lit(0), F.size(sorted_spans))
            return F.filter(
                indices,
                lambda i: F.coalesce(F.get(running_max_end, i - 1), F.lit(0))
                <= sorted_spans[i].start,
            )

        def select_indices(cluster_starts: Column) -> Column:
            def solve_cluster(start: Column, cluster_index: Column) -> Column:
                indices = index_range(
                    start,
                    F.coalesce(
                        F.get(cluster_starts, cluster_index + 1), F.size(sorted_spans)
                    ),
                )
                empty_solution = make_struct(
                    weight=F.lit(0).cast("long"),
                    end=F.lit(0),
                    picks=F.array().cast("array<int>"),
                )
                return F.array_max(
                    F.aggregate(indices, F.array(empty_solution), update_solutions)
                ).picks

            return F.flatten(F.transform(cluster_starts, solve_cluster))

        selected_indices = let(
            let(prefix_sums(sorted_spans.end, F.greatest), find_cluster_starts),
            select_indices,
        )
        return F.transform(selected_indices, lambda index: sorted_spans[index])

    return let(F.sort_array(spans), select_spans)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with its ``new`` field. The spans must be sorted and non-overlapping."""

    def splice(text_bytes: Column) -> Column:
        def get_gap_before(index: Column, stop: Column) -> Column:
            start = F.coalesce(F.get(spans, index - 1).end, F.lit(0))
            return F.substring(text_bytes, start + 1, stop - start).cast("string")

        segments = F.transform(
            spans,
            lambda span, index: F.concat(get_gap_before(index, span.start), span.new),
        )
        return F.concat(
            F.array_join(segments, ""),
            get_gap_before(F.size(spans), F.length(text_bytes)),
        )

    return let(text.cast("binary"), splice)
