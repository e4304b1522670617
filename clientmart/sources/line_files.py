"""Process files of any size: compute a streaming hash, read splits in parallel, and number the records per file.

A JSON array may contain no newlines, so the closing brace is used as its line separator.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clientmart.functions.sql import aliased_columns
from clientmart.functions.text import is_blank
from clientmart.operators.joins import semi_join_keys, lookup_join
from clientmart.operators.sequences import Sequences, following, previous, sum_before

_FILE = ["delivery_id"]
_PLACE = ["split_start", "split_row"]

# Matches a line that starts outside quotes and ends inside them.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)

# Matches the tokens that valid JSON can contain outside strings.
_JSON_TOKENS_PATTERN = r"\A(?:[ \t\r\n,:\[\]{}\d.eE+-]++|true|false|null)*+\z"

_CONCAT_LINES_EXPR = (
    f"array_join(sort_array(collect_list(struct({', '.join(_PLACE)}, line))).line, '')"
)


def restore_line_endings_and_bom(lines: DataFrame) -> DataFrame:
    """Restore the line endings and byte order mark (BOM) that the text source drops, inferring both from file size."""
    sort_key = f"struct({', '.join(_PLACE)})"
    file_stats = lines.groupBy(*_FILE).agg(
        *aliased_columns(
            first=f"min({sort_key})",
            last=f"max({sort_key})",
            surplus="max(size) - sum(octet_length(line) + 1)",
        )
    )
    bom = f"IF(surplus > 0 AND {sort_key} = first, '\\ufeff', '')"
    line_ending = f"IF(surplus IN (-1, 2) AND {sort_key} = last, '', ending)"
    file_changed_error = "raise_error('A file changed while it was being landed.')"
    restored_line = f"IF(surplus IN (-1, 0, 2, 3), concat({bom}, line, {line_ending}), {file_changed_error}) AS line"
    return lookup_join(lines, file_stats, _FILE).selectExpr(
        *_FILE, *_PLACE, restored_line
    )


def compute_file_digests(lines: DataFrame, **flags: str) -> DataFrame:
    """Compute each file's SHA-256 ``digest`` and, for each predicate in ``flags``, whether any line matches it.

    Each file must be read by a single task; nothing is shuffled. The lines of an Arrow batch are contiguous in one
    buffer, which is hashed as a single chunk. Whether the text source dropped a BOM can be inferred from the file size
    only after the last line, so the hash is computed both with and without one.
    """

    def split_batches_by_file(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids = batch["delivery_id"].to_numpy()
            for start, end in pairwise(
                [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1), len(batch)]
            ):
                yield batch.slice(start, end - start)

    def hash_file(batches: Iterable[pa.RecordBatch]) -> dict[str, object]:
        hash_without_bom = hashlib.sha256()
        hash_with_bom = hashlib.sha256("\ufeff".encode())
        bytes_hashed = 0
        flag_values = dict.fromkeys(flags, False)
        for batch_index, batch in enumerate(batches):
            values = batch["bytes"].cast(pa.large_binary())
            offsets = np.frombuffer(
                values.buffers()[1], np.int64, len(values) + 1, values.offset * 8
            )
            # Every line is prefixed with the separator, so skip that byte on the file's first line.
            chunk = memoryview(values.buffers()[2])[
                offsets[0] + (batch_index == 0) : offsets[-1]
            ]
            hash_without_bom.update(chunk)
            hash_with_bom.update(chunk)
            bytes_hashed += len(chunk)
            flag_values = {
                name: seen or batch[name].true_count > 0
                for name, seen in flag_values.items()
            }
        dropped_bytes = batch["size"][0].as_py() - bytes_hashed
        if dropped_bytes not in (0, 1, 3, 4):
            raise ValueError("A file changed while it was being landed.")
        digest = hash_with_bom if dropped_bytes >= 3 else hash_without_bom
        digest.update(values[0].as_py()[: dropped_bytes % 3])
        return {"digest": digest.hexdigest(), **flag_values}

    def hash_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for delivery_id, file_batches in groupby(
            split_batches_by_file(batches),
            lambda batch: batch["delivery_id"][0].as_py(),
        ):
            yield pa.RecordBatch.from_pylist(
                [{"delivery_id": delivery_id, **hash_file(file_batches)}]
            )

    chunks = lines.select(
        *_FILE, "size", *aliased_columns(bytes="binary(concat(ending, line))", **flags)
    )
    output_fields = [
        "delivery_id long",
        "digest string",
        *(f"{name} boolean" for name in flags),
    ]
    return chunks.mapInArrow(hash_files, ", ".join(output_fields))


def json_records(lines: DataFrame) -> DataFrame:
    """Return each non-blank line with its zero-based ``position`` in the file."""
    non_blank_lines = Sequences.of(
        lines.where(f"NOT {is_blank('line')}"), _FILE, _PLACE
    )
    return non_blank_lines.with_running(position=sum_before("1")).rows.select(
        *_FILE, "position", "line"
    )


def csv_records(lines: DataFrame) -> DataFrame:
    """Return each non-empty ``record`` with its zero-based ``position`` in the file. Records may span lines and splits.

    A line either sets the quote state regardless of its initial state, or propagates that state, possibly inverted.
    The state at any line is therefore the most recently set state, toggled once for each inverting line since.
    """

    def ends_in_quotes_expr(line_expr: str) -> str:
        return f"int({line_expr} RLIKE r'{_UNCLOSED_QUOTE_PATTERN}')"

    from_inside_expr = ends_in_quotes_expr("""concat('"', line)""")
    quote_states = lines.selectExpr(
        "*",
        f"{ends_in_quotes_expr('line')} AS from_outside",
        f"{from_inside_expr} AS from_inside",
    )
    starts_in_quotes = "(coalesce(settled, 0) + flips) % 2 = 1"
    # Treat a quote that is never closed as plain text, so the rest of the file isn't merged into one record.
    is_continuation = (
        f"({starts_in_quotes} AND (from_inside = 0 OR closed_later IS NOT NULL))"
    )
    numbered_lines = (
        Sequences.of(quote_states, _FILE, _PLACE)
        .with_running(flips=sum_before("int(from_outside > from_inside)"))
        .with_running(
            settled=previous(
                "IF(from_outside = from_inside, from_outside + flips, NULL)"
            )
        )
        .with_running(
            closed_later=following(
                f"IF({starts_in_quotes} AND from_inside = 0, 1, NULL)"
            )
        )
        .where(rf"{is_continuation} OR line NOT IN ('\n', '\r\n')")
        .with_running(records_before=sum_before(f"int(NOT {is_continuation})"))
    )
    return numbered_lines.rows.groupBy(
        *_FILE, *aliased_columns(position=f"records_before - int({is_continuation})")
    ).agg(
        *aliased_columns(
            record=rf"regexp_replace({_CONCAT_LINES_EXPR}, r'\r?\n\z', '')"
        )
    )


def array_records(lines: DataFrame) -> DataFrame:
    """Split JSON arrays after each top-level object, giving each ``record`` a zero-based ``position``.

    The last record holds the remaining text. The running quote count determines whether a line starts inside a string,
    and the running count of braces outside strings gives its nesting depth. A file with unbalanced quotes or braces is
    malformed and produces no records, since a single record could otherwise span gigabytes.
    """
    masked_line = r"regexp_replace(line, r'(?s)\\.', '_')"
    quote_count = f"""regexp_count({masked_line}, '"')"""
    with_opening_quote = (
        f"""concat(IF(quotes_before % 2 = 1, '"', ''), {masked_line})"""
    )
    without_strings = (
        rf"""regexp_replace({with_opening_quote}, r'"[^"]*+(?:"|\z)', '')"""
    )
    depth_delta = f"regexp_count({without_strings}, '[{{]') - regexp_count({without_strings}, '[}}]')"
    is_continuation = "(quotes_before % 2 = 1 OR depth > 0)"
    numbered_lines = (
        Sequences.of(lines, _FILE, _PLACE)
        .with_running(quotes_before=sum_before(quote_count))
        .with_running(depth=sum_before(depth_delta))
        .with_running(records_before=sum_before(f"int(NOT {is_continuation})"))
    ).rows
    is_valid = f"sum({quote_count}) % 2 = 0 AND sum({depth_delta}) = 0 AND every({without_strings} RLIKE r'{_JSON_TOKENS_PATTERN}')"
    valid_files = (
        numbered_lines.groupBy(*_FILE)
        .agg(*aliased_columns(adds_up=is_valid))
        .where("adds_up")
        .select(*_FILE)
    )
    position = aliased_columns(position=f"records_before - int({is_continuation})")
    return (
        semi_join_keys(numbered_lines, valid_files)
        .groupBy(*_FILE, *position)
        .agg(*aliased_columns(record=_CONCAT_LINES_EXPR))
    )
