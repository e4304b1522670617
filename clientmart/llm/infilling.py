"""The fill-in-the-middle (FIM) transformation for training left-to-right models, and its inverse.

The formats are from Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022). Two split
points, derived from a hash of the document id, divide a text into prefix, middle and suffix, and the middle is moved
to the end.

Assembly uses a secondary sort. Each text is split into chunks of bounded size, keyed by document and output position.
A single shuffle co-locates a document's chunks, and Spark's external sort orders them. Later steps stream the chunks:
digests are computed incrementally, and restoration assigns each chunk a new position and sorts again within the
partition. After chunking, no step holds a full text in memory unless it has to return one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, permutations, product
from operator import itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientmart.llm.batches import SLICE_SIZE, arrow_schema, slice_batches
from clientmart.llm.expressions import coalesce_empty

PLAIN, PSM, SPM = "plain", "psm", "spm"

_PREFIX, _MIDDLE, _SUFFIX = range(3)
_SECTION_ORDER = {PSM: (_PREFIX, _SUFFIX, _MIDDLE), SPM: (_SUFFIX, _PREFIX, _MIDDLE)}
_SECTION_STRIDE = 2**40

# Each document starts with a header row, which has metadata in ``head`` and no text.
_HEADER_POSITION = -1
_HEADER_TYPE = "struct<n: long, form: string, prefix_chars: long, middle_chars: long, output_sha256: string>"
_CHUNKS_SCHEMA = (
    f"doc_id long, variant long, position long, head {_HEADER_TYPE}, text string"
)
_ASSEMBLED_SCHEMA = f"doc_id long, head {_HEADER_TYPE}, sha256 string, text string"
_DOCUMENT_KEY = ("doc_id", "variant")
_ROW_WEIGHT = 200

Row = tuple[Any, ...]


@dataclass(frozen=True)
class InfillingConfig:
    """Settings for the FIM transformation.

    ``rate_percent`` of the documents are transformed, and ``spm_percent`` of those use suffix-prefix-middle order.
    ``markers`` are the sentinels that precede the prefix, middle and suffix. ``chunk_chars`` limits the chunk size and
    does not affect the result.
    """

    seed: str = "1"
    rate_percent: int = 90
    spm_percent: int = 20
    markers: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    chunk_chars: int = 8192

    def __post_init__(self) -> None:
        has_nested = any(
            inner in outer for inner, outer in permutations(self.markers, 2)
        )
        pairs = product(self.markers, repeat=2)
        if has_nested or any(
            first.endswith(second[:size])
            for first, second in pairs
            for size in range(1, len(second))
        ):
            raise ValueError(
                "Markers that contain or overlap each other can't be found again in the output."
            )

    def plan(self, doc_id: int | None, text: str) -> dict[str, Any]:
        """Return a document's header: its length ``n``, ``form`` and, unless plain, prefix and middle lengths."""
        digest = hashlib.sha256(
            f"{self.seed}:{'' if doc_id is None else doc_id}".encode()
        ).digest()
        *split_hashes, rate_hash, form_hash = (
            int.from_bytes(digest[offset : offset + 4]) for offset in range(0, 16, 4)
        )
        if (
            not text
            or rate_hash % 100 >= self.rate_percent
            or any(marker in text for marker in self.markers)
        ):
            return {"n": len(text), "form": PLAIN}
        middle_start, middle_end = sorted(
            split_hash % (len(text) + 1) for split_hash in split_hashes
        )
        form = SPM if form_hash % 100 < self.spm_percent else PSM
        return {
            "n": len(text),
            "form": form,
            "prefix_chars": middle_start,
            "middle_chars": middle_end - middle_start,
        }

    def chunks(
        self, text: str, start: int, end: int, position: int, marker: str = ""
    ) -> Iterator[tuple[int, str]]:
        """Yield ``marker`` followed by ``text[start:end]`` as (position, chunk) pairs, starting at ``position``."""
        for offset in range(start, max(end, start + bool(marker)), self.chunk_chars):
            chunk = (marker if offset == start else "") + text[
                offset : min(offset + self.chunk_chars, end)
            ]
            yield position, chunk
            position += len(chunk)


class _StreamedDocument(NamedTuple):
    """A document with a single-pass chunk iterator (``pieces``), shared by ``copies`` identical input rows."""

    key: Row
    head: dict[str, Any]
    copies: int
    pieces: Iterator[str]


def _iter_documents(sorted_rows: Iterator[Row]) -> Iterator[_StreamedDocument]:
    for key, doc_rows in groupby(sorted_rows, itemgetter(0, 1)):
        position_groups = groupby(doc_rows, itemgetter(2))
        _, header_rows = next(position_groups)
        header = next(header_rows)[3]
        n_copies = 1 + sum(1 for _ in header_rows)
        yield _StreamedDocument(
            key,
            header,
            n_copies,
            (next(duplicates)[4] for _, duplicates in position_groups),
        )


def _map_partitions(
    df: DataFrame, transform: Callable[[Iterator[Row]], Iterator[Row]], schema_ddl: str
) -> DataFrame:
    """Apply ``transform`` to each partition in bounded batches. Input and output rows must end with ``text``."""
    schema = arrow_schema(schema_ddl)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = chain.from_iterable(
            zip(*batch.to_pydict().values(), strict=True)
            for batch in slice_batches(batches)
        )
        buffer, buffer_size = [], 0
        for row in transform(input_rows):
            buffer.append(row)
            buffer_size += _ROW_WEIGHT + len(row[-1] or "")
            if buffer_size >= SLICE_SIZE:
                yield pa.record_batch(list(zip(*buffer, strict=True)), schema=schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer, strict=True)), schema=schema)

    return df.mapInArrow(process_batches, schema_ddl)


def _add_document_key(
    docs: DataFrame, text_column: str, *extra_columns: str
) -> DataFrame:
    """Add ``variant``, which distinguishes texts that share an id and salts rows duplicated across partitions."""
    variant = F.xxhash64(
        coalesce_empty(text_column), *extra_columns, F.spark_partition_id()
    ).alias("variant")
    return docs.select(
        F.col("doc_id").cast("long"),
        variant,
        *extra_columns,
        coalesce_empty(text_column).alias("text"),
    )


def _sort_chunks(chunks: DataFrame) -> DataFrame:
    return chunks.sortWithinPartitions(*_DOCUMENT_KEY, "position")


def _iter_output_chunks(
    text: str, header: dict[str, Any], config: InfillingConfig
) -> Iterator[tuple[int, str]]:
    """Yield the chunks in their original order, each with its position in the output."""
    if header["form"] == PLAIN:
        yield from config.chunks(text, 0, len(text), 0)
        return
    boundaries = (
        0,
        header["prefix_chars"],
        header["prefix_chars"] + header["middle_chars"],
        len(text),
    )
    sizes = [
        len(marker) + boundaries[section + 1] - boundaries[section]
        for section, marker in enumerate(config.markers)
    ]
    order = _SECTION_ORDER[header["form"]]
    for section, marker in enumerate(config.markers):
        position = sum(sizes[preceding] for preceding in order[: order.index(section)])
        yield from config.chunks(
            text, boundaries[section], boundaries[section + 1], position, marker
        )


def rearrange_documents(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Return each document's FIM output as chunks (``position``, ``text``), sorted and co-located in one partition."""

    def split_into_chunks(rows: Iterator[Row]) -> Iterator[Row]:
        for doc_id, variant, text in rows:
            header = config.plan(doc_id, text)
            yield doc_id, variant, _HEADER_POSITION, header, None
            for position, chunk in _iter_output_chunks(text, header, config):
                yield doc_id, variant, position, None, chunk

    return _sort_chunks(
        _map_partitions(
            _add_document_key(docs, "text"), split_into_chunks, _CHUNKS_SCHEMA
        ).repartition(*_DOCUMENT_KEY)
    )


def _split_on_markers(
    chunks: Iterator[str], markers: tuple[str, ...]
) -> Iterator[tuple[int, str]]:
    """Yield the segments between markers, each with its section. A marker may span chunk boundaries."""
    pattern = re.compile(f"({'|'.join(map(re.escape, markers))})")
    marker_prefixes = {
        marker[:size] for marker in markers for size in range(len(marker))
    }
    section, partial_marker = _PREFIX, ""
    for chunk in chunks:
        *parts, remainder = pattern.split(partial_marker + chunk)
        for segment, marker in zip(parts[::2], parts[1::2], strict=True):
            yield section, segment
            section = markers.index(marker)
        partial_marker = max(filter(remainder.endswith, marker_prefixes), key=len)
        yield section, remainder.removesuffix(partial_marker)
    yield section, partial_marker


def _hash_chunks(chunks: Iterator[str], digest: Any) -> Iterator[str]:
    for chunk in chunks:
        digest.update(chunk.encode())
        yield chunk


def restore_chunks(
    fim_chunks: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Convert sorted FIM output chunks to sorted chunks of the original texts, using only their form and markers.

    The digest of the streamed FIM output is recorded in the header as ``output_sha256``.
    """

    def reposition(rows: Iterator[Row]) -> Iterator[Row]:
        for key, header, n_copies, chunks in _iter_documents(rows):
            digest, offset = hashlib.sha256(), 0
            stream = _hash_chunks(chunks, digest)
            has_markers = header["form"] in _SECTION_ORDER
            for section, segment in (
                _split_on_markers(stream, config.markers)
                if has_markers
                else ((_PREFIX, c) for c in stream)
            ):
                if segment:
                    yield *key, section * _SECTION_STRIDE + offset, None, segment
                    offset += len(segment)
            for _ in range(n_copies):
                yield *key, _HEADER_POSITION, header | {
                    "output_sha256": digest.hexdigest()
                }, None

    return _sort_chunks(_map_partitions(fim_chunks, reposition, _CHUNKS_SCHEMA))


def assemble_documents(sorted_chunks: DataFrame, keep_text: bool = True) -> DataFrame:
    """Assemble sorted chunks into one row per document: ``doc_id``, header fields, ``sha256`` and optional ``text``."""

    def concat_chunks(rows: Iterator[Row]) -> Iterator[Row]:
        for (doc_id, _), header, n_copies, chunks in _iter_documents(rows):
            digest = hashlib.sha256()
            text = "".join(chunk for chunk in _hash_chunks(chunks, digest) if keep_text)
            for _ in range(n_copies):
                yield doc_id, header, digest.hexdigest(), text

    return _map_partitions(sorted_chunks, concat_chunks, _ASSEMBLED_SCHEMA).select(
        "doc_id", "head.*", "sha256", *(["text"] if keep_text else [])
    )


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply the FIM transformation to training documents.

    Returns one row per input row: ``doc_id``, its length ``n``, the ``form`` (plain, psm or spm), ``prefix_chars`` and
    ``middle_chars`` (null if plain), the ``output`` text and ``output_sha256``. Lengths are in code points.

    Null text is treated as empty. Empty texts stay plain, as do texts that contain a marker, since those couldn't be
    restored. A null id is hashed as an empty string. Rows that share an id are each split according to their own
    length, equal split points give an empty middle, and duplicate rows are preserved. Texts are never truncated, extra
    columns are ignored, and empty input produces empty output.
    """
    outputs = assemble_documents(rearrange_documents(docs, config)).drop(
        "output_sha256"
    )
    return outputs.withColumnsRenamed({"text": "output", "sha256": "output_sha256"})


def restore_original_texts(
    outputs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Return ``doc_id`` and the original ``text`` from the ``form`` and ``output`` of stored ``fill_in_middle`` rows.

    A null output is treated as empty, and a null or unknown form as plain. No shuffle is required.
    """

    def split_into_chunks(rows: Iterator[Row]) -> Iterator[Row]:
        for doc_id, variant, form, output in rows:
            yield doc_id, variant, _HEADER_POSITION, {"form": form}, None
            for position, chunk in config.chunks(output, 0, len(output), 0):
                yield doc_id, variant, position, None, chunk

    chunks = _sort_chunks(
        _map_partitions(
            _add_document_key(outputs, "output", "form"),
            split_into_chunks,
            _CHUNKS_SCHEMA,
        )
    )
    return assemble_documents(restore_chunks(chunks, config)).select("doc_id", "text")
