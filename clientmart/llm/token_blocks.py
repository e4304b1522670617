"""Tokenize documents into blocks. Each block has a bounded size, is stored as one row, and counts n-grams locally.

Words and bigrams are identified across blocks by a 64-bit hash, stored in the ``gram`` column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from clientmart.llm.batches import (
    ColumnDict,
    arrow_schema,
    lengths_to_offsets,
    slice_batches,
)

# Text is lowercased, so no word can collide with this sentinel.
END = "END"

SIDES = ("target", "corpus")
COUNT_COLUMNS = "gram long, target int, corpus int"
POSITION_COLUMNS = "gram long, place int, block long"

_PACKED_COLUMNS = ("in_target", "lengths", "tokens", "words", "word_counts")
BLOCK_COLUMNS = ", ".join(
    [
        "block long",
        "doc_ids array<long>",
        *(f"{name} binary" for name in _PACKED_COLUMNS),
    ]
)

_UNKNOWN_WORD = 0
_SLICE_BYTES = 9_000_000
_RUN_TOKENS = 100_000


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase words followed by ``END``. Texts with no words become null."""
    trimmed = pc.utf8_trim_whitespace(pc.utf8_lower(texts))
    normalized = pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    return pc.utf8_split_whitespace(pc.binary_join_element_wise(normalized, END, " "))


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers, which takes far less space than an array column."""
    byte_matrix = np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8)
    width = (int(byte_matrix.view("<u8").max(initial=1)).bit_length() + 7) // 8
    return bytes([width]) + zstandard.compress(
        np.ascontiguousarray(byte_matrix[:, :width].T).tobytes(), 1
    )


def _unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    byte_matrix = np.zeros((byte_planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(byte_planes):
        byte_matrix[:, byte_index] = plane
    return byte_matrix.view("<i8").ravel()


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value. Values must be non-negative integers."""
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(values, return_inverse=True)[1]
    # Sorting values with their index packed into the low bits is several times faster than argsort.
    packed = np.sort(values << index_bits | np.arange(len(values)))
    ranks = np.empty(len(values), np.int64)
    ranks[packed & (2**index_bits - 1)] = (
        np.cumsum(np.diff(packed >> index_bits, prepend=-1) > 0) - 1
    )
    return ranks


def _count_occurrences(ids: np.ndarray, in_target: np.ndarray) -> np.ndarray:
    """Count occurrences of each ID in target documents (row 0) and in all documents (row 1)."""
    corpus_counts = np.bincount(ids)
    return np.stack(
        [np.bincount(ids[in_target], minlength=len(corpus_counts)), corpus_counts]
    )


@dataclass(frozen=True)
class TokenBlock:
    """A batch of documents with concatenated ``tokens``. Each token indexes into ``words`` and ``word_counts``."""

    number: int
    doc_ids: list[int | None]
    in_target: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray

    @classmethod
    def of_documents(cls, block_id: int, docs: pa.RecordBatch) -> TokenBlock:
        """Build a block from tokenized documents, with block-local word counts."""
        encoded = docs["tokens"].flatten().dictionary_encode()
        lengths = docs["tokens"].value_lengths().fill_null(0)
        vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        ).view(np.int64)
        in_target = docs["in_target"].to_numpy(zero_copy_only=False)
        tokens = encoded.indices.to_numpy()
        counts = _count_occurrences(tokens, np.repeat(in_target, lengths.to_numpy()))
        return cls(
            block_id,
            docs["doc_id"].to_pylist(),
            in_target,
            lengths.to_numpy(),
            tokens,
            word_hashes,
            counts,
        )

    @classmethod
    def of_row(cls, rows: pa.RecordBatch | pa.Table, index: int = 0) -> TokenBlock:
        """Deserialize a block from the row at ``index``."""
        in_target, lengths, tokens, words, counts = (
            _unpack(rows[name][index].as_py()) for name in _PACKED_COLUMNS
        )
        block_id = rows["block"][index].as_py()
        doc_ids = rows["doc_ids"][index].as_py()
        return cls(
            block_id,
            doc_ids,
            in_target.astype(bool),
            lengths,
            tokens,
            words,
            counts.reshape(len(SIDES), -1),
        )

    def as_row(self) -> ColumnDict:
        """Serialize the block to one row with the ``BLOCK_COLUMNS`` schema."""
        packed = {name: [_pack(getattr(self, name))] for name in _PACKED_COLUMNS}
        return {"block": [self.number], "doc_ids": [self.doc_ids], **packed}

    @cached_property
    def token_in_target(self) -> np.ndarray:
        """Boolean mask of the tokens that belong to a target document."""
        return np.repeat(self.in_target, self.lengths)

    @cached_property
    def previous(self) -> np.ndarray:
        """Position of each token's predecessor. A document's first word wraps around to its own ``END``."""
        offsets = lengths_to_offsets(self.lengths[self.lengths > 0])
        positions = np.arange(-1, len(self.tokens) - 1)
        positions[offsets[:-1]] = offsets[1:] - 1
        return positions

    def runs(self) -> Iterator[tuple[slice, slice]]:
        """Split the block into small chunks of whole documents, yielding a (document slice, token slice) for each."""
        offsets = lengths_to_offsets(self.lengths)
        chunk_starts = np.flatnonzero(np.diff(offsets[:-1] // _RUN_TOKENS, prepend=-1))
        for start, end in pairwise([*chunk_starts, len(self.lengths)]):
            yield slice(start, end), slice(offsets[start], offsets[end])

    def bigrams(
        self, positions: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a dense ID for the bigram ending at each position, and the occurrence counts per ID."""
        bigram_ids = dense_ranks(
            self.tokens[self.previous[positions]] * len(self.words)
            + self.tokens[positions]
        )
        return bigram_ids, _count_occurrences(
            bigram_ids, self.token_in_target[positions]
        )

    def _count_rows(
        self, positions: np.ndarray, hashes: np.ndarray, counts: np.ndarray
    ) -> ColumnDict:
        count_columns = dict(zip(SIDES, counts, strict=True))
        return {
            "block": np.full(len(positions), self.number),
            "place": positions,
            "gram": hashes,
            **count_columns,
        }

    def word_rows(self) -> ColumnDict:
        """Return the hash and counts of each distinct word. ``place`` is its vocabulary index."""
        return self._count_rows(
            np.arange(len(self.words)), self.words, self.word_counts
        )

    def bigram_rows(self, share: int, shares: int) -> ColumnDict:
        """Return the hash and counts of each distinct bigram in shard ``share`` of ``shares``.

        ``place`` is a token position where the bigram ends.
        """
        positions = np.flatnonzero((self.words % shares == share)[self.tokens])
        bigram_ids, counts = self.bigrams(positions)
        return self._count_rows(*self.bigram_grams(bigram_ids, positions), counts)

    def bigram_grams(
        self, bigram_ids: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one end position and the hash of each distinct bigram, given the bigram ID at each position."""
        ends = np.empty(bigram_ids.max(initial=-1) + 1, np.int64)
        ends[bigram_ids] = positions
        first, second = (
            self.words.view(np.uint64)[self.tokens[indices]]
            for indices in (self.previous[ends], ends)
        )
        hashes = (first ^ first >> np.uint64(29)) * np.uint64(
            0x9E3779B97F4A7C15
        ) + second
        return ends, hashes.view(np.int64)

    def with_vocabulary(
        self, word_counts: np.ndarray, in_vocab: np.ndarray, oov_counts: tuple[int, int]
    ) -> TokenBlock:
        """Return a copy with the given counts, mapping all out-of-vocabulary words to a single unknown token."""
        return replace(
            self,
            tokens=(np.cumsum(in_vocab) * in_vocab)[self.tokens],
            words=np.append(_UNKNOWN_WORD, self.words[in_vocab]),
            word_counts=np.column_stack([oov_counts, word_counts[:, in_vocab]]),
        )


def build_token_blocks(docs: DataFrame, tokens_per_block: int) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``, ``in_target``) into blocks.

    Materialize the result before use, because block IDs are assigned per task and depend on partitioning.
    """
    schema = arrow_schema(BLOCK_COLUMNS)

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenized = (
            part.append_column("tokens", _tokenize(part["text"]))
            for part in slice_batches(batches, size=_SLICE_BYTES)
        )
        for block_id, batch in enumerate(
            slice_batches(tokenized, "tokens", tokens_per_block),
            TaskContext.get().partitionId() << 32,
        ):
            yield pa.RecordBatch.from_pydict(
                TokenBlock.of_documents(block_id, batch).as_row(), schema
            )
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(tokenize_partition, BLOCK_COLUMNS)


def count_rows(
    blocks: DataFrame, count_fn: Callable[[TokenBlock], ColumnDict], output_schema: str
) -> DataFrame:
    """Apply ``count_fn`` to each block and keep the columns in ``output_schema``. Requires no shuffle."""
    schema = arrow_schema(output_schema)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(len(batch)):
                yield pa.RecordBatch.from_pydict(
                    count_fn(TokenBlock.of_row(batch, index)), schema
                )

    return blocks.mapInArrow(count_partition, output_schema)


def group_totals_by_block(totals: DataFrame) -> DataFrame:
    """Pack totals (``block``, ``place``, ``target``, ``corpus``) into one row per block, to store for ``apply_totals``.

    Rows in each batch are combined by block on the map side, because the shuffle costs far more per row than per value.
    """
    columns = ("place", *SIDES)
    combined_schema = (
        "block long, place array<int>, target array<long>, corpus array<long>"
    )
    schema = arrow_schema(combined_schema)

    def combine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordered = batch.take(np.argsort(batch["block"].to_numpy(), kind="stable"))
            starts = np.flatnonzero(np.diff(ordered["block"].to_numpy(), prepend=-1))
            lists = {
                name: pa.ListArray.from_arrays(
                    np.append(starts, len(batch)), ordered[name]
                )
                for name in columns
            }
            yield pa.RecordBatch.from_pydict(
                {"block": ordered["block"].take(starts), **lists}, schema
            )

    def pack_group(group: pa.Table) -> pa.Table:
        values = np.stack(
            [group[name].combine_chunks().flatten().to_numpy() for name in columns]
        )
        ordered = values.take(np.argsort(values[0]), axis=1)
        return pa.table({"block": group["block"][:1], "totals": [_pack(ordered)]})

    return (
        totals.mapInArrow(combine, combined_schema)
        .groupBy("block")
        .applyInArrow(pack_group, "block long, totals binary")
    )


def apply_totals(
    blocks: DataFrame,
    totals: DataFrame,
    compute_fn: Callable[[TokenBlock, np.ndarray, np.ndarray], Iterator[ColumnDict]],
    output_schema: str,
) -> DataFrame:
    """Cogroup blocks with their ``totals`` from ``group_totals_by_block`` and apply ``compute_fn`` to each.

    ``compute_fn`` receives the block, the positions that have totals, and those totals as two rows (target, corpus).
    """
    schema = arrow_schema(output_schema)
    n_fields = 1 + len(SIDES)

    def process_block(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        parts = (
            _unpack(packed.as_py()).reshape(n_fields, -1)
            for packed in block_totals["totals"]
        )
        unpacked = np.hstack([np.zeros((n_fields, 0), np.int64), *parts])
        results = compute_fn(TokenBlock.of_row(block), unpacked[0], unpacked[1:])
        return pa.Table.from_batches(
            [pa.RecordBatch.from_pydict(result, schema) for result in results]
        )

    return (
        blocks.groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(process_block, output_schema)
    )
