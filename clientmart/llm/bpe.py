"""Byte-pair encoding and decoding with a vocabulary file in the format of the ``tokenizers`` library.

Merges are applied to a word using a segment tree over the ranks of its adjacent pairs. The root holds the leftmost
pair with the lowest rank, and each merge updates three leaves, so a word of n bytes takes O(n log n) time.

Each task processes about a megabyte of text at a time: it deduplicates the words, updates all their trees together with
vectorized operations, and gathers each document's token ids from the result. No shuffle is required.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientmart.llm.batches import ColumnDict, map_slices, lengths_to_offsets

# Words, ids and decoded tokens use about 30 times as much memory as the input text.
_SLICE_BYTES = 1_000_000
_MAX_LEAVES_PER_BATCH = 1 << 16
_REMOVED = -1

# The tokenizer config of a vocabulary whose words are lowercased and never contain whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WORD_REGEX = regex.compile(_WORD_PATTERN)

# Up to this code point (Latin, Greek and Cyrillic), the Unicode versions in use agree on case, class and composition.
_MAX_STABLE_CHARACTER = chr(0x052F)


def _build_byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: the byte itself if visible, else a code point from 256 up."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


def _gather_and_concat(
    lists: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Gather ``lists`` at ``indices``, then concatenate them within each group delimited by ``offsets``."""
    gathered = lists.take(indices)
    return pa.ListArray.from_arrays(gathered.offsets.take(offsets), gathered.values)


class MergeRules:
    """The ranked BPE merges of a vocabulary, applied using segment trees."""

    def __init__(self, vocabulary: dict[str, int], merges: Sequence[Sequence[str]]):
        ranks = {
            vocabulary[left] << 32 | vocabulary[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        pairs = sorted(ranks)
        self._no_merge = len(merges)
        self._pairs = np.array([*pairs, np.iinfo(np.int64).max])
        self._ranks = np.array([*(ranks[pair] for pair in pairs), self._no_merge])
        self._merged = np.array([vocabulary[left + right] for left, right in merges])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self._no_merge
        )

    def apply(self, words: np.ndarray) -> None:
        """Merge each row of symbol ids in place, leaving ``_REMOVED`` where a symbol merged into its left neighbour.

        The width must be a power of two, and every row must end with at least one ``_REMOVED``. Each row has its own
        tree, with the root at 1 and the children of n at 2n and 2n + 1. A leaf holds ``rank * width + position``.
        """
        n_words, width = words.shape
        symbols = words.reshape(-1)
        positions = np.arange(width)
        next_pos = np.tile(np.roll(positions, -1), n_words)
        prev_pos = np.tile(np.roll(positions, 1), n_words)
        trees = np.empty((n_words, 2 * width), np.int64)
        trees[:, width:] = (
            self._rank(words, np.roll(words, -1, axis=1)) * width + positions
        )
        level_sizes = [width >> shift for shift in range(1, width.bit_length())]
        for size in level_sizes:
            children = trees[:, 2 * size : 4 * size]
            trees[:, size : 2 * size] = np.minimum(children[:, ::2], children[:, 1::2])

        nodes = trees.reshape(-1)
        row_offsets = np.arange(n_words) * width
        while len(
            row_offsets := row_offsets[
                nodes[2 * row_offsets + 1] < self._no_merge * width
            ]
        ):
            tree_offsets = 2 * row_offsets
            rank, left = np.divmod(nodes[tree_offsets + 1], width)
            right = next_pos[row_offsets + left]
            successor = next_pos[row_offsets + right]
            symbols[row_offsets + left], symbols[row_offsets + right] = (
                self._merged[rank],
                _REMOVED,
            )
            next_pos[row_offsets + left], prev_pos[row_offsets + successor] = (
                successor,
                left,
            )

            changed = np.stack([prev_pos[row_offsets + left], left, right])
            ranks = np.full(changed.shape, self._no_merge)
            ranks[:2] = self._rank(
                symbols[row_offsets + changed[:2]],
                symbols[row_offsets + np.stack([left, successor])],
            )
            node = changed + width
            flat_index = tree_offsets + node
            nodes[flat_index] = ranks * width + changed
            for _ in level_sizes:
                child_min = np.minimum(nodes[flat_index], nodes[flat_index ^ 1])
                node >>= 1
                flat_index = tree_offsets + node
                nodes[flat_index] = child_min


class Vocabulary:
    """A byte-level BPE vocabulary with an optional end-of-word suffix. Ignores truncation, padding and post-processing."""

    def __init__(self, path: str | Path):
        content = Path(path).read_text("utf-8")
        config: dict[str, Any] = json.loads(content)
        self._check(config)
        model = config["model"]
        tokenizer = tokenizers.Tokenizer.from_str(content)
        token_to_id = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        alphabet = _build_byte_alphabet()

        self._rules = MergeRules(
            token_to_id,
            [
                pair.split(" ") if isinstance(pair, str) else pair
                for pair in model["merges"]
            ],
        )
        self._inner_ids = np.array([token_to_id[character] for character in alphabet])
        self._final_ids = np.array(
            [token_to_id[character + suffix] for character in alphabet]
        )
        self._to_bytes = {
            ord(character): byte for byte, character in enumerate(alphabet)
        }
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._added_ids = {
            self._added_word(token): token_id
            for token, token_id in added_tokens.items()
        }
        self._drops_white_space = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and config["pre_tokenizer"].get("pretokenizers") == _WORD_PRE_TOKENIZERS
            and not any(
                token.isalpha() or regex.search(r"\s", token) for token in added_tokens
            )
        )

        id_to_token = {
            token_id: token for token, token_id in (token_to_id | added_tokens).items()
        }
        self._texts = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        self._decodes_bytes = config["decoder"] is not None

    @staticmethod
    def _check(config: dict[str, Any]) -> None:
        model = config["model"]
        unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
        if (
            model["type"] != "BPE"
            or any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
            or (config["decoder"] and config["decoder"]["type"] != "ByteLevel")
            or any(
                token[flag]
                for token in config["added_tokens"]
                for flag in unsupported_flags
            )
        ):
            raise ValueError("only plain byte-level BPE vocabularies are supported")

    @staticmethod
    def _added_word(token: str) -> bytes:
        """Encode an added token with a 0xFF prefix, which is invalid UTF-8 and so cannot collide with a regular word."""
        return b"\xff" + token.encode()

    def _bytes_of(self, byte_level_text: str) -> bytes:
        return byte_level_text.translate(self._to_bytes).encode("latin-1")

    def _ordinary_words(self, text: str) -> list[bytes]:
        if self._drops_white_space and (
            text.isascii() or max(text) <= _MAX_STABLE_CHARACTER
        ):
            # Characters are lowercased independently, so a word-final sigma must not take its final form.
            lowercased = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
            return (
                [lowercased.encode()]
                if lowercased.isalpha()
                else [word.encode() for word in _WORD_REGEX.findall(lowercased)]
            )
        # This fallback is ten times slower, but uses the same Unicode tables as other users of the vocabulary.
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        return [
            self._bytes_of(word)
            for word, _ in self._splitter.pre_tokenize_str(normalized)
        ]

    def _words(self, chunk: str) -> list[bytes]:
        if (self._drops_white_space and chunk.isalpha()) or not self._added.search(
            chunk
        ):
            return self._ordinary_words(chunk)
        return [
            word
            for index, part in enumerate(self._added.split(chunk))
            for word in (
                [self._added_word(part)] if index % 2 else self._ordinary_words(part)
            )
        ]

    def _merge(self, words: list[bytes]) -> pa.ListArray:
        """Return the token ids of each word. Words are bucketed by length, so similar lengths share an array of trees."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = lengths_to_offsets(lengths)
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        for index in np.flatnonzero(data[offsets[:-1]] == 0xFF):
            symbols[offsets[index] : offsets[index + 1]] = _REMOVED
            symbols[offsets[index]] = self._added_ids[words[index]]

        widths = 1 << np.frexp(lengths)[1].astype(np.int64)
        for width in np.unique(widths).tolist():
            bucket = np.flatnonzero(widths == width)
            batch_size = max(1, _MAX_LEAVES_PER_BATCH // width)
            for word_indices in np.split(
                bucket, range(batch_size, len(bucket), batch_size)
            ):
                mask = np.arange(width) < lengths[word_indices, None]
                positions = (offsets[word_indices, None] + np.arange(width))[mask]
                padded = np.full(mask.shape, _REMOVED)
                padded[mask] = symbols[positions]
                self._rules.apply(padded)
                symbols[positions] = padded[mask]
        keep_mask = symbols != _REMOVED
        return pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[offsets].astype(np.int32),
            symbols[keep_mask].astype(np.int32),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        chunks = texts.fill_null("")
        offsets = np.arange(len(texts) + 1)
        if self._drops_white_space:
            chunks_by_text = pc.ascii_split_whitespace(chunks)
            chunks = chunks_by_text.values
            offsets = chunks_by_text.offsets.to_numpy()
        chunks = chunks.dictionary_encode()
        words, word_counts = [], []
        for chunk in chunks.dictionary.to_numpy(zero_copy_only=False):
            words += (chunk_words := self._words(chunk))
            word_counts.append(len(chunk_words))
        dict_encoded = pa.array(words, pa.binary()).dictionary_encode()
        ids_by_word = self._merge(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        return _gather_and_concat(
            _gather_and_concat(
                ids_by_word, dict_encoded.indices, lengths_to_offsets(word_counts)
            ),
            chunks.indices,
            offsets,
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. If the vocabulary has no decoder, tokens are joined with spaces."""
        flat_ids = token_ids.flatten().fill_null(_REMOVED).to_numpy()
        tokens = self._texts.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._texts)))
        )
        in_vocabulary = tokens.is_valid().to_numpy(zero_copy_only=False)
        offsets = lengths_to_offsets(in_vocabulary)[
            lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ]
        token_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens.drop_null()
        )
        if not self._decodes_bytes:
            return pc.binary_join(token_lists, " ")
        byte_level_texts = pc.binary_join(token_lists, "").to_pylist()
        return pa.array(
            [
                self._bytes_of(text).decode(errors="replace")
                for text in byte_level_texts
            ],
            pa.string(),
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``token_ids``. ``with_decoded`` adds the ``decoded`` text in the same pass.

    No special tokens are added, but those that appear in a text are recognized. A null or empty text yields no tokens,
    and long texts are never truncated. Among equal pairs, the leftmost merges first. Document ids and extra columns
    don't affect tokenization, and duplicate rows are preserved. Empty input gives an empty result.
    """

    def encode_batch(batch: pa.RecordBatch) -> ColumnDict:
        token_ids = vocabulary.encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "token_ids": token_ids,
            "decoded": with_decoded and vocabulary.decode(token_ids),
        }

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_slices(
        docs.select(F.col("doc_id").cast("long"), "text"),
        encode_batch,
        schema,
        size=_SLICE_BYTES,
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row of ``doc_id`` and ``token_ids`` into ``doc_id`` and ``decoded``.

    Null and out-of-vocabulary token ids are skipped. A null or empty list yields an empty string, and long lists are
    never truncated. Duplicate rows are preserved, extra columns are ignored, and empty input gives an empty result.
    """

    def decode_batch(batch: pa.RecordBatch) -> ColumnDict:
        return {
            "doc_id": batch["doc_id"],
            "decoded": vocabulary.decode(batch["token_ids"]),
        }

    df = encoded.select(
        F.col("doc_id").cast("long"), F.col("token_ids").cast("array<int>")
    )
    return map_slices(
        df, decode_batch, "doc_id long, decoded string", column="token_ids"
    )
