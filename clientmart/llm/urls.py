"""Allow or block URLs using wildcard rules, matching all rules in a single pass over each URL.

Each rule occupies a range of bits in one Shift-And automaton (Baeza-Yates and Gonnet, "A New Approach to Text
Searching", CACM 1992), stored as an array of 64-bit words. Each character costs a shift, two ANDs and an OR per word
regardless of the patterns, with no backtracking. Each task matches thousands of URLs at a time, and no shuffle is
required.
"""

from __future__ import annotations

import posixpath
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientmart.llm.batches import (
    ColumnDict,
    to_code_points,
    iterate_in_lockstep,
    map_slices,
    lengths_to_offsets,
)
from clientmart.llm.expressions import ascii_lower, coalesce_empty

ALLOW, BLOCK = "allow", "block"
MAX_STATES = 1_000_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_STATE_WORDS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class GlobRule:
    """An allow/block rule for canonical URLs, such as ``shop.example.org/cart``, that fully match a glob.

    ``**`` matches anything, ``*`` anything but a slash, and ``?`` one character other than a slash.
    """

    glob: str
    verdict: str = BLOCK


@dataclass(frozen=True)
class SiteRule:
    """An allow/block rule for URLs on a host or its subdomains whose raw path starts with ``path``."""

    host: str
    path: str
    verdict: str

    def __post_init__(self) -> None:
        if not self.path.startswith("/") or re.search("[*?]", self.name):
            raise ValueError(
                f"{self.name}: a site rule has no wildcards, and its path starts with a slash"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


# Default blocklist: hostnames suggesting gambling, adult content, pharma spam, link farms or trackers, and executables.
_BLOCKED_HOST_WORDS = (
    "casino",
    "bets",
    "betting",
    "adult",
    "porn",
    "xxx",
    "pills",
    "spam",
    "ads",
    "tracker",
)
_BLOCKED_EXTENSIONS = (".exe", ".apk", ".msi", ".dmg")
UNWANTED_CONTENT = (
    *(
        GlobRule(f"{prefix}{word}{suffix}/**")
        for word in _BLOCKED_HOST_WORDS
        for prefix in ("", "*.", "*-")
        for suffix in (".*", "-*")
    ),
    *(GlobRule(f"*/**{extension}") for extension in _BLOCKED_EXTENSIONS),
)


class GlobAutomaton:
    """Multi-pattern glob matcher. Each glob has a start bit and one bit per character; stars are self-loops."""

    def __init__(self, globs: Sequence[str]):
        transitions: dict[str, list[int]] = defaultdict(list)
        self_loops: dict[str, list[int]] = {"*": [], "**": []}
        start_bits, final_bits, bit = [], [], 0
        for glob in globs:
            start_bits.append(bit)
            for token in re.findall(r"\*\*|.", glob, re.DOTALL):
                bit += token not in self_loops
                (self_loops if token in self_loops else transitions)[token].append(bit)
            final_bits.append(bit)
            bit += 1
        if bit > MAX_STATES:
            raise ValueError(f"the rules have more than {MAX_STATES} characters")

        def to_mask(bits: list[int]) -> np.ndarray:
            flags = np.zeros((bit // 64 + 1) * 64, bool)
            flags[bits] = True
            return np.packbits(flags, bitorder="little").view("<u8")

        wildcards = transitions.pop("?", [])
        alphabet = sorted({"/", *transitions})
        # The last row of both tables is the fallback for characters that appear in no glob.
        self._characters = np.array([*map(ord, alphabet), np.iinfo(np.uint32).max])
        self._enters = np.stack(
            [
                to_mask(transitions[char] + wildcards * (char != "/"))
                for char in [*alphabet, ""]
            ]
        )
        self._keeps = np.stack(
            [
                to_mask(self_loops["**"] + self_loops["*"] * (char != "/"))
                for char in [*alphabet, ""]
            ]
        )
        self._start = to_mask(start_bits)
        self._accepting = to_mask(final_bits)
        self._finals = np.array(final_bits)

    def _run(self, texts: Sequence[str]) -> np.ndarray:
        code_points = to_code_points("".join(texts))
        rows = np.searchsorted(self._characters, code_points)
        rows[self._characters[rows] != code_points] = -1
        order, steps = iterate_in_lockstep(
            lengths_to_offsets([len(text) for text in texts])
        )
        states = np.tile(self._start, (len(texts), 1))
        for positions in steps:
            state = states[: len(positions)]
            row = rows[positions]
            shifted = state << np.uint64(1)
            shifted[:, 1:] |= state[:, :-1] >> np.uint64(63)
            state &= self._keeps[row]
            state |= shifted & self._enters[row]

        accepted = (states & self._accepting)[np.argsort(order)]
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(texts)), word_index]
        lowest_set_bit = word_index * 64 + np.bitwise_count(
            ~bits & (bits - np.uint64(1))
        )
        return np.where(bits != 0, np.searchsorted(self._finals, lowest_set_bit), -1)

    def first_match(self, texts: Sequence[str]) -> list[int]:
        """Return the index of the first glob that fully matches each text, or -1 if none does."""
        batch_size = max(1, _STATE_WORDS_PER_BATCH // len(self._start))
        return [
            index
            for i in range(0, len(texts), batch_size)
            for index in self._run(texts[i : i + batch_size]).tolist()
        ]


def canonical_url(host: str, path: str) -> str:
    """Return the lowercase, percent-decoded host and path, without credentials, port, dot segments or extra slashes."""
    hostname = re.sub(
        r":\d*$", "", unquote(host.rpartition("@")[2]).replace("/", "%2f")
    ).rstrip(".")
    decoded_path = "/" + unquote(path).lstrip("/")
    normalized_path = posixpath.normpath(decoded_path)
    if decoded_path.endswith(("/", "/.", "/..")) and normalized_path != "/":
        normalized_path += "/"
    return (hostname + normalized_path).lower()


def filter_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    glob_rules: Sequence[GlobRule] = UNWANTED_CONTENT,
    default: str = ALLOW,
) -> DataFrame:
    """Classify each page's ``url`` by the longest matching site rule, falling back to the first matching glob.

    Returns one row per input row: ``page_id``, the raw ``host`` (ASCII-lowercased) and ``path``, the site ``rule``,
    ``verdict``, ``canonical_url``, and the first matching ``glob``, even if a site rule overrides it. Ties between
    site rules of equal length go to the first.

    URLs that are null or lack ``://`` have an empty host and path. URLs without a host are blocked because their
    origin is unknown. Other unmatched URLs get ``default``. URLs are never truncated. IDs and extra columns don't
    affect the verdict, and duplicate rows are preserved. Empty input produces empty output.
    """
    sites = sorted(site_rules, key=lambda rule: -len(rule.name))
    site_automaton = GlobAutomaton(
        [f"{subdomain}{rule.name}**" for rule in sites for subdomain in ("", "*.")]
    )
    glob_automaton = GlobAutomaton([rule.glob.lower() for rule in glob_rules])

    def resolve_verdict(
        site_rule: SiteRule | None, glob_rule: GlobRule | None, host: str
    ) -> str:
        if rule := site_rule or glob_rule:
            return rule.verdict
        return default if host else BLOCK

    def classify_batch(batch: pa.RecordBatch) -> ColumnDict:
        hosts = batch["host"].to_pylist()
        paths = batch["path"].to_pylist()
        raw = list(map(str.__add__, hosts, paths))
        canonical = list(map(canonical_url, hosts, paths))
        site_matches = [
            sites[index // 2] if index >= 0 else None
            for index in site_automaton.first_match(raw)
        ]
        glob_matches = [
            glob_rules[index] if index >= 0 else None
            for index in glob_automaton.first_match(canonical)
        ]
        return {
            "page_id": batch["page_id"],
            "host": batch["host"],
            "path": batch["path"],
            "rule": [rule and rule.name for rule in site_matches],
            "verdict": list(map(resolve_verdict, site_matches, glob_matches, hosts)),
            "canonical_url": canonical,
            "glob": [rule and rule.glob for rule in glob_matches],
        }

    url = coalesce_empty("url")
    url_parts = pages.select(
        F.col("page_id").cast("long"),
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    schema = "page_id long, host string, path string, rule string, verdict string, canonical_url string, glob string"
    return map_slices(url_parts, classify_batch, schema, column="path")
