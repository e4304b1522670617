"""Convert logged turns into training transcripts in which every tool call is followed by its result.

Calls and results are matched by a partitioned hash join on the call ID. Turns are shuffled once into bounded-size
sections, and each section is parsed (``tool_calls``), joined and serialized (``transcripts``) by one task. Most
conversations fit in one section. For the rest, a cross-section join gives each one the calls and results it references.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientmart.llm.batches import ColumnDict, map_slices
from clientmart.llm.documents import broadcast_if_small
from clientmart.llm.expressions import make_struct, coalesce_empty
from clientmart.llm.schemas import Schema, check_schema
from clientmart.llm.tool_calls import CALL_TAG, TurnEntry, parse_turn
from clientmart.llm.transcripts import LoggedEntry, build_transcript
from clientmart.operators.joins import lookup_join
from clientmart.operators.sequences import Sequences, sum_before
from clientmart.runtime import materialize, create_scratch_folder

_TURN_ORDER = ["conversation", "turn", "tie"]
_SECTION_KEY = ["conversation", "section"]
_TOOL_CALL_KEY = ["conversation", "call_id"]
_MENTION_COLUMNS = (
    "conversation struct<id: long, orphan: long>, section long, turn long, tie long, "
    "entry struct<kind: string, wave: int, step: int, call_id: string, json: string, problem: string>"
)
_TRANSCRIPT_COLUMNS = (
    "conv_id long, section long, transcript string, n_messages long, n_calls long, n_linked long, "
    "problems array<struct<turn: long, call_id: string, problem: string>>"
)
_SLICE_TURNS = 2000
# Bytes of text that count as one extra turn when sizing sections.
_TURN_BYTES = 65_536


def _assign_sections(turns: DataFrame, section_turns: int) -> DataFrame:
    """Assign each turn a ``section``, and flag it as ``divided`` if its conversation is long enough to be split."""
    role = F.coalesce(F.lower(F.trim("role")), F.lit("unknown"))
    text = coalesce_empty("text")
    turn = F.col("turn").cast("long")
    tiebreaker = F.xxhash64(role, text)
    orphan_key = F.when(F.col("conv_id").isNull(), F.xxhash64(turn, tiebreaker))
    normalized = turns.select(
        make_struct(id=F.col("conv_id").cast("long"), orphan=orphan_key).alias(
            "conversation"
        ),
        turn,
        tiebreaker.alias("tie"),
        role.alias("role"),
        text.alias("text"),
        (1 + F.floor(F.octet_length(text) / _TURN_BYTES)).alias("weight"),
    )
    weights = normalized.groupBy("conversation").agg(F.sum("weight").alias("weight"))
    oversized = materialize(
        weights.where(F.col("weight") > section_turns).select("conversation")
    )
    single_section_cols = {"section": F.lit(0).cast("long"), "divided": F.lit(False)}
    if oversized.isEmpty():
        return normalized.withColumns(single_section_cols)

    # Compute the running total over turn keys and weights only, then join the text back, to avoid sorting it.
    oversized = broadcast_if_small(oversized)
    long_convs, short_convs = (
        lookup_join(normalized, oversized, ["conversation"], how)
        for how in ("left_semi", "left_anti")
    )
    sequences = Sequences.of(
        materialize(long_convs.select(*_TURN_ORDER, "weight").distinct()),
        _TURN_ORDER[:1],
        _TURN_ORDER[1:],
    )
    running_totals = sequences.with_running(before=sum_before("weight")).rows
    turn_key = F.struct(*_TURN_ORDER).alias("place")
    sections = materialize(
        running_totals.select(
            turn_key, F.floor(F.col("before") / section_turns).alias("section")
        )
    )
    split_convs = lookup_join(
        long_convs.select("*", turn_key), broadcast_if_small(sections), ["place"]
    ).drop("place")
    return short_convs.withColumns(single_section_cols).unionByName(
        split_convs.withColumn("divided", F.lit(True))
    )


def _link_calls_across_sections(
    turns: DataFrame, tools: Mapping[str, Schema]
) -> DataFrame:
    """For each section, collect the first call and first result of its call IDs if they occur ``elsewhere``."""

    def parse_batch(batch: pa.RecordBatch) -> ColumnDict:
        messages = zip(
            batch["role"].to_pylist(), batch["text"].to_pylist(), strict=True
        )
        entries = [
            (i, entry)
            for i, (role, text) in enumerate(messages)
            for entry in parse_turn(role, text, tools)
        ]
        entries_with_id = [
            (i, entry) for i, entry in entries if entry.call_id is not None
        ]
        row_indices = pa.array([i for i, _ in entries_with_id], pa.int64())
        key_columns = {
            name: batch[name].take(row_indices)
            for name in (*_SECTION_KEY, "turn", "tie")
        }
        return key_columns | {
            "entry": [entry._asdict() for _, entry in entries_with_id]
        }

    scratch = create_scratch_folder(turns.sparkSession)
    uses_tools = (F.col("role") == "tool") | F.col("text").contains(CALL_TAG)
    mentions = materialize(
        map_slices(turns.where(uses_tools), parse_batch, _MENTION_COLUMNS), scratch
    )
    mentions = mentions.select("*", "entry.kind", "entry.call_id")
    first_entries = (
        mentions.where("kind IN ('call', 'result')")
        .groupBy(*_TOOL_CALL_KEY, "kind")
        .agg(F.min(F.struct("turn", "tie", "entry", "section")).alias("first"))
        .groupBy(*_TOOL_CALL_KEY)
        .agg(F.collect_list("first").alias("firsts"))
    )
    links = materialize(
        lookup_join(
            mentions.select(*_SECTION_KEY, "call_id").distinct(),
            first_entries,
            _TOOL_CALL_KEY,
            "inner",
        )
        .select(*_SECTION_KEY, F.explode("firsts").alias("first"))
        .where("first.section != section")
        .groupBy(*_SECTION_KEY)
        .agg(F.collect_list("first").alias("elsewhere"))
    )
    scratch.remove()
    return links


def format_chats(
    turns: DataFrame, tools: Mapping[str, Schema], section_turns: int = 1024
) -> DataFrame:
    """Serialize ``turns`` (``conv_id``, ``turn``, ``role``, ``text``); ``tools`` maps each tool to its argument schema.

    Returns one row per conversation: ``conv_id``, ``section``, the canonical JSON ``transcript``, ``n_messages``,
    ``n_calls``, ``n_linked`` (calls matched to a result), ``problems`` (``turn``, ``call_id``, ``problem``) and
    ``valid``. Invalid calls and results stay in the transcript, along with the surrounding text. If a call ID is
    duplicated, the first call and first result are linked. JSON may be nested to any depth. A schema keyword that
    ``schemas`` doesn't support raises an error.

    A conversation with more than ``section_turns`` turns, regardless of their numbering, is split into one row per
    ``section_turns`` turns, with calls linked across rows. Concatenating the rows in ``section`` order gives the full
    transcript. Every 64 KiB of text counts as an extra turn.

    Null text is treated as empty, a null role becomes ``unknown``, and a null turn sorts first. A turn with a null
    ``conv_id`` forms its own conversation. Exact duplicates are removed; other rows with the same turn number are
    ordered by a content hash. Text is never truncated, extra columns are ignored, and empty input gives empty output.
    """

    def serialize_batch(batch: pa.RecordBatch) -> ColumnDict:
        records = [
            build_transcript(
                local_turns,
                [
                    LoggedEntry(link["turn"], link["tie"], TurnEntry(**link["entry"]))
                    for link in links or ()
                ],
                tools,
            )
            for local_turns, links in zip(
                batch["turns"].to_pylist(), batch["elsewhere"].to_pylist(), strict=True
            )
        ]
        key_columns = {name: batch[name] for name in ("conv_id", "section")}
        return key_columns | {
            name: [record[name] for record in records] for name in records[0]
        }

    for schema in tools.values():
        check_schema(schema)
    sectioned_turns = _assign_sections(turns, section_turns)
    sections = (
        sectioned_turns.groupBy(*_SECTION_KEY)
        .agg(F.collect_set(F.struct("turn", "tie", "role", "text")).alias("turns"))
        .join(
            broadcast_if_small(
                _link_calls_across_sections(sectioned_turns.where("divided"), tools)
            ),
            _SECTION_KEY,
            "left",
        )
        .select(
            F.col("conversation.id").alias("conv_id"), "section", "turns", "elsewhere"
        )
    )
    transcripts = map_slices(
        sections,
        serialize_batch,
        _TRANSCRIPT_COLUMNS,
        column="turns",
        size=_SLICE_TURNS,
    )
    # A section containing only results ends up empty once they are moved next to their calls.
    return transcripts.where("n_messages > 0").withColumn(
        "valid", F.size("problems") == 0
    )
