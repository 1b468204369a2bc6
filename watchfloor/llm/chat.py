"""Deduplicate conversation snapshots in chat logs and render the conversations as training text."""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.llm.columns import prefix_sums, text_or_empty
from watchfloor.operators.joins import lookup_join
from watchfloor.sources.scratch import materialize_narrow

TURNS_PER_PART = 1024

_BLOCK_KEYS = ["conversation", "block"]
_TIE_KEYS = [*_BLOCK_KEYS, "number", "role"]
_SEGMENT_KEYS = ["conversation", "segment"]
_PREFIX_KEYS = ["position", "prefix_high", "prefix_low"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn start and end markers (ChatML by default) and the role to train on."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"


def deduplicate_conversations(
    turns: DataFrame, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Drop conversations that are a duplicate or a prefix of another conversation.

    The input has columns ``conv_id, turn, role, text``. The output has ``conv_id, part, turns``, where
    ``turns`` is an array of role and text structs.

    Each turn gets a 128-bit rolling hash of the conversation up to that turn. A conversation is dropped
    if its final hash matches a non-final hash of another. Among exact duplicates, the lowest ``conv_id``
    is kept. Conversations that diverge after a shared prefix are all kept. Only digests are compared,
    so the text is shuffled once.

    Conversations are split into rows of about ``part_turns`` turns, numbered from ``part`` 0. Window
    partitions are limited to a similar size, so a very long conversation is distributed across tasks
    even if all its turns have the same number.

    Turns are ordered by number (nulls last), role and text digest; gaps in the numbering are ignored.
    Duplicate rows count once. Null text is treated as empty and a null role as ``unknown``. Rows with
    a null ``conv_id`` form one conversation. Extra columns are ignored, and empty input returns no rows.
    """
    turn_number = F.coalesce(F.col("turn"), F.lit(2**63 - 1)).alias("number")
    role = F.coalesce("role", F.lit("unknown")).alias("role")
    text = text_or_empty().alias("text")
    # Wrap the ID in a struct to make the joins null-safe.
    conversation_key = F.struct("conv_id").alias("conversation")
    keyed_turns = turns.select(
        conversation_key,
        F.struct(turn_number, role, F.unhex(F.md5(text)).alias("digest")).alias("key"),
        text,
    )
    segmented_turns = _assign_segments(keyed_turns, part_turns)

    prefix_hashes = materialize_narrow(_rolling_hashes(segmented_turns))
    final_hashes = (
        prefix_hashes.filter("is_last")
        .groupBy(*_PREFIX_KEYS)
        .agg(F.min("conversation").alias("conversation"))
    )
    non_final_hashes = (
        prefix_hashes.filter(~F.col("is_last")).select(*_PREFIX_KEYS).distinct()
    )
    retained_conversations = final_hashes.join(
        non_final_hashes, _PREFIX_KEYS, "left_anti"
    ).select("conversation")

    segment_parts = prefix_hashes.groupBy(*_SEGMENT_KEYS).agg(
        F.expr(f"(min(position) - 1) div {part_turns:d} AS part")
    )
    continuation_parts = materialize_narrow(segment_parts.filter("part > 0"))
    retained_parts = retained_conversations.join(
        continuation_parts, "conversation", "left"
    ).selectExpr("conversation", "stack(2, 0L, part) AS part")
    return (
        lookup_join(segmented_turns, continuation_parts, _SEGMENT_KEYS)
        .groupBy("conversation", F.coalesce("part", F.lit(0)).alias("part"))
        .agg(F.sort_array(F.collect_set(F.struct("key", "text"))).alias("turns"))
        .join(retained_parts, ["conversation", "part"], "left_semi")
        .selectExpr(
            "conversation.conv_id",
            "part",
            "arrays_zip(turns.key.role, turns.text) AS turns",
        )
    )


def render_conversations(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each row from ``deduplicate_conversations`` as ``conv_id, part, n_turns, text, trained_spans``.

    ``trained_spans`` holds the code point ranges of the trained role's texts, including their closing markers.
    A space is inserted into any marker found in a role or text to prevent turn injection.
    """

    def render_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(template.opening),
            _sanitize_markers(turn["role"], template),
            F.lit("\n"),
        )
        body = F.concat(
            _sanitize_markers(turn["text"], template), F.lit(template.closing)
        )
        trained_length = F.when(turn["role"] == template.trained_role, F.length(body))
        return F.struct(
            F.concat(header, body, F.lit("\n")).alias("rendered"),
            trained_length.alias("trained_length"),
        )

    def build_span(turn: Column, end_offset: Column) -> Column:
        return F.struct(
            (end_offset - 1 - turn["trained_length"]).alias("start"),
            (end_offset - 1).alias("end"),
        )

    end_offsets = prefix_sums(
        F.transform("turns", lambda turn: F.length(turn["rendered"]))
    )
    return conversations.withColumn("turns", F.transform("turns", render_turn)).select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.rendered", "").alias("text"),
        F.filter(
            F.zip_with("turns", end_offsets, build_span),
            lambda span: span["start"].isNotNull(),
        ).alias("trained_spans"),
    )


def _assign_segments(turns: DataFrame, segment_size: int) -> DataFrame:
    """Add a ``segment`` column that splits each conversation, in ``key`` order, into groups of limited size.

    Turns are bucketed into blocks of ``segment_size`` turn numbers. If duplicate numbers make a block
    oversized, it is split into segments of about ``segment_size`` turns by estimated rank. The estimate
    counts turns with an earlier number and role, and assumes tied turns have uniformly distributed digests.
    """
    bucketed_turns = turns.selectExpr(
        "*", f"key.number div {segment_size:d} AS block", "key.number", "key.role"
    )
    oversized_blocks = materialize_narrow(
        bucketed_turns.groupBy(*_BLOCK_KEYS)
        .count()
        .filter(F.col("count") > segment_size)
        .select(*_BLOCK_KEYS)
    )
    tie_counts = (
        lookup_join(bucketed_turns, oversized_blocks, _BLOCK_KEYS, "left_semi")
        .groupBy(*_TIE_KEYS)
        .agg(F.count("*").alias("tied"))
    )
    preceding_count = F.sum("tied").over(
        Window.partitionBy(*_BLOCK_KEYS).orderBy("number", "role")
    ) - F.col("tied")
    ranked_turns = lookup_join(
        bucketed_turns,
        materialize_narrow(tie_counts.withColumn("earlier", preceding_count)),
        _TIE_KEYS,
    )
    digest_fraction = (
        F.conv(F.hex(F.substring("key.digest", 1, 6)), 16, 10).cast("double") / 2**48
    )
    split_index = F.coalesce(
        F.floor((F.col("earlier") + digest_fraction * F.col("tied")) / segment_size),
        F.lit(0),
    )
    return ranked_turns.select(
        *turns.columns, F.struct("block", split_index.alias("cut")).alias("segment")
    )


def _rolling_hashes(turns: DataFrame) -> DataFrame:
    """Compute each distinct turn's 1-based ``position`` and the running XOR of position-dependent turn hashes."""
    distinct_turns = turns.groupBy(*_SEGMENT_KEYS).agg(
        F.explode(F.collect_set("key")).alias("key")
    )
    numbered_turns = _add_running_aggregates(
        distinct_turns, {"position": F.lit(1)}, F.sum, operator.add
    )
    hash_columns = {
        name: F.xxhash64(F.lit(name), "position", "key.role", "key.digest")
        for name in _PREFIX_KEYS[1:]
    }
    return _add_running_aggregates(
        numbered_turns, hash_columns, F.bit_xor, Column.bitwiseXOR
    ).drop("key")


def _add_running_aggregates(
    turns: DataFrame,
    values: dict[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add running aggregates per conversation and an ``is_last`` flag for its final turn.

    Each aggregate is computed within a segment, then combined with the totals of the preceding segments.
    """
    conversation_window = Window.partitionBy("conversation").orderBy("segment")
    preceding_window = conversation_window.rowsBetween(Window.unboundedPreceding, -1)
    segment_totals = turns.groupBy(*_SEGMENT_KEYS).agg(
        *[aggregate(value).alias(name) for name, value in values.items()]
    )
    preceding_totals = segment_totals.select(
        *_SEGMENT_KEYS,
        F.lead("segment").over(conversation_window).isNull().alias("ends_here"),
        F.struct(
            *[
                aggregate(F.col(name)).over(preceding_window).alias(name)
                for name in values
            ]
        ).alias("carried"),
    )
    segment_window = Window.partitionBy(*_SEGMENT_KEYS).orderBy("key")
    running_window = segment_window.rowsBetween(Window.unboundedPreceding, 0)
    running_columns = {
        name: combine(
            aggregate(value).over(running_window),
            F.coalesce(F.col("carried")[name], F.lit(0)),
        )
        for name, value in values.items()
    }
    is_last = F.col("ends_here") & F.lead("segment").over(segment_window).isNull()
    return (
        turns.join(preceding_totals, _SEGMENT_KEYS)
        .withColumns(running_columns | {"is_last": is_last})
        .drop("carried", "ends_here")
    )


def _sanitize_markers(text: Column, template: ChatTemplate) -> Column:
    for marker in (template.opening, template.closing):
        text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
    return text
