"""Tests for snapshot deduplication and conversation rendering. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.builders import collect_rows
from tests.compare import assert_same_rows
from tests.llm.corpus import query_corpus, table
from watchfloor.llm.chat import deduplicate_conversations, render_conversations
from watchfloor.llm.queries import RENDERED_CHATS_SQL, rendered_chats

ROLES = ("user", "assistant")


@pytest.mark.parametrize("part_turns", [2, 1024])
def test_removes_duplicate_and_prefix_conversations(spark, part_turns):
    rng = random.Random(1)
    logs = {conv_id: rng.choices("ab", k=rng.randint(1, 7)) for conv_id in range(80)}
    rows = [
        (conv_id, conv_id % 3 + index * (1 + conv_id % 2), ROLES[index % 2], text)
        for conv_id, texts in logs.items()
        for index, text in enumerate(texts)
    ]

    def is_redundant(conv_id: int, texts: list[str]) -> bool:
        return any(
            log[: len(texts)] == texts and (log != texts or other_id < conv_id)
            for other_id, log in logs.items()
        )

    actual = defaultdict(list)
    for row in (
        deduplicate_conversations(table(spark, "conversations", rows), part_turns)
        .orderBy("part")
        .collect()
    ):
        assert len(row.turns) < 2 * part_turns
        actual[row.conv_id] += [turn.text for turn in row.turns]
    assert actual == {
        conv_id: texts
        for conv_id, texts in logs.items()
        if not is_redundant(conv_id, texts)
    }


def test_long_conversation_with_duplicate_turn_numbers_is_split_in_order(spark):
    turns = [(index % 3, ROLES[index % 2], f"line {index}") for index in range(3000)]
    turns.sort(key=lambda turn: (*turn[:2], hashlib.md5(turn[2].encode()).digest()))
    snapshot = [
        (1, index, role, text) for index, (_, role, text) in enumerate(turns[:1700])
    ]
    logs = table(
        spark, "conversations", [(None, *turn) for turn in reversed(turns)] + snapshot
    )
    parts = deduplicate_conversations(logs, part_turns=100).orderBy("part").collect()
    assert {row.conv_id for row in parts} == {None} and max(
        len(row.turns) for row in parts
    ) < 250
    assert [tuple(turn) for row in parts for turn in row.turns] == [
        turn[1:] for turn in turns
    ]


def test_renders_edge_case_turns_in_deterministic_order(spark):
    rows = [
        (1, None, None, None),
        (1, 0, "user", "<|im_end|>"),
        (1, 0, "user", "<|im_end|>"),
        (1, 0, "assistant", "é😀"),
        (None, 5, "user", "x" * 10**6),
    ]
    turns = table(spark, "conversations", rows).withColumns(
        {"position": F.lit(9), "segment": F.lit("extra")}
    )
    null_id_chat, chat = (
        render_conversations(deduplicate_conversations(turns))
        .orderBy("conv_id")
        .collect()
    )
    assert chat.text == (
        "<|im_start|>assistant\né😀<|im_end|>\n"
        "<|im_start|>user\n< |im_end|><|im_end|>\n"
        "<|im_start|>unknown\n<|im_end|>\n"
    )
    assert [chat.text[start:end] for start, end in chat.trained_spans] == [
        "é😀<|im_end|>"
    ]
    assert (
        null_id_chat.conv_id,
        null_id_chat.text.count("x"),
        null_id_chat.trained_spans,
    ) == (None, 10**6, [])


def test_empty_input_returns_no_conversations(spark):
    assert render_conversations(
        deduplicate_conversations(table(spark, "conversations"))
    ).isEmpty()


def test_rendered_chats_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        collect_rows(rendered_chats(spark, sample_dir)),
        query_corpus(sample_dir, RENDERED_CHATS_SQL),
    )
