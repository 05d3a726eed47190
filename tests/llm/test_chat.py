"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql.functions import col, lit

from bidtrail.llm import chat, jobs
from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.support import collect_sorted_rows, sql_options

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def compute_expected_digests(
    conv_id: int | None, turns: list[tuple[str | None, str | None]]
) -> tuple:
    serialized = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    targets = "".join(text or "" for role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        sha256(serialized.encode()).hexdigest(),
        len(targets),
        sha256(targets.encode()).hexdigest(),
    )


def collect_digests(windows_df) -> list[tuple]:
    return collect_sorted_rows(
        jobs.conversation_digests(windows_df).drop("formatted_chars")
    )


def test_escaping_is_reversible_and_leaves_no_special_tokens(spark):
    rng = random.Random(0)
    special_tokens = [
        chat.TURN,
        chat.TEXT,
        chat.END,
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
    ]
    parts = [
        *special_tokens,
        *(token[1:] for token in special_tokens),
        "<",
        "[",
        "\\",
        "\\",
        "|",
        "$1",
        "\n",
        "😀",
    ]
    texts = [("".join(rng.choices(parts, k=6)),) for _ in range(3000)] + [
        ("if a < b[0] \\ c",)
    ]
    escaped_df = table(spark, "text string", texts).withColumn(
        "escaped", chat.escape(col("text"))
    )
    rows = escaped_df.withColumn("back", chat.unescape(col("escaped"))).collect()
    assert all(
        row.back == row.text
        and not any(token in row.escaped for token in special_tokens)
        for row in rows
    )
    assert rows[-1].escaped == rows[-1].text


def test_later_window_repeats_system_turn_and_history_with_loss_masked(spark):
    turns = [
        (1, 0, "system", "S"),
        *((1, n, "user" if n % 2 else "assistant", f"t{n}") for n in range(1, 7)),
    ]
    windows_df = chat.format_conversations(
        table(spark, TURNS_SCHEMA, turns), budget=50, token_count=lit(6)
    )
    result_df = windows_df.select(
        "first_turn",
        chat.parse_turns(col("text"))["text"],
        "n_repeated",
        chat.extract_loss_targets(col("text"), col("loss_spans")),
        "n_tokens",
    )
    assert collect_sorted_rows(result_df) == [
        (0, ["S", "t1", "t2", "t3", "t4"], 0, ["t2", "t4"], 50),
        (5, ["S", "t3", "t4", "t5", "t6"], 3, ["t6"], 50),
    ]


def test_conversation_split_across_tasks_respects_budget_and_preserves_turns(spark):
    rng = random.Random(1)
    conversation = [("system", "be brief")]
    conversation += [
        (rng.choice(["user", "assistant"]), f"{n} " * rng.choice([0, 5, 30, 70, 200]))
        for n in range(900)
    ]
    rows = [(1, n, *turn) for n, turn in enumerate(conversation)] + [
        (2, n, *turn) for n, turn in enumerate(conversation[1:40])
    ]
    rows.append((3, 0, *conversation[1]))
    with sql_options(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        windows_df = chat.format_conversations(
            table(spark, TURNS_SCHEMA, rows[::-1]), 128, max_turns_in_a_task=20
        ).checkpoint()
    assert collect_sorted_rows(windows_df) == collect_sorted_rows(
        chat.format_conversations(table(spark, TURNS_SCHEMA, rows), 128)
    )
    assert collect_digests(windows_df) == [
        compute_expected_digests(1, conversation),
        compute_expected_digests(2, conversation[1:40]),
        compute_expected_digests(3, conversation[1:2]),
    ]
    for window in windows_df.withColumn(
        "turns", chat.parse_turns(col("text"))
    ).collect():
        assert (window.turns[0].role == "system") == (window.conv_id == 1)
        has_oversized_turn = any(turn.text.count(" ") == 200 for turn in window.turns)
        assert window.over_budget == (window.n_tokens > 128) == has_oversized_turn
        assert (
            not window.over_budget
            or len(window.turns) == window.n_repeated + 1
            or window.first_turn == 0
        )


def test_edge_case_turns_round_trip(spark):
    edge_case_turns = [
        ("assistant", text)
        for text in [*EDGE_CASE_TEXTS, chat.END, "<\\|end|>", "<|end"]
    ]
    edge_case_turns += [(chat.TEXT, "x"), (None, "y")]
    tied_turns = [
        (None, "user", "z"),
        (0, "assistant", "a"),
        (0, "assistant", "a"),
        (0, "assistant", "b"),
        (0, "user", "a"),
    ]
    rows = [(1, n, *turn) for n, turn in enumerate(edge_case_turns)] + [
        (None, *turn) for turn in tied_turns[::-1]
    ]
    turns_df = table(spark, TURNS_SCHEMA, rows).withColumns(
        {"tokens": lit("x"), "start": lit("x"), "slice": lit("x")}
    )
    assert collect_digests(chat.format_conversations(turns_df)) == [
        compute_expected_digests(None, [turn[1:] for turn in tied_turns]),
        compute_expected_digests(1, edge_case_turns),
    ]


def test_empty_input_returns_no_windows(spark):
    assert (
        collect_digests(chat.format_conversations(table(spark, TURNS_SCHEMA, []))) == []
    )
