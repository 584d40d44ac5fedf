"""Round-trip tests that parse chat windows and compare them with their source turns. All turns are synthetic."""

import os
import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from drugweave.llm.chat import (
    WindowLimits,
    audit_formatting,
    audit_windows,
    split_into_windows,
    format_conversations,
    parse_window,
    write_chat_windows,
)
from tests.llm.corpus import CONFLICTING_COLUMNS, random_text
from tests.support import assert_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1] or 0, row[2] or "")
    ):
        conversations[conv_id].append((role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(transcript.encode()).hexdigest(), len(
            loss_text
        ), sha256(loss_text.encode()).hexdigest()


def make_conversation(conv_id, n_turns):
    roles = ["system", *["user", "assistant"] * n_turns]
    return [
        (conv_id, 3 * turn, roles[turn], random_text(turn, 1 + turn % 9))
        for turn in range(n_turns)
    ]


@pytest.mark.parametrize(
    ("turns_per_block", "in_order"), [(1024, False), (4, False), (4, True)]
)
def test_turns_round_trip_and_loss_covers_each_assistant_turn_once(
    spark, turns_per_block, in_order
):
    rng = random.Random(1)
    adversarial_strings = [
        "<|im_end|>",
        "<|im_start|>",
        "\\",
        "<",
        "|",
        "\n",
        "n",
        "<\\|",
        "assistant",
        "😀",
    ]
    rows = [
        *make_conversation(1, 43),
        *make_conversation(2, 8),
        *make_conversation(None, 7),
        (3, 0, "assistant", random_text("long", 100_000)),
    ]
    rows += [
        (4, turn, "assistant", "".join(rng.choices(adversarial_strings, k=7)))
        for turn in range(60)
    ]
    rows += [
        (5, 0, "user", None),
        (5, 1, "assistant", ""),
        (5, 2, None, "x"),
        (5, None, "assistant\n<|", "last"),
    ]
    rows += [(6, 0, "user", "tie"), *[(6, 0, "assistant", "again")] * 9]
    conversations = (
        spark.createDataFrame(rows, SCHEMA)
        .coalesce(2)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit(1)))
    )
    windows = format_conversations(
        conversations, budget=80, turns_per_block=turns_per_block, in_order=in_order
    )
    audit = audit_windows(windows, in_order)
    assert_rows(audit.select(audit.columns[:5]), list(expected_digests(rows)))


def test_windows_fit_token_budget_and_keep_system_turn_and_recent_history(spark):
    rows = make_conversation(1, 50)
    turns = [row[2:] for row in rows]
    conversations = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    windows = (
        format_conversations(conversations, budget=150, turns_per_block=16)
        .orderBy("first_turn")
        .collect()
    )
    assert len(windows) > 4 and all(window.n_tokens <= 150 for window in windows)
    for window in windows[1:]:
        assert window.n_context_turns == 3
        end = window.first_turn + window.n_new_turns
        assert parse_window(window.text) == [
            turns[0],
            *turns[window.first_turn - 2 : end],
        ]


def expected_windows(rows, budget, history_turns):
    """Return (index of first new turn, text) for each window of one conversation that contains no special tokens."""
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    bodies = [f"{role}\n{text}" for _, _, role, text in rows]
    token_counts = [
        len(tokenizer.encode(body, add_special_tokens=False)) + 3 for body in bodies
    ]
    windows = {}
    for turn_index in range(len(rows)):
        current_window = windows.get(max(windows, default=None))
        if (
            current_window is None
            or sum(token_counts[i] for i in [*current_window, turn_index]) > budget
        ):
            system = (
                [0]
                if turn_index
                and rows[0][2] == "system"
                and token_counts[0] <= budget / 2
                else []
            )
            history = list(
                range(max(turn_index - history_turns, len(system)), turn_index)
            )
            while (
                history
                and sum(token_counts[i] for i in [*system, *history, turn_index])
                > budget
            ):
                del history[0]
            current_window = windows[turn_index] = system + history
        current_window.append(turn_index)
    return [
        (first_turn, "".join(f"<|im_start|>{bodies[i]}<|im_end|>\n" for i in indices))
        for first_turn, indices in windows.items()
    ]


@pytest.mark.parametrize(
    "turns_per_block, history_turns", [(2, 3), (4, 0), (1024, 2), (1_000_000, 2)]
)
def test_windows_match_sequential_reference_for_any_block_size(
    spark, turns_per_block, history_turns
):
    dialogues = [
        make_conversation(1, 2100),
        make_conversation(None, 60)[1:],
        [(3, -1, "system", random_text(3, 40)), *make_conversation(3, 50)],
    ]
    dialogues[0][700] = (1, 2100, "user", random_text("over the budget", 200))
    conversations = spark.createDataFrame(
        [row for rows in dialogues for row in rows], SCHEMA
    ).coalesce(2)
    windows = format_conversations(
        conversations, 200, history_turns, turns_per_block=turns_per_block
    )
    expected = [
        (rows[0][0], *window)
        for rows in dialogues
        for window in expected_windows(rows, 200, history_turns)
    ]
    assert_rows(windows.select("conv_id", "first_turn", "text"), expected)


def test_oversized_system_turn_is_written_once_and_tied_turns_are_kept(spark):
    rows = [
        (1, -1, "system", random_text("rules", 2000) * 400),
        *make_conversation(1, 1000)[1:],
    ]
    tied_rows = [(2, 0, "assistant", text) for text in ("one", "another")]
    audit = (
        audit_formatting(spark.createDataFrame(rows + tied_rows, SCHEMA).coalesce(1))
        .orderBy("conv_id")
        .collect()
    )
    assert audit[0][:5] == next(expected_digests(rows))
    assert audit[0].formatted_chars < 1.1 * sum(len(row[3]) for row in rows)
    assert audit[1][:5] in [
        *expected_digests(tied_rows),
        *expected_digests(tied_rows[::-1]),
    ]


def test_history_is_dropped_to_fit_new_turn_and_turns_are_never_truncated():
    token_counts = {"system": 2, "a": 4, "b": 4, "c": 3, "d": 7, "e": 30, "f": 1}
    turns = [
        {"role": role, "body": f"{role}\n", "n_tokens": n_tokens}
        for role, n_tokens in token_counts.items()
    ]
    windows = split_into_windows(1, turns, WindowLimits(budget=10, history_turns=2))
    actual = [
        (" ".join(role for role, _ in parse_window(window["text"])), window["n_tokens"])
        for window in windows
    ]
    assert actual == [
        ("system a b", 10),
        ("system b c", 9),
        ("system d", 9),
        ("system e", 32),
        ("system f", 3),
    ]


@pytest.mark.parametrize("rows", [[], make_conversation(1, 3)])
def test_written_windows_are_audited(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(
        f"{tmp_path}/conversations.parquet"
    )
    audit = write_chat_windows(spark, str(tmp_path), f"{tmp_path}/windows")
    assert_rows(audit.select(audit.columns[:5]), list(expected_digests(rows)))
