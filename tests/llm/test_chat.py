"""All conversations in this file are synthetic."""

import hashlib
import random
from itertools import groupby

from tokenizers import Tokenizer

from cartlake.llm.chat import (
    WindowBudget,
    conversation_digests,
    format_conversations,
    parse_turns,
)
from cartlake.llm.vocabularies import BYTE_BPE, read_vocabulary
from cartlake.session import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import values

SCHEMA = "conv_id long, turn long, role string, text string"
INJECTION_FRAGMENTS = [
    "\\",
    "<",
    "<turn>",
    "</turn>\n",
    "<role>",
    "</role>",
    "<|endoftext|>",
    "<\\",
    "😀",
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def make_conversation(conv_id: int, n_turns: int, step: int = 1) -> list[tuple]:
    roles = ["system", *["user", "assistant"] * n_turns]
    return [
        (conv_id, step * i, roles[i], prose(i, 1 + i * 7 % 15)) for i in range(n_turns)
    ]


def test_windows_fit_budget_and_exclude_repeated_context_from_loss(spark):
    rows = make_conversation(1, 700, step=3)
    budget = WindowBudget(tokens=200, history_turns=2, history_tokens=70)
    turns = [(role, text) for *_, role, text in rows]
    tokenizer = Tokenizer.from_buffer(read_vocabulary(BYTE_BPE))
    rendered = (f"<turn><role>{role}</role>{text}</turn>\n" for role, text in turns)
    token_counts = [len(tokenizer.encode(turn)) for turn in rendered]
    windows = format_conversations(
        create_local_dataframe(spark, rows[::-1], SCHEMA), budget
    )
    start = 0
    for window in windows.orderBy("first_turn").collect():
        stop, history_start = start + window.n_turns, start - max(
            window.n_repeated - 1, 0
        )
        assert window.first_turn == start
        assert (
            parse_turns(window.text)
            == turns[: min(start, 1)] + turns[history_start:stop]
        )
        assert window.n_tokens == len(tokenizer.encode(window.text)) <= budget.tokens
        assert (
            stop in (256, 512, 700)
            or window.n_tokens + token_counts[stop] > budget.tokens
        )
        valid_starts = [
            i
            for i in range(max(start - 2, 1), start)
            if sum(token_counts[i:start]) <= 70
        ]
        assert history_start == min(valid_starts, default=start)
        targets = [window.text[span.start : span.end] for span in window.loss_spans]
        assert targets == [
            text for role, text in turns[start:stop] if role == "assistant"
        ]
        start = stop
    assert start == len(turns)


def test_formatted_conversations_round_trip(spark):
    rng = random.Random(0)
    injection_texts = [
        "".join(rng.choices(INJECTION_FRAGMENTS, k=size % 9)) for size in range(200)
    ]
    rows = [
        *make_conversation(1, 300),
        *(
            (2, i, rng.choice(["assistant", text]), text)
            for i, text in enumerate(injection_texts)
        ),
        *((3, i - 5, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)),
        (4, 0, "system", "alone"),
        *[(5, 0, None, "no role"), (5, 1, "assistant", "tie"), (5, 1, "user", "tie")],
        *[(5, 2, "assistant", "again")] * 300,
        (5, None, "assistant", "no number"),
        *[(6, 0, "system", prose(0, 300)), (6, 1, "assistant", prose(1, 50_000))],
        *[
            (7, 0, None, "no role"),
            (7, 0, "assistant", "tie"),
            (7, None, "assistant", "last"),
        ],
        (None, 0, "assistant", "no conversation"),
    ]
    input_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMA), "block", "position", "tokens"
    )
    digests = conversation_digests(
        format_conversations(input_df.repartition(3), WindowBudget(tokens=150))
    )
    expected = []
    for conv_id, group in groupby(rows, lambda row: row[0]):
        turns = [(role or "", text or "") for *_, role, text in group]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    assert values(digests.drop("formatted_chars", "n_windows")) == [
        expected[-1],
        *expected[:-1],
    ]


def test_digests_are_independent_of_partitioning_and_row_order(spark):
    lengths = [1, 2, 40, 255, 256, 257, 512, 513]
    turns_df = create_local_dataframe(
        spark,
        [row for length in lengths for row in make_conversation(length, length)],
        SCHEMA,
    )
    windows = format_conversations(turns_df, WindowBudget(tokens=100))
    turn_counts = values(windows.filter("is_last"), "conv_id", "first_turn + n_turns")
    assert turn_counts == [(length, length) for length in lengths]
    baseline = values(conversation_digests(windows))
    assert [digest[:2] for digest in baseline] == turn_counts
    for shuffled_df in (
        windows.repartition(5, "text"),
        windows.orderBy("conv_id", -windows.first_turn),
    ):
        assert values(conversation_digests(shuffled_df)) == baseline


def test_digests_detect_missing_and_duplicate_windows(spark):
    windows = format_conversations(
        create_local_dataframe(spark, make_conversation(1, 40), SCHEMA),
        WindowBudget(tokens=100),
    )
    baseline = values(conversation_digests(windows))
    for corrupted_df in (
        windows.filter("first_turn > 0"),
        windows.union(windows.filter("is_last")),
    ):
        assert values(conversation_digests(corrupted_df)) != baseline


def test_over_budget_turn_is_flagged_and_not_split(spark):
    rows = [
        (1, 0, "user", "hi"),
        (1, 1, "assistant", prose(0, 500)),
        (1, 2, "user", "thanks"),
    ]
    windows = format_conversations(
        create_local_dataframe(spark, rows, SCHEMA), WindowBudget(tokens=100)
    )
    assert values(windows, "first_turn", "n_turns", "n_repeated", "over_budget") == [
        (0, 1, 0, False),
        (1, 1, 0, True),
        (2, 1, 0, False),
    ]


def test_empty_input_produces_no_windows(spark):
    windows = format_conversations(create_local_dataframe(spark, [], SCHEMA))
    assert conversation_digests(windows).collect() == []
