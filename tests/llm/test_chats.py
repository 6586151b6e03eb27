"""Tests for chat deduplication and formatting, using synthetic conversations."""

import random

from pulseloom.llm.chats import ChatTemplate, find_snapshots, format_chats
from pulseloom.llm.tables import CONVERSATIONS
from tests.llm.corpus import collect_by_id, make_df, with_conflicting_columns
from tests.support.compare import collect_sorted_rows

PLAIN_TEMPLATE = ChatTemplate(opening="", divider=":", closing=";", between="")


def make_turns(spark, rows):
    return make_df(spark, rows, CONVERSATIONS.schema)


def test_snapshot_statuses_match_brute_force(spark, small_segments):
    rng = random.Random(1)
    chats = [rng.choices("ab", k=rng.randint(1, 6)) for _ in range(80)]
    long_chat = ["c", *rng.choices("ab", k=150)]
    chats += [long_chat[:120], long_chat, long_chat, [*long_chat[:100], "d"]]
    rows = [
        (conv_id, position * (conv_id % 3 + 1) - conv_id, "user", text)
        for conv_id, chat in enumerate(chats)
        for position, text in enumerate(chat)
    ]

    def expected_status(conv_id: int, chat: list[str]) -> str:
        if any(
            len(other) > len(chat) and other[: len(chat)] == chat for other in chats
        ):
            return "snapshot"
        return "maximal" if chats.index(chat) == conv_id else "copy"

    expected = [
        (conv_id, len(chat), expected_status(conv_id, chat))
        for conv_id, chat in enumerate(chats)
    ]
    assert collect_sorted_rows(find_snapshots(make_turns(spark, rows))) == expected


def test_formats_only_maximal_chats_and_marks_assistant_spans(spark):
    chat = [
        ("user", "Hi 😀"),
        ("assistant", "Hello"),
        ("user", "Bye"),
        ("assistant", ""),
    ]
    logs = [chat[:2], chat, chat, [("system", "Hi 😀")]]
    rows = [
        (n, position, *turn)
        for n, log in enumerate(logs)
        for position, turn in enumerate(log)
    ]
    result = format_chats(make_turns(spark, rows))
    [(conv_id, text, spans), system_row] = collect_by_id(
        result, "conv_id", "text", "trained_spans", key="conv_id"
    )
    assert system_row == (3, "<|im_start|>system\nHi 😀<|im_end|>\n", [])
    assert (conv_id, text.count("<|im_start|>")) == (1, 4)
    assert [text[s["start"] : s["end"]] for s in spans] == [
        "Hello<|im_end|>",
        "<|im_end|>",
    ]


def test_handles_edge_cases_conflicting_columns_and_multipart_chats(spark):
    long_text = "z" * 2_000_000
    rows = [
        (1, None, "u", "last"),
        (1, 5, None, None),
        (1, 2, "u", "a"),
        (1, 2, "u", "a"),
    ]
    rows += [(None, 0, "u", "lost"), (2, 0, "u", long_text)]
    tied_turns = [(0, "u", "x"), (0, "u", "y")]
    rows += [(3, *turn) for turn in tied_turns] + [
        (4, *turn) for turn in reversed(tied_turns)
    ]
    turns_df = with_conflicting_columns(
        make_turns(spark, rows), "digest", "part", "position", "n_turns"
    )
    *untied_rows, (conv_id, _, text) = collect_sorted_rows(
        format_chats(turns_df, PLAIN_TEMPLATE, 2), "conv_id", "part", "text"
    )
    assert untied_rows == [
        (1, 0, "u:a;unknown:;"),
        (1, 1, "u:last;"),
        (2, 0, f"u:{long_text};"),
    ]
    assert conv_id == 3 and text in ("u:x;u:y;", "u:y;u:x;")


def test_handles_empty_input(spark):
    assert format_chats(make_turns(spark, [])).isEmpty()
