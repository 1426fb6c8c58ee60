"""Tests for quote-based reply threading. All chat turns here are synthetic."""

import random

import pyarrow as pa
import pytest

from epilake.llm.queries import formatted_dialogues
from epilake.llm.quotations import format_dialogues, link_replies
from tests.llm.support import (
    assert_no_python_in_plan,
    generate_text,
    read_stored_rows,
    write_table,
)
from tests.support import assert_rows, create_df

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGES_ARROW_SCHEMA = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}

THREAD = [
    (1, 0, "ann", "Shall we paint the shed\ngreen or blue?"),
    (1, 1, "bob", "Who has the ladder?\n\nMine broke."),
    (
        1,
        2,
        "cy",
        "On Monday, Ann wrote:\r\n> shall we paint\r\n> the shed GREEN or blue\r\nBlue.",
    ),
    (1, 3, "di", "> Who has the ladder?\nI do, and 2 > 1."),
    (1, 5, "ann", "> > Shall we paint the shed\n>> green or blue?\n> Blue.\n\nAgreed."),
    (1, 6, "bob", "> Nobody said this.\nFine."),
    (2, 0, "eve", "> Who has the ladder?\nWrong thread."),
]


def test_splits_interleaved_replies_into_branches(spark):
    dialogues_df = format_dialogues(create_df(spark, MESSAGES_SCHEMA, THREAD))
    actual = {(row.conv_id, row.branch): row[3:] for row in dialogues_df.collect()}
    root_branch_text = (
        f"<|ann|>\n{THREAD[0][3]}\n<|bob|>\n{THREAD[1][3]}\n<|di|>\nI do, and 2 > 1."
    )
    assert actual == {
        (1, 0): (None, [0, 1, 3], 1, root_branch_text),
        (1, 2): (0, [2, 5, 6], 2, "<|cy|>\nBlue.\n<|ann|>\nAgreed.\n<|bob|>\nFine."),
        (2, 0): (None, [0], 0, "<|eve|>\nWrong thread."),
    }
    assert_no_python_in_plan(dialogues_df)


@pytest.mark.parametrize("page_turns", [7, 1024])
def test_reconstructs_random_reply_tree(spark, page_turns):
    rng, rows, expected = random.Random(1), [], []
    branch_by_turn, seen_parents = {}, set()
    for turn in range(150):
        body, quoted_turn = generate_text(turn, 8), None
        if turn and rng.random() < 0.4:
            quoted_turn = rng.randrange(max(turn - 4, 0), turn)
        quoted_lines = (
            []
            if quoted_turn is None
            else [f"> {line}" for line in rows[quoted_turn][3].split("\n")]
        )
        parent = (turn - 1 if turn else None) if quoted_turn is None else quoted_turn
        branch_by_turn[turn] = (
            turn if parent is None or parent in seen_parents else branch_by_turn[parent]
        )
        seen_parents.add(parent)
        rows.append((1, turn, "user", "\n".join([*quoted_lines, body])))
        expected.append(
            (1, turn, "user", body, quoted_turn, parent, branch_by_turn[turn])
        )
    assert_rows(
        link_replies(create_df(spark, MESSAGES_SCHEMA, rows), page_turns), expected
    )


def test_separates_two_long_dialogues_in_one_conversation(spark):
    turns = range(11_000)
    rows = [(1, turn, "user", f"> point {turn - 2}\npoint {turn}") for turn in turns]
    # Turn 1 is the first reply to turn 0, so turn 2 starts a new branch.
    expected = [(turn, 2 if turn and turn % 2 == 0 else 0) for turn in turns]
    assert_rows(
        link_replies(create_df(spark, MESSAGES_SCHEMA, rows)).select("turn", "branch"),
        expected,
    )


def test_query_preserves_messages_with_edge_case_input(spark, small_archive, tmp_path):
    stored_rows = sorted(
        read_stored_rows(small_archive, "conversations", *MESSAGES_ARROW_SCHEMA)
    )
    long_text = "\n".join(generate_text(seed, 5) for seed in range(20_000))
    edge_cases = [
        *[(-1, 0, None, None)] * 2,
        (-1, 1, "b", long_text),
        (-1, 1, "a", ""),
        (-1, 2, "c", ">" * 50_000 + "\n> " + long_text.replace("\n", "\n> ")),
        (-1, None, "d", "no turn"),
        (None, 0, "e", "one"),
        (None, 1, "e", "two"),
    ]
    messages_by_conv = {}
    for conv_id, _, role, text in stored_rows:
        messages_by_conv.setdefault(conv_id, []).append(f"<|{role}|>\n{text.strip()}")
    messages_by_conv[-1] = [
        "<|unknown|>\n",
        "<|a|>\n",
        f"<|b|>\n{long_text}",
        "<|c|>\n",
    ]
    null_key_dialogues = [
        (-1, "<|d|>\nno turn"),
        (None, "<|e|>\none"),
        (None, "<|e|>\ntwo"),
    ]
    result_df = formatted_dialogues(
        spark,
        write_table(
            tmp_path, "conversations", MESSAGES_ARROW_SCHEMA, stored_rows + edge_cases
        ),
    )
    expected_dialogues = [
        (conv_id, "\n".join(texts)) for conv_id, texts in messages_by_conv.items()
    ]
    assert_rows(
        result_df.select("conv_id", "text"), expected_dialogues + null_key_dialogues
    )


def test_empty_table(spark):
    assert format_dialogues(create_df(spark, MESSAGES_SCHEMA, [])).collect() == []
