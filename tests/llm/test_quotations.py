"""Tests for reconstructing conversation threads from quoted replies. All messages are synthetic."""

import random
import textwrap
from collections import defaultdict

import pyarrow as pa

from millwright.llm import queries
from millwright.llm.quotations import thread_messages, build_transcripts
from tests.comparison import assert_rows_equal
from tests.llm.corpus import create_test_df, prose, read_sample_rows


def messages(spark, rows):
    return create_test_df(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def format_quoted_reply(text):
    return "On Monday, someone wrote:\n" + textwrap.indent(text, "> ", lambda _: True)


def test_reconstructs_random_reply_trees_across_blocks(spark):
    rng, rows, expected = random.Random(1), [], []
    for conv_id, num_messages in enumerate([1, 2, 9, 120]):
        texts = [
            " ".join(" ".join(prose(rng, 6)) + "." for _ in range(3))
            for _ in range(num_messages)
        ]
        parents, bodies, children = [None], [texts[0]], defaultdict(list)
        for turn in range(1, num_messages):
            parents.append(parent := rng.choice([0, turn - 1, rng.randrange(turn)]))
            children[parent].append(turn)
            quote = rng.choice(
                [
                    bodies[parent],
                    textwrap.fill(texts[parent].upper(), 30),
                    texts[parent].split(". ")[1],
                ]
            )
            bodies.append(
                rng.choice(
                    [
                        f"{format_quoted_reply(quote)}\n\n{texts[turn]}",
                        f"{texts[turn]}\n\n{format_quoted_reply(quote)}",
                    ]
                )
            )
        rows += [(conv_id, turn, "user", body) for turn, body in enumerate(bodies)]
        stack = [(0, 0)]
        for position in range(num_messages):
            turn, depth = stack.pop()
            expected.append(
                (
                    conv_id,
                    turn,
                    "user",
                    texts[turn],
                    parents[turn],
                    turn > 0,
                    depth,
                    position,
                )
            )
            stack += [(child, depth + 1) for child in reversed(children[turn])]
    rng.shuffle(rows)
    assert_rows_equal(
        thread_messages(messages(spark, rows), messages_per_block=8), expected
    )


def test_nested_quotes_disambiguate_parent_and_transcripts_follow_thread_order(spark):
    texts = [
        "Shall we meet?",
        "Is it far away?",
        "> Shall we meet?\nYes.",
        "> Is it far away?\nYes.",
        "> > Is it far away?\n> Yes.\nThen I'll drive.",
        ">> Shall we meet?\n> A message that was lost.\nAt noon.",
    ]
    threaded_df = thread_messages(
        messages(spark, [(1, turn, "user", text) for turn, text in enumerate(texts)])
    )
    parts = (
        build_transcripts(threaded_df, messages_per_transcript=4)
        .orderBy("part")
        .collect()
    )
    order = [
        [(message.turn, message.parent_turn) for message in part.messages]
        for part in parts
    ]
    assert order == [[(0, None), (1, 0), (3, 1), (4, 3)], [(2, 0), (5, 0)]]
    assert parts[1].text == "<|user|>\nYes.<|end|>\n<|user|>\nAt noon.<|end|>"


def test_handles_edge_case_messages(spark):
    code_text = "Run this:\n```\n>>> print(1)\n```"
    long_text = "word " * 200_000
    rows = [
        (1, 0, None, None),
        (1, 1, "b", "> said by nobody here"),
        (1, 1, "a", ""),
        (1, 1, "a", ""),
        (1, None, "a", code_text),
        (None, 0, "a", long_text),
        (None, 1, "a", f"> {long_text}\nToo long."),
        (2, 0, "a", "> said only later\nFirst."),
        (2, 1, "a", "said only later"),
    ]
    expected = [
        (1, 0, None, None, None, False, 0, 0),
        (1, 1, "a", "", 0, False, 1, 1),
        (1, 1, "b", "", 1, False, 2, 2),
        (1, None, "a", code_text, 1, False, 3, 3),
        (None, 0, "a", long_text, None, False, 0, 0),
        (None, 1, "a", "Too long.", 0, True, 1, 1),
        (2, 0, "a", "First.", None, False, 0, 0),
        (2, 1, "a", "said only later", 0, False, 1, 1),
    ]
    assert_rows_equal(thread_messages(messages(spark, rows)), expected)


def test_preserves_turn_order_without_quotations(spark, tiny_sample):
    turns_by_conv = defaultdict(list)
    for conv_id, _, role, text in sorted(
        read_sample_rows(
            tiny_sample, "conversations", "conv_id", "turn", "role", "text"
        )
    ):
        turns_by_conv[conv_id].append(f"<|{role}|>\n{text}<|end|>")
    result = queries.chat_transcripts(spark, tiny_sample).select("conv_id", "text")
    assert_rows_equal(
        result,
        [(conv_id, "\n".join(turns)) for conv_id, turns in turns_by_conv.items()],
    )


def test_handles_empty_input(spark):
    assert_rows_equal(build_transcripts(thread_messages(messages(spark, []))), [])
