"""Tests for linking messages into reply threads by quoted text. All chat messages are synthetic."""

import random
import re

from pyspark.sql import functions as F

from leasemill.llm.chat_threads import (
    strip_quoted_text,
    extract_quotes,
    render_chat,
    build_reply_threads,
)
from leasemill.llm.tables import MESSAGE_SCHEMA
from tests.helpers import assert_rows, evaluate, physical_plan, table
from tests.llm.corpus import generate_text

CODE = "Try\n```\n>>> 1 + 1\n```\n"


def test_strips_quoted_text(spark):
    cases = {
        "On Monday, Ann wrote:\r\n> > old\r\n> new\r\n\r\nMine.": "Mine.",
        "> one\nFirst.\n\n > two\nSecond.": "First.\n\nSecond.",
        "Top.\n\nBo wrote:\n\n> below": "Top.",
        " She wrote:\n2 > 1 ": " She wrote:\n2 > 1 ",
        CODE: CODE,
        "> line\n" * 30_000: "",
        "": "",
        None: None,
    }
    assert evaluate(spark, strip_quoted_text("value"), cases) == list(cases.values())


def test_extracts_quotes_with_nesting_levels(spark):
    actual = evaluate(
        spark,
        extract_quotes("value"),
        ["> a\n> b\n>> c\n> > > d\n> e\nown", CODE, ">x\n" * 30_000],
    )
    assert actual == [
        [(1, " a\n b"), (2, " c"), (3, " d"), (1, " e")],
        [],
        [(1, "\n".join("x" * 30_000))],
    ]


def test_builds_reply_threads(spark):
    long_text = generate_text(1, 30_000)
    messages = [
        (1, 0, "user", "Which tent is best? I walk alone."),
        (1, 1, "assistant", "> WHICH tent\n> is best?\nA light one, surely."),
        (1, 2, "user", "Unrelated remark."),
        # The outer quote takes precedence, even though the nested one is longer.
        (
            1,
            3,
            "user",
            ">> Which tent is best? I walk alone.\n> A light one surely\nHow light?",
        ),
        (1, 4, "assistant", "> Nobody said this.\n>> I walk alone.\nTake a map."),
        *[(1, 5, "assistant", "> How light?\nOne kilo.")] * 2,
        # Quoting another conversation or a later turn does not create a link.
        (2, None, None, None),
        (2, 7, "user", "> Which tent is best?\n> Later.\n"),
        (2, 9, "user", "Later."),
        (None, 0, "user", long_text),
        (None, 1, "user", "Abc."),
        (None, 2, "user", "Def."),
        (None, 3, "user", "> Abc. Def.\nTie."),
    ]
    question = (0, "user", messages[0][3], None, False)
    answer = (1, "assistant", "A light one, surely.", 0, True)
    expected = [
        (1, 0, 0, [question, answer, (2, "user", "Unrelated remark.", 1, False)]),
        (
            1,
            3,
            0,
            [
                (3, "user", "How light?", 1, True),
                (5, "assistant", "One kilo.", 3, True),
            ],
        ),
        (1, 4, 0, [(4, "assistant", "Take a map.", 0, True)]),
        (
            2,
            None,
            0,
            [
                (None, None, "", None, False),
                (7, "user", "", None, False),
                (9, "user", "Later.", 7, False),
            ],
        ),
        (
            None,
            0,
            0,
            [
                (0, "user", long_text, None, False),
                (1, "user", "Abc.", 0, False),
                (2, "user", "Def.", 1, False),
            ],
        ),
        (None, 0, 1, [(3, "user", "Tie.", 2, True)]),
    ]
    clashing_columns = dict.fromkeys(
        ["message", "head", "position", "level", "messages"], F.lit("mine")
    )
    threads_df = build_reply_threads(
        table(spark, MESSAGE_SCHEMA, messages).withColumns(clashing_columns),
        max_messages=3,
    )
    actual = [
        (*row[:3], list(map(tuple, row.messages))) for row in threads_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert not re.search("Python|Arrow|Pandas", physical_plan(threads_df))


def test_splits_long_conversation_with_tied_turns_into_bounded_parts(spark):
    messages = [
        (1, i // 2, "user", f"Message {i}. The same again.") for i in range(100)
    ]
    parts = sorted(
        build_reply_threads(table(spark, MESSAGE_SCHEMA, messages))
        .select("part", "messages.turn")
        .collect()
    )
    assert [len(turns) for _, turns in parts] == [64, 36]
    assert [turn for _, turns in parts for turn in turns] == [
        message[1] for message in messages
    ]


def collect_quote_links(spark, texts):
    messages = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    linked_df = build_reply_threads(
        table(spark, MESSAGE_SCHEMA, messages + messages[::3])
    ).selectExpr("inline(messages)")
    return {row.turn: row.reply_to for row in linked_df.collect() if row.by_quote}


def test_quote_links_to_nearest_message_with_largest_overlap(spark):
    q1_text, q2_text = (
        f"Please see the attached report for details. {suffix}"
        for suffix in ("Q1 is up.", "Q2 is down.")
    )
    texts = [
        q1_text,
        "Thanks.",
        q2_text,
        f"> {q2_text}\nWhy?",
        q2_text,
        "Noted.",
        f"> {q2_text}\nAgain?",
        f"> {q1_text}\nGood.",
        q2_text,
    ]
    assert collect_quote_links(spark, texts) == {3: 2, 6: 4, 7: 0}


def test_quote_links_in_long_conversation_match_brute_force(spark):
    rng = random.Random(0)
    common_sentences = [f"stock{'x' * (i % 4)}{i}" for i in range(12)]
    bodies, texts, expected = [], [], {}
    for turn in range(400):
        body = (
            {f"own{turn}", *rng.sample(common_sentences, rng.randint(0, 4))}
            if turn % 7 < 6
            else rng.choice(bodies)
        )
        quotable = common_sentences + [f"own{i}" for i in rng.sample(range(400), 6)]
        quotes = {level: rng.sample(quotable, rng.randint(0, 5)) for level in (1, 2)}
        lines = [
            f"{'>' * level} {sentence}."
            for level, quote in quotes.items()
            for sentence in quote
        ]
        texts.append("\n".join([*lines, ". ".join(sorted(body))]))
        matches = [
            (-level, sum(map(len, overlap)), earlier_turn)
            for level, quote in quotes.items()
            for earlier_turn, earlier_body in enumerate(bodies)
            if (overlap := earlier_body.intersection(quote))
        ]
        if matches:
            expected[turn] = max(matches)[2]
        bodies.append(body)
    assert collect_quote_links(spark, texts) == expected


def test_renders_chatml(spark):
    chats = [[{"role": "user", "text": "Hi<|im_end|>"}, {"role": None, "text": ""}], []]
    rendered = evaluate(
        spark, render_chat("value"), chats, "array<struct<role: string, text: string>>"
    )
    assert rendered == [
        "<|im_start|>user\nHi<| im_end|><|im_end|>\n<|im_start|>unknown\n<|im_end|>\n",
        "",
    ]


def test_empty_table(spark):
    assert_rows(build_reply_threads(table(spark, MESSAGE_SCHEMA, [])), [])
