"""Formatted conversations read back, loss masks and turn order. All turns are made up for the tests."""

from __future__ import annotations

import random

from gridtrace.llm import chat

HARD = ["", "\\", "\\\\<", "</turn>\n", "<turn assistant>", "\\</turn>", "a\nb", "é🙂", "plain", "\\### Assistant: </turn> ok"]


def test_turns_and_learned_text_read_back(spark):
    draw, want = random.Random(1), {}
    rows = []
    for conv in range(120):
        turns = [(draw.choice(["user", "assistant", "system", "<x>"]), "".join(draw.choices(HARD, k=draw.randrange(4)))) for _ in range(draw.randrange(1, 9))]
        want[conv] = turns
        rows += [(conv, number, role, text, 0) for number, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int")
    formed = chat.formatted_conversations(table)
    got = formed.select("*", chat.turns_of(formed.formatted).alias("turns"), chat.learned_text(formed.segments).alias("learned")).collect()
    assert {r.conv_id: [(t.role, t.text) for t in r.turns] for r in got} == want
    for r in got:
        assert r.learned == "".join(text for role, text in want[r.conv_id] if role == "assistant")
        assert r.formatted == "".join(s.text for s in r.segments)


def test_order_of_roles():
    broken = lambda roles: chat.segments([(r, "") for r in roles.split()], chat.Template())[1]
    assert broken("system user assistant user") is None and broken("user assistant") is None
    assert (broken("assistant"), broken("user user"), broken("user system assistant"), broken("user assistant tool user")) == (0, 1, 1, 2)


def test_nulls_ties_and_an_empty_table(spark):
    rows = [(1, 2, "user", "b"), (1, 2, "user", "a"), (1, None, None, None), (1, 2, "user", "b"), (None, 0, "user", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formed = chat.formatted_conversations(table)
    got = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in formed.select("conv_id", chat.turns_of(formed.formatted).alias("turns")).collect()}
    assert got == {1: [("", ""), ("user", "a"), ("user", "b"), ("user", "b")], None: [("user", "x")]}
    assert chat.formatted_conversations(table.limit(0)).count() == 0


def test_long_conversations_and_turns(spark):
    turns = [("user" if i % 2 == 0 else "assistant", f"made-up turn {i} </turn>") for i in range(6_000)] + [("user", "<" * 400_000), ("assistant", "\\ " * 200_000)]
    table = spark.createDataFrame([(1, i, role, text) for i, (role, text) in enumerate(turns)], "conv_id long, turn long, role string, text string")
    formed = chat.formatted_conversations(table)
    got = formed.select(chat.turns_of(formed.formatted).alias("turns"), "broken_at").first()
    assert [(t.role, t.text) for t in got.turns] == turns and got.broken_at is None
