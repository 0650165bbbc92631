"""The audit of five filters against applying them one after another."""

from __future__ import annotations

import re
from itertools import permutations

import pytest

from gridtrace.llm import filter_audit

DOCS = "doc_id long, text string, lang string, good string"
LABELS = "doc_id long, quality int, toxic int"
WORDS = " ".join(f"word{i}" for i in range(250))


def one_by_one(docs, labels):
    """Expected rows, from plain filtering in every order."""
    smallest, rows = {}, []
    for i, text, *_ in docs:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    for i, text, lang, _ in docs:
        text, words = text or "", (text or "").encode().split()
        fails = [
            len(words) < 200, 2 * len(set(words)) < len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            re.search(r"[#$%&*|]", text), i is not None and smallest[text] < i,
        ]
        marks = [max((row[k] == 1 for row in labels if row[0] == i and i is not None), default=False) for k in (1, 2)]
        rows.append((lang or "", {name for name, fail in zip("ABCDE", fails, strict=True) if fail}, *marks))
    out = {}
    for part in {row[0] for row in rows}:
        own, share = [row for row in rows if row[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [row for row in left if name in row[1]], [row for row in left if name not in row[1]]
                share[name] += len(gone)
                failing = sum(name in row[1] for row in own)
                alone = sum(row[1] == {name} for row in own)
                out[part, "".join(order), step] = (len(left), len(gone), failing - len(gone), alone, sum(r[2] for r in gone), sum(r[3] for r in gone))
    return {key: (*row, sum(out[key[0], "".join(o), o.index(key[1][key[2] - 1]) + 1][1] for o in permutations("ABCDE"))) for key, row in out.items()}


def audited(spark, docs, labels):
    counted = filter_audit.counted_failures(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))
    return {tuple(row[:3]): tuple(row[3:]) for row in filter_audit.audit(counted, "ABCDE", others=["good", "toxic"]).collect()}


def test_every_order_and_step(spark):
    docs = [
        (1, WORDS, "en", None), (2, WORDS, "en", None), (3, WORDS, "de", None), (3, WORDS, "de", None), (4, None, None, None), (5, "", "", None),
        (6, "A | B", "en", None), (7, "same " * 300, "en", None), (8, "SAME # " * 300, "en", None), (9, WORDS.upper(), "en", None),
        (None, WORDS, "en", None), (None, "x", "fr", None), (10, " \t\n" + WORDS + " %", "en", None), (1, WORDS, "en", None), (11, "é" * 100_000, "en", None),
    ]
    labels = [(1, 1, 0), (2, 1, 1), (2, 0, 0), (6, None, 1), (7, 0, 1), (None, 1, 1), (99, 1, 1)]
    got = audited(spark, docs, labels)
    assert len(got) == 4 * 120 * 5
    assert got == one_by_one(docs, labels)


def test_no_documents_no_rows(spark):
    assert audited(spark, [], []) == {}


def test_shares_add_up_for_any_number_of_filters(spark):
    counted = spark.createDataFrame([("x", 0, 5), ("x", 1, 3), ("x", 3, 2)], "part string, failed int, documents long")
    rows = filter_audit.audit(counted, ["long", "copy"]).collect()
    assert {(r.filter_order, r.step): (r.kept, r.removed, r.shapley) for r in rows} == {
        ("longcopy", 1): (5, 5, 8), ("longcopy", 2): (5, 0, 2), ("copylong", 1): (8, 2, 2), ("copylong", 2): (5, 3, 8),
    }
    with pytest.raises(ValueError):
        filter_audit.audit(counted, "ABCDEFGHIJ")
