"""Personal data found by the native expressions against Python's regular expressions.

All names, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from gridtrace.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def slow_spans(text):
    out = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((m.start(), rank, m.end(), kind))
    return sorted(out)


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pii.with_spans(docs).withColumn("clean", pii.masked(F.col("text"), F.col("pii"))).orderBy("doc_id").collect()
    return [([(s.start, s["rank"], s.end, s.kind) for s in r.pii], r.clean) for r in rows]


def test_base_kinds_equal_plain_patterns(spark):
    draw = random.Random(1)
    parts = [
        "a@b.c", "_d@e.f", "x.y+z@mail-1.example.com", "@", ".", "..", "1.2.3.4", "256.1.1.1", "001.02.3.255.7", "4111 1111 1111 1111",
        "4111-1111-1111-1112", "+1 (913) 555-3797", "+4", "+49 30 1234567 ", " ", " ", "-", "é🙂", "12", "7", "0000000000000", "word", ")", "+",
    ]
    texts = ["".join(draw.choices(parts, k=draw.randrange(14))) for _ in range(1500)] + [None, ""]
    for text, (spans, _) in zip(texts, found(spark, texts), strict=True):
        assert [s for s in spans if s[3] in PATTERNS] == slow_spans(text), text


def test_long_runs_neither_overflow_nor_take_long(spark):
    texts = ["a" * 300_000, "1" * 300_000, "1.1." * 4_000, "+1 " * 80_000, "a@" * 80_000, "1 " * 150_000 + "x@y.zz", "+1" + " " * 200_000]
    for text, (spans, _) in zip(texts, found(spark, texts), strict=True):
        assert (len(spans) > 400) == text.startswith("1.1")
        assert ("email" in {s[3] for s in spans}) == text.endswith("zz")


def test_added_kinds_need_their_checks_and_context(spark):
    texts = ["IBAN GB82 WEST 1234 5698 7654 32.", "GB82 WEST 1234 5698 7654 33", "her SSN is 123-45-6789", "part 123-45-6789"]
    assert [[s[3] for s in spans] for spans, _ in found(spark, texts)] == [["iban"], [], ["ssn"], []]


def test_masking(spark):
    texts = ["é mail a@b.co, then +49 4111 1111 111", "4111111111111111", "", None, "nothing"]
    assert [clean for _, clean in found(spark, texts)] == ["é mail [EMAIL], then [PHONE]", "[CARD]", "", None, "nothing"]


def slow_mask(text, spans):
    out, at = [], 0
    for start, _, end, kind in spans:
        if start >= at:
            out.append(f"{text[at:start]}[{kind.upper()}]")
        at = max(at, end)
    return "".join(out) + text[at:]


def test_masking_equals_cutting_the_text_at_its_spans(spark):
    draw = random.Random(2)
    parts = ["+49 4111 1111 1111 1111", "1.2.3.4", "a@b.cc", "+1 913 555 3797@x.yz", "é🙂 " * 300, "word\n" * 700, " ", ", "]
    texts = ["".join(draw.choices(parts, k=draw.randrange(1, 40))) for _ in range(200)]
    for text, (spans, clean) in zip(texts, found(spark, texts), strict=True):
        assert clean == slow_mask(text, spans)


def test_many_spans_in_one_text(spark):
    text = "write to a.b@example.com, " * 50_000
    [(spans, clean)] = found(spark, [text])
    assert [s[0] for s in spans] == list(range(9, len(text), 26))
    assert clean == "write to [EMAIL], " * 50_000


def test_no_python_runs_and_an_empty_table_works(spark):
    docs = spark.createDataFrame([(1, "x", "y")], "doc_id long, text string, pii string")
    plan = pii.with_spans(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert pii.with_spans(docs.limit(0)).count() == 0
