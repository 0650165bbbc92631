"""Collocations against counting every phrase in plain Python, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from gridtrace.llm import collocations

COLUMNS = "doc_id long, text string, lang string, count string, n int"


def plain(rows, least, most):
    found, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                found[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in found.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        kept = [p for p, a in phrases.items() if not any(len(q) > len(p) and 100 * b >= 80 * a and inside(p, q) for q, b in phrases.items())]
        scored = []
        for p in kept:
            score, k = min((2_000_000 * counts[p] // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -counts[p], " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """A common phrase, a common word, odd characters and white space, ties, nulls and a very long text."""
    draw = random.Random(3)
    text = lambda size: "".join(draw.choice(["The ", "of the ", "a ", "é ", "x\x00y ", "x ", "B\t", "c. ", "d\n", "e, ", "red  fox ", "ß"]) for _ in range(size))
    rows = [(i, text(60), ["en", "de", None, "und", ""][i % 5], "c", 0) for i in range(120)]
    return [*rows, *rows[:7], (200, None, "en", "", 0), (201, "", "xx", "", 0), (202, " .\t", None, "", 0), (203, text(6000), "en", "", 0), (204, "red fox jumps " * 900, "en", "", 0)]


@pytest.mark.parametrize("part_bytes", [collocations.PART_BYTES, 1_500])
def test_equals_plain_counting(spark, rows, part_bytes):
    docs = spark.createDataFrame(rows, COLUMNS)
    got = collocations.collocations(docs, least=5, most=40, part_bytes=part_bytes)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain(rows, 5, 40)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], COLUMNS)).count() == 0


def test_parts_split_a_common_word_and_even_a_common_pair(spark):
    draw = random.Random(6)
    texts = spark.createDataFrame([("en", " ".join(f"of the {draw.randrange(400)} {draw.randrange(400)}." for _ in range(3000)))], "lang string, text string")
    bounds = collocations.part_bounds(texts, part_bytes=1_000)
    sizes = [len(collocations.unpacked(r.asDict())[2]) for r in collocations.routed_suffixes(texts, bounds).collect()]
    assert len(sizes) > 30 and max(sizes) < sum(sizes) / 10
