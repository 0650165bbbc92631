"""Benchmark passages found in documents against a plain search for every window."""

from __future__ import annotations

import random
import re

from gridtrace.llm import decontaminate, hashing

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow_contamination(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        item_words = words_of(item_text)
        size = min(13, len(item_words))
        for start in range(len(item_words) - size + 1) if size else ():
            for at in range(len(words) - size + 1):
                if words[at : at + size] == item_words[start : start + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_documents_equal_the_plain_search(spark):
    draw = random.Random(4)
    pool = [f"w{i}" for i in range(30)] + ["the", "of", "ÉTÉ", "日本", "x9"]
    items = [(i, " ".join(draw.choices(pool, k=draw.choice([2, 5, 12, 13, 14, 40])))) for i in range(25)]
    items += [(100, None), (101, ""), (102, "--"), (103, "unicorn"), (104, items[5][1]), (105, "same " * 20)]
    docs = [(0, None), (1, ""), (2, "UNICORN!"), (3, "same-" * 30), (4, items[3][1].upper()), (5, "?? " + items[5][1].replace(" ", ",\n"))]
    for i in range(6, 200):
        text = " ".join(draw.choices(pool, k=draw.randrange(60)))
        passage = draw.choice(items)[1] or ""
        cut = draw.randrange(1 + len(passage) // 4)
        docs.append((i, text + draw.choice([" ", "", ". "]) + passage[cut:] + " " + " ".join(draw.choices(pool, k=draw.randrange(30)))))
    got = decontaminate.contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == {i: slow_contamination(t, items) for i, t in docs}
    assert sum(r.n_hit > 0 for r in got) > 50 and all(r.n_hit == sum(s["to"] - s["from"] for s in r.spans) for r in got)


def test_word_hashes_do_not_depend_on_where_a_text_is_cut(monkeypatch):
    text = b" ".join(random.Random(2).choices([b"a", b"bc", b"long" * 9], k=5000))
    whole = hashing.word_hashes(text)
    monkeypatch.setattr(hashing, "SLICE_BYTES", 100)
    for a, b in zip(whole, hashing.word_hashes(text), strict=True):
        assert (a == b).all()
    assert len(whole[0]) == 5000 and len(set(whole[0].tolist())) == 3


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(9, "b c")], "item_id long, text string")
    assert [(r.n_hit, r["items"]) for r in decontaminate.contamination(docs, items).collect()] == [(2, ["9"])] * 2
    assert [r.n_hit for r in decontaminate.contamination(docs, items.limit(0)).collect()] == [0, 0]
    assert decontaminate.contamination(docs.limit(0), items).count() == 0


def test_long_texts_and_items_without_an_id(spark):
    filler = " ".join(f"f{i}" for i in range(150_000))
    docs = spark.createDataFrame([(1, f"{filler} red fox {filler} owl"), (2, "owl red")], "doc_id long, text string")
    items = spark.createDataFrame([(9, "red fox"), (None, "owl"), (None, None)], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.contamination(docs, items).collect()}
    assert got == {1: (300_003, 3, ["9"]), 2: (2, 1, [])}
