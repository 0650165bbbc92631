"""Byte-level ids against the tiktoken library, and chunks of long texts against whole ones."""

from __future__ import annotations

import os
import random

import pytest

from gridtrace.llm import byte_codec

tiktoken = pytest.importorskip("tiktoken")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    ranks = byte_codec.vocabulary(RANKS).ranks
    return tiktoken.Encoding("multi", pat_str=byte_codec.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_odd_and_random_texts(library):
    draw, vocab = random.Random(4), byte_codec.vocabulary(RANKS)
    alphabets = ["ab ", "the and  ", "éèthnion .,\n'", "'s're'll\t \n", "日本ßž🙂x1", "aaaa1  ", "\x00\x1c\x85   x"]
    texts = ["".join(draw.choices(draw.choice(alphabets), k=draw.randrange(90))) for _ in range(4000)]
    texts += ["", "<|endoftext|>", "a" * 5000, "".join(draw.choices("then", k=30_000)), " " * 3000 + "x"]
    for text in texts:
        ids = vocab.encode(text).tolist()
        assert ids == library.encode_ordinary(text)
        assert vocab.decode(ids) == text.encode()


def test_every_character_is_classed_as_the_library_does(library):
    every, vocab = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000], byte_codec.vocabulary(RANKS)
    for start in range(0, len(every), 5000):
        text = "".join(f"a{c}a 1{c}1 {c}" for c in every[start : start + 5000])
        assert vocab.encode(text).tolist() == library.encode_ordinary(text)


def test_columns_with_nulls_repeats_and_clashing_names(spark, library):
    rows = [(1, None, "x", 1), (2, "", "y", 2), (3, "it's 2 words", "z", 3), (3, "it's 2 words", "z", 3), (None, "日本", None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, row int")
    got = byte_codec.with_ids(docs, RANKS)
    assert got.columns == ["doc_id", "text", "row", "ids", "decoded"]
    expected = [(i, t, n, library.encode_ordinary(t or ""), (t or "").encode()) for i, t, _, n in rows]
    assert sorted(map(repr, ((*r[:4], bytes(r[4])) for r in got.collect()))) == sorted(map(repr, expected))
    assert byte_codec.with_ids(docs.limit(0), RANKS).count() == 0


def test_chunks_are_stitched_where_they_agree(spark, library):
    draw = random.Random(5)
    texts = [
        "".join(draw.choices("the and's  ", k=5_000)), "x" * 3_000, "a b " * 700 + "y" * 1_500 + " 's" * 300, " " * 2_000 + "end",
        "".join(draw.choices(["'", "re", " ", "\n", "1", "é"], k=4_000)), "word " * 1_000 + "\t" * 900,
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    got = dict(byte_codec.long_text_ids(rows, RANKS, chunk_chars=200, overlap_chars=20).collect())
    assert got == {i: library.encode_ordinary(text) for i, text in enumerate(texts)}
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    whole = byte_codec.with_ids(docs, RANKS, chunk_chars=1_000).collect()
    assert {r.doc_id: (r.ids, bytes(r.decoded)) for r in whole} == {i: (got[i], t.encode()) for i, t in enumerate(texts)}
