"""The vectorised encoder and decoder against the sentencepiece library."""

from __future__ import annotations

import os
import random

import pytest

from gridtrace.llm import piece_codec

spm = pytest.importorskip("sentencepiece")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

ODD_TEXTS = [
    "", " ", "  ", " a", "a ", "a  b", "\n", " \n ", "a\n\nb", "▁", "▁▁ x▁y", "é é", "x\x00y", "﻿a",
    "<s>hi</s><0x0A><unk>", "𝔘𝔫𝔦 👩‍👩‍👧 日本語のテキスト 中文", "   x", "aaaaaaaaaaaaaaaaaaaaaaa", "th" * 40, "0123456789" * 5,
    *(" " * n for n in range(1, 70)), *(" " * n + "tail" for n in range(1, 70)), *("x" + " " * n + "\n" for n in range(1, 70)),
]


@pytest.fixture(scope="module")
def library():
    return spm.SentencePieceProcessor(model_file=MODEL)


def encode(texts):
    ids, counts = piece_codec.encode_batch(texts, MODEL)
    out, at = [], 0
    for n in counts.tolist():
        out.append(ids[at : at + n].tolist())
        at += n
    return out


def test_odd_texts_equal_the_library(library):
    assert encode(ODD_TEXTS) == library.encode(ODD_TEXTS)


def test_random_texts_equal_the_library(library):
    draw = random.Random(5)
    alphabets = ["ab ", "the and  ▁", "éèthnion .,\n", "aeiou \t\x00́日本ßž🙂", "= -_#/\\ \n"]
    texts = ["".join(draw.choices(draw.choice(alphabets), k=draw.randrange(120))) for _ in range(4000)]
    assert encode(texts) == library.encode(texts)


def test_long_texts_without_spaces(library):
    draw = random.Random(6)
    texts = ["a" * 100_000, " " * 100_000, "".join(draw.choices("abcdefgh", k=20_000))]
    assert encode(texts) == library.encode(texts)


def test_decoding_equals_the_library_for_any_ids(library):
    draw, vocab = random.Random(7), piece_codec.vocabulary(MODEL)
    for _ in range(3000):
        pool = draw.choice([range(32000), range(3, 259), [0, 1, 2, 29871, 259, 260, 13, 198, 230]])
        ids = draw.choices(pool, k=draw.randrange(8))
        assert piece_codec.decode_ids(ids, vocab) == library.decode(ids), ids


def test_columns_round_trip_with_nulls_and_a_clashing_name(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, " Añb  c\n", None)], "doc_id long, text string, ids string")
    coded = piece_codec.with_decoded(piece_codec.with_ids(docs, MODEL), MODEL)
    rows = {r.doc_id: r for r in coded.collect()}
    assert rows[1].ids == rows[2].ids == [] and rows[1].decoded == rows[2].decoded == ""
    assert rows[3].decoded == " Añb  c\n"
    assert coded.limit(0).count() == 0
    once = piece_codec.with_ids(docs, MODEL, decoded="text")
    assert {r.doc_id: (r.ids, r.text) for r in once.collect()} == {i: (r.ids, r.decoded) for i, r in rows.items()}
