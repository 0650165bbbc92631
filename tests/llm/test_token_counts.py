"""Counts of the compiled transducer against the sentencepiece library."""

from __future__ import annotations

import os
import random

import pytest

from gridtrace.llm import token_counts
from tests.llm.test_piece_codec import ODD_TEXTS

spm = pytest.importorskip("sentencepiece")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return spm.SentencePieceProcessor(model_file=MODEL)


def lengths(library, texts):
    return [len(ids) for ids in library.encode(texts)]


def test_odd_and_random_texts(library):
    draw = random.Random(8)
    alphabets = ["ab ", "the and  ▁", "éèthnion .,\n", "aeiou \t\x00́日本ßž🙂", "= -_#/\\ \n", "thenadio"]
    texts = ODD_TEXTS + ["".join(draw.choices(draw.choice(alphabets), k=draw.randrange(150))) for _ in range(4000)]
    assert token_counts.count_batch(texts, MODEL).tolist() == lengths(library, texts)


def test_stretches_without_a_place_to_cut_are_composed(library):
    draw = random.Random(9)
    texts = ["a" * 50_001, "x", " " * 30_007 + "b", "".join(draw.choices("then", k=20_000)), "=" * 9_999 + " end", ""]
    assert token_counts.count_batch(texts, MODEL).tolist() == lengths(library, texts)


def test_column_with_nulls_and_a_clashing_name(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "two words", None)], "doc_id long, text string, n_tokens string")
    counted = token_counts.with_token_count(docs, MODEL)
    assert [r.n_tokens for r in counted.orderBy("doc_id").collect()] == [0, 0, 2]
    assert counted.limit(0).count() == 0


def test_rounds_dont_grow_with_the_length_of_a_word(library, monkeypatch):
    draw, runs = random.Random(10), []
    plain = token_counts.Transducer.run
    monkeypatch.setattr(token_counts.Transducer, "run", lambda self, *args: runs.append(1) or plain(self, *args))
    for make in (lambda n: "".join(draw.choices("thenadio", k=n)), lambda n: "=" * n, lambda n: "ab" * (n // 2), lambda n: "a" * n):
        rounds = []
        for size in (3_000, 96_000):
            runs.clear()
            text = make(size)
            assert token_counts.count_batch([text], MODEL).tolist() == lengths(library, [text])
            rounds.append(len(runs))
        assert max(rounds) <= 8


def test_too_many_states_give_no_wrong_count(library, monkeypatch):
    draw = random.Random(11)
    texts = ["".join(draw.choices("thenadioswr", k=4_000)) for _ in range(3)] + ["", "two words"]
    monkeypatch.setattr(token_counts, "MOST_STATES", 900)
    monkeypatch.setattr(token_counts, "_generation", 10_000)
    assert token_counts.count_batch(texts, MODEL).tolist() == lengths(library, texts)
