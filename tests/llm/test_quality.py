"""The factorisation machine: its score by all pairs, its accuracy, and odd texts. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from gridtrace.llm import quality


def made_up_texts(number: int, seed: int) -> tuple[list[str], np.ndarray]:
    """Prose, and as many texts that are tables, shouting or one word again and again."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices(["th", "en", "er", "on", "ti", "an"], k=draw.randrange(1, 5)))
    texts, labels = [], []
    for i in range(number):
        words = [word() for _ in range(draw.randrange(20, 200))]
        bad = [" | ".join(words), " ".join(w.upper() + "!!" for w in words), " ".join(words[:1] * len(words))]
        texts.append(" ".join(words) + "." if i % 2 else draw.choice(bad))
        labels.append(i % 2)
    return texts, np.array(labels, float)


@pytest.fixture(scope="module")
def machine():
    texts, labels = made_up_texts(1000, 1)
    return quality.trained(quality.features_of(texts), labels)


def test_held_out_accuracy(machine):
    texts, labels = made_up_texts(1000, 2)
    assert ((machine.score(texts) >= 0.5) == labels).mean() > 0.97


def test_scores_equal_the_sum_over_all_pairs(machine):
    texts = made_up_texts(5, 3)[0] + ["", "Ünï\ncode 12 | x"]
    owner, number, value = machine.rows(quality.features_of(texts))
    for text, score in enumerate(machine.score(texts)):
        at = np.flatnonzero(owner == text)
        x, values = value[at].astype(float), machine.values[number[at]].astype(float)
        z = machine.bias + values[:, 0] @ x
        z += sum(x[i] * x[j] * (values[i, 1:] @ values[j, 1:]) for i in range(len(at)) for j in range(i))
        assert score == pytest.approx(1 / (1 + np.exp(-z)), abs=1e-4)


def test_a_score_does_not_depend_on_other_texts(machine, monkeypatch):
    texts = [None, "", "one", *made_up_texts(30, 4)[0], ""]
    alone = [machine.score([t])[0] for t in texts]
    assert machine.score(texts) == pytest.approx(alone, abs=1e-5)
    monkeypatch.setattr(quality, "SLICE_BYTES", 500)
    assert machine.score(texts) == pytest.approx(alone, abs=1e-5)


def test_tables_with_nulls_repeats_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "a b", "y"), (2, "a b", "y"), (3, "", None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1), (2, None), (2, 0), (2, 0), (9, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        rows = quality.with_score(docs, quality.fit(docs, known)).collect()
        assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    assert quality.with_score(docs.limit(0), quality.fit(docs.limit(0), labels)).count() == 0


def test_metadata_counts_and_interacts(spark):
    """The texts are alike; only a number, or a number together with a word, tells the labels apart."""
    draw = random.Random(5)
    rows = [(i, draw.choice(["red", "blue"]) + " paint " * 3, draw.randrange(2), draw.randrange(2)) for i in range(1500)]
    docs = spark.createDataFrame([(i, t, 900 * a, float(b) or None) for i, t, a, b in rows], "doc_id long, text string, views int, kind double")
    for metadata, label in ((["views"], lambda t, a, b: a), (["views", "kind"], lambda t, a, b: int((t[0] == "r") == (b == 1)))):
        labels = spark.createDataFrame([(i, label(t, a, b)) for i, t, a, b in rows], "doc_id long, quality int")
        machine = quality.fit(docs, labels.where("doc_id % 3 > 0"), metadata=metadata)
        scored = quality.with_score(docs.where("doc_id % 3 = 0"), machine).join(labels, "doc_id").collect()
        assert sum((r.score >= 0.5) == r.quality for r in scored) > 0.95 * len(scored)
