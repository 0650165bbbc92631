"""Embedding links and components against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from gridtrace.llm import embedding_dedup
from tests.llm.test_simhash import slow_components


def made_up_vectors(size: int, seed: int) -> list[tuple[int, list[float] | None]]:
    """Random directions, close copies, equal copies, and vectors that must not link."""
    draw = np.random.default_rng(seed)
    base = draw.normal(size=(size, 8))
    base[size // 2 :] = base[: size - size // 2] * 3 + draw.normal(size=(size - size // 2, 8)) * draw.choice([0, 0.2, 0.5], size=(size - size // 2, 1))
    rows = [(i, v) for i, v in enumerate(base.astype(np.float32).tolist())]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 8, [1.0, None] * 4, [nan] * 8, [inf] + [1.0] * 7, [1.0, 2.0], [2.0, 4.0], [1.0, 2.0, 0.0]]
    return rows + [(size + i, v) for i, v in enumerate(odd)]


@pytest.mark.parametrize("block_rows", [40, 6000])
def test_links_and_components_equal_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block_rows)
    rows = made_up_vectors(500, 1)
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    links = [
        (a, b) for a, x in good.items() for b, y in good.items()
        if a != b and len(x) == len(y) and x @ y / np.sqrt(x @ x) / np.sqrt(y @ y) >= 0.9
    ]
    want = slow_components([i for i, _ in rows], links)
    got = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: r.component_id for r in got} == want
    assert {r.vec_id: r.n_links for r in got} == {i: sum(a == i for a, _ in links) for i, _ in rows}
    assert all(r.kept == (r.vec_id == r.component_id) for r in got) and len(got) == len(rows)


def test_an_empty_table(spark):
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_null_and_repeated_ids_and_clashing_names(spark):
    rows = [(5, [1.0, 0.0], 1), (5, [1.0, 0.0], 2), (None, [1.0, 0.1], 3), (None, None, 4), (7, [0.0, 0.0], 5)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n_links int").withColumnRenamed("n_links", "node")
    got = embedding_dedup.near_duplicates(vectors).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(5, 2, 5, True), (5, 2, 5, True), (None, 2, 5, False), (None, 0, None, False), (7, 0, 7, True)]))
