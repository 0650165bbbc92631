"""Areas with an excess of cases against scoring every rectangle."""

from __future__ import annotations

import random

import pytest

from gridtrace.jobs import areas
from gridtrace.operators.excess import Area, excess_areas, log_ratio


def brute_force(people, sick, most):
    """Score all rectangles of the grid, then take the best again and again."""
    width, height = 1 + max(x for _, x, _ in people), 1 + max(y for *_, y in people)
    every = []
    for a in range(width):
        for b in range(a, width):
            for c in range(height):
                for d in range(c, height):
                    inside = [i for i, x, y in people if a <= x <= b and c <= y <= d]
                    cases, expected = sum(i in sick for i in inside), len(sick) * len(inside) / len(people)
                    if cases * len(people) > len(sick) * len(inside):
                        every.append(Area(a, b, c, d, len(inside), cases, expected, log_ratio(cases, expected, len(sick))))
    found = []
    while every and len(found) < most:
        found.append(min(every, key=Area.order))
        every = [area for area in every if not area.meets(found[-1])]
    return [(rank, *area) for rank, area in enumerate(found, 1)]


@pytest.mark.parametrize("seed", range(3))
def test_equals_scoring_every_rectangle(spark, seed):
    draw = random.Random(seed)
    people = [(i, min(6, int(draw.expovariate(0.4))), draw.randrange(6)) for i in range(150)]
    sick = {i for i, x, y in people if draw.random() < (0.6 if (x, y) in {(1, 1), (1, 2), (4, 3)} else 0.1)}
    entities = spark.createDataFrame([*people, (900, None, 1)], "id BIGINT, tile_x INT, tile_y INT")
    cases = spark.createDataFrame([(i,) for i in [*sick, *sick, 9999]], "id BIGINT")
    got = excess_areas(entities, cases, most=5)
    want = brute_force(people, sick, 5)
    assert [tuple(r)[:7] for r in got.orderBy("rank").collect()] == [row[:7] for row in want]
    assert [r.score for r in got.orderBy("rank").collect()] == pytest.approx([row[-1] for row in want])


def test_no_excess_no_areas(spark):
    entities = spark.createDataFrame([(1, 0, 0), (2, 3, 3)], "id BIGINT, tile_x INT, tile_y INT")
    assert excess_areas(entities, entities).count() == 0  # all are cases
    assert excess_areas(entities, entities.limit(0)).count() == 0
    assert excess_areas(entities.limit(0), entities).count() == 0
    with pytest.raises(ValueError):
        excess_areas(spark.createDataFrame([(1, 10_000, 10_000)], entities.schema), entities)


def test_areas_are_apart_and_numbers_add_up(spark, data_root):
    rows = [Area(*tuple(r)[1:]) for r in areas.excess_case_areas(spark, f"{data_root}/sf0.1").orderBy("rank").collect()]
    assert 1 < len(rows) <= 10
    assert not any(a.meets(b) for i, a in enumerate(rows) for b in rows[:i])
    assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True) and all(r.cases > r.expected for r in rows)
