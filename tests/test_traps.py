"""Traps placed in rounds against placing them one at a time."""

from __future__ import annotations

import random

import pytest

from gridtrace.jobs import common, proximity
from gridtrace.operators.traps import place_traps

CASES = "id BIGINT, tile_x INT, tile_y INT"


def one_at_a_time(cases, distance):
    tiles, left, rows, total = {(x, y) for _, x, y in cases}, list(cases), [], 0
    while left:
        reached = lambda t: [c for c in left if abs(c[1] - t[0]) <= distance and abs(c[2] - t[1]) <= distance]
        best = min(tiles, key=lambda t: (-len(reached(t)), t))
        gain = reached(best)
        total += len(gain)
        rows.append((len(rows) + 1, *best, len(gain), total))
        left = [c for c in left if c not in gain]
    return rows


@pytest.mark.parametrize("distance,spread,number", [(0, 6, 60), (3, 40, 150), (10, 100, 120), (10, 30, 80)])
def test_equals_placing_one_at_a_time(spark, distance, spread, number):
    draw = random.Random(spread)
    cases = [(i, draw.randrange(-5, spread), draw.randrange(spread)) for i in range(number)]
    got = place_traps(spark.createDataFrame([*cases, (999, None, 1)], CASES), distance)
    assert got.columns == ["trap", "tile_x", "tile_y", "cases", "total_cases"]
    assert sorted(map(tuple, got.collect())) == one_at_a_time(cases, distance)


def test_a_crowd_takes_one_trap_and_no_cases_none(spark):
    crowd = spark.range(5000).selectExpr("id", "CAST(7 AS INT) AS tile_x", "CAST(id % 2 AS INT) AS tile_y")
    assert [tuple(r) for r in place_traps(crowd).collect()] == [(1, 7, 0, 5000, 5000)]
    assert place_traps(crowd.limit(0)).count() == 0


def test_every_active_case_is_reached(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = proximity.place_traps(spark, folder).orderBy("trap").collect()
    assert rows[-1].total_cases == sum(r.cases for r in proximity.outbreak_clusters(spark, folder).collect())
    assert [r.trap for r in rows] == list(range(1, len(rows) + 1)) and common.PARAMS.distance == 10
