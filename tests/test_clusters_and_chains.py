"""Outbreak clusters against brute force, and transmission chains worked out by hand."""

from __future__ import annotations

import random

import pytest

from gridtrace.operators import clusters
from gridtrace.operators.proximity import nearest_within
from gridtrace.plans.chains import resolve_chains

CASES = "id BIGINT, tile_x INT, tile_y INT"


def brute_force_clusters(cases, distance):
    left, found = {i: (x, y) for i, x, y in cases if x is not None and y is not None}, []
    while left:
        group, ahead = {}, [min(left)]
        while ahead:
            i = ahead.pop()
            if i in left:
                group[i] = x, y = left.pop(i)
                ahead += [j for j, (a, b) in left.items() if abs(a - x) <= distance and abs(b - y) <= distance]
        xs, ys = zip(*group.values(), strict=True)
        found.append((min(group), len(group), min(xs), max(xs), min(ys), max(ys)))
    return sorted(found)


@pytest.mark.parametrize("distance,spread", [(0, 12), (3, 60), (10, 400), (10, 150)])
def test_clusters_equal_brute_force(spark, distance, spread):
    draw = random.Random(distance + spread)
    cases = [(i, draw.randrange(-spread, spread), draw.randrange(-spread, spread)) for i in draw.sample(range(1000), 160)]
    cases += [(2000, None, 3), (2001, 5, None)]
    got = clusters.outbreak_clusters(spark.createDataFrame(cases, CASES), distance)
    assert got.columns == ["cluster_id", "cases", "x_min", "x_max", "y_min", "y_max"]
    assert sorted(map(tuple, got.collect())) == brute_force_clusters(cases, distance)


def test_a_long_row_and_a_crowded_tile_are_one_cluster_each(spark):
    row = [(500 - i, 10 * i, -7) for i in range(100)]
    crowd = [(1000 + i, 5000, 5000) for i in range(3000)]
    got = clusters.outbreak_clusters(spark.createDataFrame([*row, *crowd], CASES), 10)
    assert sorted(map(tuple, got.collect())) == [(401, 100, 0, 990, -7, -7), (1000, 3000, 5000, 5000, 5000, 5000)]
    assert clusters.outbreak_clusters(spark.createDataFrame([], CASES)).count() == 0


def test_roots_of_links_that_repeat_and_loop(spark):
    links = [(5, 3), (3, 5), (3, 3), (9, 5), (2, 9), (7, 8), (8, 7), (6, 6)]
    got = clusters.connected_roots(spark.createDataFrame(links, "a BIGINT, b BIGINT"))
    assert sorted(map(tuple, got.collect())) == [(3, 2), (5, 2), (8, 7), (9, 2)]


def test_the_nearest_case_within_range_infects(spark):
    cases = spark.createDataFrame([(0, 9, 0, 0), (0, 4, 3, 3), (0, 5, 3, 3), (0, 1, -3, 0), (1, 2, 30, 0)], "step INT, id BIGINT, tile_x INT, tile_y INT")
    points = spark.createDataFrame([(0, 20, 0, 1), (0, 21, 0, 3), (0, 22, 14, 3), (1, 23, 25, 5), (1, 24, 0, 0)], cases.schema)
    got = {r.id: r.nearest_id for r in nearest_within(points, cases, 10, by=["step"]).collect()}
    # 21 stands three tiles from four cases; 22 is eleven tiles from the nearest one.
    assert got == {20: 9, 21: 1, 22: None, 23: 2, 24: None}


def test_chains_with_an_entity_infected_twice(spark):
    infections = [
        (1, -1, None), (2, -1, None),
        (3, 0, 1), (4, 1, 3), (5, 2, 4), (6, 3, 5), (7, 4, 6),
        (3, 4, 2),  # infected again, by the other chain
        (8, 4, 3),  # at the same step as that, so still by the first infection
        (9, 5, 3), (10, 6, 9),
    ]
    got = resolve_chains(spark.createDataFrame(infections, "id BIGINT, step INT, infector_id BIGINT"), steps=7)
    assert got.columns == ["id", "step", "infector_id", "generation", "root_id"]
    assert {(r.id, r.step): (r.generation, r.root_id) for r in got.collect()} == {
        (1, -1): (0, 1), (2, -1): (0, 2), (3, 0): (1, 1), (4, 1): (2, 1), (5, 2): (3, 1), (6, 3): (4, 1), (7, 4): (5, 1),
        (3, 4): (1, 2), (8, 4): (2, 1), (9, 5): (2, 2), (10, 6): (3, 2),
    }
