"""The range joins against brute force on small random grids with edge cases.

Points are placed on zone edges, corners, one tile outside, inside several
zones, at negative tiles and on crowded tiles; every operator must give
exactly the pairs or counts a plain double loop gives.
"""

from __future__ import annotations

import random

import pytest

from gridtrace.operators.proximity import (
    area_at_risk,
    case_contacts,
    contact_pairs,
    exposed_entities,
    exposure_counts,
    nearest_active_case,
    nearest_candidates,
    points_in_zones,
)

PTS = "id BIGINT, tile_x INT, tile_y INT"


def _world(seed: int, distance: int):
    rnd = random.Random(seed)
    cases = [(1000 + i, rnd.randint(-30, 60), rnd.randint(-30, 60)) for i in range(12)]
    cases.append((2000, cases[0][1], cases[0][2]))  # two cases on one tile
    points = []
    pid = 0
    for _, cx, cy in cases[:4]:
        for dx, dy in [(distance, distance), (-distance, distance), (distance + 1, 0), (0, -distance - 1), (0, 0)]:
            points.append((pid, cx + dx, cy + dy))
            pid += 1
    for _ in range(150):
        points.append((pid, rnd.randint(-45, 75), rnd.randint(-45, 75)))
        pid += 1
    for _ in range(6):  # a crowded tile
        points.append((pid, 5, 5))
        pid += 1
    return points, cases


def _zones(cases, d):
    return sorted({(x - d, x + d, y - d, y + d) for _, x, y in cases})


@pytest.mark.parametrize("seed,distance", [(1, 10), (2, 3), (3, 0)])
def test_points_in_zones_and_exposure(spark, seed, distance):
    points, cases = _world(seed, distance)
    zones = _zones(cases, distance)
    pdf = spark.createDataFrame(points, PTS)
    zdf = spark.createDataFrame(zones, "x_min INT, x_max INT, y_min INT, y_max INT")
    want_pairs = sorted(
        (i, x, y, *z) for i, x, y in points for z in zones if z[0] <= x <= z[1] and z[2] <= y <= z[3]
    )
    got_pairs = sorted(tuple(r) for r in points_in_zones(pdf, zdf, distance).collect())
    assert got_pairs == want_pairs
    want_ids = sorted({p[0] for p in want_pairs})
    assert sorted(r.id for r in exposed_entities(pdf, zdf, distance).collect()) == want_ids
    counts = {}
    for p in want_pairs:
        counts[p[0]] = counts.get(p[0], 0) + 1
    got_counts = {r.id: r.zones for r in exposure_counts(pdf, zdf, distance).collect()}
    assert got_counts == counts


@pytest.mark.parametrize("seed,distance", [(6, 10), (7, 1)])
def test_exposure_within_groups(spark, seed, distance):
    """With a group column, a point only counts zones of its own group."""
    rows, zone_rows = [], []
    for step in range(3):
        points, cases = _world(seed + step, distance)
        rows += [(step, i, x, y) for i, x, y in points]
        zone_rows += [(step, *z) for z in _zones(cases[: 4 + step], distance)]
    pdf = spark.createDataFrame(rows, "step INT, " + PTS)
    zdf = spark.createDataFrame(zone_rows, "step INT, x_min INT, x_max INT, y_min INT, y_max INT")
    want = sorted(
        {
            (s, i)
            for s, i, x, y in rows
            for zs, x0, x1, y0, y1 in zone_rows
            if zs == s and x0 <= x <= x1 and y0 <= y <= y1
        }
    )
    got = sorted((r.step, r.id) for r in exposed_entities(pdf, zdf, distance, by=["step"]).collect())
    assert got == want


@pytest.mark.parametrize("seed,distance", [(4, 10), (5, 2)])
def test_case_contacts(spark, seed, distance):
    points, cases = _world(seed, distance)
    pdf = spark.createDataFrame(points, PTS)
    cdf = spark.createDataFrame(cases, PTS)
    want = {
        cid: sum(1 for _, x, y in points if abs(x - cx) <= distance and abs(y - cy) <= distance)
        for cid, cx, cy in cases
    }
    got = {r.id: r.contacts for r in case_contacts(cdf, pdf, distance).collect()}
    assert got == want


@pytest.mark.parametrize("seed,distance", [(6, 1), (7, 2), (8, 0)])
def test_contact_pairs(spark, seed, distance):
    points, _ = _world(seed, 3)
    pdf = spark.createDataFrame(points, PTS)
    by_id = {i: (x, y) for i, x, y in points}
    want = sorted(
        (a, b, by_id[b][0] - by_id[a][0], by_id[b][1] - by_id[a][1])
        for a in by_id
        for b in by_id
        if a < b and abs(by_id[a][0] - by_id[b][0]) <= distance and abs(by_id[a][1] - by_id[b][1]) <= distance
    )
    got = sorted(tuple(r) for r in contact_pairs(pdf, distance).collect())
    assert got == want


def test_contact_pairs_of_a_tile_cut_into_blocks(spark):
    points = [(i, 3, 3) for i in range(3000)] + [(5000 + i, 4, 2) for i in range(5)]
    pairs = contact_pairs(spark.createDataFrame(points, PTS), 1, block_entities=500)
    want = 3000 * 2999 // 2 + 3000 * 5 + 10
    assert pairs.count() == want
    assert pairs.distinct().count() == want
    assert pairs.filter("id_a >= id_b").isEmpty()
    assert {tuple(r) for r in pairs.filter("id_b >= 5000 AND id_a < 5000").select("dx", "dy").distinct().collect()} == {(1, -1)}


@pytest.mark.parametrize("seed,growth", [(9, 4), (10, 2), (11, 8), (12, 3)])
def test_nearest_active_case(spark, seed, growth):
    points, cases = _world(seed, 5)
    points.append((99999, 5000, -4000))  # far from everything
    pdf = spark.createDataFrame(points, PTS)
    cdf = spark.createDataFrame(cases, PTS)

    def best(x, y):
        return min((max(abs(x - cx), abs(y - cy)), cid) for cid, cx, cy in cases)

    want = {i: best(x, y) for i, x, y in points}
    got = {r.id: (r.tile_distance, r.nearest_case_id) for r in nearest_active_case(pdf, cdf, growth).collect()}
    assert got == want


def test_nearest_active_case_with_all_cases_in_one_corner(spark):
    rnd = random.Random(21)
    cases = [(100_000 + i * 90 + j, i, j) for i in range(90) for j in range(90)]
    points = [(k, rnd.randint(0, 4000), rnd.randint(0, 4000)) for k in range(400)]
    points += [(1000 + k, rnd.randint(-5, 95), rnd.randint(-5, 95)) for k in range(60)]
    pdf = spark.createDataFrame(points, PTS)
    cdf = spark.createDataFrame(cases, PTS)

    def best(x, y):
        return min((max(abs(x - cx), abs(y - cy)), cid) for cid, cx, cy in cases)

    want = {i: best(x, y) for i, x, y in points}
    got = {r.id: (r.tile_distance, r.nearest_case_id) for r in nearest_active_case(pdf, cdf).collect()}
    assert got == want
    # Most tiles are far away; they meet the near edge of the cluster only.
    tiles = pdf.selectExpr("tile_x + 5 AS _tx", "tile_y + 5 AS _ty").distinct()
    compared = nearest_candidates(tiles, cdf.selectExpr("tile_x + 5 AS _qx", "tile_y + 5 AS _qy"), 4005).count()
    assert compared < tiles.count() * len(cases) / 10


def test_nearest_active_case_without_cases(spark):
    pdf = spark.createDataFrame([(1, 0, 0)], PTS)
    cdf = spark.createDataFrame([], PTS)
    r = nearest_active_case(pdf, cdf).first()
    assert r.nearest_case_id is None and r.tile_distance is None


@pytest.mark.parametrize("seed,distance", [(11, 10), (12, 4), (13, 0)])
def test_area_at_risk(spark, seed, distance):
    points, cases = _world(seed, distance)
    zones = _zones(cases, distance)
    covered = {(x, y) for z in zones for x in range(z[0], z[1] + 1) for y in range(z[2], z[3] + 1)}
    occupied = {(x, y) for _, x, y in points} & covered
    zdf = spark.createDataFrame(zones, "x_min INT, x_max INT, y_min INT, y_max INT")
    edf = spark.createDataFrame(points, PTS)
    r = area_at_risk(zdf, edf, distance).first()
    assert (r.zones, r.covered_tiles, r.occupied_tiles) == (len(zones), len(covered), len(occupied))


def test_area_at_risk_without_zones(spark):
    zdf = spark.createDataFrame([], "x_min INT, x_max INT, y_min INT, y_max INT")
    edf = spark.createDataFrame([(1, 0, 0)], PTS)
    assert tuple(area_at_risk(zdf, edf, 10).first()) == (0, 0, 0)
