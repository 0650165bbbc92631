"""Survival shares worked out by hand; adaptive maps, visitors and reach against plain searches."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from gridtrace import schemas
from gridtrace.jobs import areas
from gridtrace.operators import maps, reach, survival, visitors
from tests.conftest import duck_for

START = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)


def test_unfinished_cases_count_while_they_are_followed(spark):
    case = lambda i, infected, dead=None, recovered=None: (i, *(None if d is None else START + d * DAY for d in (infected, dead, recovered)))
    cases = [
        case(1, 0, dead=1.5), case(2, 0, recovered=1), case(3, 1.5), case(4, 0, dead=3.9), case(5, 0.5),
        case(6, 0, recovered=9),  # not over yet
        case(7, 4), case(8, None), case(9, 2, dead=1), case(10, 0, dead=1, recovered=2),  # too late, or breaking a rule
    ]
    got = survival.fatality_by_day(spark.createDataFrame(cases, schemas.CASE_STATE), START + 4 * DAY).orderBy("day").collect()
    # Lengths: 1 (died), 1 (recovered), 2, 3 (died), 3, 4. On day 1 two of six end, on day 3 one of three.
    assert [tuple(r)[:4] for r in got] == [(0, 6, 0, 0), (1, 6, 1, 1), (2, 4, 0, 0), (3, 3, 1, 0), (4, 1, 0, 0)]
    assert [r.still_sick for r in got] == pytest.approx([1, 2 / 3, 2 / 3, 4 / 9, 4 / 9])
    assert [r.died for r in got] == pytest.approx([0, 1 / 6, 1 / 6, 7 / 18, 7 / 18])
    assert [r.still_sick + r.died + r.recovered for r in got] == pytest.approx([1] * 5)
    assert survival.fatality_by_day(spark.createDataFrame([], schemas.CASE_STATE), START).count() == 0


def test_squares_split_until_few_entities_or_one_tile(spark):
    draw = random.Random(2)
    tiles = [(draw.randrange(100), int(draw.triangular(0, 70, 5))) for _ in range(300)] + [(40, 41)] * 50 + [(0, 0)]
    entities = [(i, *tile) for i, tile in enumerate(tiles)]

    def split(x, y, side):
        inside = [i for i, a, b in entities if x <= a < x + side and y <= b < y + side]
        if len(inside) > 7 and side > 1:
            half = side // 2
            return [row for dx in (0, half) for dy in (0, half) for row in split(x + dx, y + dy, half)]
        cases = sum(i % 3 == 0 for i in inside)
        return [(x, y, side, len(inside), cases, cases / len(inside))] if inside else []

    rows = spark.createDataFrame([*entities, (999, None, None)], "id BIGINT, tile_x INT, tile_y INT")
    cases = spark.createDataFrame([(i,) for i in range(0, 2000, 3)] * 2, "id BIGINT")
    assert sorted(map(tuple, maps.adaptive_case_map(rows, cases, most=7).collect())) == sorted(split(0, 0, 128))
    # A crowd on one tile, and a map that needs no split.
    assert list(map(tuple, maps.adaptive_case_map(rows.filter("tile_x = 40 AND tile_y = 41"), cases, most=7).select("x_min", "y_min", "side").collect())) == [(40, 41, 1)]
    assert [r.side for r in maps.adaptive_case_map(rows, cases, most=1000).collect()] == [128]
    assert maps.adaptive_case_map(rows.limit(0), cases).count() == 0


def test_visitors_are_near_the_exact_number(spark, data_root):
    folder = f"{data_root}/sf0.01"
    keys = ["tile_x", "tile_y", "first_snapshot", "last_snapshot"]
    got = areas.area_visitors(spark, folder).toPandas().set_index(keys).visitors
    exact = duck_for(folder).execute(areas.VISITORS_EXACT_SQL).df().set_index(keys).visitors
    assert len(got) == len(exact) and set(got.index) == set(exact.index)
    exact = exact.reindex(got.index)
    off = (got - exact).abs()
    assert (off <= (exact * 0.05).clip(lower=1)).all()


def test_a_new_snapshot_is_added_once_and_rereads_nothing(spark):
    root = tempfile.mkdtemp(prefix="gridtrace-visitors-")
    seen = spark.createDataFrame([(1, 0, 5, 5), (2, 0, 5, 5), (1, 1, 5, 5), (3, 1, 5, 5)], "id BIGINT, snapshot INT, tile_x INT, tile_y INT")
    periods = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (2, 5)], "first_snapshot INT, last_snapshot INT")
    visitors.add_snapshots(seen.filter("snapshot = 0"), root)
    visitors.add_snapshots(seen.filter("snapshot = 1"), root)
    visitors.add_snapshots(seen.withColumn("id", seen.id + 100), root)  # both are known already
    got = visitors.visitors(visitors.summaries(spark, root), periods)
    assert sorted(tuple(r)[2:] for r in got.collect()) == [(0, 0, 2), (0, 1, 3), (1, 1, 2)]


def test_an_infection_passes_one_contact_per_snapshot(spark):
    draw = random.Random(9)
    places = [(k, i, draw.randrange(60), draw.randrange(60)) for k in range(4) for i in range(150) if draw.random() < 0.8]
    seeds = list(range(0, 150, 2))

    expected = {}
    for seed in seeds:
        carriers, sizes = {seed}, []
        for k in range(4):
            here = {i: (x, y) for step, i, x, y in places if step == k}
            near = lambda i, j: all(abs(a - b) <= 3 for a, b in zip(here[i], here[j], strict=True))
            carriers = carriers | {j for j in here if any(i in here and near(i, j) for i in carriers)}
            sizes.append(len(carriers) - 1)
        grew = [k for k, size in enumerate(sizes) if size > ([0, *sizes])[k]]
        expected[seed] = (sizes[0], sizes[-1], max(grew, default=None))

    tiled = spark.createDataFrame(places, "snapshot INT, id BIGINT, tile_x INT, tile_y INT")
    got = reach.seed_reach(tiled, spark.createDataFrame([(i,) for i in [*seeds, 0, None]], "id BIGINT"), steps=4, distance=3)
    assert {r.id: (r.direct, r.reached, r.last_snapshot) for r in got.collect()} == expected


def test_reach_crosses_the_borders_of_cells_and_far_seeds_are_followed_apart(spark):
    # A row of entities over several cells, each in touch with the next one only; another far away.
    places = [(k, i, 5 * i - 200, -130 + i % 2) for k in range(3) for i in range(80)] + [(0, 99, 9_000, 9_000)]
    tiled = spark.createDataFrame(places, "snapshot INT, id BIGINT, tile_x INT, tile_y INT")
    seeds = spark.createDataFrame([(0,), (40,), (99,), (1_000,)], "id BIGINT")
    got = reach.seed_reach(tiled, seeds, steps=3, distance=5)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 3, 2), (40, 2, 6, 2), (99, 0, 0, None), (1_000, 0, 0, None)]
    groups = {r.id: r.group for r in reach._numbered(seeds, tiled.filter("snapshot = 0")).collect()}
    assert len({groups[i] for i in (0, 40, 99)}) == 3
