"""Approximate reports within their stated error, and streamed infections
checked case by case against the rules that made them."""

from __future__ import annotations

import hashlib
import math
import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from gridtrace.functions.geo import tile_step_degrees
from gridtrace.jobs import common, history, outbreak
from gridtrace.operators.grid import assign_tiles
from gridtrace.streaming import cases as stream_cases
from tests.conftest import duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_infected_tile_counts_within_five_percent(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = {r.snapshot: r.infected_tiles for r in outbreak.approx_infected_tile_count(spark, root).collect()}
    exact = dict(duck_for(root).execute(outbreak.INFECTED_TILE_COUNT_EXACT_SQL).fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duration_quantiles_within_one_point_of_rank(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    con = duck_for(root)
    values = {}
    for outcome, days in con.execute(
        history.DURATION_QUANTILES_EXACT_SQL.split("SELECT outcome, count(*)")[0] + "SELECT outcome, days FROM dur"
    ).fetchall():
        values.setdefault(outcome, []).append(days)
    rows = history.approx_duration_quantiles(spark, root).collect()
    assert {r.outcome for r in rows} == set(values)
    for r in rows:
        v = sorted(values[r.outcome])
        assert r.cases == len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = v[max(0, math.ceil((q - 0.01) * len(v)) - 1)]
            hi = v[min(len(v) - 1, math.ceil((q + 0.01) * len(v)) - 1)]
            assert lo <= got <= hi


def _u(tag, i, seed=3):
    return (int(hashlib.md5(f"{seed}:{tag}:{i}".encode()).hexdigest()[:13], 16) + 0.5) / 2**52


def _valid(p):
    lat, lon = p["latitude"], p["longitude"]
    return (
        p["id"] is not None and p["snapshot"] is not None and p["observed_at"] is not None
        and lat is not None and lon is not None and math.isfinite(lat) and math.isfinite(lon)
        and abs(lat) <= 90 and abs(lon) <= 180 and not (lat == 0 and lon == 0)
    )


def test_streamed_infections_follow_the_rules(spark, data_root):
    root = f"{data_root}/sf0.001"
    work = tempfile.mkdtemp(prefix="gridtrace-infect-")
    folder = f"{work}/in"
    os.makedirs(folder)
    table = pq.read_table(f"{root}/rat_positions.parquet")
    rows = table.to_pylist()
    snaps = [0, 1, 2, 3]
    # One file per snapshot with increasing modification times, so batch b
    # carries snapshot b's pings.
    for b, s in enumerate(snaps):
        part = [p for p in rows if p["snapshot"] == s]
        path = f"{folder}/part-{s:02d}.parquet"
        pq.write_table(pa.Table.from_pylist(part, schema=table.schema), path)
        os.utime(path, (1_700_000_000 + 100 * b, 1_700_000_000 + 100 * b))
    initial = {r.id: r for r in common.cases(spark, root).collect()}
    origin = (9.9, 9.9)
    final = stream_cases.infect_from_pings(
        spark, folder, common.cases(spark, root), f"{work}/run", origin, common.PARAMS, 1
    )
    got = {r.id: r for r in final.collect()}
    assert len(got) == final.count()

    step = tile_step_degrees(1.0)
    known = dict(initial)
    for b, s in enumerate(snaps):
        pings = [p for p in rows if p["snapshot"] == s and _valid(p)]
        latest = {}
        for p in pings:
            key = (p["observed_at"], -p["latitude"], -p["longitude"])
            if p["id"] not in latest or key > latest[p["id"]][0]:
                latest[p["id"]] = (key, p)
        # Spark returns UTC wall-clock times without a zone; compare alike.
        as_of = max(p["observed_at"] for p in pings).replace(microsecond=0, tzinfo=None)
        tiles = {
            i: (math.floor((p["latitude"] - origin[0]) / step), math.floor((p["longitude"] - origin[1]) / step))
            for i, (_, p) in latest.items()
        }

        def active(c):
            return all(e is None or e >= as_of for e in (c.deadDate, c.recoveredDate))

        sources = [tiles[i] for i, c in known.items() if i in tiles and active(c)]
        expected = {
            i
            for i, (x, y) in tiles.items()
            if i not in known
            and _u(f"gate:{b}", i) <= 0.25
            and any(abs(x - cx) <= 10 and abs(y - cy) <= 10 for cx, cy in sources)
        }
        made = {i for i, r in got.items() if i not in known and r.infectedDate == as_of}
        assert made == expected, (b, sorted(made ^ expected)[:5])
        for i in made:
            r = got[i]
            assert (r.deadDate is None) != (r.recoveredDate is None)
            known[i] = r
    assert set(got) == set(known)


def test_streamed_infections_do_not_depend_on_batches(spark, data_root):
    """One file, one file per snapshot and shuffled files infect the same entities at the same times."""
    table = pq.read_table(f"{data_root}/sf0.001/rat_positions.parquet")
    table = table.filter(pc.less(table["snapshot"], 3))
    order = np.random.default_rng(1).permutation(len(table))
    cuts = {
        "one": [table],
        "snapshots": [table.filter(pc.equal(table["snapshot"], s)) for s in (0, 1, 2)],
        "shuffled": [table.take(part) for part in np.array_split(order, 2)],
    }
    found = {}
    for name, parts in cuts.items():
        work = tempfile.mkdtemp(prefix="gridtrace-batches-")
        os.makedirs(f"{work}/in")
        for k, part in enumerate(parts):
            pq.write_table(part, f"{work}/in/part-{k}.parquet")
            os.utime(f"{work}/in/part-{k}.parquet", (1_700_000_000 + k, 1_700_000_000 + k))
        cases = common.cases(spark, f"{data_root}/sf0.001")
        final = stream_cases.infect_from_pings(spark, f"{work}/in", cases, f"{work}/run", stream_cases.ORIGIN, common.PARAMS, 1)
        found[name] = sorted(map(str, final.collect()))
    assert found["one"] == found["snapshots"] == found["shuffled"]


def test_non_finite_coordinates_have_no_tile(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, 10.0, 10.0), (2, 10.0001, 10.0), (3, nan, 10.0), (4, -inf, 10.0), (5, 10.0, inf), (6, None, 10.0)]
    tiles = assign_tiles(spark.createDataFrame(rows, "id long, latitude double, longitude double"), 1.0).collect()
    assert {r.id: (r.tile_x, r.tile_y) for r in tiles} == {1: (0, 0), 2: (11, 0), 3: (None, 0), 4: (None, 0), 5: (0, None), 6: (None, 0)}
