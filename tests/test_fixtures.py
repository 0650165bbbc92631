"""Small hand-built inputs with known answers: tiling, zones, infection, outcomes."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from gridtrace.functions.draws import keyed_uniform
from gridtrace.functions.geo import tile_step_degrees
from gridtrace.jobs import common
from gridtrace.operators import reports
from gridtrace.operators.cases import active_cases, is_active, refresh_positions, status_at
from gridtrace.operators.grid import assign_tiles, buffer_tiles, to_entities
from gridtrace.operators.outcomes import assign_outcomes
from gridtrace.operators.proximity import infection_zones
from gridtrace.plans.update import OutbreakParams, new_cases
from gridtrace.session import fresh_dir

UTC = dt.timezone.utc
ENTITY_DDL = (
    "id BIGINT, latitude DOUBLE, longitude DOUBLE, tile_x INT, tile_y INT, "
    "infectedDate TIMESTAMP, deadDate TIMESTAMP, recoveredDate TIMESTAMP"
)


def t(*args):
    return dt.datetime(*args, tzinfo=UTC)


def test_tile_step_for_one_metre():
    assert tile_step_degrees(1) == pytest.approx(8.983152841195216e-06, rel=0, abs=1e-21)
    with pytest.raises(ValueError):
        tile_step_degrees(0)


def test_tiles_floor_from_the_table_minimum(spark):
    rows = spark.createDataFrame([(1, 33.13, -66.155), (2, 33.14, -66.14)], "id BIGINT, latitude DOUBLE, longitude DOUBLE")
    got = {r.id: (r.tile_x, r.tile_y) for r in assign_tiles(rows, 1.0).collect()}
    # The quotients are 1113.19 and 1669.79; tiles floor them.
    assert got == {1: (0, 0), 2: (1113, 1669)}


def test_tiles_with_a_pinned_origin_and_null_coordinates(spark):
    rows = spark.createDataFrame([(1, 33.13, -66.155), (2, None, -66.14)], "id BIGINT, latitude DOUBLE, longitude DOUBLE")
    got = {r.id: (r.tile_x, r.tile_y) for r in assign_tiles(rows, 1.0, origin=(33.12, -66.16)).collect()}
    assert got[1] == (1113, 556)
    assert got[2][0] is None


def test_to_entities_stamps_one_time_and_clears_end_dates(spark):
    stamp = t(2020, 7, 13, 14)
    rows = spark.createDataFrame(
        [(1, 33.13, -66.155, 0, 0, None, t(2020, 1, 1), t(2020, 1, 2)), (2, 33.14, -66.14, 1113, 1669, None, None, None)],
        ENTITY_DDL,
    )
    out = to_entities(rows, stamp).collect()
    assert {r.infectedDate.replace(tzinfo=UTC) for r in out} == {stamp}
    assert all(r.deadDate is None and r.recoveredDate is None for r in out)


def _zone_cases(spark, with_third: bool):
    rows = [
        (1, 33.13, -66.155, 0, 0, t(2020, 7, 13, 14), None, t(2020, 7, 28, 14)),
        (2, 33.14, -66.14, 1113, 1670, t(2020, 7, 13, 14), None, t(2020, 7, 28, 14)),
    ]
    if with_third:
        rows.append((3, 33.139, -66.149, 1100, 1300, t(2020, 7, 13, 14), None, t(2020, 6, 28, 14)))
    return spark.createDataFrame(rows, ENTITY_DDL)


@pytest.mark.parametrize("with_third", [False, True])
def test_zones_around_active_cases(spark, with_third):
    zones = infection_zones(_zone_cases(spark, with_third), 4, t(2020, 7, 20))
    got = sorted(tuple(r) for r in zones.collect())
    assert got == [(-4, 4, -4, 4), (1109, 1117, 1666, 1674)]


def test_end_date_equal_to_as_of_is_still_active(spark):
    as_of = t(2026, 5, 4)
    rows = spark.createDataFrame(
        [
            (1, None, as_of, None),
            (2, None, None, as_of),
            (3, None, as_of - dt.timedelta(microseconds=1), None),
            (4, None, None, None),
        ],
        "id BIGINT, infectedDate TIMESTAMP, deadDate TIMESTAMP, recoveredDate TIMESTAMP",
    )
    assert sorted(r.id for r in active_cases(rows, as_of).collect()) == [1, 2, 4]
    flags = {r.id: r.a for r in rows.select("id", is_active(as_of).alias("a")).collect()}
    assert flags == {1: True, 2: True, 3: False, 4: True}


def test_status_prefers_the_earlier_end(spark):
    as_of = t(2026, 5, 8)
    rows = spark.createDataFrame(
        [
            (1, t(2026, 5, 1), t(2026, 5, 3), None),  # dead
            (2, t(2026, 5, 1), None, t(2026, 5, 3)),  # recovered
            (3, t(2026, 5, 1), t(2026, 5, 5), t(2026, 5, 3)),  # recovered first
            (4, t(2026, 5, 1), t(2026, 5, 3), t(2026, 5, 5)),  # died first
            (5, t(2026, 5, 1), t(2026, 5, 9), None),  # active
        ],
        "id BIGINT, infectedDate TIMESTAMP, deadDate TIMESTAMP, recoveredDate TIMESTAMP",
    )
    got = {r.id: r.s for r in rows.select("id", status_at(as_of).alias("s")).collect()}
    assert got == {1: "dead", 2: "recovered", 3: "recovered", 4: "dead", 5: "active"}


def test_keyed_draws_match_md5_and_listed_values(spark):
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,)], "id BIGINT")
    got = {r.id: (r.g, r.f) for r in ids.select("id", keyed_uniform("id", "gate:0", 3).alias("g"), keyed_uniform("id", "fate", 3).alias("f")).collect()}

    def u(tag, i):
        h = int(hashlib.md5(f"3:{tag}:{i}".encode()).hexdigest()[:13], 16)
        return (h + 0.5) / 2**52

    for i in range(1, 5):
        assert got[i] == (u("gate:0", i), u("fate", i))
    assert got[1][0] == 0.10713659348503757
    assert got[2] == (0.33576424328649923, 0.08800112250026249)
    assert got[3][0] == 0.9003749007406409
    assert got[4] == (0.2522193380026997, 0.7172491237520381)


def _t5(spark):
    now = t(2026, 5, 4)
    rows = [
        (1, 33.13, -66.155, 0, 0, None, None, None),
        (2, 33.14, -66.1450005, 1113, 1665, None, None, None),
        (3, 33.14, -66.1450008, 1113, 1663, None, None, None),
        (4, 33.14, -66.14, 1113, 1670, now, None, None),
    ]
    df = spark.createDataFrame(rows, ENTITY_DDL)
    return df.filter("id < 4"), df.filter("id = 4"), now


@pytest.mark.parametrize("p,expected", [(0.5, [2]), (1.0, [2, 3]), (0.0, [])])
def test_new_cases_need_the_draw_and_a_zone(spark, p, expected):
    susceptible, cases, now = _t5(spark)
    params = OutbreakParams(distance=10, p=p, seed=3)
    got = new_cases(susceptible, cases, now, 0, params).collect()
    assert sorted(r.id for r in got) == expected
    for r in got:
        assert r.infectedDate.replace(tzinfo=UTC) == now
        assert (r.deadDate is None) != (r.recoveredDate is None)


@pytest.mark.parametrize("p_death,dead", [(0.05, []), (0.1, [2])])
def test_outcomes_draw_exactly_one_later_end_date(spark, p_death, dead):
    inf = t(2020, 7, 13, 14)
    rows = spark.createDataFrame([(i, 0.0, 0.0, 0, 0, inf, None, None) for i in range(1, 5)], ENTITY_DDL)
    out = assign_outcomes(rows, p_death, 3).collect()
    assert sorted(r.id for r in out if r.deadDate is not None) == dead
    for r in out:
        assert (r.deadDate is None) != (r.recoveredDate is None)
        end = (r.deadDate or r.recoveredDate).replace(tzinfo=UTC)
        assert end > inf
        assert end.microsecond == 0


def test_outcomes_of_a_null_infection_are_null(spark):
    rows = spark.createDataFrame([(1, 0.0, 0.0, 0, 0, None, t(2020, 1, 1), None)], ENTITY_DDL)
    r = assign_outcomes(rows, 1.0, 3).first()
    assert r.deadDate is None and r.recoveredDate is None


def test_buffer_is_not_clipped(spark):
    rows = spark.createDataFrame([(1, 0, 0)], "id BIGINT, tile_x INT, tile_y INT")
    assert tuple(buffer_tiles(rows, 3).select("x_min", "x_max", "y_min", "y_max").first()) == (-3, 3, -3, 3)
    with pytest.raises(ValueError):
        buffer_tiles(rows, -1)


def test_refresh_keeps_missing_cases_only_when_asked(spark):
    cases = spark.createDataFrame([(1, t(2026, 5, 1), None, None), (2, t(2026, 5, 1), None, None)],
                                  "id BIGINT, infectedDate TIMESTAMP, deadDate TIMESTAMP, recoveredDate TIMESTAMP")
    ents = spark.createDataFrame([(1, 10.0, 10.0, 5, 6, None, None, None)], ENTITY_DDL)
    assert [r.id for r in refresh_positions(cases, ents).collect()] == [1]
    kept = {r.id: r.tile_x for r in refresh_positions(cases, ents, keep_missing=True).collect()}
    assert kept == {1: 5, 2: None}


def test_parameters_are_checked():
    with pytest.raises(ValueError):
        OutbreakParams(p=1.5)
    with pytest.raises(ValueError):
        OutbreakParams(distance=-1)
    with pytest.raises(ValueError):
        OutbreakParams(tile_m=0)


def test_gamma_draws_have_the_model_moments(spark):
    from gridtrace.operators.outcomes import gamma_durations

    d = gamma_durations(spark.range(0, 40000), 3).agg(
        F.avg("death_days").alias("dm"), F.var_pop("death_days").alias("dv"),
        F.avg("recovery_days").alias("rm"), F.var_pop("recovery_days").alias("rv"),
        F.min("death_days").alias("dmin"), F.min("recovery_days").alias("rmin"),
    ).first()
    assert d.dm == pytest.approx(18.0, rel=0.01)
    assert d.dv == pytest.approx(18.0, rel=0.05)
    assert d.rm == pytest.approx(25.8, rel=0.01)
    assert d.rv == pytest.approx(30.96, rel=0.05)
    assert d.dmin > 0 and d.rmin > 0


def test_hot_tile_streaks_by_hand(spark):
    """Tile (1, 1) leads in snapshots 0, 1 and 3; (2, 2) ties with it in 1 and leads in 2; top 1."""
    cases = {(0, 1): 2, (0, 2): 1, (1, 1): 3, (1, 2): 3, (2, 1): 1, (2, 2): 2, (3, 1): 1}
    rows = [(s, tile, tile) for (s, tile), n in cases.items() for _ in range(n)]
    placed = spark.createDataFrame(rows, "snapshot int, tile_x int, tile_y int")
    assert sorted(map(tuple, reports.hot_tile_streaks(placed, top=1).collect())) == [(1, 1, 0, 1, 2), (2, 2, 1, 2, 2)]


def test_clean_table_has_few_files_per_snapshot(spark, data_root, monkeypatch):
    monkeypatch.setattr(common, "stable_dir", lambda spark, name, *key: fresh_dir(spark, name))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        files = common.clean(spark, f"{data_root}/sf0.001").inputFiles()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert 16 <= len(files) <= 32
