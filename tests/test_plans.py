"""The physical plans are the ones intended for large inputs.

No Python evaluation anywhere; the zone range join is an equi-join on cells
(never a nested loop or cartesian product of points and zones); the snapshot
filter reaches the Parquet scan and unused columns are not read.
"""

from __future__ import annotations

import re

import pytest

from gridtrace.jobs import cases, grid, history, ingest, movement, outbreak, proximity
from gridtrace.operators.cases import lookup_seeds, refresh_positions, susceptible_entities
from gridtrace.operators.proximity import exposed_entities, nearest_within
from gridtrace.plans import chains, update
from gridtrace.sources import store
from gridtrace.sources.positions import clean_positions

JOBS = [
    ingest.quarantine_positions,
    ingest.late_pings,
    grid.snapshot_entities,
    grid.gamma_durations,
    grid.scatter_points,
    cases.initial_cases,
    cases.cases_per_district,
    proximity.points_in_zones,
    proximity.exposed_entities,
    proximity.case_contacts,
    proximity.contact_pairs,
    proximity.area_at_risk,
    outbreak.new_cases,
    outbreak.cases_per_tile_after_update,
    outbreak.tile_attack_rate,
    history.sir_daily_curve,
    history.incidence_history_12h,
    movement.entity_moves,
    movement.snapshot_coverage,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_the_plan(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("job", [proximity.points_in_zones, proximity.exposed_entities, outbreak.new_cases])
def test_zone_join_is_an_equi_join_on_cells(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan
    assert any(f"{j} [_pcx" in plan for j in ("SortMergeJoin", "BroadcastHashJoin", "ShuffledHashJoin"))
    for line in plan.splitlines():
        if "BroadcastNestedLoopJoin" in line:
            # Only the one-row grid origin may be joined without keys.
            assert "Cross" in line


def test_snapshot_filter_and_pruning_reach_the_scan(spark, data_root):
    """One snapshot's entities read one partition of the clean table, and only coordinates."""
    df = grid.snapshot_entities(spark, f"{data_root}/sf0.001")
    text = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    parts = [line for line in text.splitlines() if line.startswith("PartitionFilters")]
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert parts and all(re.search(r"\(snapshot#\d+ = 0\)", line) for line in parts)
    assert "Exchange hashpartitioning" not in text
    unused = ("observed_at", "received_at", "colony", "source", "device_tag")
    assert schemas and all(not any(c in line for c in unused) for line in schemas)


def test_pings_are_sorted_once_after_they_are_dealt_out(spark):
    raw = spark.range(20).selectExpr(
        "id % 7 AS id", "1 AS snapshot", "current_timestamp() AS observed_at", "current_timestamp() AS received_at",
        "10.0D AS latitude", "10.0D AS longitude", "'a' AS colony", "'collar' AS source",
    )
    plan = _plan(clean_positions(raw))
    assert "SortAggregate" not in plan
    assert re.findall(r"(?:\+- |:- )(Sort|Exchange) ", plan) == ["Sort", "Exchange"]


def test_tables_that_grow_with_the_outbreak_are_not_broadcast(spark):
    entities = spark.range(20).selectExpr("id", "10.0D AS latitude", "10.0D AS longitude", "int(id) AS tile_x", "int(id) AS tile_y")
    cases = spark.range(5).selectExpr("id", *(f"timestamp(null) AS {c}" for c in ("infectedDate", "deadDate", "recoveredDate")))
    zones = spark.range(5).selectExpr("int(id) AS x_min", "int(id) AS x_max", "int(id) AS y_min", "int(id) AS y_max")
    joined = [refresh_positions(cases, entities), susceptible_entities(entities, cases), lookup_seeds(cases, entities), exposed_entities(entities, zones)]
    for df in joined:
        assert "Broadcast" not in _plan(df)


def test_dates_of_the_first_cases_are_drawn_for_seeds_only(spark, tmp_path, monkeypatch):
    plans, update_cases = [], update.update_cases

    def seen(entities, table, *settings):
        updated = update_cases(entities, table, *settings)
        plans.append(_plan(updated.filter("latitude IS NOT NULL")))
        return updated

    monkeypatch.setattr(update, "update_cases", seen)
    clean = spark.range(20).selectExpr("id", "0 AS snapshot", "10.0D + id / 1e5 AS latitude", "10.0D AS longitude")
    settings = update.OutbreakParams(p=1.0)
    final = update.run_updates(spark, clean, spark.range(2), str(tmp_path), "2026-05-04", 1, settings, with_reports=False)
    # A filter on dates that are still draws would make them for every entity of the snapshot.
    assert not [line for line in plans[0].splitlines() if "Filter" in line and "3:fate:" in line]
    # Zones of the seeds 0 and 1 reach up to tile 11, where entity 10 stands.
    assert final.count() == 11


def test_saved_steps_are_merged(spark, tmp_path):
    cases = spark.range(5).selectExpr("id", *(f"timestamp(null) AS {c}" for c in ("infectedDate", "deadDate", "recoveredDate")))
    store.write_case_state(cases, str(tmp_path), 0)
    saved = store.read_case_state_steps(spark, str(tmp_path), [0])
    assert "Broadcast" not in _plan(saved.filter("id > 1").select("step", "id").join(spark.range(9), "id"))


def test_chains_are_merged(spark):
    places = spark.range(5).selectExpr("id", "int(id) AS tile_x", "int(id) AS tile_y")
    infections = spark.range(3).selectExpr("id", "int(id) - 1 AS step", "nullif(id, 0) - 1 AS infector_id")
    for df in (nearest_within(places, places, 2), chains.resolve_chains(infections, 2)):
        assert "Broadcast" not in _plan(df)
