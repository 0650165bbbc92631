"""Reports and checks on a few rows each, with the expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from gridtrace import schemas
from gridtrace.operators import colonies, movement, quality, reports
from gridtrace.operators.grid import to_entities
from gridtrace.sources import store
from gridtrace.sources.cases import case_table
from gridtrace.sources.positions import clean_positions, quarantine_positions


def day(number: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2026, 5, number, hour, minute, second, tzinfo=dt.timezone.utc)


def rows(df, *columns):
    """The rows as sorted tuples, times as UTC text."""
    df = df.select(*(columns or df.columns))
    plain = [F.col(f.name).cast("string") if f.dataType.typeName() in ("timestamp", "date") else F.col(f.name) for f in df.schema]
    return sorted((tuple(r) for r in df.select(*plain).collect()), key=repr)


@pytest.fixture
def pings(spark):
    def make(*given):
        names = ["id", "snapshot", "observed_at", "received_at", "latitude", "longitude", "colony", "source"]
        full = [tuple(dict(zip(names, row, strict=True)).get(f.name) for f in schemas.RAW_POSITIONS) for row in given]
        return spark.createDataFrame(full, schemas.RAW_POSITIONS)

    return make


@pytest.fixture
def cases(spark):
    return lambda *given: spark.createDataFrame(list(given), schemas.CASE_STATE)


def test_the_latest_ping_wins_then_the_latest_received_then_the_smallest_place(pings):
    raw = pings(
        (1, 0, day(4, 1), day(4, 9), 40.0, -74.0, "Pier", "gps"),
        (1, 0, day(4, 2), None, 41.0, -74.0, "Pier", "gps"),  # latest, but never received
        (1, 0, day(4, 2), day(4, 3), 42.0, -74.0, "Pier", "gps"),
        (1, 0, day(4, 2), day(4, 3), 42.0, -75.0, " PIER ", "gps"),  # same times: smaller longitude
        (1, 1, day(4, 7), None, 43.0, -74.0, "  ", None),
        (2, 0, day(4, 1), day(4, 1), float("nan"), -74.0, "Pier", "gps"),
    )
    assert rows(clean_positions(raw), "id", "snapshot", "latitude", "longitude", "colony") == [
        (1, 0, 42.0, -75.0, "pier"),
        (1, 1, 43.0, -74.0, None),
    ]


def test_quarantine_names_the_first_rule_a_ping_breaks(pings):
    at = day(4)
    raw = pings(
        (None, 0, at, at, None, 0.0, "a", "s"),
        (2, 0, at, at, None, float("inf"), "a", "s"),
        (3, 0, at, at, float("-inf"), 500.0, "a", "s"),
        (4, 0, at, at, 90.0, 180.5, "a", "s"),
        (5, 0, at, at, 0.0, -0.0, "a", "s"),
        (6, 0, at, at, 90.0, -180.0, "a", "s"),  # on the edge, valid
    )
    assert rows(quarantine_positions(raw), "id", "reason") == [
        (2, "missing_coordinate"),
        (3, "non_finite"),
        (4, "out_of_range"),
        (5, "null_island"),
        (None, "missing_key"),
    ]


def test_a_ping_is_late_after_more_than_six_hours(pings):
    raw = pings(
        (1, 0, day(4), day(4, 6), 40.0, 1.0, "a", "gps"),  # six hours sharp
        (2, 0, day(4), day(4, 6, 0, 1), 40.0, 1.0, "a", "gps"),
        (2, 0, day(4), day(4, 6, 0, 1), 40.0, 1.0, "a", "gps"),  # repeat
        (3, 0, day(4), None, 40.0, 1.0, "a", "gps"),
        (4, 0, day(4), day(4, 0, 1), 40.0, 1.0, "a", None),
    )
    assert rows(movement.late_pings(raw)) == [(0, "gps", 2, 1, 21601), (0, None, 1, 0, 60)]


def test_the_earliest_version_of_a_case_wins_nulls_last(cases):
    state = cases(
        (1, None, day(1), None),
        (1, day(3), None, day(9)),
        (1, day(3), day(8), None),
        (2, day(5), None, None),
        (2, day(5), None, day(6)),
        (None, day(1), None, None),
    )
    assert rows(case_table(state), "id", "infectedDate", "deadDate", "recoveredDate") == [
        (1, "2026-05-03 00:00:00", "2026-05-08 00:00:00", None),
        (2, "2026-05-05 00:00:00", None, "2026-05-06 00:00:00"),
    ]
    assert rows(quality.case_state_conflicts(state), "id", "rows", "versions", "first_infected", "last_infected") == [
        (1, 3, 3, "2026-05-03 00:00:00", "2026-05-03 00:00:00"),
        (2, 2, 2, "2026-05-05 00:00:00", "2026-05-05 00:00:00"),
    ]


def test_exact_repeats_of_a_case_are_no_conflict(cases):
    state = cases((1, day(3), None, None), (1, day(3), None, None), (2, None, None, None), (2, None, None, None))
    assert rows(quality.case_state_conflicts(state)) == []


def test_case_state_problems(cases):
    state = cases(
        (1, None, day(2), day(3)),
        (2, day(4), day(3), None),
        (3, day(4), None, day(4)),  # ends as it begins
        (4, day(4), day(5), day(3)),
    )
    assert rows(quality.validate_case_state(state)) == [
        (1, "both_end_dates"),
        (1, "no_infection_date"),
        (2, "end_before_infection"),
        (4, "both_end_dates"),
        (4, "end_before_infection"),
    ]


def test_daily_curve_and_outcomes(cases):
    state = cases(
        (1, day(1, 23, 59), day(3), None),
        (2, day(1), None, day(2, 12)),
        (3, day(3), None, None),
        (4, day(3), None, day(2)),  # recovered before its infection: counts from day 3
        (5, None, day(2), None),  # never infected: an outcome, but not on the curve
        (6, day(9), None, None),  # after the last day
    )
    assert rows(reports.sir_daily_curve(state, "2026-05-04")) == [
        ("2026-05-01", 2, 2, 0, 0),
        ("2026-05-02", 2, 1, 0, 1),
        ("2026-05-03", 4, 1, 1, 2),
        ("2026-05-04", 4, 1, 1, 2),
    ]
    assert rows(reports.outcomes_per_day(state)) == [("2026-05-02", 1, 2), ("2026-05-03", 1, 0)]


def test_coverage_presence_and_moves_over_a_missing_snapshot(spark):
    # Snapshot 2 has no rows at all; entity 1 skips snapshot 1, entity 3 comes back.
    seen = [(1, 0, 40.0), (1, 3, 40.0), (2, 0, 40.0), (2, 1, 41.0), (3, 0, 40.0), (3, 1, 40.0), (3, 3, 40.0), (4, 3, 40.0)]
    clean = spark.createDataFrame([(*row, 1.0) for row in seen], "id BIGINT, snapshot INT, latitude DOUBLE, longitude DOUBLE")
    assert rows(movement.snapshot_coverage(clean), "snapshot", "entities", "new_entities", "lost_entities") == [
        (0, 3, 3, 0),
        (1, 2, 0, 1),
        (3, 3, 2, 1),
    ]
    assert rows(movement.entity_presence(clean)) == [(1, 0, 3, 2, 2), (2, 0, 1, 2, 0), (3, 0, 3, 3, 1), (4, 3, 3, 1, 0)]
    moves = {r[:3]: r[3] for r in rows(movement.entity_moves(clean))}
    assert set(moves) == {(1, 0, 3), (2, 0, 1), (3, 0, 1), (3, 1, 3)}
    assert moves[1, 0, 3] == 0 and moves[2, 0, 1] == pytest.approx(111_200, rel=0.01)  # a degree of latitude


def test_cases_by_colony_and_district(spark, cases):
    state = cases((1, day(1), None, None), (2, day(1), day(2), None), (3, day(1), None, None), (9, day(1), None, None))
    seen = spark.createDataFrame([(1, "pier"), (2, "pier"), (3, "attic"), (4, "pier")], "id BIGINT, colony STRING")
    per_colony = colonies.cases_per_colony(state, seen, day(4))
    assert rows(per_colony) == [("attic", 1, 1), ("pier", 2, 1)]
    known = spark.createDataFrame([(" Pier", "Harbour ", 0.0, 0.0, 1.0, 1.0)], schemas.COLONIES)
    assert rows(colonies.cases_per_district(per_colony, known)) == [("harbour", 2, 1), (None, 1, 1)]


def test_writing_a_snapshot_replaces_the_table(spark):
    path = f"{tempfile.mkdtemp(prefix='gridtrace-snapshot-')}/positions"
    places = "id BIGINT, latitude DOUBLE, longitude DOUBLE, colony STRING"
    store.write_snapshot(spark.createDataFrame([(1, 1.0, 2.0, "a"), (2, 1.0, 2.0, "a")], places), path)
    store.write_snapshot(spark.createDataFrame([(3, 4.0, 5.0, "b")], places), path)
    assert rows(spark.read.parquet(path)) == [(3, 4.0, 5.0)]


def test_entities_with_dates_without_a_time_zone(spark):
    tiled = spark.createDataFrame([(1, 40.0, -74.0, 3, 4)], "id BIGINT, latitude DOUBLE, longitude DOUBLE, tile_x INT, tile_y INT")
    got = to_entities(tiled, "2026-05-04T02:00:00.250+02:00", ts_type="timestamp_ntz")
    assert [got.schema[c].dataType.typeName() for c in schemas.DATE_COLUMNS] == ["timestamp_ntz"] * 3
    assert got.select(*schemas.DATE_COLUMNS).first() == (dt.datetime(2026, 5, 4, 0, 0, 0, 250_000), None, None)
