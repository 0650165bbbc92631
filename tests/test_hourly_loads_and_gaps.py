"""Positions loaded hour by hour, and snapshots filled between sightings."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from gridtrace import schemas
from gridtrace.functions.times import hour_start, ts_literal
from gridtrace.jobs import common
from gridtrace.operators.cases import refresh_positions
from gridtrace.operators.grid import snapshot_entities
from gridtrace.operators.movement import fill_position_gaps
from gridtrace.sources import hourly
from gridtrace.sources.positions import clean_positions, quarantine_positions


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_after_every_load_the_table_equals_a_fresh_ingest(spark, data_root):
    raw = common.raw_positions(spark, f"{data_root}/odd").cache()
    hours = [r[0] for r in raw.select(hour_start(F.col("received_at")).alias("h")).distinct().orderBy("h").collect()]
    table = f"{tempfile.mkdtemp(prefix='gridtrace-hourly-')}/positions"
    stops = [hours[0], hours[1], hours[len(hours) // 2], hours[-1]]
    for stop in stops:
        hourly.load_hours(spark, raw, table, until=stop.astimezone(dt.timezone.utc))
        received = raw.filter(hour_start(F.col("received_at")) <= ts_literal(stop.astimezone(dt.timezone.utc)))
        want = clean_positions(received).select(*schemas.CLEAN_POSITION_COLUMNS)
        assert rows(hourly.clean_at(spark, table)) == rows(want)
    # One load of all hours and several loads report the same changes and earlier states.
    whole = f"{tempfile.mkdtemp(prefix='gridtrace-hourly-')}/positions"
    hourly.load_hours(spark, raw, whole)
    assert rows(hourly.changes_per_hour(spark, whole)) == rows(hourly.changes_per_hour(spark, table))
    middle = stops[2].astimezone(dt.timezone.utc)
    assert rows(hourly.clean_at(spark, whole, middle)) == rows(hourly.clean_at(spark, table, middle))
    quarantined = spark.read.parquet(f"{table}/quarantine").drop("until")
    assert quarantined.count() == quarantine_positions(raw).count()


def test_an_hour_loaded_again_changes_nothing(spark):
    at = lambda hour, minute=0: dt.datetime(2026, 5, 4, hour, minute, tzinfo=dt.timezone.utc)
    ping = lambda i, seen, got, lat, colony="a": (i, 0, seen, got, lat, 1.0, colony, "gps", None)
    raw = spark.createDataFrame([
        ping(1, at(0), at(0, 5), 1.0), ping(1, at(0), at(1), 1.0),  # the same fix again counts as a later receipt
        ping(2, at(0), at(0), 5.0), ping(2, at(0), at(0), 5.0, " A "), ping(2, at(0, 9), at(2), 6.0), ping(2, at(0, 1), at(3), 7.0),
        ping(3, at(0), at(2), float("nan")), ping(4, at(0), None, 1.0),
    ], schemas.RAW_POSITIONS)
    table = f"{tempfile.mkdtemp(prefix='gridtrace-hourly-')}/positions"
    hourly.load_hours(spark, raw, table, until=at(1, 30))
    before = rows(hourly.changes_per_hour(spark, table))
    hourly.load_hours(spark, raw, table, until=at(1))
    assert rows(hourly.changes_per_hour(spark, table)) == before
    for _ in range(2):
        hourly.load_hours(spark, raw, table)
    got = hourly.changes_per_hour(spark, table).select(F.unix_seconds("received_hour"), "added", "corrected")
    start = int(at(0).timestamp())
    assert rows(got) == [(start, 2, 0), (start + 3600, 0, 1), (start + 7200, 0, 1)]
    assert {r.id: r.latitude for r in hourly.clean_at(spark, table).collect()} == {1: 1.0, 2: 6.0}


def test_gaps_are_filled_between_sightings_only(spark):
    # Snapshot 4 has no rows at all.
    seen = [(1, 1, 10.0, 20.0), (1, 5, 14.0, 12.0), (1, 6, 0.0, 0.0), (2, 0, 1.0, 1.0), (2, 2, 3.0, 1.0), (3, 3, 7.0, 7.0), (4, 0, 1.0, 1.0), (4, 1, 1.0, 1.0)]
    clean = spark.createDataFrame(seen, "id BIGINT, snapshot INT, latitude DOUBLE, longitude DOUBLE")
    filled = fill_position_gaps(clean)
    assert rows(filled.filter("NOT filled").drop("filled")) == sorted(seen, key=repr)
    assert {r[:2]: r[2:4] for r in rows(filled.filter("filled"))} == {(1, 2): (11.0, 18.0), (1, 3): (12.0, 16.0), (2, 1): (2.0, 1.0)}
    # A case that was missed in snapshot 1 stays in a run over the filled positions.
    case = spark.createDataFrame([(2, None, None, None)], schemas.CASE_STATE)
    assert refresh_positions(case, snapshot_entities(clean, 1)).count() == 0
    assert refresh_positions(case, snapshot_entities(filled, 1)).first().latitude == pytest.approx(2.0)
