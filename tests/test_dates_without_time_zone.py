"""Case dates without a time zone keep their type and value through an update, in any session time zone."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from gridtrace import schemas
from gridtrace.jobs import common
from gridtrace.operators.outcomes import assign_outcomes
from gridtrace.plans import update
from gridtrace.sources.cases import case_table, date_type, with_date_type


@pytest.fixture
def zone(spark):
    """Sets the session's time zone for one test."""
    before = spark.conf.get("spark.sql.session.timeZone")
    yield lambda name: spark.conf.set("spark.sql.session.timeZone", name)
    spark.conf.set("spark.sql.session.timeZone", before)


def texts(df):
    """Rows with dates as stored, not shifted to the session's or the machine's zone."""
    return sorted((tuple(map(str, r)) for r in df.selectExpr("id", *(f"CAST({c} AS STRING)" for c in schemas.DATE_COLUMNS)).collect()))


def test_conversions_are_exact_where_clocks_change(spark, zone):
    # New York skipped 02:30 on 8 March 2026 and had 01:30 twice on 1 November.
    times = ["2026-03-08 02:30:00", "2026-11-01 01:30:00.000001", "1969-12-31 23:59:59.5", "2026-05-04 00:00:00"]
    ntz = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id BIGINT, t STRING").selectExpr(
        "id", "CAST(t AS TIMESTAMP_NTZ) AS infectedDate", "CAST(NULL AS TIMESTAMP_NTZ) AS deadDate", "CAST(t AS TIMESTAMP_NTZ) AS recoveredDate"
    )
    zone("UTC")
    want = texts(ntz)
    instants = with_date_type(ntz, "timestamp")
    assert date_type(instants) == "timestamp" and texts(instants) == want
    for name in ("America/New_York", "Asia/Kolkata"):
        zone(name)
        assert texts(with_date_type(with_date_type(ntz, "timestamp"), "timestamp_ntz")) == want


def test_a_run_continues_saved_cases_in_either_type(spark, data_root, zone):
    folder = f"{data_root}/sf0.001"
    saved, clean = common.raw_cases(spark, folder), common.clean(spark, folder)

    def run(cases):
        root = tempfile.mkdtemp(prefix="gridtrace-resumed-")
        return update.run_updates(spark, clean, None, root, common.AS_OF, 3, common.PARAMS, first_cases=case_table(cases))

    zone("UTC")
    want = texts(run(saved))
    assert want
    for name in ("UTC", "America/New_York"):
        zone(name)
        got = run(with_date_type(saved, "timestamp_ntz"))
        assert date_type(got) == "timestamp_ntz" and texts(got) == want


def test_outcomes_have_the_type_of_the_infection(spark):
    cases = spark.createDataFrame([(i, dt.datetime(2026, 3, 8, 2, 30), None, None) for i in range(60)] + [(99, None, None, None)], schemas.case_state("timestamp_ntz"))
    drawn = assign_outcomes(cases, p_death=0.5)
    assert drawn.schema == cases.schema
    assert texts(drawn) == texts(assign_outcomes(with_date_type(cases, "timestamp"), p_death=0.5))
