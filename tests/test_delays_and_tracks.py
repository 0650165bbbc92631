"""Report delays, nowcasts, trips and encounters on a few rows each, with the answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from gridtrace import schemas
from gridtrace.operators import delays, tracks

START = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def at(days: float = 0, minutes: float = 0) -> dt.datetime:
    return START + dt.timedelta(days=days, minutes=minutes)


@pytest.mark.parametrize("bin_width", [1, 7, 10_000])
def test_quantiles_are_exact_whatever_the_bins(spark, bin_width):
    draw = np.random.default_rng(1)
    groups = {"one": [5], "two": [3, 4], "ties": [7] * 50 + [9], "many": draw.integers(-500, 500, 1001).tolist(), "none": []}
    rows = [(g, v) for g, values in groups.items() for v in [*values, None]]
    got = delays.exact_quantiles(spark.createDataFrame(rows, "g STRING, v BIGINT"), "g", "v", {"low": 0.05, "mid": 0.5, "top": 1.0}, bin_width)
    want = {g: tuple(np.quantile(v, [0.05, 0.5, 1.0])) for g, v in groups.items() if v}
    assert {r.g: pytest.approx((r.low, r.mid, r.top)) for r in got.collect()} == want


def test_delays_per_source(spark):
    report = lambda onset, tested, reported, source: (1, onset, tested, reported, source, None)
    rows = [
        report(at(0), at(1), at(2), "lab"), report(at(0), at(1), at(2), "lab"),  # sent twice
        report(at(0), at(5), at(4), " LAB\n"),  # tested after the report
        report(at(3), None, at(2), "lab"), report(None, None, at(2), "  "), report(at(2), at(2), at(2), None),
    ]
    got = {r.reported_by: tuple(r)[1:] for r in delays.report_delays(spark.createDataFrame(rows, schemas.SICK_REPORTS)).collect()}
    assert got == {"lab": (3, 2, 3.0, pytest.approx(3.8), 1.0), None: (2, 1, 0.0, 0.0, 0.0)}


def test_recent_days_are_scaled_up_by_what_older_days_show(spark):
    # Day 0: two reported at once, two a day later. Day 1 likewise. Day 2, the last: three so far.
    onsets = [(0, 0), (0, 0), (0, 1), (0, 1), (1, 0), (1, 0), (1, 1), (1, 1), (2, 0), (2, 0), (2, 0)]
    rows = [(i, at(day), None, at(day + delay, 30 + i), "lab", None) for i, (day, delay) in enumerate(onsets)]
    rows += [(90, at(1), None, at(3), "lab", None), (91, at(2), None, at(1), "lab", None)]  # filed too late; onset after the report
    got = delays.nowcast_onsets(spark.createDataFrame(rows, schemas.SICK_REPORTS), at(3)).orderBy("day").collect()
    assert [tuple(r)[1:] for r in got] == [(4, 1.0, 4.0), (4, 1.0, 4.0), (3, 0.5, 6.0)]
    assert delays.nowcast_onsets(spark.createDataFrame([], schemas.SICK_REPORTS), at(3)).count() == 0


def fix(i, minute, north, east, speed=1.0):
    """A fix so many metres from a point on the equator."""
    return (i, at(minutes=minute), north / 111_000, 20 + east / 111_000, speed, None)


def test_only_a_resting_fix_ends_a_trip(spark):
    rows = [
        fix(1, 0, 0, 0), fix(1, 1, 3, 4), fix(1, 1.5, 30, 0, None), fix(1, 9, 3, 0, 2.5), fix(1, 10, 3, 0, 0.05), fix(1, 11, 3, 0, 0.1),
        fix(2, 0, 0, 0, 0.0), fix(2, 1, 0, 0, float("nan")),
        (3, at(), float("nan"), 1.0, 5.0, None), (3, at(), 91.0, 1.0, 5.0, None),
    ]
    got = tracks.track_trips(spark.createDataFrame(rows, schemas.TRACK_FIXES)).orderBy("started_at").collect()
    # The fix half a minute later replaces the one before it, and without a speed it doesn't count.
    assert [(r.id, r.fixes, r.top_speed) for r in got] == [(1, 2, 2.5), (1, 1, 0.1)]
    assert [r.metres for r in got] == pytest.approx([3, 0]) and got[0].bearing == pytest.approx(0, abs=1e-6) and got[1].bearing is None


def test_encounters_span_short_pauses(spark):
    rows = [fix(7, m, 0, 0) for m in range(30)]
    rows += [fix(3, m, 1.2, -1.5) for m in (0, 1, 6, 12)] + [fix(3, 20, 0, 2.1), fix(3, 21, -1.9, 0)]
    rows += [fix(9, 2, 0, 0), fix(9, 2, 0, 0), fix(9, 3, 500, 0)]
    got = tracks.close_encounters(spark.createDataFrame(rows, schemas.TRACK_FIXES)).orderBy("id_a", "started_at").collect()
    minute = lambda t: int((t.astimezone(dt.timezone.utc) - START).total_seconds() // 60)
    assert [(r.id_a, r.id_b, minute(r.started_at), minute(r.ended_at), r.minutes) for r in got] == [
        (3, 7, 0, 6, 3), (3, 7, 12, 12, 1), (3, 7, 21, 21, 1), (7, 9, 2, 2, 1),
    ]
    assert [r.min_metres for r in got] == pytest.approx([1.920937, 1.920937, 1.9, 0], abs=1e-4)
