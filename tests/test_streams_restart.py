"""Streams split into several files and batches, stopped and restarted.

The table is cut into four files; the stream first sees two of them, stops,
and is restarted on the same checkpoint after the other two arrive. The
final result must equal the batch answer over the whole table: no row lost,
none counted twice, whatever the batch boundaries.
"""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq
import pytest

from gridtrace.jobs.history import INCIDENCE_HISTORY_SQL
from gridtrace.jobs.streams import (
    STREAM_DEDUPE_POSITIONS_SQL,
    STREAM_LATEST_POSITIONS_SQL,
    STREAM_PINGS_PER_WINDOW_SQL,
)
from gridtrace.streaming import cases as stream_cases
from gridtrace.streaming import positions as stream_positions
from tests.conftest import duck_for
from tests.support import assert_same_rows


def _split(src: str, dest: str, parts: int, shuffle: bool = False) -> list[str]:
    table = pq.read_table(src)
    if shuffle:
        import numpy as np

        order = np.random.default_rng(7).permutation(table.num_rows)
        table = table.take(order)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        name = f"{dest}/part-{i:02d}.parquet"
        names.append((name, chunk))
    return names


def _write(names, which):
    for name, chunk in (names[i] for i in which):
        pq.write_table(chunk, name)


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="gridtrace-stream-")


def _run_twice(spark, data_root, work, table, shuffle, run):
    src = f"{data_root}/odd/{table}.parquet"
    folder = f"{work}/in"
    import os

    os.makedirs(folder)
    names = _split(src, folder, 4, shuffle)
    _write(names, [0, 1])
    run(folder, 1)
    _write(names, [2, 3])
    return run(folder, 1)


def test_dedupe_survives_restart(spark, data_root, work):
    def run(folder, k):
        return stream_positions.dedupe_positions(spark, folder, f"{work}/out", f"{work}/ck", k)

    got = _run_twice(spark, data_root, work, "rat_positions", False, run).toPandas()
    assert_same_rows(got, duck_for(f"{data_root}/odd").execute(STREAM_DEDUPE_POSITIONS_SQL).df())


def test_latest_positions_survive_restart_in_any_order(spark, data_root, work):
    def run(folder, k):
        return stream_positions.latest_positions(spark, folder, f"{work}/table", f"{work}/ck", k)

    got = _run_twice(spark, data_root, work, "rat_positions", True, run).toPandas()
    assert_same_rows(got, duck_for(f"{data_root}/odd").execute(STREAM_LATEST_POSITIONS_SQL).df())


def test_pings_per_window_survive_restart(spark, data_root, work):
    def run(folder, k):
        return stream_positions.pings_per_window(spark, folder, f"{work}/table", f"{work}/ck", k)

    got = _run_twice(spark, data_root, work, "rat_positions", False, run).toPandas()
    assert_same_rows(got, duck_for(f"{data_root}/odd").execute(STREAM_PINGS_PER_WINDOW_SQL).df())


def test_incidence_history_survives_restart_in_any_order(spark, data_root, work):
    def run(folder, k):
        return stream_cases.incidence_history(spark, folder, f"{work}/table", f"{work}/ck", k)

    got = _run_twice(spark, data_root, work, "case_state", True, run).toPandas()
    assert_same_rows(got, duck_for(f"{data_root}/odd").execute(INCIDENCE_HISTORY_SQL).df())
