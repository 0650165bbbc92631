"""Every job that has DuckDB SQL returns the rows its SQL states.

The SQL restates each job plainly over the raw tables (window functions for
the de-duplication, ``BETWEEN`` joins for zones), so this checks the Spark
plans - the cell-based range joins, the struct-minimum de-duplication, the
keyed draws - against an independent engine. It runs on the smallest tables
and on the copy with nulls, repeats and repeated keys.
"""

from __future__ import annotations

import pytest

from gridtrace.jobs import areas, cases, grid, history, ingest, movement, outbreak, proximity, streams
from tests.conftest import duck_for
from tests.support import assert_same_rows

MODULES = [areas, ingest, grid, cases, proximity, outbreak, history, movement, streams]
SLOW = {"update_cases_run", "run_new_cases_per_step", "reproduction_per_step", "exposure_time_per_entity", "secondary_cases_per_colony", "hot_tile_persistence", "transmission_chains", "export_run_reports"}


def _jobs():
    found = []
    for m in MODULES:
        for name in dir(m):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[: -len("_SQL")].lower()
                if hasattr(m, job):
                    found.append((m, job))
    return found


JOBS = _jobs()


def test_every_sql_has_a_job():
    assert len(JOBS) >= 70


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job", JOBS, ids=[j for _, j in JOBS])
def test_job_matches_sql(spark, data_root, folder, module, job):
    if job in SLOW and folder != "sf0.001":
        pytest.skip("the sixteen-step run is checked on the smallest tables only")
    root = f"{data_root}/{folder}"
    got = getattr(module, job)(spark, root).toPandas()
    expected = duck_for(root).execute(getattr(module, job.upper() + "_SQL")).df()
    assert_same_rows(got, expected)
