"""Persisted state: per-step folders, restarts, reruns and the in-place merge."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from gridtrace.jobs import common
from gridtrace.plans import update
from gridtrace.sources import store
from gridtrace.sources.cases import seed_ids
from tests.support import assert_same_rows


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_steps_are_written_apart_and_only_complete_ones_count(spark):
    root = tempfile.mkdtemp(prefix="gridtrace-state-")
    a = spark.createDataFrame([(1, None, None, None)], "id BIGINT, infectedDate TIMESTAMP, deadDate TIMESTAMP, recoveredDate TIMESTAMP")
    b = spark.createDataFrame([(2, None, None, None)], a.schema)
    store.write_case_state(a, root, 0)
    store.write_case_state(a, root, 1)
    store.write_case_state(b, root, 1)  # a rerun replaces only step 1
    assert [r.id for r in store.read_case_state_step(spark, root, 0).collect()] == [1]
    assert [r.id for r in store.read_case_state_step(spark, root, 1).collect()] == [2]
    # A folder without its completion marker, as an interrupted write leaves it.
    os.makedirs(f"{root}/step=2")
    assert store.complete_steps(spark, root) == [0, 1]


def test_a_derived_table_is_written_once_and_interrupted_attempts_are_ignored(spark):
    folder = tempfile.mkdtemp(prefix="gridtrace-once-")
    # An attempt without its completion marker, as a lost job leaves it.
    os.makedirs(f"{folder}/attempt=0-interrupted")
    calls = []

    def write(path):
        calls.append(path)
        spark.range(3).write.parquet(path)

    first = store.write_once(spark, folder, write)
    again = store.write_once(spark, folder, write)
    assert first == again and len(calls) == 1
    assert "interrupted" not in first
    assert sorted(r.id for r in spark.read.parquet(first).collect()) == [0, 1, 2]


def test_a_restarted_run_resumes_and_matches_a_full_run(spark, data_root):
    src = f"{data_root}/sf0.001"
    clean = common.clean(spark, src)
    seeds = seed_ids(common.index_cases(spark, src))
    params = common.PARAMS
    steps = 5
    full_root = tempfile.mkdtemp(prefix="gridtrace-run-")
    full = update.run_updates(spark, clean, seeds, full_root, common.AS_OF, steps, params)
    staged_root = tempfile.mkdtemp(prefix="gridtrace-run-")
    update.run_updates(spark, clean, seeds, staged_root, common.AS_OF, steps, params, stop_after=2)
    assert store.complete_steps(spark, f"{staged_root}/state") == [0, 1, 2]
    resumed = update.run_updates(spark, clean, seeds, staged_root, common.AS_OF, steps, params)
    assert _sorted(resumed) == _sorted(full)
    summary = update.step_summary(spark, full_root, common.AS_OF, steps)
    assert [r.step for r in summary.collect()] == list(range(steps))
    reports = os.listdir(f"{full_root}/reports")
    assert sorted(reports) == [f"run=202605{4 + (6 * k) // 24:02d}T{(6 * k) % 24:02d}0000" for k in range(steps)]


def test_two_runs_in_one_folder_leave_each_other_whole(spark, data_root):
    src = f"{data_root}/sf0.001"
    clean, seeds = common.clean(spark, src), seed_ids(common.index_cases(spark, src))
    alone, shared = (tempfile.mkdtemp(prefix="gridtrace-run-") for _ in range(2))
    want = _sorted(update.run_updates(spark, clean, seeds, alone, common.AS_OF, 3, common.PARAMS))
    with ThreadPoolExecutor(2) as pool:
        runs = [pool.submit(update.run_updates, spark, clean, seeds, shared, common.AS_OF, 3, common.PARAMS) for _ in range(2)]
        assert [_sorted(run.result()) for run in runs] == [want, want]
    assert sorted(os.listdir(f"{shared}/state")) == ["step=0", "step=1", "step=2"]
    assert len(os.listdir(f"{shared}/reports")) == 3


def test_writers_never_touch_each_others_copies(spark):
    path = f"{tempfile.mkdtemp(prefix='gridtrace-apart-')}/table"
    os.makedirs(f"{path}/attempt=0-interrupted")
    assert store.whole_copy(spark, path) is None

    def slower(attempt):
        if not calls:  # another writer begins and finishes meanwhile
            calls.append(attempt)
            store.write_apart(spark, path, slower)
        calls.append(attempt)
        spark.range(5).write.parquet(attempt)

    calls = []
    store.write_apart(spark, path, slower)
    store.write_apart(spark, path, slower)  # a whole copy is there
    assert len(set(calls)) == 2 and len(os.listdir(path)) == 3
    assert store.whole_copy(spark, path) == min(calls)
    assert spark.read.parquet(store.whole_copy(spark, path)).count() == 5


def test_reports_in_single_files(spark, data_root):
    src = f"{data_root}/sf0.001"
    entities = common.entities(spark, src)
    out = tempfile.mkdtemp(prefix="gridtrace-reports-")
    folder = update.export_reports(entities, entities.limit(0), out, common.AS_OF, single_file=True)
    for name in update.REPORT_NAMES:
        assert len([f for f in os.listdir(f"{folder}/{name}") if f.endswith(".parquet")]) == 1


def test_the_fingerprint_of_a_folder_follows_its_files(spark):
    path = f"{tempfile.mkdtemp(prefix='gridtrace-files-')}/table"
    spark.range(10).selectExpr("id", "id % 2 AS part").write.partitionBy("part").parquet(path)
    before = store.input_fingerprint(spark, path)
    assert store.input_fingerprint(spark, path) == before
    spark.range(1).selectExpr("id", "0 AS part").write.mode("append").partitionBy("part").parquet(path)
    assert store.input_fingerprint(spark, path) != before


def test_merge_is_in_place_and_idempotent(spark):
    target = f"{tempfile.mkdtemp(prefix='gridtrace-merge-')}/cases"
    ts = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    schema = "id BIGINT, infectedDate TIMESTAMP, deadDate TIMESTAMP, recoveredDate TIMESTAMP"
    spark.createDataFrame([(1, ts, None, None), (2, ts, None, None)], schema).write.parquet(target)
    source = spark.createDataFrame([(2, ts + dt.timedelta(days=1), None, None), (3, ts, None, None)], schema)
    once = _sorted(update.merge_new_cases(spark, target, source))
    twice = _sorted(update.merge_new_cases(spark, target, source))
    assert once == twice
    assert [r[0] for r in once] == [1, 2, 3]
    assert dict((r[0], r[1]) for r in once)[2].replace(tzinfo=dt.timezone.utc) == ts


def test_ingest_writes_clean_and_quarantine_covering_every_row(spark, data_root):
    out = tempfile.mkdtemp(prefix="gridtrace-ingest-")
    src = f"{data_root}/odd/rat_positions.parquet"
    from gridtrace.sources.positions import ingest_positions, read_positions, valid_pings

    clean, quarantine = ingest_positions(spark, src, f"{out}/clean", f"{out}/quarantine")
    raw = read_positions(spark, src)
    assert quarantine.count() + valid_pings(raw).count() == raw.count()
    assert clean.groupBy("id", "snapshot").count().filter("count > 1").count() == 0
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) <= {
        "missing_key", "missing_coordinate", "non_finite", "out_of_range", "null_island"
    }
    assert clean.filter(F.col("colony") != F.lower(F.trim("colony"))).count() == 0


def test_each_report_of_a_run_is_one_file(spark, data_root):
    src = f"{data_root}/sf0.001"
    clean, seeds = common.clean(spark, src), seed_ids(common.index_cases(spark, src))
    root = tempfile.mkdtemp(prefix="gridtrace-run-")
    update.run_updates(spark, clean, seeds, root, common.AS_OF, 3, common.PARAMS)
    got = update.export_run_reports(spark, root, clean, f"{root}/charts", common.AS_OF, 3, common.PARAMS)
    assert got.columns[:6] == ["as_of", "report", "tile_x", "tile_y", "dateRep", "count"]
    runs = [f"run=20260504T{hour:02d}0000" for hour in (0, 6, 12)]
    assert sorted(n for n in os.listdir(f"{root}/charts") if n.startswith("run=")) == runs
    for run in runs:
        for name in update.REPORT_NAMES:
            files = [f for f in os.listdir(f"{root}/charts/{run}/report={name}") if f.endswith(".parquet")]
            assert len(files) == 1
        # The same rows as the reports the run wrote for this step.
        step = got.filter(F.date_format("as_of", "yyyyMMdd'T'HHmmss") == run.removeprefix("run=")).drop("as_of")
        assert _sorted(step) == _sorted(update.read_reports(spark, f"{root}/reports/{run}"))
