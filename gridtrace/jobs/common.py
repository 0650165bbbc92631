"""Inputs and settings shared by the jobs.

A job takes the Spark session and the folder holding the tables
(``rat_positions``, ``index_cases``, ``case_state``, ``colonies``,
``sick_reports``, ``track_fixes``, one Parquet file or folder each) and returns a DataFrame. Jobs that persist something
write under the session's shared folder (see ``gridtrace.session``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridtrace import schemas
from gridtrace.operators.grid import snapshot_entities
from gridtrace.plans.update import OutbreakParams
from gridtrace.sources.cases import case_table, read_case_state, read_colonies, read_index_cases
from gridtrace.session import code_digest, stable_dir
from gridtrace.sources import store
from gridtrace.sources.positions import clean_positions, read_positions

# The update a job reports on: the first snapshot, taken at its start.
AS_OF = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
FIRST_SNAPSHOT = 0
NEXT_SNAPSHOT = 1
STEPS = 16
HOURS_PER_STEP = 6.0
# Settings of the jobs: 1 m tiles, zones of 10 tiles, an infection
# probability high enough that every step infects someone, and seed 3.
PARAMS = OutbreakParams(tile_m=1.0, distance=10, p=0.25, p_death=0.05, seed=3)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def raw_positions(spark: SparkSession, root: str) -> DataFrame:
    return read_positions(spark, table_path(root, "rat_positions"))


def clean(spark: SparkSession, root: str) -> DataFrame:
    """The clean positions, derived once per version of the pings and read back.

    De-duplicating the pings is the costliest step every job shares, so it
    runs once per version of the input files (and of the code defining it) into a
    table partitioned by snapshot under the shared folder. Later jobs read
    only the snapshot folders and columns they need.
    """
    raw_path = table_path(root, "rat_positions")
    # Keyed on the modules that define the clean table, not the whole library.
    digest = code_digest("sources/positions.py", "schemas.py")
    folder = stable_dir(spark, "clean-positions", store.input_fingerprint(spark, raw_path), digest)

    def write(path: str) -> None:
        # Gathered by snapshot, each snapshot is a few large files however many tasks made its rows.
        rows = clean_positions(raw_positions(spark, root)).hint("rebalance", "snapshot")
        rows.write.partitionBy("snapshot").parquet(path)

    path = store.write_once(spark, folder, write)
    return spark.read.schema(schemas.CLEAN_POSITIONS).parquet(path).select(*schemas.CLEAN_POSITION_COLUMNS)


def entities(spark: SparkSession, root: str, snapshot: int = FIRST_SNAPSHOT, tile_m: float = 1.0) -> DataFrame:
    return snapshot_entities(clean(spark, root), snapshot, tile_m)


def raw_cases(spark: SparkSession, root: str) -> DataFrame:
    return read_case_state(spark, table_path(root, "case_state"))


def cases(spark: SparkSession, root: str) -> DataFrame:
    return case_table(raw_cases(spark, root))


def index_cases(spark: SparkSession, root: str) -> DataFrame:
    return read_index_cases(spark, table_path(root, "index_cases"))


def sick_reports(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.SICK_REPORTS).parquet(table_path(root, "sick_reports"))


def track_fixes(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.TRACK_FIXES).parquet(table_path(root, "track_fixes"))


def colonies(spark: SparkSession, root: str) -> DataFrame:
    return read_colonies(spark, table_path(root, "colonies"))
