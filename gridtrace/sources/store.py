"""Persisted tables: positions, per-step case state, run folders.

Parquet has no transactions, so a step's state lives in its own folder,
``<root>/step=<k>``, written whole and marked complete by the ``_SUCCESS``
file the Hadoop output committer adds after the job commits. Readers only
trust complete folders, a rerun of step k overwrites only that folder, and
a restarted run resumes after the highest complete step.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridtrace import schemas
from gridtrace.functions.times import as_utc
from gridtrace.session import fresh_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a folder was written to the end (it holds ``_SUCCESS``)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Sizes and modification times of input files, to key restartable state.

    A restarted job finds the state of an earlier attempt only while its
    inputs are unchanged.
    """
    parts = []
    for path in paths:
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            parts.append(f"{path}:missing")
            continue
        status = fs.getFileStatus(p)
        if status.isDirectory():
            # Spark lists the files, in parallel when they are many, and never opens them.
            files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            found = files.agg(F.count(F.lit(1)), F.sum("length"), F.unix_micros(F.max("modificationTime"))).first()
            parts.append(":".join(map(str, (path, *found))))
        else:
            parts.append(f"{path}:{status.getLen()}:{status.getModificationTime()}")
    return "|".join(parts)


def write_tables(outputs: list[tuple[DataFrame, str]], partition_by: dict[str, list[str]] | None = None) -> None:
    """Overwrite several independent Parquet tables as concurrent Spark jobs.

    Small jobs leave most cores idle; submitting them together lets the
    scheduler run their tasks side by side. Any failure is raised.
    """
    partition_by = partition_by or {}

    def write(item: tuple[DataFrame, str]) -> None:
        df, path = item
        writer = df.write.mode("overwrite")
        if path in partition_by:
            writer = writer.partitionBy(*partition_by[path])
        writer.parquet(path)

    if len(outputs) == 1:
        write(outputs[0])
        return
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        for future in [pool.submit(write, item) for item in outputs]:
            future.result()


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace a positions (id, latitude, longitude) or seed-id table."""
    cols = ["id", "latitude", "longitude"] if "latitude" in df.columns else ["id"]
    df.select(*cols).write.mode("overwrite").parquet(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once to a new folder under the shared folder and read back.

    Cuts the lineage of a table that is read several times or in a loop, and
    survives lost executors.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_once(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """The path of a complete copy of a derived table under ``folder``, written if none exists.

    Each writer uses its own ``attempt=<uuid>`` subfolder and nothing is
    ever overwritten, so concurrent or failed attempts cannot damage a copy
    that readers use; readers take the first complete attempt by name.
    """
    for name in sorted(list_children(spark, folder)):
        path = f"{folder.rstrip('/')}/{name}"
        if name.startswith("attempt=") and is_complete(spark, path):
            return path
    path = f"{folder.rstrip('/')}/attempt={uuid.uuid4().hex}"
    write(path)
    return path


Whole = Callable[[SparkSession, str], bool]


def whole_copy(spark: SparkSession, path: str, whole: Whole = is_complete) -> str | None:
    """Where the table of ``path`` was written to the end: there, or in its first whole attempt; None if nowhere."""
    if whole(spark, path):
        return path
    attempts = (f"{path.rstrip('/')}/{name}" for name in sorted(list_children(spark, path)) if name.startswith("attempt="))
    return next((attempt for attempt in attempts if whole(spark, attempt)), None)


def write_apart(spark: SparkSession, path: str, write: Callable[[str], None], whole: Whole = is_complete) -> None:
    """Write a table into an attempt folder of its own below ``path``, unless a whole copy is there.

    Nothing is moved or written over, so this is safe on object stores, where a
    folder can't be renamed at once. When several writers make the same rows,
    readers take the first whole attempt by name.
    """
    if whole_copy(spark, path, whole) is None:
        write(f"{path.rstrip('/')}/attempt={uuid.uuid4().hex}")


def step_path(root: str, step: int) -> str:
    return f"{root.rstrip('/')}/step={step}"


def scan_positions(spark: SparkSession, path: str, tile_m: float = 1.0) -> DataFrame:
    """Read a stored positions table as tiled entities with null dates.

    The table holds ``id``, ``latitude`` and ``longitude`` (as written by
    ``write_snapshot``); tiles are on the grid of the table's own minimum.
    """
    from gridtrace.operators.grid import assign_tiles, to_entities

    return to_entities(assign_tiles(spark.read.schema(schemas.POSITIONS).parquet(path), tile_m))


def scan_cases(spark: SparkSession, path: str, ids_only: bool = False) -> DataFrame:
    """Read a saved case state (id and three dates), or with ``ids_only`` a seed-id list."""
    schema = schemas.SEED_IDS if ids_only else schemas.CASE_STATE
    return spark.read.schema(schema).parquet(path)


def write_case_state(cases: DataFrame, root: str, step: int) -> str:
    """Save id and the three dates as the state of one step.

    Overwrites only ``<root>/step=<step>``; other steps stay untouched.
    """
    path = step_path(root, step)
    write_cases(cases, path)
    return path


def write_cases(cases: DataFrame, path: str) -> None:
    """Write id and the three dates, replacing what is at ``path``."""
    cases.select(*schemas.CASE_COLUMNS).write.mode("overwrite").parquet(path)


def read_case_state_step(spark: SparkSession, root: str, step: int, date_type: str = "timestamp") -> DataFrame:
    """Read a step's saved state, with dates of the type it was saved with; fails unless its write completed."""
    return spark.read.schema(schemas.case_state(date_type)).parquet(_whole_step(spark, root, step))


def _whole_step(spark: SparkSession, root: str, step: int) -> str:
    path = whole_copy(spark, step_path(root, step))
    if path is None:
        raise FileNotFoundError(f"no complete case state at {step_path(root, step)}")
    return path


def read_case_state_steps(spark: SparkSession, root: str, steps: list[int]) -> DataFrame:
    """Read several steps' saved state in one scan, with their ``step`` number.

    Every step must be complete; the step folders are read as partitions of
    ``root``, so Spark lists and splits them like one table. Joins merge it: its
    few bytes on disk are many times as many in memory, too many to broadcast.
    """
    paths = [_whole_step(spark, root, k) for k in steps]
    schema = T.StructType([*schemas.CASE_STATE.fields, T.StructField("step", T.IntegerType())])
    return spark.read.schema(schema).option("basePath", root.rstrip("/")).parquet(*paths).select(*schema.names).hint("merge")


def complete_steps(spark: SparkSession, root: str) -> list[int]:
    """Steps under ``root`` whose state was written completely, ascending."""
    steps = []
    for name in list_children(spark, root):
        if name.startswith("step="):
            try:
                k = int(name.split("=", 1)[1])
            except ValueError:
                continue
            if whole_copy(spark, step_path(root, k)):
                steps.append(k)
    return sorted(steps)


def run_folder_name(as_of: dt.datetime | str) -> str:
    """Folder name of one run's reports: ``run=yyyyMMddTHHmmss`` in UTC."""
    return "run=" + as_utc(as_of).strftime("%Y%m%dT%H%M%S")
