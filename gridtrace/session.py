"""Spark session settings and the shared folder that jobs write into.

Jobs that persist state (case tables per step, reports, quarantine tables,
stream checkpoints) write under the cluster's shared checkpoint folder, read
from the session's ``spark.checkpoint.dir`` setting. Only a local session
without that setting gets a private temporary folder, so tests and laptops
work out of the box while a cluster never writes to a machine-local path.
"""

from __future__ import annotations

import functools
import hashlib
import pathlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins at
# run time (broadcast only when the measured side is small, split skewed
# partitions, coalesce tiny ones), and all timestamps are labelled in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression makes plan
    # construction several times slower; error messages stay readable
    # without it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None,
    app_name: str = "gridtrace",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or fetch a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for persisted tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or a folder set with
    ``SparkContext.setCheckpointDir``). A local session without one gets a
    fresh temporary folder; a cluster session without one is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # SparkContext keeps checkpoints in a per-application subfolder of
        # the folder it was given; persisted tables go beside it.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    root = _LOCAL_ROOTS.get(sc.applicationId)
    if root is None:
        root = tempfile.mkdtemp(prefix="gridtrace-")
        _LOCAL_ROOTS[sc.applicationId] = root
        sc.setCheckpointDir(f"{root}/checkpoints")
    return root


_LOCAL_ROOTS: dict[str, str] = {}


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stable_dir(spark: SparkSession, name: str, *key: object) -> str:
    """A folder under the shared folder that is the same for the same key.

    Restartable jobs use it so a rerun finds the state an earlier attempt
    left behind.
    """
    digest = hashlib.sha1("|".join(map(str, key)).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/{name}-{digest}"


@functools.lru_cache(maxsize=None)
def code_digest(*modules: str) -> str:
    """Digest of library source files, so tables saved by older code are not reused.

    ``modules`` are paths relative to the package (such as
    ``"sources/positions.py"``); with none, every module counts. A derived
    table keyed on only the modules that define it survives unrelated
    changes to the rest of the library.
    """
    base = pathlib.Path(__file__).resolve().parent
    paths = [base / m for m in modules] if modules else list(base.rglob("*.py"))
    h = hashlib.sha1()
    for path in sorted(paths):
        h.update(path.relative_to(base).as_posix().encode())
        h.update(path.read_bytes())
    return h.hexdigest()
