"""Streaming jobs: the position and case tables read as streams.

Each job streams its table through a fresh checkpoint and output folder
under the shared folder, processes everything available, and returns the
result table as read back. Rerunning the same query on the same checkpoint
after more files arrive continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtrace.jobs import common
from gridtrace.jobs.history import INCIDENCE_HISTORY_SQL
from gridtrace.jobs.sqlparts import CLEAN_LABEL, VALID_WHERE
from gridtrace.session import fresh_dir
from gridtrace.streaming import cases as stream_cases
from gridtrace.streaming import positions as stream_positions


def stream_dedupe_positions(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct ping of the position stream, once."""
    out = fresh_dir(spark, "stream-dedupe")
    return stream_positions.dedupe_positions(
        spark, common.table_path(root, "rat_positions"), f"{out}/pings", f"{out}/checkpoint"
    )


STREAM_DEDUPE_POSITIONS_SQL = "SELECT DISTINCT * FROM rat_positions"


def stream_latest_positions(spark: SparkSession, root: str) -> DataFrame:
    """The latest valid position of every entity, maintained from the stream."""
    out = fresh_dir(spark, "stream-latest")
    return stream_positions.latest_positions(
        spark, common.table_path(root, "rat_positions"), f"{out}/table", f"{out}/checkpoint"
    )


STREAM_LATEST_POSITIONS_SQL = f"""
SELECT id, snapshot, observed_at, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot DESC, observed_at DESC,
                                 received_at DESC NULLS LAST, latitude, longitude) AS rn
  FROM rat_positions WHERE {VALID_WHERE})
WHERE rn = 1
"""


def stream_pings_per_window(spark: SparkSession, root: str) -> DataFrame:
    """On-time valid pings and entities per colony and hour, from the stream."""
    out = fresh_dir(spark, "stream-windows")
    return stream_positions.pings_per_window(
        spark, common.table_path(root, "rat_positions"), f"{out}/table", f"{out}/checkpoint"
    )


STREAM_PINGS_PER_WINDOW_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', observed_at)) AT TIME ZONE 'UTC' AS window_start,
       {CLEAN_LABEL.format(c='colony')} AS colony, count(*) AS pings, count(DISTINCT id) AS entities
FROM (SELECT DISTINCT * FROM rat_positions WHERE {VALID_WHERE})
WHERE received_at IS NOT NULL AND epoch_us(received_at) - epoch_us(observed_at) <= 21600000000
GROUP BY 1, 2
"""


def stream_incidence_history(spark: SparkSession, root: str) -> DataFrame:
    """Cases per minute of infection while case rows arrive as a stream."""
    out = fresh_dir(spark, "stream-incidence")
    return stream_cases.incidence_history(
        spark, common.table_path(root, "case_state"), f"{out}/cases", f"{out}/checkpoint"
    )


STREAM_INCIDENCE_HISTORY_SQL = INCIDENCE_HISTORY_SQL


def stream_new_cases(spark: SparkSession, root: str) -> DataFrame:
    """The case table after infecting susceptibles snapshot by snapshot from the ping stream.

    Starts from the case table, on a grid with a fixed corner.
    """
    return stream_cases.infect_from_pings(
        spark,
        common.table_path(root, "rat_positions"),
        common.cases(spark, root),
        fresh_dir(spark, "stream-infection"),
        stream_cases.ORIGIN,
        common.PARAMS,
    )
