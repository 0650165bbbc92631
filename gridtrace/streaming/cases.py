"""Streaming jobs on case rows and on infections as pings arrive.

``incidence_history`` keeps, per id, the case row that resolves its repeats
(earliest infection first) in the state store, upserts changed ids through
the batch-folder sink, and reports counts per minute from the resolved
table, so a late row with an earlier infection moves its case to another
label.

``infect_from_pings`` runs the outbreak update while pings arrive: each
snapshot's pings place the entities seen, cases among them make zones, and
sampled susceptibles inside a zone become new cases. Late pings redo the
snapshots from theirs on, from saved states.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrace import schemas
from gridtrace.operators import reports
from gridtrace.operators.cases import refresh_positions, susceptible_entities
from gridtrace.operators.grid import assign_tiles, to_entities
from gridtrace.plans.update import OutbreakParams, new_cases
from gridtrace.sources import store
from gridtrace.sources.cases import case_rows, case_table
from gridtrace.sources.positions import clean_positions, valid_pings
from gridtrace.streaming.sources import (
    batch_writer,
    case_stream,
    latest_per_key,
    position_stream,
    read_batches,
    run_available,
)


def resolved_cases_stream(stream: DataFrame) -> DataFrame:
    """Per id, the case row that the case table keeps, as rows keep arriving."""
    return case_table(stream)


def incidence_history(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Cases per minute of infection over a stream of case rows."""
    resolved = resolved_cases_stream(case_stream(spark, source, max_files_per_trigger))
    run_available(resolved.writeStream.outputMode("update").foreachBatch(batch_writer(table)), checkpoint)
    return reports.incidence_history(read_resolved_cases(spark, table))


def read_resolved_cases(spark: SparkSession, table: str) -> DataFrame:
    rows = read_batches(spark, table)
    if rows is None:
        return spark.createDataFrame([], schemas.CASE_STATE)
    return latest_per_key(rows, ["id"]).select(*schemas.CASE_COLUMNS)


# The grid's default corner: every coordinate lies above it, so no ping has to be read to find one.
ORIGIN = (-90.0, -180.0)


def infect_from_pings(
    spark: SparkSession,
    source: str,
    initial_cases: DataFrame,
    root: str,
    origin: tuple[float, float],
    params: OutbreakParams,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Infect susceptibles snapshot by snapshot as pings arrive; return the final case table.

    ``initial_cases`` (id and dates) is the case table before the first
    snapshot. A batch adds its valid pings to the stored ones and redoes the
    infections from the earliest snapshot it touches, starting at the state
    saved before it. A snapshot's draws are keyed by its number and its time
    is its latest observation, so the result doesn't depend on how the pings
    were cut into batches or ordered. Cases are never dropped for not being
    seen.
    """
    root = root.rstrip("/")
    pings, states, initial = f"{root}/pings", f"{root}/state", f"{root}/initial"
    if not store.is_complete(spark, initial):
        case_rows(initial_cases).write.mode("overwrite").parquet(initial)

    def state_before(snapshot: int | None) -> DataFrame:
        earlier = [k for k in store.complete_steps(spark, states) if snapshot is None or k < snapshot]
        if earlier:
            return store.read_case_state_step(spark, states, earlier[-1])
        return spark.read.schema(schemas.CASE_STATE).parquet(initial)

    def step(batch: DataFrame, batch_id: int) -> None:
        # Stored by snapshot, so that redoing one reads its own pings only.
        batch_writer(pings, partition_by="snapshot")(valid_pings(batch), batch_id)
        stored = read_batches(spark, pings, schemas.RAW_POSITIONS)
        first = stored.where(F.col("batch") == batch_id).agg(F.min("snapshot")).first()[0]
        if first is None:
            return
        # One row per snapshot; microseconds, as a datetime would follow the driver's time zone.
        times = stored.where(F.col("snapshot") >= first).groupBy("snapshot").agg(F.max(F.unix_micros("observed_at")).alias("at"))
        clean = clean_positions(stored)
        for snapshot, at in sorted(times.collect()):
            as_of = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=at)
            seen = to_entities(assign_tiles(clean.where(F.col("snapshot") == snapshot), params.tile_m, origin=origin))
            before = state_before(snapshot)
            fresh = new_cases(susceptible_entities(seen, before), refresh_positions(before, seen), as_of, snapshot, params)
            store.write_case_state(before.unionByName(case_rows(fresh)), states, snapshot)

    run_available(
        position_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(step),
        f"{root}/checkpoint",
    )
    return state_before(None)
