"""Streaming jobs on the position pings.

All three keep their state in Spark's state store under a checkpoint, so a
restarted query continues from the last committed batch; sinks are either
Spark's exactly-once file sink or the batch-folder sink of ``sources``.
De-duplication is exact: a digest of every distinct ping stays in the state
store (RocksDB, spilling to local disk and checkpointed), so repeats are
caught however late or out of order they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrace import schemas
from gridtrace.functions.times import hour_start
from gridtrace.sources.positions import clean_label, is_valid
from gridtrace.streaming.sources import (
    batch_writer,
    latest_per_key,
    position_stream,
    read_batches,
    run_available,
)

RAW_COLUMNS = [f.name for f in schemas.RAW_POSITIONS]
LATE_AFTER = 6 * 3600


def _normalised(c: str) -> F.Column:
    """A double with every NaN alike and -0.0 equal to 0.0, for key comparison."""
    x = F.col(c)
    return F.when(F.isnan(x), F.lit(float("nan"))).otherwise(x + F.lit(0.0))


def _digest() -> F.Column:
    """SHA-256 of all nine columns; nulls and texts keep apart, and timestamps count to the microsecond."""
    times = {c: F.unix_micros(c) for c in ("observed_at", "received_at")}
    places = {c: _normalised(c).cast("string") for c in ("latitude", "longitude")}
    values = [(times | places).get(c, F.col(c)).alias(c) for c in RAW_COLUMNS]
    return F.sha2(F.to_json(F.struct(*values)), 256)


def distinct_pings(stream: DataFrame) -> DataFrame:
    """Drop exact repeats of a ping across the whole stream.

    Two pings are repeats when all nine columns are equal (nulls equal, NaNs
    equal). The state store keeps a digest of each ping, not its texts.
    """
    return stream.withColumn("_digest", _digest()).dropDuplicates(["_digest"]).select(*RAW_COLUMNS)


def dedupe_positions(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append every distinct ping of the stream once to the table at ``out``."""
    stream = distinct_pings(position_stream(spark, source, max_files_per_trigger))
    run_available(stream.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    return spark.read.schema(schemas.RAW_POSITIONS).parquet(out)


def _latest_key() -> F.Column:
    return F.expr(
        "named_struct("
        "'snapshot', snapshot,"
        "'observed', unix_micros(observed_at),"
        "'received', coalesce(unix_micros(received_at), -9223372036854775807L),"
        "'neg_latitude', -latitude,"
        "'neg_longitude', -longitude,"
        "'observed_at', observed_at,"
        "'latitude', latitude,"
        "'longitude', longitude)"
    )


def latest_positions_stream(stream: DataFrame) -> DataFrame:
    """Per id, its best valid ping so far: highest snapshot, then latest
    observation and receipt, then smallest coordinates."""
    valid = stream.filter(is_valid())
    best = valid.groupBy("id").agg(F.max(_latest_key()).alias("_b"))
    return best.select(
        "id",
        F.col("_b.snapshot").alias("snapshot"),
        F.col("_b.observed_at").alias("observed_at"),
        F.col("_b.latitude").alias("latitude"),
        F.col("_b.longitude").alias("longitude"),
    )


def latest_positions(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Upsert each id's latest valid position into the table at ``table``.

    The running maximum per id lives in the state store; every batch writes
    the ids it changed to its own folder, and the table is read as the
    newest row per id.
    """
    stream = latest_positions_stream(position_stream(spark, source, max_files_per_trigger))
    run_available(stream.writeStream.outputMode("update").foreachBatch(batch_writer(table)), checkpoint)
    return read_latest_positions(spark, table)


def read_latest_positions(spark: SparkSession, table: str) -> DataFrame:
    rows = read_batches(spark, table)
    if rows is None:
        return spark.createDataFrame([], "id bigint, snapshot int, observed_at timestamp, latitude double, longitude double")
    return latest_per_key(rows, ["id"]).select("id", "snapshot", "observed_at", "latitude", "longitude")


def on_time_pings(stream: DataFrame, late_after_seconds: int = LATE_AFTER) -> DataFrame:
    """Valid, distinct pings received within ``late_after_seconds`` of observation,
    with their hour window and cleaned colony."""
    valid = distinct_pings(stream.filter(is_valid()))
    delay_us = F.unix_micros("received_at") - F.unix_micros("observed_at")
    on_time = valid.filter(F.col("received_at").isNotNull() & (delay_us <= F.lit(late_after_seconds * 1_000_000)))
    return on_time.select(
        hour_start(F.col("observed_at")).alias("window_start"),
        clean_label(F.col("colony")).alias("colony"),
        "id",
    )


def pings_per_window(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Valid on-time pings and distinct entities per hour window and colony.

    Each batch writes its partial counts per (window, colony, id) to its own
    folder; the report sums them, so the result does not depend on how the
    stream was cut into batches, and a replayed batch replaces its folder.
    """
    pings = on_time_pings(position_stream(spark, source, max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("window_start", "colony", "id").agg(F.count(F.lit(1)).alias("pings"))
        batch_writer(table)(partial, batch_id)

    run_available(pings.writeStream.outputMode("append").foreachBatch(write), checkpoint)
    return read_pings_per_window(spark, table)


def read_pings_per_window(spark: SparkSession, table: str) -> DataFrame:
    rows = read_batches(spark, table)
    if rows is None:
        return spark.createDataFrame([], "window_start timestamp, colony string, pings bigint, entities bigint")
    per_id = rows.groupBy("window_start", "colony", "id").agg(F.sum("pings").alias("pings"))
    return per_id.groupBy("window_start", "colony").agg(
        F.sum("pings").cast("long").alias("pings"), F.count(F.lit(1)).alias("entities")
    )
