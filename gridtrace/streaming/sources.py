"""Streaming reads of the position and case tables, and idempotent sinks.

A table is either a folder of Parquet files or a single Parquet file; a
file is streamed through its folder with a file-name filter, since the file
source lists folders. New files dropped into the folder arrive as new
micro-batches.

Upsert-style outputs use a merge-on-read sink: each micro-batch writes its
rows to its own folder ``batch=<id>``, overwriting it, so a replayed batch
after a failure rewrites the same folder instead of adding a second copy.
Readers combine the folders, taking for every key the row of the highest
batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtrace import schemas
from gridtrace.sources import store


def table_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a Parquet table (a folder, or one file) with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    fs, p = store._fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def position_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, path, schemas.RAW_POSITIONS, max_files_per_trigger)


def case_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, path, schemas.CASE_STATE, max_files_per_trigger)


def batch_writer(root: str, partition_by: str | None = None):
    """A ``foreachBatch`` function writing each batch to ``<root>/batch=<id>``.

    With ``partition_by`` a batch has one folder per value of that column, so
    that later reads can skip the others.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if partition_by:
            batch = batch.hint("rebalance", partition_by)
        writer = batch.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(f"{root.rstrip('/')}/batch={batch_id}")

    return write


def read_batches(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    """All complete batch folders under ``root`` with a ``batch`` column, or None.

    Partitioned batches need their ``schema``, as one without rows has no file to tell it.
    """
    names = [n for n in store.list_children(spark, root) if n.startswith("batch=")]
    done = [n for n in names if store.is_complete(spark, f"{root.rstrip('/')}/{n}")]
    if not done:
        return None
    paths = [f"{root.rstrip('/')}/{n}" for n in done]
    reader = spark.read.option("basePath", root)
    return (reader.schema(schema) if schema else reader).parquet(*paths)


def latest_per_key(rows: DataFrame, key: list[str]) -> DataFrame:
    """For every key, the row written by the highest batch.

    One aggregation on the key with a map-side partial step: a key written
    by many batches is reduced on every partition before the shuffle, so
    it never has to be ranked in one task. Ties within a batch go to the
    largest row.
    """
    others = [c for c in rows.columns if c not in key and c != "batch"]
    best = rows.groupBy(*key).agg(F.max(F.struct(F.col("batch"), *[F.col(c) for c in others])).alias("_w"))
    return best.select(*[F.col(c) if c in key else F.col(f"_w.{c}").alias(c) for c in rows.columns if c != "batch"])


def run_available(query_builder, checkpoint: str):
    """Start a stream that processes everything available now, and wait for it."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
