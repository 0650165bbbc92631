"""The clean positions table, loaded hour by hour as pings arrive.

The table keeps every version of a clean row together with the hour that brought
it, so it can be read as it was after any hour, and each hour's changes can be
reported. A load merges all hours since the last one in one pass: it reads only
the snapshots that its pings belong to and writes only rows that changed.

``<root>/versions/until=<hour>`` holds one load, its rows partitioned by snapshot,
and ``<root>/quarantine/until=<hour>`` its invalid pings; ``<hour>`` is the last
hour it covers, in seconds since 1970. Only complete loads count, so an
interrupted one is simply loaded again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridtrace import schemas
from gridtrace.functions.times import as_utc, hour_start, ts_literal
from gridtrace.sources import store
from gridtrace.sources.positions import quarantine_positions, valid_pings, winner_key

VERSIONS = T.StructType([*schemas.CLEAN_POSITIONS.fields, T.StructField("received_hour", T.TimestampType()), T.StructField("added", T.BooleanType())])
HOUR_SECONDS = 3600


def _loads(spark: SparkSession, root: str) -> dict[int, str]:
    """Folders of the complete loads by the last hour each covers."""
    names = [n for n in store.list_children(spark, f"{root}/versions") if n.startswith("until=")]
    found = {int(name.removeprefix("until=")): f"{root}/versions/{name}" for name in names}
    return {hour: path for hour, path in sorted(found.items()) if store.is_complete(spark, path)}


def versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every clean row, with the hour that brought it and whether it was the first."""
    reader = spark.read.schema(VERSIONS)
    paths = list(_loads(spark, root).values())
    if not paths:
        return spark.createDataFrame([], VERSIONS)
    return reader.option("basePath", f"{root}/versions").parquet(*paths)


def clean_at(spark: SparkSession, root: str, hour: dt.datetime | str | None = None) -> DataFrame:
    """The clean positions after the load of ``hour`` (its start), by default after the latest one."""
    rows = versions(spark, root)
    if hour is not None:
        rows = rows.filter(F.col("received_hour") <= ts_literal(hour))
    return _latest(rows).select(*schemas.CLEAN_POSITION_COLUMNS)


def _latest(rows: DataFrame) -> DataFrame:
    row = F.struct(*(c for c in rows.columns if c not in ("id", "snapshot")))
    return rows.groupBy("id", "snapshot").agg(F.max_by(row, "received_hour").alias("row")).select("id", "snapshot", "row.*")


def load_hours(spark: SparkSession, raw: DataFrame, root: str, until: dt.datetime | str | None = None) -> None:
    """Merge the pings received after the last load, up to the end of the hour ``until`` falls in.

    By default all hours of ``raw`` are loaded; while pings still arrive, pass an
    hour that is over. Hours already loaded change nothing. Pings without a
    receive time were never received and are not loaded.
    """
    root = root.rstrip("/")
    loads = _loads(spark, root)
    received = hour_start(F.col("received_at"))
    new = raw.withColumn("received_hour", received).filter(F.col("received_hour").isNotNull())
    if loads:
        new = new.filter(F.col("received_hour") > F.timestamp_seconds(F.lit(max(loads))))
    if until is not None:
        new = new.filter(F.col("received_hour") <= ts_literal(until))
        last = int(as_utc(until).timestamp()) // HOUR_SECONDS * HOUR_SECONDS
    else:
        last = new.agg(F.unix_seconds(F.max("received_hour"))).first()[0]
    if last is None or last <= max(loads, default=last - 1):
        return

    # The best ping of each hour, then the best so far: a row changes where an hour's ping beats all before it.
    hourly = valid_pings(new).groupBy("id", "snapshot", "received_hour").agg(F.min(winner_key()).alias("ping"))
    known = _latest(versions(spark, root).join(new.select("snapshot").distinct(), "snapshot", "left_semi"))
    known = known.select("id", "snapshot", "received_hour", winner_key().alias("ping"), F.lit(False).alias("is_new"))
    order = Window.partitionBy("id", "snapshot").orderBy("received_hour")
    before = F.min("ping").over(order.rowsBetween(Window.unboundedPreceding, -1))
    merged = hourly.withColumn("is_new", F.lit(True)).unionByName(known).withColumn("before", before)
    changed = merged.filter(F.col("is_new") & (F.col("before").isNull() | (F.col("ping") < F.col("before"))))
    rows = changed.select(
        "id", "snapshot", "ping.observed_at", "ping.received_at", F.col("ping.k_latitude").alias("latitude"),
        F.col("ping.k_longitude").alias("longitude"), "ping.colony", "ping.source", "received_hour", F.col("before").isNull().alias("added"),
    )
    quarantine_positions(new.drop("received_hour")).write.mode("overwrite").parquet(f"{root}/quarantine/until={last}")
    # Written last: the load counts from here on.
    rows.hint("rebalance", "snapshot").write.mode("overwrite").partitionBy("snapshot").parquet(f"{root}/versions/until={last}")


def changes_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per hour and snapshot in which clean rows changed: ids added and ids corrected."""
    return versions(spark, root).groupBy("received_hour", "snapshot").agg(
        F.count(F.when(F.col("added"), 1)).alias("added"), F.count(F.when(~F.col("added"), 1)).alias("corrected")
    )
