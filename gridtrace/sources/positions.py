"""Position pings: declared-schema scan, validation, quarantine, clean table.

Raw pings are dirty: repeated rows, second pings for the same entity and
snapshot, null, NaN or (0, 0) coordinates and hand-typed colony names. The
clean table keeps one valid ping per (id, snapshot), chosen by a total order
so the result does not depend on row order or file splits. Each ping is
shuffled and sorted once for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtrace import schemas
from gridtrace.sources import store

# Validation rules in the order they are checked; a row reports the first
# rule it breaks.
REASONS = ["missing_key", "missing_coordinate", "non_finite", "out_of_range", "null_island"]


def read_positions(spark: SparkSession, path: str) -> DataFrame:
    """Scan raw position pings with the declared schema."""
    return spark.read.schema(schemas.RAW_POSITIONS).parquet(path)


def clean_label(c: Column) -> Column:
    """Trim surrounding spaces and lower-case a hand-typed label; empty is null."""
    t = F.lower(F.trim(c))
    return F.when(t != F.lit(""), t)


_NON_FINITE = "(isnan({c}) OR abs({c}) = double('inf'))"

# The validation rules as SQL text: each rule assumes the earlier ones hold.
_RULES = [
    ("missing_key", "id IS NULL OR snapshot IS NULL OR observed_at IS NULL"),
    ("missing_coordinate", "latitude IS NULL OR longitude IS NULL"),
    ("non_finite", f"{_NON_FINITE.format(c='latitude')} OR {_NON_FINITE.format(c='longitude')}"),
    ("out_of_range", "abs(latitude) > 90.0D OR abs(longitude) > 180.0D"),
    ("null_island", "latitude = 0.0D AND longitude = 0.0D"),
]


def invalid_reason() -> Column:
    """First validation rule a ping breaks, or null for a valid ping."""
    cases = " ".join(f"WHEN {cond} THEN '{name}'" for name, cond in _RULES)
    return F.expr(f"CASE {cases} END")


def is_valid() -> Column:
    """True for pings that pass every validation rule."""
    return F.expr(
        "id IS NOT NULL AND snapshot IS NOT NULL AND observed_at IS NOT NULL"
        " AND latitude IS NOT NULL AND longitude IS NOT NULL"
        " AND NOT isnan(latitude) AND NOT isnan(longitude)"
        " AND abs(latitude) <= 90.0D AND abs(longitude) <= 180.0D"
        " AND NOT (latitude = 0.0D AND longitude = 0.0D)"
    )


def quarantine_positions(raw: DataFrame) -> DataFrame:
    """Every invalid ping, unchanged, with the first rule it breaks."""
    return raw.withColumn("reason", invalid_reason()).filter(F.col("reason").isNotNull())


def valid_pings(raw: DataFrame) -> DataFrame:
    """Valid pings with the colony label cleaned; repeats are kept."""
    return raw.filter(is_valid()).withColumn("colony", clean_label(F.col("colony")))


def winner_key() -> Column:
    """Sort key whose minimum is the ping kept for an (id, snapshot).

    Latest observed_at, then latest received_at (nulls last), then the
    smallest latitude, longitude, colony and source (nulls last). The payload
    rides along as trailing fields so one ``min`` returns the whole row.
    """
    return F.expr(
        "named_struct("
        "'k_observed', -unix_micros(observed_at),"
        "'k_received_missing', received_at IS NULL,"
        "'k_received', coalesce(-unix_micros(received_at), 0L),"
        "'k_latitude', latitude,"
        "'k_longitude', longitude,"
        "'k_colony_missing', colony IS NULL,"
        "'k_colony', coalesce(colony, ''),"
        "'k_source_missing', source IS NULL,"
        "'k_source', coalesce(source, ''),"
        "'observed_at', observed_at,"
        "'received_at', received_at,"
        "'colony', colony,"
        "'source', source)"
    )


def clean_positions(raw: DataFrame) -> DataFrame:
    """One valid ping per (id, snapshot): the 'clean positions' table.

    The first ping in the order of ``winner_key`` stays. Rows are sorted once,
    after they are dealt out by key: hardly any repeat, so sorting them before
    that, too, would only fill disks.
    """
    columns = ["id", "snapshot", "observed_at", "received_at", "latitude", "longitude", "colony", "source"]
    best_first = Window.partitionBy("id", "snapshot").orderBy(
        F.desc("observed_at"), F.desc_nulls_last("received_at"), "latitude", "longitude", F.asc_nulls_last("colony"), F.asc_nulls_last("source")
    )
    rows = valid_pings(raw).select(*columns).withColumn("_first", F.lag(F.lit(False), 1, True).over(best_first))
    return rows.filter("_first").drop("_first")


def ingest_positions(
    spark: SparkSession, raw_path: str, clean_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Validate raw pings and write the clean and quarantine tables.

    The clean table is partitioned by snapshot so that per-snapshot jobs
    prune to one folder. Returns both tables as read back from storage.
    """
    raw = read_positions(spark, raw_path)
    # Gathered by snapshot, each snapshot is a few large files however many tasks made its rows.
    clean = clean_positions(raw).hint("rebalance", "snapshot")
    store.write_tables(
        [(quarantine_positions(raw), quarantine_path), (clean, clean_path)],
        partition_by={clean_path: ["snapshot"]},
    )
    clean = spark.read.parquet(clean_path).select(*schemas.CLEAN_POSITION_COLUMNS)
    return clean, spark.read.parquet(quarantine_path)
