"""Per-entity movement and presence across snapshots, and ping quality.

Per-entity sequences are windows partitioned by id: an entity has at most
one clean row per snapshot, so every window partition is small and bounded
by the number of snapshots, however skewed colonies are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtrace.functions.geo import ground_metres
from gridtrace.operators.grid import assign_tiles
from gridtrace.operators.reports import extent_by
from gridtrace.sources.positions import is_valid

LATE_AFTER_SECONDS = 6 * 3600


def entity_moves(clean: DataFrame) -> DataFrame:
    """Metres moved between each snapshot an entity was seen in and its next one."""
    w = Window.partitionBy("id").orderBy("snapshot")
    nxt = clean.select(
        "id",
        F.col("snapshot").alias("from_snapshot"),
        F.lead("snapshot").over(w).alias("to_snapshot"),
        F.col("latitude").alias("_lat1"),
        F.col("longitude").alias("_lon1"),
        F.lead("latitude").over(w).alias("_lat2"),
        F.lead("longitude").over(w).alias("_lon2"),
    )
    return nxt.filter(F.col("to_snapshot").isNotNull()).select(
        "id",
        "from_snapshot",
        "to_snapshot",
        ground_metres(F.col("_lat1"), F.col("_lon1"), F.col("_lat2"), F.col("_lon2")).alias("metres"),
    )


def entity_presence(clean: DataFrame) -> DataFrame:
    """First and last snapshot, snapshots seen and gaps, per entity.

    ``clean`` has one row per (id, snapshot), so rows count snapshots.
    """
    agg = clean.groupBy("id").agg(
        F.min("snapshot").alias("first_snapshot"),
        F.max("snapshot").alias("last_snapshot"),
        F.count(F.lit(1)).cast("int").alias("seen"),
    )
    return agg.withColumn("gaps", (F.col("last_snapshot") - F.col("first_snapshot") + 1 - F.col("seen")).cast("int"))


def fill_position_gaps(clean: DataFrame) -> DataFrame:
    """Positions with the snapshots filled in which an entity was missed between two sightings.

    One row per entity and snapshot from its first to its last sighting, for
    every snapshot that any entity was seen in. Missed ones lie on the straight
    line between the sightings around them and are marked ``filled``. Used as the
    positions of a run, they keep known cases from dropping out of it.
    """
    seen = clean.select("id", "snapshot", "latitude", "longitude")
    order = Window.orderBy("snapshot")
    # One row per snapshot, so both tables are small enough to broadcast.
    places = seen.select("snapshot").distinct().withColumn("_place", F.row_number().over(order))
    every = places.agg(F.sort_array(F.collect_list("snapshot")).alias("_every"))
    own = Window.partitionBy("id").orderBy("snapshot")
    rows = seen.join(F.broadcast(places), "snapshot").withColumns(
        {f"_next_{c}": F.lead(c).over(own) for c in ("snapshot", "latitude", "longitude", "_place")}
    )
    missed = F.coalesce(F.col("_next__place") - F.col("_place") - 1, F.lit(0))
    rows = rows.crossJoin(F.broadcast(every)).withColumn("_at", F.explode(F.slice("_every", F.col("_place"), missed + 1)))
    filled = F.col("_at") != F.col("snapshot")
    gone, whole = F.col("_at") - F.col("snapshot"), F.col("_next_snapshot") - F.col("snapshot")

    def between(c: str) -> Column:
        return F.when(filled, F.col(c) + (F.col(f"_next_{c}") - F.col(c)) * gone / whole).otherwise(F.col(c)).alias(c)

    return rows.select("id", F.col("_at").alias("snapshot"), between("latitude"), between("longitude"), filled.alias("filled"))


def snapshot_coverage(clean: DataFrame) -> DataFrame:
    """Entities seen per snapshot, and how many appear or vanish since the previous one.

    The previous snapshot is the next lower snapshot value present at all.
    An entity is new in S unless its own previous snapshot is that one, and
    lost in S when it was in the previous snapshot but its own next
    snapshot is not S. Both follow from one window per entity.
    """
    seen = clean.select("id", "snapshot")  # one row per pair
    snaps = seen.select("snapshot").distinct()
    order = Window.orderBy("snapshot")
    steps = snaps.select(
        "snapshot",
        F.lag("snapshot").over(order).alias("_prev"),
        F.lead("snapshot").over(order).alias("_next"),
    )
    w = Window.partitionBy("id").orderBy("snapshot")
    own = seen.select(
        "id",
        "snapshot",
        F.lag("snapshot").over(w).alias("_own_prev"),
        F.lead("snapshot").over(w).alias("_own_next"),
    ).join(F.broadcast(steps), "snapshot")
    is_new = F.col("_prev").isNull() | F.col("_own_prev").isNull() | (F.col("_own_prev") != F.col("_prev"))
    vanishes = F.col("_next").isNotNull() & (F.col("_own_next").isNull() | (F.col("_own_next") != F.col("_next")))
    # A row counts in its own snapshot and, if the entity vanishes, as lost in the next.
    here = F.struct("snapshot", F.lit(1).alias("seen"), is_new.cast("int").alias("new"), F.lit(0).alias("lost"))
    after = F.struct(F.col("_next").alias("snapshot"), F.lit(0).alias("seen"), F.lit(0).alias("new"), F.lit(1).alias("lost"))
    events = own.select(F.inline(F.when(vanishes, F.array(here, after)).otherwise(F.array(here))))
    return events.groupBy("snapshot").agg(
        F.sum("seen").alias("entities"), F.sum("new").alias("new_entities"), F.sum("lost").alias("lost_entities")
    )


def tiled_snapshots(clean: DataFrame, tile_m: float = 1.0) -> DataFrame:
    """Every snapshot's entities tiled on that snapshot's own origin."""
    rows = clean.select("snapshot", "id", "latitude", "longitude")
    return assign_tiles(rows, tile_m, by=["snapshot"])


def tile_occupancy(clean: DataFrame, tile_m: float = 10.0) -> DataFrame:
    """Entities per tile of every snapshot, each on its own origin."""
    return tiled_snapshots(clean, tile_m).groupBy("snapshot", "tile_x", "tile_y").agg(
        F.count(F.lit(1)).alias("entities")
    )


def extent_per_snapshot(clean: DataFrame, tile_m: float = 1.0) -> DataFrame:
    """Population extent of every snapshot on its own grid."""
    return extent_by(tiled_snapshots(clean, tile_m), ["snapshot"])


def late_pings(raw: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per snapshot and source: valid pings, late pings and the longest delay in seconds.

    Exact repeats of a raw row count once; pings without a receive time are
    left out.
    """
    rows = raw.filter(is_valid() & F.col("received_at").isNotNull()).distinct()
    delay_us = F.unix_micros("received_at") - F.unix_micros("observed_at")
    return rows.groupBy("snapshot", "source").agg(
        F.count(F.lit(1)).alias("pings"),
        F.count(F.when(delay_us > F.lit(late_after_seconds * 1_000_000), 1)).alias("late"),
        F.floor(F.max(delay_us) / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
    )
