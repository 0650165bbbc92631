"""Minute-by-minute tracks: cleaned fixes, the trips in them, and who met whom."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtrace.functions.geo import METRES_PER_DEGREE, finite, ground_metres

MOVING_SPEED = 0.1
CLOSE_METRES = 2.0
#: Minutes that two entities may be apart, or unseen, within one encounter.
PAUSE_MINUTES = 5


def clean_fixes(fixes: DataFrame) -> DataFrame:
    """One valid fix per entity and UTC minute: the latest, then the smallest latitude, longitude and speed, nulls last."""
    valid = fixes.filter(
        finite(F.col("latitude")).between(-90, 90) & finite(F.col("longitude")).between(-180, 180) & F.col("id").isNotNull() & F.col("fixed_at").isNotNull()
    )
    minute = F.floor(F.unix_micros("fixed_at") / F.lit(60_000_000)).alias("minute")
    order = F.struct(
        (-F.unix_micros("fixed_at")).alias("latest"), "latitude", "longitude", F.col("speed").isNull().alias("no_speed"), "speed", "fixed_at"
    )
    best = valid.groupBy("id", minute).agg(F.min(order).alias("fix"))
    return best.select("id", "minute", "fix.fixed_at", "fix.latitude", "fix.longitude", "fix.speed")


def bearing(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Direction in degrees clockwise from north, from 0 up to 360; null between equal points."""
    north = (lat2 - lat1) * F.lit(METRES_PER_DEGREE)
    east = (lon2 - lon1) * F.lit(METRES_PER_DEGREE) * F.cos(F.radians(lat1))
    angle = F.degrees(F.atan2(east, north))
    turned = F.when(angle < 0, angle + 360).otherwise(angle)
    # A direction a hair west of north may round up to a full turn.
    return F.when((north != 0) | (east != 0), F.when(turned >= 360, F.lit(0.0)).otherwise(turned))


def track_trips(fixes: DataFrame, moving_speed: float = MOVING_SPEED) -> DataFrame:
    """One row per trip: an unbroken series of an entity's moving fixes, with its length, top speed and direction.

    Fixes without a finite speed don't count. Missing minutes don't end a trip,
    only a fix that isn't moving does.
    """
    order = Window.partitionBy("id").orderBy("fixed_at")
    rests = F.sum((F.col("speed") < moving_speed).cast("int")).over(order)
    known = clean_fixes(fixes).filter(finite(F.col("speed")).isNotNull())
    moving = known.withColumn("trip", rests).filter(F.col("speed") >= moving_speed)
    within = Window.partitionBy("id", "trip").orderBy("fixed_at")
    step = ground_metres(F.lag("latitude").over(within), F.lag("longitude").over(within), F.col("latitude"), F.col("longitude"))
    place = F.struct("fixed_at", "latitude", "longitude")
    trips = moving.withColumn("step", F.coalesce(step, F.lit(0.0))).groupBy("id", "trip").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("fixes"),
        F.sum("step").alias("metres"), F.max("speed").alias("top_speed"),
    )
    ends = [F.col(f"{end}.{c}") for end in ("first", "last") for c in ("latitude", "longitude")]
    return trips.select(
        "id", F.col("first.fixed_at").alias("started_at"), F.col("last.fixed_at").alias("ended_at"), "fixes", "metres", "top_speed", bearing(*ends).alias("bearing")
    )


def close_encounters(fixes: DataFrame, metres: float = CLOSE_METRES, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """One row per encounter of two entities: when it began and ended, its close minutes and the smallest distance.

    Two entities are close in a minute if their fixes are at most ``metres``
    apart. Fixes meet by minute and cell: cells are as long as that distance, at
    the latitude where they are narrowest, so close fixes lie in the same or in
    neighbouring cells. Each entity looks ahead to half of the neighbours.
    """
    clean = clean_fixes(fixes).select("id", "minute", "latitude", "longitude")
    farthest = clean.agg(F.max(F.abs(F.col("latitude"))).alias("farthest"))
    rows = clean.crossJoin(F.broadcast(farthest)).withColumns({
        "cell_x": F.floor(F.col("latitude") * F.lit(METRES_PER_DEGREE / metres)),
        "cell_y": F.floor(F.col("longitude") * F.lit(METRES_PER_DEGREE / metres) * F.cos(F.radians("farthest"))),
    })
    ahead = F.array(*(F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))))
    fix = F.struct("id", "latitude", "longitude")
    looking = rows.withColumn("to", F.explode(ahead)).select(
        "minute", (F.col("cell_x") + F.col("to.dx")).alias("cell_x"), (F.col("cell_y") + F.col("to.dy")).alias("cell_y"),
        fix.alias("one"), ((F.col("to.dx") == 0) & (F.col("to.dy") == 0)).alias("same"),
    )
    pairs = looking.join(rows.select("minute", "cell_x", "cell_y", fix.alias("other")), ["minute", "cell_x", "cell_y"])
    pairs = pairs.filter((F.col("one.id") < F.col("other.id")) | (~F.col("same") & (F.col("one.id") != F.col("other.id"))))
    pairs = pairs.select("minute", F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b"))
    apart = ground_metres(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"))
    close = pairs.select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"), "minute", apart.alias("apart")).filter(F.col("apart") <= metres)
    order = Window.partitionBy("id_a", "id_b").orderBy("minute")
    new = F.coalesce(F.col("minute") - F.lag("minute").over(order) > pause_minutes, F.lit(True)).cast("int")
    met = close.withColumn("new", new).withColumn("encounter", F.sum("new").over(order)).groupBy("id_a", "id_b", "encounter").agg(
        F.min("minute").alias("first"), F.max("minute").alias("last"), F.count(F.lit(1)).alias("minutes"), F.min("apart").alias("min_metres")
    )
    started, ended = (F.timestamp_seconds(F.col(c) * 60) for c in ("first", "last"))
    return met.select("id_a", "id_b", started.alias("started_at"), ended.alias("ended_at"), "minutes", "min_metres")
